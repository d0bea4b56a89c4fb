"""Predict a customer's expected revenue from its capacity."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import HALF_CENT, total
from closebook.operators.joins import join_lookup
from closebook.operators.lines import classify_accounts, pnl_lines, posted_lines
from closebook.operators.mart import REVENUE, has_account_type
from closebook.operators.weighted import join_monthly_rates
from closebook.sources.scratch import materialize

CAPACITY_COLUMNS = ("capacity_s", "capacity_m", "capacity_l")

# Covariance eigenvalues below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-11


def fit_least_squares(df: DataFrame, features: list[Column], target: Column) -> Column:
    """Fit a linear regression with an intercept and return its prediction as a column expression.

    Means and covariances are computed in a single aggregation. The pseudo-inverse keeps the fit
    correct even when features are constant or collinear.
    """
    columns = [*features, target]
    means, covariances = df.agg(
        F.array(*map(F.avg, columns)),
        F.array(*(F.array(*(F.covar_pop(x, y) for y in columns)) for x in features)),
    ).first()
    if means[-1] is None:
        return F.lit(None).cast("double")
    matrix = np.array(covariances)
    slopes = (
        np.linalg.pinv(matrix[:, :-1], _RANK_TOLERANCE, hermitian=True) @ matrix[:, -1]
    )
    effects = (
        slope * (x - mean) for slope, x, mean in zip(slopes.tolist(), features, means)
    )
    return sum(effects, F.lit(means[-1]))


def predict_revenue_from_capacity(
    revenue_df: DataFrame, rates: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return each CRM record's revenue per billed month and the value its capacities predict.

    ``revenue_df`` holds posted ledger rows on revenue accounts. The model is a power law fitted by
    log-log regression. A record far below its ``expected_revenue_eur`` may be under-billed.
    """
    amount = F.expr("amount_original_currency * rate_sum")
    # Materialize because both the fit and the output read this DataFrame.
    account_revenue = materialize(
        join_monthly_rates(revenue_df, rates)
        .filter(amount.isNotNull())
        .groupBy("customer_account_id")
        .agg(
            (total(amount) / F.count_distinct("pnl_month")).alias("monthly_revenue_eur")
        )
        .filter(F.col("monthly_revenue_eur") >= HALF_CENT)
    )
    valid_crm = crm.filter(
        " AND ".join(f"{capacity} >= 0" for capacity in CAPACITY_COLUMNS)
    )
    customers = join_lookup(valid_crm, account_revenue, "customer_account_id", "inner")
    fitted = fit_least_squares(
        customers, list(map(F.log1p, CAPACITY_COLUMNS)), F.ln("monthly_revenue_eur")
    )
    return customers.select(
        "salesforce_customer_id",
        "monthly_revenue_eur",
        F.exp(fitted).alias("expected_revenue_eur"),
    )


def run_capacity_revenue_model(spark: SparkSession, source: str) -> DataFrame:
    """Compute actual and expected monthly revenue for each CRM customer with known capacities."""
    books = Books.read(spark, source)
    revenue = pnl_lines(classify_accounts(books.ledger, books.accounts)).filter(
        has_account_type(REVENUE)
    )
    posted = posted_lines(revenue, books.journals)
    return predict_revenue_from_capacity(posted, books.multipliers, books.crm)
