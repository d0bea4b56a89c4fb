"""Monthly revenue forecast per entity, compared with actuals.

A single entity's history is too short and noisy to estimate seasonality. The trend (a constant
growth rate) and annual seasonality are therefore fitted across all entities, and only the level
is estimated per entity. Both steps are robust to outliers, such as a month with a 100x amount.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import total
from closebook.functions.periods import month_index
from closebook.operators.mart import REVENUE, has_account_type
from closebook.sources.scratch import materialize

DEFAULT_START = date(2025, 7, 1)
HISTORY_MONTHS = 30
HORIZON_MONTHS = 6

# Ridge penalties for the intercept, trend and two Fourier terms. The shorter the history, the
# more they shrink the fit towards a flat line.
_PENALTIES = np.array([0.0, 16.0, 0.5, 0.5])

_IRLS_ITERATIONS = 10


def forecast_relative_revenue(
    months: np.ndarray, revenue: np.ndarray, target_months: np.ndarray
) -> np.ndarray:
    """Predict relative revenue for ``target_months`` from positive historical monthly totals."""
    if not len(months):
        return np.ones(len(target_months))

    def build_design_matrix(month: np.ndarray) -> np.ndarray:
        angle = 2 * np.pi * month / 12
        return np.column_stack(
            [np.ones(len(month)), month, np.sin(angle), np.cos(angle)]
        )

    design = build_design_matrix(months)
    y = np.log(revenue)
    weights = np.ones(len(months))
    for _ in range(_IRLS_ITERATIONS):
        weighted = design.T * weights
        coefficients = np.linalg.solve(
            weighted @ design + np.diag(_PENALTIES), weighted @ y
        )
        # Huber weights: downweight months whose absolute residual exceeds twice the median.
        abs_residuals = np.abs(y - design @ coefficients) + np.finfo(float).eps
        weights = np.minimum(1, 2 * np.median(abs_residuals) / abs_residuals)
    return np.exp(build_design_matrix(target_months) @ coefficients - coefficients[0])


def forecast_revenue(
    weighted_lines: DataFrame,
    start: date = DEFAULT_START,
    history: int = HISTORY_MONTHS,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast ``horizon`` months from ``start``, using only the preceding ``history`` months.

    ``baseline_eur`` is a naive benchmark: the trailing twelve-month mean.
    """
    first_month = F.lit(start.replace(day=1))
    months_from_start = month_index("pnl_month") - month_index(first_month)
    monthly = materialize(
        weighted_lines.filter(has_account_type(REVENUE) & F.isnotnull("entity_id"))
        .filter(F.col("ledger_date") >= F.add_months(first_month, -history))
        .filter(F.col("ledger_date") < F.add_months(first_month, horizon))
        .groupBy("entity_id", months_from_start.alias("month"))
        .agg(total("revenue_eur").alias("revenue"))
    )
    totals = (
        monthly.filter("month < 0")
        .groupBy("month")
        .agg(total("revenue").alias("revenue"))
    )
    observed = np.array(sorted(totals.filter("revenue > 0").collect())).reshape(-1, 2)
    factors = forecast_relative_revenue(
        observed[:, 0], observed[:, 1], np.arange(-history, horizon)
    ).tolist()

    series = (
        monthly.groupBy("entity_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, revenue))) AS revenues")
        )
        .filter("array_min(map_keys(revenues)) < 0")
        .select("*", F.posexplode(F.lit(factors)).alias("place", "shape"))
        .selectExpr(
            "entity_id",
            "shape",
            "array_min(map_keys(revenues)) AS began",
            f"place - {history} AS month",
            "coalesce(try_element_at(revenues, month), 0) AS revenue",
        )
    )
    # An entity's level is its median detrended, deseasonalized revenue since its first month.
    is_active = "month BETWEEN began AND -1"
    entities = series.groupBy("entity_id").agg(
        F.expr(
            f"greatest(median(revenue / shape) FILTER (WHERE {is_active}), 0) AS level"
        ),
        (total(F.expr("if(month BETWEEN -12 AND -1, revenue, 0)")) / 12).alias(
            "baseline_eur"
        ),
        F.expr(
            "collect_list(struct(month, shape, revenue)) FILTER (WHERE month >= 0) AS ahead"
        ),
    )
    return entities.select("*", F.inline("ahead")).select(
        "entity_id",
        F.add_months(first_month, F.col("month")).alias("pnl_month"),
        F.col("revenue").alias("actual_eur"),
        "baseline_eur",
        F.expr("level * shape AS forecast_eur"),
    )


def run_revenue_forecast(
    spark: SparkSession, source: str, start: date = DEFAULT_START
) -> DataFrame:
    """Forecast six months of revenue per entity, alongside a baseline and actuals."""
    return forecast_revenue(Books.read(spark, source).weighted_pnl_lines, start)
