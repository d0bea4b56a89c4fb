"""FX reports: missing rates, implausible rates and the impact of exchange rates on the P&L."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import total
from closebook.functions.periods import month_start
from closebook.operators.mart import (
    EXPENSE,
    REVENUE,
    amount_for_account_type,
    has_account_type,
    ledger_lines,
    aggregate_pnl,
)
from closebook.operators.weighted import RATE_KEY, aggregate_monthly_rates

# A rate is implausible if it is above or below its currency's median by more than this factor.
MAX_RATE_DEVIATION_FACTOR = 2


def _exposure(posted: DataFrame) -> DataFrame:
    """Count posted rows and sum their original-currency amounts by currency and month."""
    return (
        posted.filter("ledger_date IS NOT NULL AND transaction_currency IS NOT NULL")
        .groupBy("transaction_currency", month_start("ledger_date").alias("pnl_month"))
        .agg(
            F.count("*").alias("ledger_rows"),
            total("amount_original_currency").alias("total_amount"),
        )
    )


def fx_rate_gaps(posted: DataFrame, rates: DataFrame) -> DataFrame:
    """Find currency-months with posted rows but no rate, and value them at the last known rate."""
    monthly_rates = aggregate_monthly_rates(rates).filter(
        "pnl_month IS NOT NULL AND known_rates > 0"
    )
    currency_window = Window.partitionBy("transaction_currency").orderBy("pnl_month")
    known_rate = F.expr("if(known_rates > 0, struct(pnl_month, mean_rate), NULL)")
    return (
        _exposure(posted)
        .join(monthly_rates, RATE_KEY, "full")
        .withColumn(
            "fallback", F.last(known_rate, ignorenulls=True).over(currency_window)
        )
        .filter("known_rates IS NULL")
        .selectExpr(
            "transaction_currency AS currency",
            "pnl_month AS ledger_month",
            "ledger_rows",
            "total_amount",
            "fallback.pnl_month AS fallback_month",
            "fallback.mean_rate AS fallback_rate",
            "total_amount * fallback.mean_rate AS estimated_eur",
        )
    )


def fx_rate_plausibility(posted: DataFrame, rates: DataFrame) -> DataFrame:
    """Return implausible FX rates with the count and total amount of the affected posted rows.

    Reconciliation cannot detect these, because both of its totals use the same rates.
    """
    median = F.expr("median(if(rate_to_eur > 0, rate_to_eur, NULL))")
    issue = F.expr(
        f"""CASE WHEN rate_to_eur <= 0 THEN 'not_positive'
                 WHEN currency = 'EUR' AND rate_to_eur != 1 THEN 'eur_not_one'
                 WHEN rate_to_eur > median_rate * {MAX_RATE_DEVIATION_FACTOR}
                   OR rate_to_eur < median_rate / {MAX_RATE_DEVIATION_FACTOR} THEN 'far_from_median' END"""
    )
    implausible_rates = (
        rates.select("currency", "fx_month_date", "rate_to_eur")
        .dropna()
        .withColumn("median_rate", median.over(Window.partitionBy("currency")))
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
        .distinct()
    )
    join_condition = F.expr(
        "currency = transaction_currency AND fx_month_date = pnl_month"
    )
    return implausible_rates.join(_exposure(posted), join_condition, "left").selectExpr(
        "currency",
        "fx_month_date",
        "rate_to_eur",
        "issue",
        "median_rate",
        "coalesce(ledger_rows, 0) AS ledger_rows",
        "coalesce(total_amount, 0) AS total_amount",
    )


def fx_direction_impact(weighted_lines: DataFrame) -> DataFrame:
    """Compare P&L per currency using rates as EUR per unit and, inverted, as units per EUR."""
    inverse_amount = F.expr("amount_original_currency * inverse_rate_sum * crm_copies")
    currency_pnl = aggregate_pnl(
        weighted_lines.withColumn("inverse", inverse_amount),
        ["transaction_currency"],
        ledger_lines(),
        total(amount_for_account_type(REVENUE, "inverse")).alias("inverse_revenue_eur"),
        total(amount_for_account_type(EXPENSE, "inverse")).alias("inverse_expense_eur"),
    )
    return currency_pnl.selectExpr(
        "transaction_currency",
        "ledger_lines",
        "revenue_eur",
        "expense_eur",
        "net_eur",
        "inverse_revenue_eur",
        "inverse_expense_eur",
        "inverse_revenue_eur - inverse_expense_eur AS inverse_net_eur",
    )


def constant_currency_revenue(weighted_lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute monthly revenue per entity, as reported and at the mean rates of 12 months earlier.

    Lines with no prior-year rate keep their reported amount and count in ``lines_without_base``.
    """
    base_rates = aggregate_monthly_rates(rates).selectExpr(
        "transaction_currency",
        "add_months(pnl_month, 12) AS pnl_month",
        "mean_rate AS base_rate",
    )
    original_amount = F.expr("amount_original_currency * converted_line_count")
    revenue_by_currency = (
        weighted_lines.filter(has_account_type(REVENUE))
        .filter("amount_eur IS NOT NULL")
        .groupBy("entity_id", *RATE_KEY)
        .agg(
            total("amount_eur").alias("reported"),
            total(original_amount).alias("original"),
            F.sum("converted_line_count").alias("lines"),
        )
    )
    restated_revenue = F.expr("coalesce(original * base_rate, reported)")
    return (
        revenue_by_currency.join(base_rates, RATE_KEY, "left")
        .groupBy("entity_id", "pnl_month")
        .agg(
            total("reported").alias("revenue_eur"),
            total(restated_revenue).alias("constant_revenue_eur"),
            F.expr("sum(if(base_rate IS NULL, lines, 0)) AS lines_without_base"),
        )
    )


def run_fx_rate_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Report missing FX rates for posted rows, with a EUR estimate of the unconverted amounts."""
    books = Books.read(spark, source)
    return fx_rate_gaps(books.posted, books.rates)


def run_fx_rate_plausibility(spark: SparkSession, source: str) -> DataFrame:
    """Report zero, inverted or otherwise implausible FX rates and the affected amounts."""
    books = Books.read(spark, source)
    return fx_rate_plausibility(books.posted, books.rates)


def run_fx_direction_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report P&L per currency under both direct and indirect rate quotation."""
    return fx_direction_impact(Books.read(spark, source).weighted_pnl_lines)


def run_constant_currency_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue excluding the effect of year-over-year FX rate changes."""
    books = Books.read(spark, source)
    return constant_currency_revenue(books.weighted_pnl_lines, books.multipliers)
