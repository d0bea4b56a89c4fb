"""Mart summary reports: totals, grain, monthly trend and period completeness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.operators.mart import ledger_lines, aggregate_pnl, with_margin


def pnl_headline(mart: DataFrame) -> DataFrame:
    """Return one row with the mart's row count, month coverage, P&L totals and margin."""
    summary_aggs = [
        F.count("*").alias("mart_rows"),
        F.min("pnl_month").alias("first_month"),
        F.max("pnl_month").alias("last_month"),
        F.count_distinct("pnl_month").alias("month_count"),
    ]
    return with_margin(aggregate_pnl(mart, [], *summary_aggs))


def grain_profile(mart: DataFrame) -> DataFrame:
    """Count mart rows by ledger line count to show how much aggregation reduces the data."""
    histogram = mart.groupBy("ledger_line_count").agg(F.count("*").alias("mart_rows"))
    total_rows = F.sum("mart_rows").over(Window.partitionBy())
    return histogram.withColumn("share", F.col("mart_rows") / total_rows).orderBy(
        "ledger_line_count"
    )


def pnl_monthly_trend(facts: DataFrame) -> DataFrame:
    """Compute P&L, margin and line count by month. Undated lines are grouped under a null month."""
    monthly_pnl = with_margin(aggregate_pnl(facts, ["pnl_month"], ledger_lines()))
    return monthly_pnl.select(
        "pnl_month",
        "revenue_eur",
        "expense_eur",
        "net_eur",
        "net_margin",
        "ledger_lines",
    ).orderBy("pnl_month")


def period_completeness(weighted_lines: DataFrame) -> DataFrame:
    """Return monthly line counts and date coverage to distinguish real dips from missing data."""
    return weighted_lines.groupBy("pnl_month").agg(
        ledger_lines(),
        F.min("ledger_date").alias("first_ledger_date"),
        F.max("ledger_date").alias("last_ledger_date"),
        F.count_distinct("ledger_date").alias("active_days"),
    )


def run_pnl_headline(spark: SparkSession, source: str) -> DataFrame:
    """Report the row count, period and totals of the monthly mart."""
    return pnl_headline(Books.read(spark, source).mart)


def run_grain_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report the distribution of ledger lines per mart row."""
    return grain_profile(Books.read(spark, source).mart)


def run_pnl_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, expense and margin for each month."""
    return pnl_monthly_trend(Books.read(spark, source).facts)


def run_period_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Report the date coverage of P&L lines for each month."""
    return period_completeness(Books.read(spark, source).weighted_pnl_lines)
