"""Month-end close reports: unposted activity, late postings and rows excluded from the mart."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import exact_sum, total
from closebook.functions.periods import month_start, posting_lag_days
from closebook.operators.joins import broadcast_if_small, join_lookup
from closebook.operators.lines import POSTED, pnl_lines, posted_lines
from closebook.operators.mart import (
    EXPENSE,
    REVENUE,
    has_account_type,
    ledger_lines,
    net_amount,
    aggregate_pnl,
)
from closebook.operators.weighted import join_monthly_rates

# A month stays open for postings through this day of the following month.
CLOSING_DAY = 5


def build_all_weighted_lines(books: Books) -> DataFrame:
    """Build weighted lines for all ledger rows, posted or not, with their ``journal_status``.

    ``has_journal`` and ``has_account`` are true where the lookup matched, and null otherwise.
    """
    accounts = books.accounts.selectExpr(
        "account_id AS gl_account_id",
        "account_type",
        "is_pl_account",
        "true AS has_account",
    )
    headers = books.journals.selectExpr(
        "journal_id", "journal_status", "true AS has_journal"
    )
    classified = books.ledger.join(
        broadcast_if_small(accounts), "gl_account_id", "left"
    )
    return books.weigh(
        join_lookup(
            classified,
            headers,
            "journal_id",
            spread_by="ledger_id",
            origin=books.ledger,
        )
    )


def in_flight_activity(all_lines: DataFrame) -> DataFrame:
    """Aggregate the monthly P&L that unposted, failed and missing journals would add if posted."""
    unposted = pnl_lines(all_lines).filter(~F.col("journal_status").eqNullSafe(POSTED))
    journal_state = F.expr("""CASE WHEN has_journal IS NULL THEN 'no_journal'
                WHEN journal_status IN ('unposted', 'error') THEN journal_status
                ELSE 'other' END AS journal_state""")
    journal_count = F.count_distinct("journal_id").alias("journal_count")
    return aggregate_pnl(
        unposted, ["pnl_month", journal_state], ledger_lines(), journal_count
    )


def ledger_to_mart_bridge(all_lines: DataFrame) -> DataFrame:
    """Count ledger rows by the first reason, if any, that excludes them from the reported totals.

    For reported rows, ``reported_eur`` is the amount in the mart, and ``once_eur`` is the amount
    without the join fan-out from duplicate FX rates and CRM records.
    """
    outcome = (
        F.when(F.isnull("has_journal"), "no_journal")
        .when(~F.col("journal_status").eqNullSafe(POSTED), "not_posted")
        .when(F.isnull("has_account"), "unknown_account")
        .when(~F.col("is_pl_account").eqNullSafe(True), "not_pl")
        .when(~has_account_type(REVENUE, EXPENSE).eqNullSafe(True), "other_type")
        .when(F.isnull("amount_eur"), "unconverted")
        .otherwise("reported")
    )
    reported = F.expr("if(fate = 'reported', amount_eur, NULL)")
    deduplicated = F.expr(
        "if(fate = 'reported', amount_original_currency * mean_rate, NULL)"
    )
    return (
        all_lines.withColumn("fate", outcome)
        .groupBy(F.col("pnl_month").alias("ledger_month"), "fate")
        .agg(
            F.count("*").alias("ledger_rows"),
            exact_sum(reported).alias("reported_eur"),
            exact_sum(deduplicated).alias("once_eur"),
        )
    )


def is_late(closing_day: int) -> Column:
    """Return whether a line was posted after its month closed; false if either date is null."""
    cutoff_date = F.date_add(F.last_day("ledger_date"), closing_day)
    return F.coalesce(F.col("posted_at").cast("date") > cutoff_date, F.lit(False))


def late_posting_restatement(
    weighted_lines: DataFrame, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Split each entity's monthly net result into the amount at close and late postings."""
    posted_late = is_late(closing_day)
    return (
        weighted_lines.filter("ledger_date IS NOT NULL")
        .groupBy("entity_id", "pnl_month")
        .agg(
            total(F.when(~posted_late, net_amount())).alias("net_at_close_eur"),
            total(F.when(posted_late, net_amount())).alias("late_net_eur"),
            total(net_amount()).alias("final_net_eur"),
            F.sum(F.when(posted_late, F.col("ledger_line_count")).otherwise(0)).alias(
                "late_lines"
            ),
            F.max(F.when(posted_late, posting_lag_days())).alias("max_lag_days"),
        )
    )


def posting_timeliness(
    ledger: DataFrame, journals: DataFrame, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Compute the median and 95th percentile posting lag per month and source system.

    Lags are whole days, so a histogram of rows per lag gives exact percentiles.
    """
    keys = ["ledger_month", "source_system"]
    lag_counts = (
        posted_lines(ledger, journals, "source_system", "posted_at")
        .withColumns(
            {"ledger_month": month_start("ledger_date"), "lag": posting_lag_days()}
        )
        .filter("lag IS NOT NULL")
        .groupBy(*keys, "lag")
        .agg(F.count("*").alias("size"), F.count_if(is_late(closing_day)).alias("late"))
    )
    window = Window.partitionBy(*keys)
    cumulative_counts = lag_counts.withColumns(
        {
            "through": F.sum("size").over(window.orderBy("lag")),
            "whole": F.sum("size").over(window),
        }
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.expr("sum(size) AS ledger_rows"),
        F.expr("sum(late) / sum(size) AS late_share"),
        F.expr("min(lag) FILTER (WHERE through * 2 >= whole) AS median_lag_days"),
        F.expr("min(lag) FILTER (WHERE through * 100 >= whole * 95) AS p95_lag_days"),
    )


def journal_control_totals(
    ledger: DataFrame, journals: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute control totals per journal for reconciliation against its source system.

    Each ledger row is counted once, at the mean FX rate for its month. The result includes both
    headers with no rows and rows with no header.
    """
    amount = F.expr("amount_original_currency * mean_rate")
    totals = (
        join_monthly_rates(ledger.filter("journal_id IS NOT NULL"), rates)
        .groupBy("journal_id")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_if(amount.isNull()).alias("unconverted_rows"),
            total(amount).alias("total_eur"),
            F.min("ledger_date").alias("first_ledger_date"),
            F.max("ledger_date").alias("last_ledger_date"),
        )
    )
    headers = journals.selectExpr(
        "journal_id", "true AS has_header", "source_system", "journal_status"
    )
    return headers.join(totals, "journal_id", "full").fillna(
        {"has_header": False, "ledger_rows": 0, "unconverted_rows": 0, "total_eur": 0.0}
    )


def run_in_flight_activity(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue and expense whose journal is not posted."""
    return in_flight_activity(build_all_weighted_lines(Books.read(spark, source)))


def run_ledger_to_mart_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Report how many ledger rows reach the mart and why the rest are excluded."""
    return ledger_to_mart_bridge(build_all_weighted_lines(Books.read(spark, source)))


def run_late_posting_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Report the impact of late postings on each month's net result."""
    return late_posting_restatement(Books.read(spark, source).weighted_pnl_lines)


def run_posting_timeliness(spark: SparkSession, source: str) -> DataFrame:
    """Report posting lag per source system to show which ones delay the close."""
    books = Books.read(spark, source)
    return posting_timeliness(books.ledger, books.journals)


def run_journal_control_totals(spark: SparkSession, source: str) -> DataFrame:
    """Report the row count, total and date range of each journal."""
    books = Books.read(spark, source)
    return journal_control_totals(books.ledger, books.journals, books.multipliers)
