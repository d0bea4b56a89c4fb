"""Streaming journal activity metrics over a seven-day sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.quality.suite import JOURNAL_STATUSES
from closebook.sources.schemas import JOURNALS
from closebook.sources.tables import Source
from closebook.sources.warehouse import Warehouse
from closebook.streaming.runner import apply_stream

JOURNAL_ACTIVITY = "journal_activity"
WINDOW_DAYS = 7

_STATUS_COUNTS = {f"{status}_count": status for status in JOURNAL_STATUSES}


def daily_journal_counts(journals: DataFrame) -> DataFrame:
    """Count raw headers by day and source system, in total and for each known status."""
    return (
        journals.filter("posted_at IS NOT NULL")
        .groupBy(F.col("posted_at").cast("date").alias("day"), "source_system")
        .agg(
            F.count("*").alias("journal_count"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in _STATUS_COUNTS.items()
            ),
        )
    )


def sliding_activity(daily_counts: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Sum daily counts over sliding windows of ``days`` days, starting at each midnight."""
    window_starts = F.expr(
        f"explode(transform(sequence(0, {days - 1}), back -> date_sub(day, back)))"
    )
    return (
        daily_counts.withColumn("window_start", window_starts)
        .groupBy("window_start", "source_system")
        .agg(*(F.sum(name).alias(name) for name in ("journal_count", *_STATUS_COUNTS)))
        .selectExpr(
            "*",
            f"journal_count - ({' + '.join(_STATUS_COUNTS)}) AS other_count",
            "error_count / journal_count AS error_rate",
        )
    )


def run_stream_journal_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain journal volume and error rate per source system over a seven-day sliding window.

    Streaming state is one row per day and source system, so each header updates one counter instead
    of seven, and the state stays small without a watermark that would drop late headers.
    """

    def process_batch(daily_counts: DataFrame, warehouse: Warehouse) -> None:
        warehouse.replace(JOURNAL_ACTIVITY, sliding_activity(daily_counts))

    daily_counts = daily_journal_counts(
        Source(spark, source).stream(JOURNALS, files_per_batch)
    )
    warehouse = apply_stream(
        "journal_activity", daily_counts, target, process_batch, every, "complete"
    )
    return warehouse.read(JOURNAL_ACTIVITY)
