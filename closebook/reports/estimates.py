"""Approximate aggregates using single-pass sketches with fixed memory per group and known error."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.periods import month_start
from closebook.operators.lines import pnl_lines

# HyperLogLog with 2**14 registers estimates distinct counts with a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000

# A frequent-items sketch's count error is at most this factor * row count / items tracked.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_active_customers(posted: DataFrame) -> DataFrame:
    """Estimate distinct customers per entity and month, per entity, per month and overall.

    Coarser grains merge the entity-month HLL sketches, which avoids both double-counting
    customers and a second scan of the ledger.
    """
    sketches = (
        posted.dropna(subset=["customer_account_id", "entity_id", "ledger_date"])
        .groupBy("entity_id", month_start("ledger_date").alias("ledger_month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("customer_account_id", _REGISTER_BITS).alias("customers"),
        )
    )
    estimates = sketches.cube("entity_id", "ledger_month").agg(
        F.sum("rows").alias("ledger_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"),
    )
    return estimates.selectExpr(
        """CASE WHEN entity_id IS NULL AND ledger_month IS NULL THEN 'total'
                WHEN entity_id IS NULL THEN 'month'
                WHEN ledger_month IS NULL THEN 'entity'
                ELSE 'entity_month' END AS scope""",
        "*",
    )


def approx_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 EUR amounts per account, without interpolation."""
    quantiles = F.percentile_approx("amount_eur", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        lines.filter("amount_eur IS NOT NULL")
        .groupBy("gl_account_id")
        .agg(
            F.count("*").alias("line_count"),
            quantiles[0].alias("p50_eur"),
            quantiles[1].alias("p90_eur"),
            quantiles[2].alias("p99_eur"),
        )
    )


def heavy_hitter_customers(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all customers with at least ``share`` of an entity's rows, and none below half that.

    The cutoff is midway between the two bounds, and the sketch is sized so that its error is much
    smaller than the gap.
    """
    cutoff_share = 0.75 * share
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 10))
    top_k = math.ceil(2 / share)
    top_k_by_entity = (
        ledger.dropna(subset=["entity_id", "customer_account_id"])
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("entity_rows"),
            F.expr(
                f"approx_top_k(customer_account_id, {top_k}, {max_items_tracked}) AS top"
            ),
        )
    )
    return (
        top_k_by_entity.select("entity_id", "entity_rows", F.inline("top"))
        .filter(F.col("count") >= cutoff_share * F.col("entity_rows"))
        .selectExpr(
            "entity_id",
            "item AS customer_account_id",
            "entity_rows",
            "count AS estimated_rows",
        )
    )


def run_approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Report approximate distinct customer counts by entity and month."""
    return approx_active_customers(Books.read(spark, source).posted)


def run_approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Report approximate quantiles of P&L line amounts per account."""
    return approx_amount_quantiles(pnl_lines(Books.read(spark, source).lines))


def run_heavy_customer_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Report customers that account for roughly 1% or more of an entity's ledger rows."""
    return heavy_hitter_customers(Books.read(spark, source).ledger)
