"""P&L rankings by entity, territory, business unit, consolidation group and intercompany code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import RANK_DECIMALS
from closebook.operators.mart import aggregate_pnl, with_margin

# Territories that get their own pivot column by default.
MAIN_TERRITORIES = ("CZ", "DE", "FR", "GB", "US")


def net_sort_order(key: str) -> list[Column]:
    """Return sort columns for net result descending, with ties broken by ``key``, nulls last."""
    return [F.round("net_eur", RANK_DECIMALS).desc(), F.asc_nulls_last(key)]


def with_net_rank(totals: DataFrame, key: str) -> DataFrame:
    """Add a 1-based ``net_rank`` column, ordered by net result descending.

    The unpartitioned window runs in one task, so the input should have one row per dimension code.
    """
    return totals.withColumn(
        "net_rank", F.row_number().over(Window.orderBy(*net_sort_order(key)))
    )


def rank_by(facts: DataFrame, key: str) -> DataFrame:
    """Compute totals, margin and rank per dimension code, including null and unknown codes."""
    return with_net_rank(with_margin(aggregate_pnl(facts, [key])), key)


def pnl_by_business_unit(facts: DataFrame) -> DataFrame:
    """Rank business units by net result, with expense-to-revenue ratios to show cost efficiency."""
    unit_pnl = with_margin(aggregate_pnl(facts, ["business_unit_id"]))
    pnl_with_ratio = unit_pnl.withColumn(
        "expense_ratio", F.try_divide("expense_eur", "revenue_eur")
    )
    return with_net_rank(pnl_with_ratio, "business_unit_id")


def pnl_by_ix_code(mart: DataFrame) -> DataFrame:
    """Rank intercompany codes by net result, with mart row counts to show whether one dominates."""
    code_pnl = aggregate_pnl(mart, ["ix_code_id"], F.count("*").alias("mart_rows"))
    columns = ["ix_code_id", "revenue_eur", "expense_eur", "net_eur", "mart_rows"]
    return with_net_rank(code_pnl.select(*columns), "ix_code_id")


def pnl_entity_territory_pivot(
    facts: DataFrame, territories: Sequence[str] = MAIN_TERRITORIES
) -> DataFrame:
    """Pivot each entity's net result by territory, summing unlisted territories in ``net_other``.

    A value is null only if there are no lines for that entity and column.
    """
    territory_columns = {
        territory: f"net_{territory.lower()}" for territory in territories
    }
    pivot_key = F.lit("net_other")
    for territory, col_name in territory_columns.items():
        pivot_key = F.when(F.col("territory_id") == territory, col_name).otherwise(
            pivot_key
        )
    totals = aggregate_pnl(facts, ["entity_id", pivot_key.alias("heading")])
    pivot_values = [*territory_columns.values(), "net_other"]
    return totals.groupBy("entity_id").pivot("heading", pivot_values).sum("net_eur")


def run_pnl_by_entity(spark: SparkSession, source: str) -> DataFrame:
    """Rank legal entities by net result."""
    return rank_by(Books.read(spark, source).facts, "entity_id")


def run_pnl_by_territory(spark: SparkSession, source: str) -> DataFrame:
    """Rank territories by net result."""
    return rank_by(Books.read(spark, source).facts, "territory_id")


def run_pnl_by_consolidation_group(spark: SparkSession, source: str) -> DataFrame:
    """Rank consolidation groups by net result, before intercompany elimination."""
    return rank_by(Books.read(spark, source).facts, "consolidation_group_id")


def run_pnl_by_business_unit(spark: SparkSession, source: str) -> DataFrame:
    """Rank business units by net result, with their expense ratios."""
    return pnl_by_business_unit(Books.read(spark, source).facts)


def run_pnl_by_ix_code(spark: SparkSession, source: str) -> DataFrame:
    """Rank intercompany codes by net result, with their mart row counts."""
    return pnl_by_ix_code(Books.read(spark, source).mart)


def run_pnl_entity_territory_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Report net result per entity, pivoted by territory."""
    return pnl_entity_territory_pivot(Books.read(spark, source).facts)
