"""Drill-down reports that explain margin variance between entities, territories and months.

The ledger is aggregated first, so the window functions for shares and comparisons run on few rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import HALF_CENT, RANK_DECIMALS, total
from closebook.operators.mart import (
    EXPENSE,
    REVENUE,
    has_account_type,
    ledger_lines,
    aggregate_pnl,
    with_margin,
)
from closebook.sources.scratch import materialize


def revenue_by_entity_territory_month(weighted_lines: DataFrame) -> DataFrame:
    """Sum revenue by entity, territory and month, and count lines excluded for missing FX rates."""
    revenue_totals = (
        weighted_lines.filter(has_account_type(REVENUE))
        .groupBy("entity_id", "territory_id", "pnl_month")
        .agg(
            total("revenue_eur").alias("revenue_eur"),
            F.expr(
                "sum(ledger_line_count - converted_line_count) AS unconverted_lines"
            ),
        )
    )
    month_revenue = total("revenue_eur", over=Window.partitionBy("pnl_month"))
    return revenue_totals.withColumn(
        "month_share", F.try_divide("revenue_eur", month_revenue)
    )


def entity_expense_drilldown(weighted_lines: DataFrame) -> DataFrame:
    """Compare each entity's expense ratio per business unit and account with that of its peers.

    The ratio is expense over the entity's total revenue. Peers are all other entities combined.
    """
    keys = ["entity_id", "business_unit_id", "gl_account_id"]
    account_pnl = aggregate_pnl(
        weighted_lines.filter(has_account_type(REVENUE, EXPENSE)),
        [*keys, "account_type"],
    )
    pnl_with_totals = account_pnl.withColumns(
        {
            "all_revenue": total("revenue_eur", over=Window.partitionBy()),
            "own_revenue": total("revenue_eur", over=Window.partitionBy("entity_id")),
            "all_expense": total("expense_eur", over=Window.partitionBy(*keys[1:])),
        }
    )
    return pnl_with_totals.filter(has_account_type(EXPENSE)).selectExpr(
        *keys,
        "expense_eur",
        "try_divide(expense_eur, own_revenue) AS expense_ratio",
        "try_divide(all_expense - expense_eur, all_revenue - own_revenue) AS peer_ratio",
    )


def manual_adjustment_mix(weighted_lines: DataFrame) -> DataFrame:
    """Split monthly P&L into regular, manual and adjustment entries. Null flags count as false."""
    entry_kind = F.expr(
        """CASE WHEN is_manual AND is_adjustment_entry THEN 'manual_adjustment'
                WHEN is_manual THEN 'manual'
                WHEN is_adjustment_entry THEN 'adjustment'
                ELSE 'regular' END AS entry_kind"""
    )
    month_window = Window.partitionBy("pnl_month")
    return aggregate_pnl(
        weighted_lines, ["pnl_month", entry_kind], ledger_lines()
    ).withColumns(
        {
            "line_share": F.try_divide(
                "ledger_lines", F.sum("ledger_lines").over(month_window)
            ),
            "expense_share": F.try_divide(
                "expense_eur", total("expense_eur", over=month_window)
            ),
        }
    )


def territory_cost_structure(facts: DataFrame) -> DataFrame:
    """Aggregate P&L by territory and business unit, with each unit's margin across territories."""
    territory_window = Window.partitionBy("territory_id")
    unit_window = Window.partitionBy("business_unit_id")
    return with_margin(
        aggregate_pnl(facts, ["territory_id", "business_unit_id"])
    ).withColumns(
        {
            "expense_share": F.try_divide(
                "expense_eur", total("expense_eur", territory_window)
            ),
            "unit_margin": F.try_divide(
                total("net_eur", unit_window), total("revenue_eur", unit_window)
            ),
        }
    )


def largest_expense_lines(weighted_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each territory's ``top_n`` expense lines, with their share of its total expense."""
    expenses = materialize(
        weighted_lines.filter(has_account_type(EXPENSE))
        .filter("amount_eur IS NOT NULL")
        .select(
            "territory_id", "ledger_id", "gl_account_id", "ledger_date", "expense_eur"
        )
    )
    rank_window = Window.partitionBy("territory_id").orderBy(
        F.round("expense_eur", RANK_DECIMALS).desc(), "ledger_id"
    )
    # Spark pushes this limit down before the shuffle, so no task receives all of a territory's rows.
    top_expenses = expenses.withColumn(
        "expense_rank", F.row_number().over(rank_window)
    ).filter(F.col("expense_rank") <= top_n)
    territory_totals = expenses.groupBy(F.col("territory_id").alias("territory")).agg(
        total("expense_eur").alias("territory_expense")
    )
    return top_expenses.join(
        territory_totals, F.expr("territory_id <=> territory")
    ).selectExpr(
        "territory_id",
        "expense_rank",
        "ledger_id",
        "gl_account_id",
        "ledger_date",
        "expense_eur",
        "try_divide(expense_eur, territory_expense) AS territory_share",
    )


def margin_mix_bridge(facts: DataFrame) -> DataFrame:
    """Decompose the month-over-month margin change into mix and rate effects per entity.

    The mix effect is the change in revenue share at the prior month's margin; the rate effect is
    the change in margin at the current share. Only entities with revenue in both months are
    included, so the effects add up exactly.
    """
    monthly_pnl = aggregate_pnl(
        facts.filter("pnl_month IS NOT NULL"), ["entity_id", "pnl_month"]
    )
    monthly_margins = monthly_pnl.filter(F.col("revenue_eur") >= HALF_CENT).withColumn(
        "net_margin", F.expr("1 - expense_eur / revenue_eur")
    )
    entity_window = Window.partitionBy("entity_id").orderBy("pnl_month")
    consecutive_months = monthly_margins.withColumn(
        "prior",
        F.lag(F.struct("pnl_month", "revenue_eur", "net_margin")).over(entity_window),
    ).filter("add_months(prior.pnl_month, 1) = pnl_month")
    month_window = Window.partitionBy("pnl_month")
    revenue_shares = consecutive_months.withColumns(
        {
            "revenue_share": F.col("revenue_eur")
            / total("revenue_eur", over=month_window),
            "prior_share": F.col("prior.revenue_eur")
            / total("prior.revenue_eur", over=month_window),
        }
    )
    return revenue_shares.selectExpr(
        "entity_id",
        "pnl_month",
        "revenue_share",
        "prior_share",
        "net_margin",
        "prior.net_margin AS prior_margin",
        "(revenue_share - prior_share) * prior.net_margin AS mix_effect",
        "revenue_share * (net_margin - prior.net_margin) AS rate_effect",
    )


def run_revenue_by_entity_territory_month(
    spark: SparkSession, source: str
) -> DataFrame:
    """Report monthly revenue in EUR for each entity and territory."""
    return revenue_by_entity_territory_month(
        Books.read(spark, source).weighted_pnl_lines
    )


def run_entity_expense_drilldown(spark: SparkSession, source: str) -> DataFrame:
    """Report each entity's expense-to-revenue ratios against those of its peers."""
    return entity_expense_drilldown(Books.read(spark, source).weighted_pnl_lines)


def run_manual_adjustment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of manual and adjustment entries in each month's P&L."""
    return manual_adjustment_mix(Books.read(spark, source).weighted_pnl_lines)


def run_territory_cost_structure(spark: SparkSession, source: str) -> DataFrame:
    """Report each territory's margin by business unit."""
    return territory_cost_structure(Books.read(spark, source).facts)


def run_largest_expense_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report the ten largest expense lines per territory."""
    return largest_expense_lines(Books.read(spark, source).weighted_pnl_lines)


def run_margin_mix_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly margin changes as mix and rate effects per entity."""
    return margin_mix_bridge(Books.read(spark, source).facts)
