"""Financial statements: subtotals, period-to-date totals and period-over-period comparisons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import total
from closebook.functions.periods import month_index
from closebook.operators.dimensions import attach_dimension
from closebook.operators.mart import (
    EXPENSE,
    REVENUE,
    has_account_type,
    ledger_lines,
    aggregate_pnl,
    with_margin,
)
from closebook.sources.schemas import TERRITORIES

ROLLUP_LEVELS = ("consolidation_group_id", "entity_id", "region")


def consolidated_pnl_rollup(facts: DataFrame, territories: DataFrame) -> DataFrame:
    """Return monthly P&L totals (``depth`` 0) with subtotals by group, entity and region (1 to 3).

    Rolled-up columns are null. Use ``depth`` to distinguish a subtotal from a null code.
    """
    # Pre-aggregate so that only aggregates, not ledger lines, are exploded to the four levels.
    aggregated = aggregate_pnl(
        facts, ["pnl_month", "consolidation_group_id", "entity_id", "territory_id"]
    )
    exploded = attach_dimension(
        aggregated, territories, "territory_id", ["region"]
    ).withColumn("depth", F.expr(f"explode(sequence(0, {len(ROLLUP_LEVELS)}))"))
    keys = [
        F.expr(f"if(depth >= {depth}, {level}, NULL) AS {level}")
        for depth, level in enumerate(ROLLUP_LEVELS, start=1)
    ]
    return with_margin(aggregate_pnl(exploded, ["pnl_month", "depth", *keys]))


def pnl_statement_ytd(weighted_lines: DataFrame) -> DataFrame:
    """Return monthly, quarter-to-date and year-to-date amounts per entity and statement line.

    Every year with activity on a line has all twelve months, with missing months zero-filled.
    """
    keys = ["entity_id", "account_type", "reporting_group"]
    monthly_totals = (
        weighted_lines.filter(has_account_type(REVENUE, EXPENSE))
        .filter("ledger_date IS NOT NULL")
        .groupBy(*keys, "pnl_month")
        .agg(total("amount_eur").alias("amount"))
    )
    by_year = monthly_totals.groupBy(*keys, F.year("pnl_month").alias("year")).agg(
        F.expr(
            "map_from_entries(collect_list(struct(month(pnl_month), amount))) AS amounts"
        )
    )
    all_months = by_year.withColumn(
        "month", F.expr("explode(sequence(1, 12))")
    ).withColumn("month_eur", F.expr("coalesce(try_element_at(amounts, month), 0)"))
    ytd_window = Window.partitionBy(*keys, "year").orderBy("month")
    qtd_window = Window.partitionBy(*keys, "year", F.expr("(month - 1) div 3")).orderBy(
        "month"
    )
    return all_months.select(
        *keys,
        F.expr("make_date(year, month, 1) AS pnl_month"),
        "month_eur",
        total("month_eur", over=qtd_window).alias("quarter_to_date_eur"),
        total("month_eur", over=ytd_window).alias("year_to_date_eur"),
    )


def pnl_period_variance(facts: DataFrame) -> DataFrame:
    """Compare monthly net per entity and territory with exactly one and twelve months earlier."""
    keys = ["entity_id", "territory_id"]
    window = Window.partitionBy(*keys).orderBy(month_index("pnl_month"))

    def lag_net(months: int) -> Column:
        return F.first("net_eur").over(window.rangeBetween(-months, -months))

    with_prior_periods = aggregate_pnl(
        facts.filter("pnl_month IS NOT NULL"), [*keys, "pnl_month"]
    ).select(
        *keys,
        "pnl_month",
        "net_eur",
        lag_net(1).alias("prior_month_net_eur"),
        lag_net(12).alias("prior_year_net_eur"),
    )
    return with_prior_periods.selectExpr(
        "*",
        "net_eur - prior_month_net_eur AS month_change_eur",
        "net_eur - prior_year_net_eur AS year_change_eur",
    )


def balance_sheet_activity(weighted_lines: DataFrame) -> DataFrame:
    """Return monthly and cumulative activity per entity for accounts flagged as non-P&L.

    The ledger has no debit/credit indicator, so this is turnover using stored signs, not a balance.
    """
    keys = ["entity_id", "gl_account_id"]
    monthly_activity = (
        weighted_lines.filter("NOT is_pl_account AND ledger_date IS NOT NULL")
        .groupBy(*keys, F.col("pnl_month").alias("ledger_month"))
        .agg(ledger_lines(), total("amount_eur").alias("activity_eur"))
    )
    window = Window.partitionBy(*keys).orderBy("ledger_month")
    return monthly_activity.withColumn(
        "cumulative_eur", total("activity_eur", over=window)
    )


def run_consolidated_pnl_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Build the monthly P&L with a grand total and subtotals by group, entity and region."""
    books = Books.read(spark, source)
    return consolidated_pnl_rollup(books.facts, books.staged(TERRITORIES))


def run_pnl_statement_ytd(spark: SparkSession, source: str) -> DataFrame:
    """Build monthly, quarter-to-date and year-to-date statement lines per entity."""
    return pnl_statement_ytd(Books.read(spark, source).weighted_pnl_lines)


def run_pnl_period_variance(spark: SparkSession, source: str) -> DataFrame:
    """Compute month-on-month and year-on-year changes in net per entity and territory."""
    return pnl_period_variance(Books.read(spark, source).facts)


def run_balance_sheet_activity(spark: SparkSession, source: str) -> DataFrame:
    """Report activity on non-P&L accounts."""
    return balance_sheet_activity(Books.read(spark, source).weighted_lines)
