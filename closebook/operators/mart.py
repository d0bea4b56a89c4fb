"""Monthly profit-and-loss mart and the measures shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.money import exact_sum, total
from closebook.functions.periods import month_start
from closebook.operators.lines import pnl_lines
from closebook.operators.staging import DIMENSION_IDS

REVENUE = "Revenue"
EXPENSE = "Expense"

MART_GRAIN = (*DIMENSION_IDS.values(), "salesforce_customer_id", "pnl_month")
MART_COLUMNS = (
    *MART_GRAIN,
    "revenue_eur",
    "expense_eur",
    "net_eur",
    "ledger_line_count",
)

# Columns of the line-level fact required to build the mart.
MART_INPUTS = (
    *MART_GRAIN[:-1],
    "ledger_date",
    "account_type",
    "is_pl_account",
    "amount_eur",
)


def has_account_type(*account_types: str) -> Column:
    """Return a predicate that is true if ``account_type`` exactly matches one of the types."""
    return F.col("account_type").isin(*account_types)


def amount_for_account_type(
    account_type: str, amount_col: str = "amount_eur"
) -> Column:
    """Return the line amount if the account type matches, otherwise 0."""
    return F.when(has_account_type(account_type), F.col(amount_col)).otherwise(0.0)


def net_amount() -> Column:
    """Return revenue minus expense, or null if either is null."""
    return F.expr("revenue_eur - expense_eur")


def with_measures(lines: DataFrame, line_count: Column | None = None) -> DataFrame:
    """Add the mart's month and measure columns. ``line_count`` defaults to 1 per line."""
    return lines.withColumns(
        {
            "pnl_month": month_start("ledger_date"),
            "revenue_eur": amount_for_account_type(REVENUE),
            "expense_eur": amount_for_account_type(EXPENSE),
            "ledger_line_count": F.lit(1) if line_count is None else line_count,
        }
    )


def aggregate_mart_cells(lines: DataFrame) -> DataFrame:
    """Aggregate P&L lines to the mart grain, with extra columns for reconciliation.

    The extra columns are ``other_eur`` (neither revenue nor expense) and ``converted_line_count``.
    """
    other_eur = F.when(has_account_type(REVENUE, EXPENSE), None).otherwise(
        F.col("amount_eur")
    )
    return (
        with_measures(pnl_lines(lines))
        .groupBy(*MART_GRAIN)
        .agg(
            exact_sum("revenue_eur").alias("revenue_eur"),
            exact_sum("expense_eur").alias("expense_eur"),
            F.count("*").alias("ledger_line_count"),
            exact_sum(other_eur).alias("other_eur"),
            F.count("amount_eur").alias("converted_line_count"),
        )
        .withColumn("net_eur", net_amount())
    )


def select_mart_columns(cells: DataFrame) -> DataFrame:
    """Select the published mart columns from the output of :func:`aggregate_mart_cells`."""
    return cells.selectExpr(*MART_COLUMNS)


def pnl_monthly(lines: DataFrame) -> DataFrame:
    """Aggregate the line-level fact by the five dimension codes, CRM customer and month.

    Null keys form their own group. A measure is null if all lines in the group have its account
    type and none could be converted, so a missing FX rate is not reported as zero.
    """
    return select_mart_columns(aggregate_mart_cells(lines))


def aggregate_pnl(
    facts: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``extra_aggs`` per group, then revenue, expense and net, which default to 0."""
    measures = [total(name).alias(name) for name in ("revenue_eur", "expense_eur")]
    return (
        facts.groupBy(*keys)
        .agg(*extra_aggs, *measures)
        .withColumn("net_eur", net_amount())
    )


def ledger_lines() -> Column:
    """Return an aggregate expression for the number of ledger lines in a group."""
    return F.sum("ledger_line_count").alias("ledger_lines")


def with_margin(totals: DataFrame) -> DataFrame:
    """Add ``net_margin``: total net divided by total revenue, or null if revenue is zero."""
    return totals.withColumn("net_margin", F.try_divide("net_eur", "revenue_eur"))
