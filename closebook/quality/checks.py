"""Data quality checks. Each returns either its violations (empty on success) or one summary row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.lines import posted_lines


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate key combinations with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``row_count``."""
    return find_duplicate_keys(df.dropna(subset=[column]), [column])


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, identifying the column in ``column_name``."""
    null_column_exprs = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    rows_with_nulls = df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
    return rows_with_nulls.withColumn(
        "column_name", F.expr(f"explode(array_compact(array({null_column_exprs})))")
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent."""
    parent_keys = parent.select(F.col(key).alias(column))
    return child.filter(F.isnotnull(column)).join(parent_keys, column, "left_anti")


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the rows with a non-null value that is not in ``accepted_values``."""
    return df.filter(~F.col(column).isin(*accepted_values))


def check_fx_rate_unique(rates: DataFrame) -> DataFrame:
    """Return duplicate (month string, currency) pairs, which cause ledger lines to fan out."""
    duplicates = find_duplicate_keys(rates, ["fx_month", "currency"])
    return duplicates.withColumnRenamed("row_count", "rate_count")


def posted_row_counts(ledger: DataFrame, journals: DataFrame) -> DataFrame:
    """Return ``ledger_line_count`` per posted journal, pre-aggregated to reduce the join shuffle."""
    counts = ledger.groupBy("journal_id").agg(F.count("*").alias("ledger_line_count"))
    return posted_lines(counts, journals)


def check_no_fanout(posted: DataFrame, output: DataFrame) -> DataFrame:
    """Return one row comparing the posted row count with the output line count.

    On either side, rows are weighted by ``ledger_line_count`` if that column exists, else by 1.
    """

    def line_count_expr(df: DataFrame) -> str:
        return "ledger_line_count" if "ledger_line_count" in df.columns else "1"

    combined = posted.selectExpr(
        f"{line_count_expr(posted)} AS expected", "0 AS actual"
    ).unionByName(
        output.selectExpr("0 AS expected", f"{line_count_expr(output)} AS actual")
    )
    return combined.selectExpr(
        "coalesce(sum(expected), 0) AS expected_row_count",
        "coalesce(sum(actual), 0) AS actual_row_count",
    ).withColumn("passed", F.expr("expected_row_count = actual_row_count"))


def check_reconciliation(cells: DataFrame, mart: DataFrame) -> DataFrame:
    """Reconcile the P&L lines' EUR total with the mart's revenue plus expense, to the cent.

    Returns one row, which fails only if both totals are non-null and differ. ``cells`` holds the
    subtotals from :func:`~closebook.operators.mart.aggregate_mart_cells`, rounded to doubles like
    the mart's. Both sides are then summed as decimals, so equal data gives equal totals and no
    tolerance is needed.
    """
    expected = cells.filter("converted_line_count > 0").selectExpr(
        "true AS is_booked",
        "explode(array(revenue_eur, expense_eur, other_eur)) AS eur",
    )
    actual = mart.filter(
        "revenue_eur IS NOT NULL AND expense_eur IS NOT NULL"
    ).selectExpr(
        "false AS is_booked", "explode(array(revenue_eur, expense_eur)) AS eur"
    )
    # To avoid decimal overflow, scale down very large amounts and sum them by order of magnitude.
    scale_factor = F.expr(
        "if(abs(eur) < 1e20, 1, pow(10, floor(log10(abs(eur))) - 19))"
    )
    scaled_amount = "cast(eur / unit AS decimal(30, 9))"
    subtotals = (
        expected.union(actual)
        .filter("eur IS NOT NULL")
        .withColumn("unit", scale_factor)
        .groupBy("is_booked", "unit")
        .agg(F.expr(f"round(sum({scaled_amount}), 2) * unit AS eur"))
    )

    def total_expr(predicate: str) -> str:
        sorted_subtotals = f"sort_array(collect_list(eur) FILTER (WHERE {predicate}))"
        return f"aggregate({sorted_subtotals}, double(NULL), (so_far, part) -> coalesce(so_far, 0) + part)"

    return subtotals.selectExpr(
        f"{total_expr('is_booked')} AS expected_total_eur",
        f"{total_expr('NOT is_booked')} AS actual_total_eur",
    ).withColumn(
        "passed", F.expr("coalesce(expected_total_eur = actual_total_eur, true)")
    )
