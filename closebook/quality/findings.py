"""Queries that return the rows and values behind failed data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.codes import code_and_number_exprs
from closebook.operators.mart import MART_GRAIN, aggregate_mart_cells
from closebook.operators.merge import union_all
from closebook.operators.screening import any_unknown_key_expr, flag_unknown_keys
from closebook.quality import checks, suite
from closebook.sources.schemas import ACCOUNTS, JOURNALS, LEDGER, LEDGER_PARENTS, Table
from closebook.sources.scratch import materialize, scratch_scope


def find_duplicate_values(books: Books) -> DataFrame:
    """Return the duplicate values in columns that must be unique."""
    targets = [
        (table.name, books.raw(table), name) for table, name in suite.UNIQUE_COLUMNS
    ]
    targets.append((suite.LINES, books.lines, "ledger_id"))
    return union_all(
        checks.check_unique(df, column).selectExpr(
            f"'{model}' AS model",
            f"'{column}' AS column_name",
            f"{_cast_to_string_sql(df, column)} AS repeated_value",
            "row_count",
        )
        for model, df, column in targets
    )


def _cast_to_string_sql(df: DataFrame, column: str) -> str:
    """Build SQL that casts a column to string, formatting whole numbers as plain integers."""
    if dict(df.dtypes)[column] != "double":
        return f"string({column})"
    decimal_sql = f"try_cast({column} AS decimal(38, 0))"
    return f"if({column} = {decimal_sql}, string({decimal_sql}), string({column}))"


def find_missing_values(books: Books) -> DataFrame:
    """Return the ledger rows and derived lines that have a null in a required column."""
    ledger_nulls = checks.check_not_null(
        books.raw(LEDGER), suite.REQUIRED_LEDGER_COLUMNS
    ).selectExpr(
        f"'{LEDGER.name}' AS model", "column_name", "id AS ledger_id", "1L AS null_rows"
    )
    line_nulls = (
        checks.check_not_null(books.lines, suite.REQUIRED_LINE_COLUMNS)
        .groupBy(F.lit(suite.LINES).alias("model"), "column_name", "ledger_id")
        .agg(F.count("*").alias("null_rows"))
    )
    return ledger_nulls.unionByName(line_nulls)


def find_orphaned_references(books: Books) -> DataFrame:
    """Return the ledger's journal, account and dimension keys missing from their parent tables."""
    ledger = books.raw(LEDGER)
    flagged = flag_unknown_keys(
        ledger, {table: books.raw(table) for table in LEDGER_PARENTS}
    )
    reference_structs = ", ".join(
        f"""struct('{table.key}' AS column_name, unknown_{table.key} AS is_orphan,
                   {", ".join(code_and_number_exprs(ledger, table.key))})"""
        for table in LEDGER_PARENTS
    )
    return (
        flagged.filter(any_unknown_key_expr(LEDGER_PARENTS))
        .selectExpr("id", f"inline(array({reference_structs}))")
        .filter("is_orphan")
        .selectExpr(
            "id AS ledger_id",
            "column_name",
            "code AS orphan_code",
            "number AS orphan_ix_code",
        )
    )


def find_unaccepted_values(
    books: Books, table: Table, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return the values not in ``allowed``, with counts of the affected table and ledger rows."""
    invalid_rows = checks.check_accepted_values(books.raw(table), column, allowed)
    ledger_counts = books.raw(LEDGER).groupBy(table.key).count()
    return (
        invalid_rows.join(ledger_counts, table.key, "left")
        .groupBy(
            F.lit(table.name).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("bad_value"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.expr("coalesce(sum(count), 0) AS ledger_rows"),
        )
    )


def find_duplicate_erp_accounts(erp: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return duplicate ERP account numbers, which are why lines are never joined to the ERP."""
    key = "customer_account_id"
    duplicates = (
        erp.dropna(subset=[key])
        .groupBy(key)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("customer_currency").alias("currency_count"),
            F.count_distinct("country_code").alias("country_count"),
        )
        .filter("record_count > 1")
    )
    ledger_counts = ledger.groupBy(key).agg(F.count("*").alias("ledger_rows"))
    return duplicates.join(ledger_counts, key, "left").fillna({"ledger_rows": 0})


def run_check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Report the values that fail a uniqueness check, with their row counts."""
    return find_duplicate_values(Books.read(spark, source))


def run_check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Report the ledger lines with a missing value, rate or account."""
    return find_missing_values(Books.read(spark, source))


def run_check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Report the ledger rows with orphaned foreign keys."""
    return find_orphaned_references(Books.read(spark, source))


def run_check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Report misspelt or unknown journal statuses and account types."""
    books = Books.read(spark, source)
    statuses = find_unaccepted_values(books, JOURNALS, "status", suite.JOURNAL_STATUSES)
    account_types = find_unaccepted_values(
        books, ACCOUNTS, "account_type", suite.ACCOUNT_TYPES
    )
    return statuses.unionByName(account_types)


def run_check_fx_rate_unique(spark: SparkSession, source: str) -> DataFrame:
    """Report the currencies with more than one FX rate in a month."""
    return checks.check_fx_rate_unique(Books.read(spark, source).rates)


def run_check_no_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Check that the line-level fact table has exactly one row per posted ledger row."""
    books = Books.read(spark, source)
    posted_counts = checks.posted_row_counts(books.ledger, books.journals)
    return checks.check_no_fanout(posted_counts, books.lines)


def run_check_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the mart against the ledger lines, building the mart if none is stored."""
    books = Books.read(spark, source)
    if books.stored_mart is not None:
        return checks.check_reconciliation(
            aggregate_mart_cells(books.lines), books.stored_mart
        )
    with scratch_scope() as persist_result:
        cells = materialize(aggregate_mart_cells(books.lines).drop(*MART_GRAIN))
        return persist_result(checks.check_reconciliation(cells, mart=cells))


def run_duplicate_erp_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate ERP account numbers. These are informational, not check failures."""
    books = Books.read(spark, source)
    return find_duplicate_erp_accounts(books.erp, books.ledger)
