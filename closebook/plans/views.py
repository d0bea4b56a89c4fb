"""Models that are published as views or queried without being materialized."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from closebook.books import MART_TABLE, Books
from closebook.descriptions import (
    LINE_DESCRIPTIONS,
    STAGING_DESCRIPTIONS,
    with_column_comments,
)
from closebook.operators.dimensions import (
    STAR_ATTRIBUTES,
    build_customer_dimension,
    pnl_star_view,
)
from closebook.operators.lines import (
    QuoteConvention,
    attach_fx_rate,
    classify_accounts,
    convert_to_eur,
    match_crm_customer,
    pnl_lines,
)
from closebook.operators.staging import staged_columns
from closebook.quality.profile import profile_columns
from closebook.sources.schemas import RAW_TABLES
from closebook.sources.tables import Source

STAGING_PREFIX = "staged_"
LINES_VIEW = "ledger_posted_eur"


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_staging_views(books: Books) -> dict[str, DataFrame]:
    """Publish ``staged_<table>`` for every raw table, and return the views by table name."""
    return {
        table.name: create_temp_view(
            with_column_comments(books.staged(table), STAGING_DESCRIPTIONS[table]),
            STAGING_PREFIX + table.name,
        )
        for table in RAW_TABLES
    }


def publish_lines_view(books: Books) -> DataFrame:
    """Publish the line-level fact as ``ledger_posted_eur``, and return the view."""
    return create_temp_view(
        with_column_comments(books.lines, LINE_DESCRIPTIONS), LINES_VIEW
    )


def create_catalog_views(source: Source, namespace: str) -> dict[str, DataFrame]:
    """Like :func:`publish_staging_views`, but create persistent views in a catalog namespace."""
    if source.namespace is None:
        raise ValueError(
            f"Lasting views need tables in a catalog, not in {source.location}"
        )
    views = {}
    for table in RAW_TABLES:
        view_name = f"{namespace}.{STAGING_PREFIX}{table.name}"
        columns = (
            f"{name} COMMENT {comment!r}"
            for name, comment in STAGING_DESCRIPTIONS[table].items()
        )
        source.spark.sql(
            f"""CREATE OR REPLACE VIEW {view_name} ({", ".join(columns)}) AS
                SELECT {", ".join(staged_columns(table))} FROM {source.namespace}.{table.name}"""
        )
        views[table.name] = source.spark.table(view_name)
    return views


def answer_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a SQL query against a source's models and all of its committed tables."""
    tables = Source(spark, source)
    books = Books.read(spark, source)
    for name in tables.committed_names:
        create_temp_view(tables.committed(name), name)
    # The target of a build or streaming job contains output tables but no raw tables.
    with suppress(FileNotFoundError):
        publish_lines_view(books)
        create_temp_view(books.mart, MART_TABLE)
        publish_staging_views(books)
    return spark.sql(statement)


def run_publish_staging_views(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Publish the staging views for SQL, and profile each of their columns.

    The views are session-scoped unless a catalog ``namespace`` is given.
    """
    if namespace:
        return profile_columns(create_catalog_views(Source(spark, source), namespace))
    return profile_columns(publish_staging_views(Books.read(spark, source)))


def run_stage_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Return the full ledger with business column names."""
    return Books.read(spark, source).ledger


def run_stage_journal_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return all journal headers with business column names."""
    return Books.read(spark, source).journals


def run_stage_fx_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return all exchange rates with the month parsed as a date."""
    return Books.read(spark, source).rates


def run_stage_crm_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return all CRM records, including soft-deleted ones, with business column names."""
    return Books.read(spark, source).crm


def run_stage_erp_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return all ERP records with business column names."""
    return Books.read(spark, source).erp


def run_posted_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each ledger row of a posted journal once, in its original currency."""
    return Books.read(spark, source).posted


def run_classify_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Add the account type, statement line and P&L flag to every ledger row, posted or not."""
    books = Books.read(spark, source)
    return classify_accounts(books.ledger, books.accounts)


def run_match_crm_customer(spark: SparkSession, source: str) -> DataFrame:
    """Join every ledger row, posted or not, to its CRM records. Multiple matches fan out."""
    books = Books.read(spark, source)
    return match_crm_customer(books.ledger, books.crm)


def run_convert_to_eur(
    spark: SparkSession, source: str, quote: QuoteConvention | None = None
) -> DataFrame:
    """Convert every ledger row, posted or not, to EUR at each matching rate for its month."""
    books = Books.read(spark, source, quote)
    return convert_to_eur(attach_fx_rate(books.ledger, books.rates), books.quote)


def run_ledger_posted_eur(spark: SparkSession, source: str) -> DataFrame:
    """Publish the line-level fact as a view, and return it."""
    return publish_lines_view(Books.read(spark, source))


def run_pnl_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the mart's underlying P&L lines for drill-through."""
    return pnl_lines(Books.read(spark, source).lines)


def run_pnl_star_view(spark: SparkSession, source: str) -> DataFrame:
    """Return the mart denormalized with its dimension attributes, for reporting tools."""
    books = Books.read(spark, source)
    return pnl_star_view(
        books.mart, {table: books.staged(table) for table in STAR_ATTRIBUTES}
    )


def run_customer_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Merge CRM and ERP customers into one row per account number."""
    books = Books.read(spark, source)
    return build_customer_dimension(books.crm, books.erp)
