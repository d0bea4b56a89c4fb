"""Build, validate and write the monthly mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import MART_TABLE, QUOTE_PROPERTY, Books
from closebook.descriptions import MART_DESCRIPTIONS, with_column_comments
from closebook.operators.lines import QuoteConvention, ledger_posted_eur
from closebook.operators.mart import (
    MART_INPUTS,
    aggregate_mart_cells,
    select_mart_columns,
    pnl_monthly,
)
from closebook.operators.merge import union_all
from closebook.plans.load import load_onto_stored_tables
from closebook.plans.views import publish_lines_view, publish_staging_views
from closebook.quality import suite
from closebook.quality.report import Check, quality_report, log_or_raise_failures
from closebook.quality.suite import CELLS, LINES, MART, STANDARD_CHECKS, raw_models
from closebook.sources import schemas
from closebook.sources.scratch import materialize, scratch_scope
from closebook.sources.tables import Source
from closebook.sources.warehouse import COMPRESSION, Warehouse

REPORT_TABLE = "quality_report"
RESULTS_TABLE = "build_results"


def prepare_build(
    spark: SparkSession,
    source: str,
    target: str | None,
    quote: QuoteConvention | None = None,
) -> tuple[Books, Warehouse]:
    """Return the source books and the target warehouse, with mart metadata staged for commit.

    ``quote`` defaults to the convention of the target's last mart, falling back to the source's.
    """
    warehouse = Warehouse(spark, target)
    books = Books.read(spark, source, quote or warehouse.marks.get(QUOTE_PROPERTY))
    warehouse.marks |= books.mart_marks(warehouse.location)
    return books, warehouse


def write_mart(warehouse: Warehouse, mart: DataFrame) -> DataFrame:
    """Write the mart partitioned by month and read it back. It replaces the old mart on commit."""
    return warehouse.replace(
        MART_TABLE, with_column_comments(mart, MART_DESCRIPTIONS), "pnl_month"
    )


def build_lines_for_checks(books: Books) -> DataFrame:
    """Materialize the line-level fact with only the columns needed by its checks and the mart."""
    columns = dict.fromkeys(["ledger_id", *suite.REQUIRED_LINE_COLUMNS, *MART_INPUTS])
    inputs = (books.ledger, books.journals, books.rates, books.accounts, books.crm)
    lines = ledger_posted_eur(*inputs, books.quote, sifted=True)
    return materialize(lines.selectExpr(*columns), compression=COMPRESSION)


def gated_build(books: Books, warehouse: Warehouse) -> DataFrame:
    """Build each layer only if its inputs pass their checks, and return the check results.

    The mart is validated after writing. On failure, the write is rolled back and the previous
    mart is retained.
    """
    models = raw_models(books)
    reports: list[DataFrame] = []

    def find_failed_models(checks: Sequence[Check]) -> set[str]:
        reports.append(materialize(quality_report(models, checks)))
        return {row.model for row in reports[-1].filter("NOT passed").collect()}

    publish_staging_views(books)
    if find_failed_models(suite.TABLE_CHECKS).isdisjoint(
        table.name for table in schemas.LINE_INPUTS
    ):
        publish_lines_view(books)
        models[LINES] = build_lines_for_checks(books)
        if not find_failed_models(suite.LINE_CHECKS):
            models[CELLS] = materialize(aggregate_mart_cells(models[LINES]))
            models[MART] = write_mart(warehouse, select_mart_columns(models[CELLS]))
            if find_failed_models(suite.MART_CHECKS):
                warehouse.roll_back()
    return union_all(reports)


def build_results(report: DataFrame) -> DataFrame:
    """Summarize check results per model as 'passed', 'failed' or 'skipped' (no checks ran)."""
    names = [*(table.name for table in schemas.RAW_TABLES), LINES, MART]
    models = report.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(names)).alias("model")
    )
    return (
        models.join(report, "model", "left")
        .groupBy("model")
        .agg(
            F.expr(
                """CASE bool_and(passed) WHEN true THEN 'passed' WHEN false THEN 'failed'
                   ELSE 'skipped' END AS status"""
            ),
            F.expr("count(passed) AS checks_run"),
            F.expr("count_if(NOT passed) AS checks_failed"),
            F.expr("coalesce(sum(failures), 0) AS failures"),
        )
    )


def run_pnl_monthly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    quote: QuoteConvention | None = None,
) -> DataFrame:
    """Rebuild, write and return the monthly mart without running quality checks."""
    books, warehouse = prepare_build(spark, source, target, quote)
    mart = write_mart(warehouse, pnl_monthly(books.lines))
    warehouse.commit()
    return mart


def run_quality_report(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Run all standard checks without modifying any tables.

    Mart checks use the source's stored mart if it exists. Failures are logged and flagged in the
    result; with ``strict`` they raise ``ChecksFailedError`` after all checks have run.
    """
    books = Books.read(spark, source)
    with scratch_scope() as persist_result:
        lines = build_lines_for_checks(books)
        cells = materialize(aggregate_mart_cells(lines))
        mart = (
            select_mart_columns(cells)
            if books.stored_mart is None
            else books.stored_mart
        )
        models = {**raw_models(books), LINES: lines, CELLS: cells, MART: mart}
        report = persist_result(quality_report(models, STANDARD_CHECKS))
    log_or_raise_failures(report, strict)
    return report


@scratch_scope()
def run_gated_build(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish a new mart only if it and its upstream models pass, and write the check results.

    Failures are logged and flagged in the result; with ``strict`` they raise ``ChecksFailedError``.
    """
    books, warehouse = prepare_build(spark, source, target)
    report = warehouse.replace(REPORT_TABLE, gated_build(books, warehouse))
    results = warehouse.replace(RESULTS_TABLE, build_results(report))
    warehouse.commit()
    log_or_raise_failures(report, strict)
    return results


@scratch_scope()
def run_bundles_to_pnl(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load new bundles, then commit a new mart together with its quality report.

    The load commits separately, so a restart resumes at the mart build. Failed checks never block
    publishing; with ``strict`` they raise ``ChecksFailedError`` after the mart is committed.
    """
    raw_warehouse = Warehouse(spark, target)
    load_onto_stored_tables(raw_warehouse, Source(spark, source))
    books, warehouse = prepare_build(
        spark, raw_warehouse.location, raw_warehouse.location
    )
    lines = build_lines_for_checks(books)
    cells = materialize(aggregate_mart_cells(lines))
    mart = write_mart(warehouse, select_mart_columns(cells))
    models = {**raw_models(books), LINES: lines, CELLS: cells, MART: mart}
    report = warehouse.replace(REPORT_TABLE, quality_report(models, STANDARD_CHECKS))
    warehouse.commit()
    log_or_raise_failures(report, strict)
    return mart
