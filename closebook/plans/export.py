"""Export the raw tables in the JSON bundle format used for ingestion."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.operators.merge import union_all
from closebook.quality.deliveries import bundle_section_counts
from closebook.sources.bundle_files import (
    MAX_RECORDS,
    read_json_bundle,
    write_json_bundles,
)
from closebook.sources.bundles import read_bundle_files
from closebook.sources.schemas import LEDGER, RAW_TABLES, Table
from closebook.sources.scratch import new_scratch_location


class IncompleteExportError(RuntimeError):
    """Raised when exported record counts do not match the source tables' row counts."""


def validate_export(tables: Mapping[Table, DataFrame], bundles: DataFrame) -> None:
    """Raise :class:`IncompleteExportError` if any table's exported and source counts differ."""
    actual = bundle_section_counts(bundles).selectExpr(
        "table_name", "record_count AS surplus"
    )
    expected = (
        df.selectExpr(f"'{table.name}' AS table_name", "-1 AS surplus")
        for table, df in tables.items()
    )
    count_diffs = union_all([actual, *expected]).groupBy("table_name").sum("surplus")
    if mismatches := {name: diff for name, diff in count_diffs.collect() if diff}:
        raise IncompleteExportError(
            f"Records read back minus rows, per table: {mismatches}"
        )


def run_export_json_bundles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_records: int = MAX_RECORDS,
) -> DataFrame:
    """Export all raw tables as bundles to a new directory, and read back the exported ledger."""
    books = Books.read(spark, source)
    output_dir = target or new_scratch_location(spark)
    tables = {table: books.raw(table) for table in RAW_TABLES}
    write_json_bundles(tables, output_dir, max_records)
    validate_export(tables, read_bundle_files(spark.read, output_dir))
    return read_json_bundle(spark, output_dir, LEDGER)
