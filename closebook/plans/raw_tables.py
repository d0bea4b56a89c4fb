"""Helpers for writing raw tables to a warehouse. Each row records its source bundle ID."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from closebook.operators.joins import is_small
from closebook.operators.merge import unseen_keys
from closebook.operators.sieve import build_bloom_filter, apply_bloom_filter
from closebook.sources.schemas import RAW_TABLES, Field, Table
from closebook.sources.tables import Source, conform_schema
from closebook.sources.warehouse import Warehouse

_BUNDLE_ID_FIELD = Field("bundle_id", "bigint")


def write_tables_in_parallel(
    spark: SparkSession, tables: Sequence[Table], write: Callable[[Table], DataFrame]
) -> list[DataFrame]:
    """Run one write per table concurrently, so that large tables do not block small ones."""
    with ThreadPoolExecutor(len(RAW_TABLES)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write), table)
            for table in tables
        ]
    return [future.result() for future in futures]


def to_stored_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Conform the rows to a raw table's stored schema, filling missing columns with null."""
    return conform_schema(rows, [*table.fields, _BUNDLE_ID_FIELD])


def initialize_missing_tables(
    warehouse: Warehouse, source: Source, tables: Sequence[Table] = RAW_TABLES
) -> None:
    """Copy missing tables from the source, or create them empty if it only has deliveries."""

    def initialize_table(table: Table) -> DataFrame:
        df = (
            warehouse.spark.range(0).select()
            if source.only_deliveries
            else source.scan(table)
        )
        return warehouse.append(table.name, to_stored_schema(df, table))

    missing_tables = [table for table in tables if table.name not in warehouse]
    write_tables_in_parallel(warehouse.spark, missing_tables, initialize_table)


def append_new_keys(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Insert and return the rows with new keys, or all rows if the table has no key.

    The table is created if it does not exist. Keys must be unique within ``rows``.
    """
    if table.key and table.name in warehouse:
        stored = warehouse.read(table.name)
        if not (is_small(stored) or is_small(rows)):
            # Few stored keys are redelivered, so prefilter to avoid shuffling the rest.
            stored = apply_bloom_filter(
                stored,
                table.key,
                build_bloom_filter(to_stored_schema(rows, table), table.key),
            )
        rows = unseen_keys(rows, stored, table.key)
    return warehouse.append(table.name, to_stored_schema(rows, table))
