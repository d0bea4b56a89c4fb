"""Write raw tables as JSON bundles and read valid bundles directly back into tables."""

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from closebook.operators.merge import union_all
from closebook.sources.schemas import RAW_TABLES, Table

MAX_RECORDS = 20_000

# Also roll over to a new document at this size, so long strings do not produce oversized bundles.
MAX_BYTES = 16 * 2**20


def write_json_bundles(
    tables: Mapping[Table, DataFrame], path: str, max_records: int = MAX_RECORDS
) -> None:
    """Write every row once, with one bundle per file. The output directory must not exist yet.

    Each task streams its own rows into documents, so no shuffle is needed.
    """
    documents = union_all(
        _serialize_bundles(df, table, max_records) for table, df in tables.items()
    )
    documents.write.option("maxRecordsPerFile", 1).text(str(path))


def read_json_bundle(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read one table's records from bundle files that are known to be valid, such as an export.

    A type mismatch or missing section fails the job. Use :mod:`closebook.sources.bundles` for
    incoming bundles, which must be validated individually.
    """
    schema = ArrayType(StructType.fromDDL(table.schema))
    for field_name in reversed(table.section.split(".")):
        schema = StructType().add(field_name, schema)
    documents = spark.read.json(str(path), schema, multiLine=True, mode="FAILFAST")
    missing_section_error = F.raise_error(f"A bundle has no array at {table.section}")
    return documents.select(F.inline(F.coalesce(table.section, missing_section_error)))


def _serialize_bundles(df: DataFrame, table: Table, max_records: int) -> DataFrame:
    prefix, suffix = _bundle_prefix_and_suffix(table)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_document(records: pa.Array) -> pa.RecordBatch:
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(records)], records), ","
            )
            return pa.record_batch(
                {"value": pc.binary_join_element_wise(prefix, joined, suffix, "")}
            )

        def find_split_index(records: pa.Array) -> int:
            cumulative_bytes = (
                pc.binary_length(records[:max_records]).to_numpy().cumsum()
            )
            return min(max_records, cumulative_bytes.searchsorted(MAX_BYTES) + 1)

        buffer = pa.array([], pa.string())
        for batch in batches:
            buffer = pa.concat_arrays([buffer, batch.column(0).cast(pa.string())])
            while (split_index := find_split_index(buffer)) < len(buffer):
                yield build_document(buffer[:split_index])
                buffer = buffer[split_index:]
        # Spark writes a file for partition 0 even if it is empty, and it must be a valid bundle.
        if len(buffer) or TaskContext.get().partitionId() == 0:
            yield build_document(buffer)

    # Casting formats timestamps as 'yyyy-MM-dd HH:mm:ss', with fractional seconds only if nonzero.
    fields = [
        (
            F.col(field.name).cast("string").alias(field.name)
            if field.type == "timestamp_ntz"
            else field.name
        )
        for field in table.fields
    ]
    json_df = df.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json")
    )
    return json_df.mapInArrow(build_bundles, "value string")


def _bundle_prefix_and_suffix(target_table: Table) -> tuple[str, str]:
    """Return the bundle JSON before and after one table's records, with other sections empty."""
    document: dict = {}
    for table in RAW_TABLES:
        parent_key, _, name = table.section.rpartition(".")
        parent = document.setdefault(parent_key, {}) if parent_key else document
        parent[name] = [None] if table == target_table else []
    prefix, _, suffix = json.dumps(document).partition("null")
    return prefix, suffix
