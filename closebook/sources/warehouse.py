"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and writes to
several tables are not atomic. Every write therefore goes to a new directory, and a commit is a
small manifest file that lists the directories of each table::

    _commits/0000000002.json
    ledger/_write=9f1c.../part-0000.parquet
    pnl_monthly/_write=41be.../pnl_month=2025-06-01/part-0000.parquet

Readers see the latest commit, so a job that fails before committing has no visible effect. Files
are never overwritten or deleted. Each location supports one writer at a time.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.operators.joins import broadcast_if_small
from closebook.sources.folders import Folder
from closebook.sources.scratch import new_scratch_location

# Most of a ledger's bytes are hexadecimal ids, which Spark's default codec cannot compress.
COMPRESSION = "zstd"

_WRITE = "_write"
_FILE = "_file"

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the location after this one opened it."""


class Warehouse:
    """The latest committed snapshot of a location, plus this instance's uncommitted writes.

    The location defaults to a temporary path in the shared checkpoint directory. ``marks`` holds
    small JSON metadata, such as a stream's last batch id, that is committed with the tables.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or new_scratch_location(spark)).rstrip("/")
        self._commits = Folder(spark, f"{self.location}/_commits")
        self._open_last_commit()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's relative data directories, or remaining files if partly rewritten."""
        return self._tables[name]["folders"] if name in self else []

    def table_version(self, name: str) -> str:
        """Return a hash that changes with every write to the table."""
        return hashlib.sha256(json.dumps(self.folders(name)).encode()).hexdigest()

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"No table {name!r} at {self.location}")
        return self._scan(name, self.folders(name)).drop(_WRITE)

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``like`` if absent."""
        return self.read(name) if name in self else like.limit(0)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if absent, and return them read from storage."""
        return self._record(
            name, rows, kept=self.folders(name), added=self._write(name, rows)
        )

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return it read from storage."""
        return self._record(
            name, rows, kept=[], added=self._write(name, rows, partition_by)
        )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        dates: Iterable[date | None] = (),
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows`` and return them read from storage.

        The partitions for ``dates`` are dropped even if ``rows`` has no data for them.
        """
        added = self._write(name, rows, partition_by)
        replaced = {_parse_partition(folder) for folder in added}
        replaced |= {f"{partition_by}={day or _NULL_PARTITION}" for day in dates}
        kept = [
            folder
            for folder in self.folders(name)
            if _parse_partition(folder) not in replaced
        ]
        return self._record(name, rows, kept, added)

    def remove_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Delete and return the rows that match ``keys`` on all of its columns.

        Only files containing a matching row are rewritten. The table must not be partitioned, and
        ``keys`` is evaluated more than once.
        """
        existing = self._scan(name, self.folders(name), with_file=True)
        matched_files = (
            existing.join(keys, keys.columns, "left_semi").select(_FILE).distinct()
        )
        stale_files = {file for (file,) in matched_files.collect()}
        affected = self._scan(name, sorted(stale_files)).drop(_WRITE)
        if stale_files:
            paths = set(self.folders(name))
            for folder in paths & {file.partition("/")[0] for file in stale_files}:
                files = Folder(self.spark, f"{self.location}/{name}/{folder}").names()
                paths ^= {folder, *(f"{folder}/{file}" for file in files)}
            retained = affected.join(keys, keys.columns, "left_anti").select(
                affected.columns
            )
            self._record(
                name, retained, sorted(paths - stale_files), self._write(name, retained)
            )
        return affected.join(keys, keys.columns, "left_semi").select(affected.columns)

    def upsert(self, name: str, rows: DataFrame, key: str) -> None:
        """Replace existing rows that match on ``key`` and insert the rest."""
        if name in self:
            self.remove_keys(name, broadcast_if_small(rows.select(key)))
        self.append(name, rows)

    def commit(self) -> None:
        """Atomically publish all writes and ``marks`` changes since the last commit."""
        version = self.version + 1
        manifest = {"marks": self.marks, "tables": self._tables}
        try:
            self._commits.create_text(_commit_name(version), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed; run the job again"
            ) from error
        self.version = version

    def roll_back(self) -> None:
        """Discard all writes and ``marks`` changes since the last commit."""
        self._open_last_commit()

    def _open_last_commit(self) -> None:
        def is_missing(version: int) -> bool:
            return _commit_name(version) not in self._commits

        # Streams create many commits. Versions are contiguous, so binary search avoids a listing.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        self.version = bisect_left(range(1, upper_bound), True, key=is_missing)
        manifest = {"marks": {}, "tables": {}}
        if self.version:
            manifest = json.loads(self._commits.read_text(_commit_name(self.version)))
        self.marks: dict[str, Any] = manifest["marks"]
        self._tables: dict[str, dict] = manifest["tables"]

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> list[str]:
        folder = f"{_WRITE}={uuid.uuid4().hex}"
        path = f"{self.location}/{name}/{folder}"
        if partition_by is None:
            rows.write.parquet(path, compression=COMPRESSION)
            return [folder]
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced = rows.hint("rebalance", partition_by)
        rebalanced.write.partitionBy(partition_by).parquet(
            path, compression=COMPRESSION
        )
        return [
            f"{folder}/{partition}" for partition in Folder(self.spark, path).names()
        ]

    def _record(
        self, name: str, rows: DataFrame, kept: list[str], added: list[str]
    ) -> DataFrame:
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "folders": kept + added,
        }
        return self._scan(name, added).drop(_WRITE)

    def _scan(
        self, name: str, folders: list[str], with_file: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"]).add(_WRITE, "string")
        if not folders:
            return empty_frame(
                self.spark, schema.add(_FILE, "string") if with_file else schema
            )
        base_path = f"{self.location}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        file_col = F.expr(
            f"concat('{_WRITE}=', {_WRITE}, '/', _metadata.file_name) AS {_FILE}"
        )
        rows = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        # Reapply metadata: partition columns come from directory names and would lose comments.
        columns = [
            (
                F.col(field.name).alias(field.name, metadata=field.metadata)
                if field.metadata
                else field.name
            )
            for field in schema
        ]
        return rows.select(*columns, file_col) if with_file else rows.select(*columns)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from joins."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]
