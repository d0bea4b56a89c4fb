"""Binary file I/O on shared storage: per-task writes and byte-range reads.

Spark has no built-in reader or writer for this, so tasks access the files through PyArrow, which
supports shared mounts, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.joins import estimate_scan_bytes
from closebook.sources.scratch import materialize

# Byte ranges smaller than this share a task.
_MIN_TASK_BYTES = 2**20


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and path."""
    scheme, path = re.fullmatch(
        r"(?:([a-z][a-z0-9]+):)?(.*)", location, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), re.sub("^/+", "/", path)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_location(location)
    return filesystem.open_input_file(path)


def split_into_byte_ranges(
    spark: SparkSession, location: str, range_bytes: int
) -> DataFrame:
    """Split the files at ``location`` into byte ranges distributed across partitions.

    Returns one row per range, with ``path``, ``size``, ``start`` and ``stop``.
    """
    files = (
        spark.read.format("binaryFile")
        .load(location)
        .selectExpr("path", "length AS size")
    )
    num_tasks = estimate_scan_bytes(files) // max(range_bytes, _MIN_TASK_BYTES)
    return (
        files.filter("size > 0")
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))),
        )
        .withColumn("stop", F.least(F.col("start") + range_bytes, "size"))
        .repartition(max(num_tasks, spark.sparkContext.defaultParallelism))
    )


@contextmanager
def task_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Open an output file for the current task attempt and yield its final name and stream.

    An underscore prefix hides the file until :func:`publish_files` renames it.
    """
    context = TaskContext.get()
    name = f"part-{context.partitionId():05d}-{context.taskAttemptId()}{suffix}"
    filesystem, path = resolve_location(folder)
    with filesystem.open_output_stream(
        f"{path}/_{name}", None, buffer_size=2**20
    ) as stream:
        yield name, stream


def publish_files(df: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks in ``df`` and commit their output files.

    Each task writes a :func:`task_file` to a new ``folder`` and returns its name in ``file``. Only
    files from attempts that Spark commits become visible, so retried or speculative tasks never
    duplicate data. Returns the rows produced by the tasks.
    """
    filesystem, path = resolve_location(folder)
    filesystem.create_dir(path)
    if any(
        entry.base_name[0] not in "_."
        for entry in filesystem.get_file_info(fs.FileSelector(path))
    ):
        raise FileExistsError(f"{folder} already holds files.")

    def commit_files(rows: Iterator) -> None:
        filesystem, path = resolve_location(folder)
        for (name,) in rows:
            if filesystem.get_file_info(f"{path}/_{name}").is_file:
                filesystem.move(f"{path}/_{name}", f"{path}/{name}")

    write_results = materialize(df)
    write_results.select("file").distinct().foreachPartition(commit_files)
    return write_results
