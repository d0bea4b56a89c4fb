"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from closebook.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir()).location)
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession) -> str:
    """Return an unused path for a job without a target. It is deleted on application exit."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark)).location}/data"


def materialize(rows: DataFrame, lasting: bool = False, **options: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss. It also truncates lineage, allows column
    pruning and provides an accurate size for join planning. It is deleted when the enclosing
    scratch scope exits, or on application exit if there is no scope or ``lasting`` is set.
    ``options`` are passed to Spark's Parquet writer.
    """
    return _write_table(
        rows, [] if lasting else _scoped_temp_folders.get([]), **options
    )


def _write_table(
    rows: DataFrame, made: list[TemporaryFolder], **options: str
) -> DataFrame:
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    made.append(folder)
    rows.write.mode("append").options(**options).parquet(folder.location)
    return spark.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables that :func:`materialize` creates in this context and delete them on exit.

    Yields a function that materializes a result in the enclosing scope, so it outlives this one.
    """
    outer_scope_folders = _scoped_temp_folders.get([])
    made: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(made)
    try:
        yield lambda rows: _write_table(rows, outer_scope_folders)
    finally:
        _scoped_temp_folders.reset(token)
        for folder in made:
            folder.remove()
