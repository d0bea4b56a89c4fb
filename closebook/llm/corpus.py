"""Spark helpers shared by the operators: document keys and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.joins import get_shuffle_partitions
from closebook.sources.scratch import scratch_scope

# A word is a sequence of any characters other than ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Composite key that identifies and orders documents, even when ids are null or duplicated.
# See :func:`wrap_with_document_key`.
DOCUMENT_KEY = ["doc_rank", "text_hash"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, base_path: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``base_path``."""
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def nulls_last_rank(id_col: str) -> Column:
    """Convert an integer id column to a sort key that orders nulls last."""
    return F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1))


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add the :data:`DOCUMENT_KEY` columns.

    Documents are ordered by ``doc_id`` (nulls last), then by text hash. Rows that match on both are
    treated as the same document. The struct prevents name collisions between input columns and
    intermediate columns.
    """
    return docs.select(
        nulls_last_rank("doc_id").alias("doc_rank"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )


def join_annotations(
    documents: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a narrow annotation table on :data:`DOCUMENT_KEY`.

    Uses a shuffle hash join to avoid sorting the texts.
    """
    return documents.join(annotations.hint("shuffle_hash"), DOCUMENT_KEY, how)


def unwrap_documents(documents: DataFrame, **updates: Column) -> DataFrame:
    """Undo :func:`wrap_with_document_key`, adding or replacing the given columns."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return documents.select(row.alias("row")).select("row.*")


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions.

    Similar texts compress very well, so size-based partitioning would produce too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that deletes shuffle files as soon as their output table is written.

    Otherwise they remain until the next garbage collection, and a multi-step job needs enough disk
    space for all of them at once.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope() as materialize_result:
            yield materialize_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
