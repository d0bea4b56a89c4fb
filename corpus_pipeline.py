"""Build training sequences from raw documents: filter, deduplicate in three passes, and pack.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read
back, so losing an executor requires recomputing at most the current stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.corpus import (
    WORD_CHARACTER,
    read_table,
    unwrap_documents,
    working_tables,
)
from closebook.llm.jaccard_join import drop_near_duplicates
from closebook.llm.line_dedup import dedupe_lines
from closebook.llm.quality_rules import filter_documents
from closebook.llm.queries import build_packed_sequences
from closebook.llm.substring_dedup import remove_repeats


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents outside the quality thresholds for their language and source."""
    return filter_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left empty."""
    return _apply_text_transform(docs, dedupe_lines)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that occurred earlier, and drop documents left empty."""
    return _apply_text_transform(docs, remove_repeats)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths."""
    return build_packed_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        with working_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform the text, recompute ``n_chars``, and drop documents that lost all their words."""
    text = F.col("text")
    has_word = text.rlike(WORD_CHARACTER).eqNullSafe(True)
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    transformed = transform(
        docs.select("doc_id", "text", has_word.alias("had_word"), passthrough)
    )
    retained = transformed.filter(has_word | ~F.col("had_word"))
    return unwrap_documents(retained, text=text, n_chars=F.length(text).cast("bigint"))
