"""Queries that run the operators with production settings on ``documents`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.corpus import read_table
from closebook.llm.jaccard_join import link_similar_documents
from closebook.llm.katz import fit_and_score
from closebook.llm.line_dedup import dedupe_lines
from closebook.llm.packing import pack_sequences
from closebook.llm.quality_rules import assess_documents
from closebook.llm.sentence_pieces import PIECE_MODEL, decode_pieces, encode_pieces
from closebook.llm.substring_dedup import remove_repeats
from closebook.llm.tokenizing import (
    WORD_TOKENIZER,
    make_document_encoder,
    tokenizer_path,
)
from closebook.llm.warc_pages import read_pages, write_pages
from closebook.sources.scratch import new_scratch_location

# Token id appended to each packed document.
END_OF_DOCUMENT = 2


def run_language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a bigram model trained on a 90% split, selected by id hash."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    _, scores = fit_and_score(read_table(spark, source), held_out)
    return scores


def run_line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove the lines of each document that are within two edits of an earlier corpus line."""
    return dedupe_lines(read_table(spark, source).select("doc_id", "text")).selectExpr(
        "doc_id",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
        "text",
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens, each with a checksum of its ids."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_folder)
    encode = make_document_encoder(docs.sparkSession, tokenizer_file, END_OF_DOCUMENT)
    return pack_sequences(docs, encode).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        "token_ids",
    )


def run_packing(spark: SparkSession, source: str) -> DataFrame:
    """Map each document piece to its training sequence. Each sequence holds exactly one piece."""
    return build_packed_sequences(read_table(spark, source)).drop("token_ids")


def run_substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate long lines and 50-word passages, keeping the first occurrence of each."""
    return remove_repeats(
        read_table(spark, source).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start) AS removed_chars",
        "removed_spans",
        "text",
    )


def run_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source thresholds."""
    return assess_documents(read_table(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_rules",
    )


def run_jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Find each document's connected component at 90% Jaccard similarity on three-word shingles."""
    return link_similar_documents(
        read_table(spark, source), shingle_words=3, percent=90
    )


def run_warc_archive(
    spark: SparkSession, source: str, output_path: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads and read the records back."""
    output_path = output_path or new_scratch_location(spark)
    write_pages(read_table(spark, source, "pages"), output_path)
    return read_pages(spark, output_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def run_sentence_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_file = tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(
        read_table(spark, source).select("doc_id", "text"), model_file
    )
    return decode_pieces(encoded, model_file, into="decoded").selectExpr(
        "doc_id",
        "bigint(array_size(piece_ids)) AS n_pieces",
        "piece_ids",
        "decoded <=> text AS is_restored",
    )
