"""Hash-based deduplication of text units: lines or paragraphs, and passages within them.

Units are normalised, hashed and grouped by digest across the corpus, and all but the first
occurrence of each are removed. An aggregation finds the first occurrence and an anti join on
position finds the rest, so a unit that appears in every document does not cause skew.

A passage pasted into the middle of a line changes the line's digest, so every sliding window of
``passage_words`` words is also a unit. To avoid one row per word, consecutive passages with the same
anchor (their minimum sub-window hash, or minimizer) are hashed as one run. Equal passages have equal
anchors, so a run is expanded into passages only if its anchor also occurs in a different run.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.batches import (
    Words,
    to_bytes_and_offsets,
    mix64,
    is_run_start,
    hash_runs,
    split_words,
    hash_strings,
    split_batches_by_text_size,
    window_hashes,
    window_minima,
)
from closebook.llm.corpus import (
    DOCUMENT_KEY,
    WORD_CHARACTER,
    wrap_with_document_key,
    let,
    unwrap_documents,
    join_annotations,
    working_tables,
)
from closebook.operators.joins import salted_join
from closebook.sources.scratch import materialize

# Minimum number of line feeds between two words that ends each type of unit.
_LINE_FEEDS = {"line": 1, "paragraph": 2}

_POSITION_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
_DIGEST_COLUMNS = ["anchor", "digest"]
_UNIT_SCHEMA = ", ".join(
    f"{name} bigint" for name in _POSITION_COLUMNS + _DIGEST_COLUMNS
)


def remove_repeats(
    docs: DataFrame, unit: str = "line", min_words: int = 20, passage_words: int = 50
) -> DataFrame:
    """Remove duplicate units within and across documents, keeping the first occurrence.

    A unit is a 'line' or 'paragraph' of at least ``min_words`` words (headings and greetings repeat
    legitimately), or any ``passage_words`` consecutive words. Matching ignores case, whitespace,
    Unicode compatibility forms and punctuation within a word. Units are ordered by ``doc_id``,
    nulls last, and then by position.

    Every row is returned with its updated ``text`` and with ``removed_spans``, which replaces any
    existing column of that name. Spans are zero-based, half-open (``start``, ``end``) code point
    ranges in the original text; the new text is everything outside them. Null text stays null.
    Texts with the same id are ordered by hash; rows with the same id and text count as one document
    and get the same result.
    """
    if unit not in _LINE_FEEDS or min(min_words, passage_words) < 1:
        raise ValueError(
            "unit must be 'line' or 'paragraph', and word counts must be positive."
        )
    documents = wrap_with_document_key(docs)
    texts = documents.select(*DOCUMENT_KEY, "row.text")
    with working_tables(docs.sparkSession) as persist:
        candidates = _filter_repeated_anchors(
            _extract_units(texts, _LINE_FEEDS[unit], min_words, passage_words)
        )
        runs_to_expand = _collect_spans(
            _get_first_occurrences(candidates.filter("has_variants"))
        )
        passages = materialize(
            _extract_passages(
                join_annotations(texts, runs_to_expand, "inner"), passage_words
            )
        )
        spans = persist(
            _merge_overlapping_spans(
                _find_duplicates(candidates).union(_find_duplicates(passages))
            )
        )

    unchanged = F.struct("row.text", F.array().alias("removed_spans"))
    result = F.when(F.isnull("starts"), unchanged).otherwise(
        _remove_spans(F.col("row.text"))
    )
    deduplicated = join_annotations(documents, spans).select(
        "row", F.inline(F.array(result))
    )
    return unwrap_documents(
        deduplicated, text=F.col("text"), removed_spans=F.col("removed_spans")
    )


def _filter_repeated_anchors(units: DataFrame) -> DataFrame:
    """Keep units with a repeated anchor, setting ``has_variants`` if it has multiple digests."""
    with working_tables(units.sparkSession) as persist:
        units = materialize(units)
        has_variants = F.min("digest") != F.max("digest")
        anchors = (
            units.groupBy("anchor")
            .agg(F.count("*").alias("uses"), has_variants.alias("has_variants"))
            .filter("uses > 1")
            .hint("shuffle_hash")
        )
        return persist(
            salted_join(units, anchors, "anchor", "inner", F.struct(*_POSITION_COLUMNS))
        )


def _get_first_occurrences(units: DataFrame) -> DataFrame:
    return (
        units.groupBy(_DIGEST_COLUMNS)
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("place"))
        .select("place.*")
    )


def _find_duplicates(units: DataFrame) -> DataFrame:
    return units.select(_POSITION_COLUMNS).join(
        _get_first_occurrences(units), _POSITION_COLUMNS, "left_anti"
    )


def _collect_spans(positions: DataFrame) -> DataFrame:
    spans = positions.groupBy(DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return spans.selectExpr(*DOCUMENT_KEY, "spans.start AS starts", "spans.end AS ends")


def _merge_overlapping_spans(positions: DataFrame) -> DataFrame:
    """Merge overlapping spans and return each document's sorted ``starts`` and ``ends``."""
    window = Window.partitionBy(DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    after_gap = F.col("start") > F.col("covered")
    starts = F.array_append(
        F.collect_list(F.when(after_gap, F.col("start"))), F.min("start")
    )
    ends = F.array_append(
        F.collect_list(F.when(after_gap, F.col("covered"))), F.max("end")
    )
    return (
        positions.withColumn("covered", prev_max_end)
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends"))
    )


def _remove_spans(text: Column) -> Column:
    """Return the remaining ``text`` and ``removed_spans``, merging whitespace-separated spans."""
    starts = F.col("starts")
    ends = F.col("ends")
    num_spans = F.size("starts")

    # UTF-32 uses four bytes per code point, so slicing does not scan the preceding text.
    def split_around_spans(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), byte_slice), "UTF-32")

        return F.zip_with(
            F.array_prepend(ends, 0),
            F.array_append(starts, F.length(text)),
            decode_slice,
        )

    def join_fragments(fragments: Column) -> Column:
        def should_keep(idx: Column) -> Column:
            return (
                (idx == 0) | (idx == num_spans) | fragments[idx].rlike(WORD_CHARACTER)
            )

        def build_result(kept_indices: Column) -> Column:
            def build_span(next_idx: Column, span_idx: Column) -> Column:
                return F.struct(
                    starts[kept_indices[span_idx]].alias("start"),
                    ends[next_idx - 1].alias("end"),
                )

            return F.struct(
                F.array_join(
                    F.transform(kept_indices, lambda idx: fragments[idx]), ""
                ).alias("text"),
                F.transform(F.slice(kept_indices, 2, num_spans), build_span).alias(
                    "removed_spans"
                ),
            )

        return let(F.filter(F.sequence(F.lit(0), num_spans), should_keep), build_result)

    return let(let(F.encode(text, "UTF-32"), split_around_spans), join_fragments)


class _TokenizedTexts(NamedTuple):
    """Texts split into normalised words. Each array has one value per word."""

    words: Words
    owners: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # Code point offset within the word's source text
    ends: np.ndarray
    line_feeds: np.ndarray  # Count since the previous word


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    hashes = hash_strings(pc.replace_substring_regex(normalized, r"\pP+", ""))[
        words.codes
    ]

    data, offsets = to_bytes_and_offsets(texts.fill_null(""))
    continuation_bytes = np.flatnonzero(data >> 6 == 2)
    row_indices = words.owners()
    text_starts = offsets - np.searchsorted(continuation_bytes, offsets)
    starts = (
        words.starts
        - np.searchsorted(continuation_bytes, words.starts)
        - text_starts[row_indices]
    )
    ends = starts + pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    line_feeds = np.diff(
        np.searchsorted(np.flatnonzero(data == 10), words.starts), prepend=0
    )
    return _TokenizedTexts(words, row_indices, hashes, starts, ends, line_feeds)


def _build_unit_batch(
    chunk: pa.RecordBatch,
    tokens: _TokenizedTexts,
    start_indices: np.ndarray,
    word_counts: np.ndarray | int,
    anchors: np.ndarray,
    digests: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch of units from their starting word indices and word counts."""
    keys = chunk.select(DOCUMENT_KEY).take(tokens.owners[start_indices]).columns
    span = [tokens.starts[start_indices], tokens.ends[start_indices + word_counts - 1]]
    hashes = [anchors.view(np.int64), digests.view(np.int64)]
    return pa.record_batch(
        keys + span + hashes, names=_POSITION_COLUMNS + _DIGEST_COLUMNS
    )


def _hash_passage_windows(
    tokens: _TokenizedTexts, width: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's starting word index, anchor, digest and whether it starts a run.

    A new occurrence of the same anchor also starts a run, so no run contains a passage twice.
    """
    start_indices = tokens.words.window_starts(width)
    anchor_words = width // 3 + 1
    candidates = window_hashes(tokens.hashes, anchor_words)
    anchors = window_minima(candidates, width - anchor_words + 1)[start_indices]
    ends_in_anchor = candidates[start_indices + width - anchor_words] == anchors
    is_new_run = (
        is_run_start(anchors)
        | is_run_start(tokens.owners[start_indices])
        | ends_in_anchor
    )
    return (
        start_indices,
        anchors,
        window_hashes(tokens.hashes, width)[start_indices],
        is_new_run,
    )


def _extract_units(
    texts: DataFrame, min_line_feeds: int, min_words: int, passage_words: int
) -> DataFrame:
    """Return one row per line or paragraph, and one per run of passages."""

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_text_size(batches):
            tokens = _tokenize(chunk["text"])
            start_indices = np.flatnonzero(
                is_run_start(tokens.owners) | (tokens.line_feeds >= min_line_feeds)
            )
            sizes = np.diff(start_indices, append=len(tokens.hashes))
            # Lines have no anchor, so use a second hash instead, which also widens the digest.
            hashes = hash_runs(mix64(tokens.hashes), sizes), hash_runs(
                tokens.hashes, sizes
            )
            yield _build_unit_batch(
                chunk, tokens, start_indices, sizes, *hashes
            ).filter(sizes >= min_words)

            start_indices, anchors, digests, is_new_run = _hash_passage_windows(
                tokens, passage_words
            )
            run_starts = np.flatnonzero(is_new_run)
            sizes = np.diff(run_starts, append=len(start_indices))
            hashes = anchors[run_starts], hash_runs(digests, sizes)
            yield _build_unit_batch(
                chunk,
                tokens,
                start_indices[run_starts],
                sizes + passage_words - 1,
                *hashes,
            )

    return texts.mapInArrow(hash_units, _UNIT_SCHEMA)


def _extract_passages(runs: DataFrame, passage_words: int) -> DataFrame:
    """Return one row per passage within the spans given by each text's ``starts`` and ``ends``."""

    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_text_size(batches):
            texts = chunk["text"].to_pylist()
            row_indices = np.repeat(
                np.arange(len(texts)), chunk["starts"].value_lengths()
            )
            starts, ends = (
                chunk[name].flatten().to_numpy() for name in ("starts", "ends")
            )
            excerpts = [
                texts[idx][start:end]
                for idx, start, end in zip(row_indices, starts, ends)
            ]
            rows = (
                chunk.select(DOCUMENT_KEY)
                .take(row_indices)
                .append_column("origin", pa.array(starts))
            )
            for sub_chunk in split_batches_by_text_size(
                [rows.append_column("text", pa.array(excerpts))]
            ):
                tokens = _tokenize(sub_chunk["text"])
                offsets = sub_chunk["origin"].to_numpy()[tokens.owners]
                tokens = tokens._replace(
                    starts=tokens.starts + offsets, ends=tokens.ends + offsets
                )
                start_indices, anchors, digests, _ = _hash_passage_windows(
                    tokens, passage_words
                )
                yield _build_unit_batch(
                    sub_chunk, tokens, start_indices, passage_words, anchors, digests
                )

    return runs.mapInArrow(hash_passages, _UNIT_SCHEMA)
