"""Test the vectorized array helpers against plain Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import batches, shards
from tests.llm.corpora import words_of

property_settings = settings(deadline=None, database=None, derandomize=True)
text_lists = st.lists(
    st.none() | st.text(" \t\n\r\x1c\x00aAé🧾", max_size=12), max_size=8
)
numbers = st.integers(0, 5) | st.integers(0, 2**63 - 1)
records = st.lists(st.tuples(numbers, numbers, numbers), min_size=1, max_size=40)


def to_columns(rows: list[tuple]) -> shards.Columns:
    return [np.array(column, np.int64) for column in zip(*rows)]


@property_settings
@given(text_lists)
def test_split_words_handles_sliced_array(texts):
    words = batches.split_words(pa.array(["before", *texts, "after"])[1:-1])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == sum(
        map(words_of, texts), []
    )


def test_split_batches_bounds_chunk_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 100)
    texts = ["x" * 30] * 20 + [None, "y" * 1000] + [""] * 500
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in batches.split_batches_by_text_size([batch[:0], batch])
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len(text or "") + 1 for text in chunk[:-1]) <= 100 for chunk in chunks
    )


@property_settings
@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = batches.window_hashes(
        batches.mix64(np.array(values, np.int64)), width
    ).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert batches.window_minima(np.array(values), width).tolist() == list(
        map(min, windows)
    )


@property_settings
@given(records, st.integers(1, 300))
def test_scatter_gather_preserves_counts(rows, shard_count):
    groups = shards.distinct(to_columns(rows))
    cells = pa.table(shards.scatter(groups.keys, [groups.sum(1)], shard_count))
    (*keys, counts), sizes = shards.gather(cells["cell"], 4)
    assert dict(zip(zip(*keys), counts, strict=True)) == Counter(rows)

    responses = cells.set_column(1, "cell", shards.encode_cells([counts], sizes))
    (ordered_counts,) = shards.gather_in_request_order(
        responses[::-1], groups.keys, shard_count, 1
    )
    assert ordered_counts[groups.places].tolist() == [rows.count(row) for row in rows]


@property_settings
@given(st.lists(numbers), st.booleans())
def test_column_compression_round_trips(values, is_sorted):
    values = sorted(values) if is_sorted else values
    assert (
        shards.decompress(shards.compress(np.array(values, np.int64))).tolist()
        == values
    )
