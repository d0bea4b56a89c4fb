"""Vectorized helpers for Arrow record batches: tokenization, hashing and segmented reductions."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time. A single larger text is never split.
CHUNK_BYTES = 6 * 2**20


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into roughly equal chunks by the byte size of their ``text`` column."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        total_bytes = sizes.sum()
        chunk_ids = (
            sizes_to_offsets(sizes)[:-1] * -(-total_bytes // CHUNK_BYTES) // total_bytes
        )
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(chunk_ids)), len(chunk_ids)]
        ):
            yield batch.slice(start, stop - start)
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return unused memory to the operating system.

    Python workers are reused across tasks, so their peak allocation would otherwise keep counting
    against the executor's memory limit.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of values. Empty runs sum to zero."""
    sums = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][sizes > 0])
    result = np.zeros(len(sizes), sums.dtype)
    result[sizes > 0] = sums
    return result


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, flattened in input order."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    counts: np.ndarray  # number of words in each text

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(
            sizes_to_offsets(self.counts)[:-1], np.maximum(self.counts - width + 1, 0)
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    data, offsets = to_bytes_and_offsets(texts.fill_null(""))
    in_word = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[: len(data)])
    ends = np.flatnonzero(in_word & ~continues_word[1 : len(data) + 1]) + 1
    words = from_bytes_and_offsets(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        words.dictionary.view(pa.string()), words.indices.to_numpy(), starts, counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _reduce_sliding_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the window size on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    return _reduce_sliding_windows(
        hashes, width, lambda left, right: mix64(left) + right
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_sliding_windows(values, width, np.minimum)


def hash_runs(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each consecutive run of hashes."""
    return run_sums(mix64(hashes + concat_ranges(0, sizes).view(np.uint64)), sizes)
