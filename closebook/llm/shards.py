"""Grouping by high-cardinality integer keys, with about as many keys as words in the corpus.

One Spark row per n-gram would shuffle many times the size of the text. Instead, each *block* of the
corpus pre-aggregates its keys and sends each *shard* one *cell*: a binary value packing all its
records for that shard. Spark shuffles and groups the cells. A shard is a bounded hash partition of
the keys, and even a hot key reaches it only once per block.

Records use a columnar layout: a list of equal-length arrays of non-negative int64.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.llm.batches import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    mix64,
    sizes_to_offsets,
    is_run_start,
)
from closebook.operators.joins import get_shuffle_partitions

Columns = list[np.ndarray]

# Approximate upper bound on the number of records a shard receives.
RECORDS_PER_SHARD = 1_000_000


def shard_count(df: DataFrame, num_records: int | None) -> int:
    """Return a shard count that bounds task memory and uses all shuffle partitions."""
    return max(get_shuffle_partitions(df), -(-(num_records or 0) // RECORDS_PER_SHARD))


def sort_key(columns: Columns) -> np.ndarray:
    """Encode each record as a single integer that preserves lexicographic order."""
    key = columns[0]
    for column in columns[1:]:
        if (int(key.max(initial=0)) + 1) * (int(column.max(initial=0)) + 1) >= 2**63:
            key, column = (
                np.unique(values, return_inverse=True)[1] for values in (key, column)
            )
        key = key * (column.max(initial=0) + 1) + column
    return key


class DistinctRecords(NamedTuple):
    """Sorted distinct records (``keys``) and each input record's index into them (``places``)."""

    keys: Columns
    places: np.ndarray

    def sum(self, values: np.ndarray | int) -> np.ndarray:
        """Sum the input records' values by distinct key."""
        sums = np.zeros(len(self.keys[0]), np.int64)
        np.add.at(sums, self.places, values)
        return sums


def distinct(columns: Columns) -> DistinctRecords:
    key = sort_key(columns)
    order = np.argsort(key)
    is_new_key = is_run_start(key[order])
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_new_key, dtype=np.int32) - 1
    unique_indices = order[is_new_key]
    return DistinctRecords([column[unique_indices] for column in columns], inverse)


def partition_by_shard(
    keys: Columns, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records' stable sort order by shard, the non-empty shard ids and their sizes."""
    hashes = np.zeros(len(keys[0]), np.uint64)
    for column in keys:
        hashes = mix64(hashes + column.view(np.uint64))
    shard_ids = (hashes % num_shards).astype(np.min_scalar_type(num_shards))
    sizes = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(sizes)
    return np.argsort(shard_ids, kind="stable"), nonempty_shards, sizes[nonempty_shards]


def scatter(
    keys: Columns, values: Columns, num_shards: int, **labels: int
) -> pa.RecordBatch:
    """Pack records already sorted by key into rows of ``shard``, ``cell`` and constant ``labels``."""
    order, shard_ids, sizes = partition_by_shard(keys, num_shards)
    columns = [column[order] for column in keys + values]
    # The first column is sorted within each cell, so delta encoding makes it smaller.
    deltas = np.diff(columns[0], prepend=0)
    cell_starts = sizes_to_offsets(sizes)[:-1]
    deltas[cell_starts] = columns[0][cell_starts]
    constants = {name: np.full(len(shard_ids), label) for name, label in labels.items()}
    return pa.record_batch(
        {"shard": shard_ids, "cell": encode_cells([deltas, *columns[1:]], sizes)}
        | constants
    )


def gather(cells: pa.ChunkedArray, width: int) -> tuple[Columns, np.ndarray]:
    """Decode cells written by :func:`scatter`, returning the records and the count per cell."""
    (deltas, *rest), sizes = decode_cells(cells, width)
    prefix_sums = sizes_to_offsets(deltas)
    return [
        prefix_sums[1:] - np.repeat(prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes),
        *rest,
    ], sizes


def gather_in_request_order(
    responses: pa.Table, keys: Columns, num_shards: int, width: int
) -> Columns:
    """Decode response cells with one record per scattered key into columns aligned with ``keys``."""
    order, _, _ = partition_by_shard(keys, num_shards)
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return [
        column[inverse]
        for column in decode_cells(responses.sort_by("shard")["cell"], width)[0]
    ]


def encode_cells(columns: Columns, sizes: np.ndarray) -> pa.Array:
    """Encode runs of records as cells of varints: seven data bits and a continuation bit per byte."""
    values = np.column_stack(columns).ravel()
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    positions = sizes_to_offsets(byte_lengths)
    data = np.empty(positions[-1], np.uint8)
    offsets = positions[sizes_to_offsets(sizes) * len(columns)]
    positions = positions[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return from_bytes_and_offsets(data, offsets)


def decode_cells(cells: pa.ChunkedArray, width: int) -> tuple[Columns, np.ndarray]:
    """Decode the output of :func:`encode_cells` for records with ``width`` columns."""
    data, offsets = to_bytes_and_offsets(cells.combine_chunks())
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    columns = [values[idx::width].copy() for idx in range(width)]
    return columns, np.diff(np.searchsorted(ends, offsets)) // width


def compress(column: np.ndarray) -> bytes:
    """Compress a column for storage as Zstandard byte planes, delta-encoding it first if sorted."""
    deltas = np.diff(column, prepend=0)
    is_sorted = bool((deltas >= 0).all())
    values = deltas if is_sorted else column
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    header = np.array([len(column), width, is_sorted], "<u4").tobytes()
    return header + pa.compress(planes, "zstd", asbytes=True)


def decompress(data: bytes) -> np.ndarray:
    """Restore a column written by :func:`compress`."""
    count, width, is_sorted = np.frombuffer(data, "<u4", 3).tolist()
    planes = np.frombuffer(pa.decompress(data[12:], count * width, "zstd"), np.uint8)
    values = np.zeros(count, np.int64)
    for byte_idx, plane in enumerate(planes.reshape(width, count)):
        values |= plane.astype(np.int64) << 8 * byte_idx
    return np.cumsum(values) if is_sorted else values
