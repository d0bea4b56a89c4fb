"""Aggregation and lookup for integer key-value tables stored as one row per shard.

See :mod:`closebook.llm.shards` for blocks, shards and cells. Block callbacks receive the block's
row as a dictionary. Multiple tables, identified by number, are processed together to share shuffles.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from closebook.llm.shards import (
    Columns,
    compress,
    decompress,
    distinct,
    gather,
    gather_in_request_order,
    scatter,
    sort_key,
    encode_cells,
)
from closebook.sources.scratch import materialize

SHARD_SCHEMA = "table bigint, shard bigint, keys array<binary>, values array<binary>"

_CELL_SCHEMA = "shard bigint, cell binary, table bigint"
_BLOCK_CELL_SCHEMA = f"{_CELL_SCHEMA}, block bigint"


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because they are large."""
    for batch in batches:
        for idx in range(len(batch)):
            yield batch.slice(idx, 1).to_pylist()[0]


class ShardLayout(NamedTuple):
    """The shard count and each table's key and value column counts."""

    shards: int
    widths: dict[int, tuple[int, int]]

    def partial_sums(
        self, table_id: int, keys: Columns, values: list
    ) -> pa.RecordBatch:
        """Sum one block's values by key and encode them as cells for :func:`sum_by_key`."""
        grouped = distinct(keys)
        return scatter(
            grouped.keys,
            [grouped.sum(column) for column in values],
            self.shards,
            table=table_id,
        )

    def cells(
        self, blocks: DataFrame, get_records: Callable[[dict], Iterable[tuple]]
    ) -> DataFrame:
        """Compute partial sums of the (table, keys, values) ``get_records`` yields for each block."""

        def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                for table_id, keys, values in get_records(block):
                    yield self.partial_sums(table_id, keys, values)

        return blocks.mapInArrow(combine, _CELL_SCHEMA)


class ShardedTables(NamedTuple):
    """Tables stored as rows of ``table``, ``shard``, and compressed ``keys`` (sorted) and ``values``."""

    rows: DataFrame
    layout: ShardLayout

    def stored(self, persist: Callable[[DataFrame], DataFrame]) -> "ShardedTables":
        return self._replace(rows=persist(self.rows))

    def union(self, other: "ShardedTables") -> "ShardedTables":
        layout = self.layout._replace(widths=self.layout.widths | other.layout.widths)
        return ShardedTables(self.rows.union(other.rows), layout)

    def look_up(
        self,
        blocks: DataFrame,
        request_columns: list[str],
        get_keys: Callable[[dict], dict[int, Columns]],
        finish: Callable[[dict, Callable[[int], Columns]], pa.Table],
        schema: StructType | str = _CELL_SCHEMA,
    ) -> DataFrame:
        """Look up keys for each materialized row, identified by ``block``, and apply ``finish``.

        ``get_keys`` derives a block's keys per table from its ``request_columns``. ``finish``
        receives the block and a function that returns a table's values for those keys, with zero
        for missing keys.
        """
        num_shards, widths = self.layout

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                for table_id, keys in get_keys(block).items():
                    unique_keys = distinct(keys).keys
                    yield scatter(
                        unique_keys,
                        [],
                        num_shards,
                        table=table_id,
                        block=block["block"],
                    )

        def serve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(requests):
                return requests
            key_width, value_width = widths[requests["table"][0].as_py()]
            keys, sizes = gather(requests["cell"], key_width)
            values = [np.zeros_like(keys[0])] * value_width
            if len(shard):
                values = _lookup_values(keys, shard.to_pylist()[0])
            return requests.set_column(1, "cell", encode_cells(values, sizes))

        def finish_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            (block,) = blocks.to_pylist()
            keys_by_table = get_keys(block)

            def get_values(table_id: int) -> Columns:
                keys, inverse = distinct(keys_by_table[table_id])
                cells = responses.filter(pc.equal(responses["table"], table_id))
                values = gather_in_request_order(
                    cells, keys, num_shards, widths[table_id][1]
                )
                return [column[inverse] for column in values]

            return finish(block, get_values)

        requests = blocks.select("block", *request_columns).mapInArrow(
            build_requests, _BLOCK_CELL_SCHEMA
        )
        by_shard = requests.groupBy("table", "shard").cogroup(
            self.rows.groupBy("table", "shard")
        )
        responses = materialize(
            by_shard.applyInArrow(serve_requests, _BLOCK_CELL_SCHEMA)
        )
        by_block = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return by_block.applyInArrow(finish_block, schema)


def sum_by_key(
    cells: DataFrame,
    layout: ShardLayout,
    finish: Callable[[int, Columns], Columns] | None = None,
) -> ShardedTables:
    """Merge partial sums by key. If given, ``finish`` maps a shard's id and sums to stored values."""

    def merge_sums(group: pa.Table) -> pa.Table:
        table_id = group["table"][0].as_py()
        shard_id = group["shard"][0].as_py()
        key_width, value_width = layout.widths[table_id]
        columns, _ = gather(group["cell"], key_width + value_width)
        grouped = distinct(columns[:key_width])
        sums = [grouped.sum(column) for column in columns[key_width:]]
        keys = [compress(column) for column in grouped.keys]
        values = [
            compress(column) for column in (finish(shard_id, sums) if finish else sums)
        ]
        return pa.table(
            {
                "table": [table_id],
                "shard": [shard_id],
                "keys": [keys],
                "values": [values],
            }
        )

    return ShardedTables(
        cells.groupBy("table", "shard").applyInArrow(merge_sums, SHARD_SCHEMA), layout
    )


def _lookup_values(keys: Columns, shard: dict) -> Columns:
    shard_keys = [decompress(column) for column in shard["keys"]]
    sort_keys = sort_key([np.concatenate(pair) for pair in zip(shard_keys, keys)])
    stored, requested = np.split(sort_keys, [len(shard_keys[0])])
    indices = np.minimum(np.searchsorted(stored, requested), len(stored) - 1)
    is_match = stored[indices] == requested
    return [decompress(column)[indices] * is_match for column in shard["values"]]
