"""Compute document lengths in flat, separator-delimited token files that have no index.

Each task runs a vectorized search for the separator over a block of a file. A document that starts
in an earlier block needs the position of the last preceding separator, and its document index needs
the count of all preceding separators. A prefix scan over one summary row per block provides both.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.llm.batches import split_batches_by_text_size
from closebook.llm.files import (
    split_into_byte_ranges,
    open_file,
    publish_files,
    task_file,
)
from closebook.llm.tokenizing import Encoder
from closebook.sources.scratch import materialize


def count_tokens(
    spark: SparkSession,
    location: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 2**23,
) -> DataFrame:
    """Return one row per document in the token files at ``location``, read as NumPy ``dtype``.

    Each row has the file ``path``, the zero-based ``document`` index within the file, the ``start``
    token offset, and ``n_tokens`` including the separator. Two consecutive separators produce a
    one-token document. Tokens after a file's last separator form a document with ``is_closed`` set
    to false. Empty files produce no rows, and a file ending in a partial token id raises an error.
    """
    token_bytes = np.dtype(dtype).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            path, size, start, stop = block.values()
            if size % token_bytes:
                raise ValueError(
                    f"{path} does not hold whole ids of {token_bytes} bytes."
                )
            with open_file(path) as file:
                tokens = np.frombuffer(file.read_at(stop - start, start), dtype)
            ends = np.flatnonzero(tokens == separator) + (start // token_bytes + 1)
            is_unterminated = stop == size and tokens[-1] != separator
            if is_unterminated:
                ends = np.append(ends, size // token_bytes)
            yield pa.record_batch(
                {
                    "path": [path],
                    "block": [start],
                    "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
                    "found": [len(ends)],
                    "last_end": [ends.max(initial=0)],
                    "is_cut_off": [bool(is_unterminated)],
                }
            )

    schema = """path string, block bigint, ends array<bigint>, found bigint, last_end bigint,
        is_cut_off boolean"""
    ranges = split_into_byte_ranges(spark, location, block_tokens * token_bytes)
    blocks = materialize(ranges.mapInArrow(find_document_ends, schema))

    preceding = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "block",
        F.coalesce(F.sum("found").over(preceding), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(preceding), F.lit(0)).alias("open_since"),
    )
    documents_expr = """inline(transform(ends, (stop, place) -> named_struct(
        'document', documents_before + place,
        'start', if(place = 0, open_since, ends[place - 1]),
        'stop', stop,
        'is_closed', NOT (is_cut_off AND stop = last_end))))"""
    return (
        blocks.join(block_offsets, ["path", "block"])
        .selectExpr("path", documents_expr)
        .selectExpr(
            "path", "document", "start", "stop - start AS n_tokens", "is_closed"
        )
    )


def write_token_files(
    docs: DataFrame, encode: Encoder, folder: str, dtype: str = "<u2"
) -> DataFrame:
    """Write the documents' token ids to flat files in a new folder, one file per partition.

    Returns a manifest of ``doc_id``, ``file`` and the ``document`` index within that file. Null or
    empty text is written as just the end token, duplicate rows are not deduplicated, and a null
    ``doc_id`` stays null.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_written = 0
        with task_file(folder, ".bin") as (name, stream):
            for chunk in split_batches_by_text_size(batches):
                ids, _ = encode(chunk["text"])
                if ids.max() > np.iinfo(dtype).max:
                    raise ValueError(f"The id {ids.max()} does not fit in {dtype}.")
                stream.write(ids.astype(dtype))
                doc_indices = np.arange(docs_written, docs_written + len(chunk))
                docs_written += len(chunk)
                columns = [chunk["doc_id"], pa.repeat(name, len(chunk)), doc_indices]
                yield pa.record_batch(columns, names=["doc_id", "file", "document"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return publish_files(
        rows.mapInArrow(write_partition, "doc_id bigint, file string, document bigint"),
        folder,
    )
