"""Build training sequences by power-of-two decomposition.

Each document is split into as many full-length sequences as possible, and the remainder by the
binary digits of its length: 4,109 tokens become 4,096 + 8 + 4 + 1. Pieces of equal length form a
bucket, from which batches are sampled. No tokens are padded or dropped, and no sequence crosses a
document boundary. See Pouransari et al., "Dataset Decomposition", NeurIPS 2024.

Tokens are never shuffled: each task writes its pieces directly to the bucket partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import (
    from_bytes_and_offsets,
    sizes_to_offsets,
    split_batches_by_text_size,
)
from closebook.llm.tokenizing import Encoder
from closebook.sources.scratch import new_scratch_location

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)


def split_power_of_two_pieces(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_lengths[:, None] // lengths
    piece_counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(lengths, len(doc_lengths)), piece_counts.ravel()
    )


def pack_sequences(
    docs: DataFrame,
    encode: Encoder,
    max_length: int = 4096,
    output_path: str | None = None,
) -> DataFrame:
    """Tokenize and split documents, write the sequences partitioned by bucket, and return them.

    Each row is one sequence: ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens``, ``token_ids`` (little-endian uint32), a unique ``sequence_id``, and ``bucket``
    (log2 of the length). ``output_path`` must not exist yet and gets one folder per bucket. If it
    is omitted, the table lasts as long as the application.

    Null or empty text yields one sequence holding only the end-of-document id. Rows are packed
    independently, so duplicates are packed again and a null ``doc_id`` stays null. Sequence ids are
    not consecutive and depend on the input partitioning; they are stable once written.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_text_size(batches):
            token_ids, doc_lengths = encode(chunk["text"])
            doc_indices, lengths = split_power_of_two_pieces(doc_lengths, max_length)
            offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "token_ids": from_bytes_and_offsets(
                        token_ids.astype("<u4", copy=False), 4 * offsets
                    ),
                }
            )

    spark = docs.sparkSession
    output_path = output_path or new_scratch_location(spark)
    pieces = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
    sequences = pieces.withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "bucket": F.bit_count(F.col("length") - 1),
        }
    )
    sequences.write.partitionBy("bucket").parquet(output_path)
    return spark.read.schema(sequences.schema).parquet(output_path)
