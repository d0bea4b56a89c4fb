"""Exact Jaccard self-join of documents on word shingles, using set relations to skip comparisons.

1. Count shingle frequencies across the corpus and apply prefix filtering. Two similar sets must
   share one of their rarest shingles, so only that prefix of each set is indexed, excluding
   shingles that appear in no other set.
2. Group each posting list into blocks by set size. A block's leader is the entry with the earliest
   position. If the leader has too few shingles after that position to reach the required overlap,
   the whole block is pruned. Linking each entry to a single leader connects all candidates.
3. Run an exact join within each connected family of candidates (:mod:`~closebook.llm.families`),
   computing each set's matches incrementally from those of a highly similar set.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", VLDB
2017. Identical sets are deduplicated before the join, and no step produces a row per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import (
    mix64,
    concat_ranges,
    run_sums,
    split_batches_by_text_size,
)
from closebook.llm.corpus import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    unwrap_documents,
    join_annotations,
    working_tables,
)
from closebook.llm.families import join_families
from closebook.llm.sharded_tables import iter_rows
from closebook.llm.shards import (
    compress,
    decompress,
    distinct,
    gather,
    gather_in_request_order,
    scatter,
    shard_count,
    sort_key,
    encode_cells,
)
from closebook.llm.shingles import shingle_sets
from closebook.operators.components import connected_components
from closebook.operators.joins import salted_join, estimate_scan_bytes
from closebook.sources.scratch import materialize

_CELL_SCHEMA = "shard bigint, cell binary, block bigint"


def link_similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and ``n_links`` (the number of other rows it links with). Shingles
    and shingle sets are identified by 64-bit hashes.

    A text that is null or has no words gets no links. Duplicate rows link with each other. Rows
    with a null ``doc_id`` are linked normally, and ``component_id`` is null if every id in the
    component is null.
    """
    with working_tables(docs.sparkSession) as materialize_result:
        components = _find_components(
            wrap_with_document_key(docs), shingle_words, percent
        )
        return materialize_result(
            components.select("doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per component of :func:`link_similar_documents`, with all columns unchanged.

    Keeps the row with the lowest ``doc_id`` (nulls last), breaking ties by lowest text hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    documents = wrap_with_document_key(docs)
    with working_tables(docs.sparkSession) as materialize_result:
        components = _find_components(documents, shingle_words, percent)
        duplicates = materialize_result(
            components.filter(F.struct(*DOCUMENT_KEY) != F.col("first")).select(
                DOCUMENT_KEY
            )
        )
    return unwrap_documents(
        join_annotations(
            documents.dropDuplicates(DOCUMENT_KEY), duplicates.distinct(), "left_anti"
        )
    )


def _find_components(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Assign each document to a connected component of similar documents.

    Returns the columns of :func:`link_similar_documents`, plus the document key and ``first``, the
    minimum document key in the component.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100."
        )
    with working_tables(documents.sparkSession) as materialize_result:
        blocks = materialize(_build_blocks(documents, shingle_words))
        members = materialize_result(blocks.select(F.inline("members")))
        prefix_index = materialize_result(_build_prefix_index(blocks, members, percent))

    sets = materialize(
        members.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("least_id"),
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
        )
    )
    families = connected_components(_find_candidate_links(prefix_index))
    candidates = sets.join(
        families.selectExpr("node AS set_id", "component AS family"), "set_id"
    )
    with working_tables(documents.sparkSession) as materialize_result:
        candidates = materialize(candidates)
        texts = materialize(_get_representative_texts(candidates, documents))
        matches = materialize_result(
            join_families(candidates.drop("first"), texts, shingle_words, percent)
        )

    components = connected_components(
        matches.selectExpr("set_id AS node", "root AS other")
    )
    linked_sets = materialize(
        sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(
            matches.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .selectExpr(
            "set_id",
            "least_id",
            "first",
            "coalesce(component, set_id) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    min_keys = linked_sets.groupBy("component").agg(
        *(F.min(c).alias(c) for c in ("least_id", "first"))
    )
    labels = salted_join(
        linked_sets.drop("least_id", "first"), min_keys, "component", spread_by="set_id"
    )
    return salted_join(members, labels, "set_id").withColumns(
        {
            "component_id": F.coalesce("least_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _build_blocks(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Build an inverted index for each chunk of documents.

    Each row has the chunk's ``members``, their sorted distinct ``tokens``, and the posting lists of
    those tokens (``holders``).

    A token is a shingle hash truncated to a bit width based on the corpus size. Hash collisions can
    add false positive candidates, but never cause false negatives.
    """
    token_bits = min(63, max(32, estimate_scan_bytes(documents).bit_length() + 6))

    def build_inverted_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_text_size(batches):
            sets = shingle_sets(chunk["text"], shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            set_ids = run_sums(mix64(np.concatenate(sets)), sizes).view(np.int64)
            members = chunk.drop_columns("text").append_column(
                "set_id", pa.array(set_ids)
            )
            members = members.append_column(
                "n_shingles", pa.array(sizes)
            ).to_struct_array()

            _, unique_indices = np.unique(set_ids, return_index=True)
            tokens = np.concatenate([sets[idx] for idx in unique_indices]) >> (
                64 - token_bits
            )
            order = np.argsort(tokens)
            tokens, counts = np.unique(tokens[order].view(np.int64), return_counts=True)
            yield pa.record_batch(
                {
                    "members": pa.ListArray.from_arrays([0, len(members)], members),
                    "tokens": [compress(tokens)],
                    "counts": [compress(counts)],
                    "holders": [
                        compress(
                            np.repeat(unique_indices, sizes[unique_indices])[order]
                        )
                    ],
                }
            )

    schema = """members array<struct<
            doc_rank: bigint, text_hash: bigint, doc_id: bigint, set_id: bigint, n_shingles: bigint
        >>, tokens binary, counts binary, holders binary"""
    doc_id = F.col("row.doc_id").cast("bigint").alias("doc_id")
    blocks = documents.select(*DOCUMENT_KEY, doc_id, "row.text").mapInArrow(
        build_inverted_index, schema
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _build_prefix_index(
    blocks: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Build the prefix index, with columns ``token``, ``set_id``, ``size`` and ``reach``.

    ``size`` is the size of the set. ``reach`` encodes the token's position as an upper bound: the
    size of the largest set that can still be similar if this is the first token the two share.
    Later positions give a smaller bound.
    """
    num_shards = shard_count(blocks, members.agg(F.sum("n_shingles")).first()[0])

    def scatter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            tokens = decompress(block["tokens"])
            counts = decompress(block["counts"])
            yield scatter([tokens], [counts], num_shards, block=block["block"])

    def sum_counts(cells: pa.Table) -> pa.Table:
        (tokens, counts), sizes = gather(cells["cell"], 2)
        groups = distinct([tokens])
        return cells.set_column(
            1, "cell", encode_cells([groups.sum(counts)[groups.places]], sizes)
        )

    def index_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        sets = block["members"][0].values
        set_ids, sizes = (
            sets.field(name).to_numpy() for name in ("set_id", "n_shingles")
        )
        tokens, counts, set_indices = (
            decompress(block[name][0].as_py())
            for name in ("tokens", "counts", "holders")
        )
        (frequencies,) = gather_in_request_order(totals, [tokens], num_shards, 1)

        # Order tokens by frequency. Tokens unique to one set sort first and need no index entry.
        token_indices = np.repeat(np.arange(len(tokens)), counts)
        is_shared = frequencies[token_indices] > 1
        token_indices = token_indices[is_shared]
        set_indices = set_indices[is_shared]
        order = np.argsort(
            sort_key([set_indices, frequencies[token_indices], token_indices])
        )
        token_indices = token_indices[order]
        set_indices = set_indices[order]
        shared_counts = np.bincount(set_indices, minlength=len(sizes))
        remaining = shared_counts[set_indices] - concat_ranges(0, shared_counts)
        max_match_size = remaining * (100 + percent) // percent - sizes[set_indices]
        columns = [
            tokens[token_indices],
            set_ids[set_indices],
            sizes[set_indices],
            max_match_size,
        ]
        in_prefix = 100 * remaining >= percent * sizes[set_indices]
        return pa.table(columns, names=["token", "set_id", "size", "reach"]).filter(
            in_prefix
        )

    cells = blocks.select("block", "tokens", "counts").mapInArrow(
        scatter_counts, _CELL_SCHEMA
    )
    totals = cells.groupBy("shard").applyInArrow(sum_counts, _CELL_SCHEMA)
    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        index_block, "token bigint, set_id bigint, size bigint, reach bigint"
    )


def _find_candidate_links(prefix_index: DataFrame) -> DataFrame:
    """Return edges (``node``, ``other``) that transitively connect every pair of compatible sets.

    Two sets in a posting list are compatible if each one's size is within the other's ``reach``.
    Each entry is linked to the compatible block leader with the smallest set size. If a is
    compatible with b and b is linked to c, then c is no larger than a and is also compatible with
    a. By induction on set size, a and b are connected.
    """
    blocks = prefix_index.groupBy("token", "size").agg(
        F.max("reach").alias("reach"),
        F.max_by("set_id", "reach").alias("leader"),
        (F.min("set_id") != F.max("set_id")).alias("has_several"),
    )
    posting_lists = (
        blocks.groupBy("token")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "reach", "leader"))).alias(
                "blocks"
            ),
            F.bool_or("has_several").alias("has_several"),
        )
        .filter("has_several OR size(blocks) > 1")
    )
    targets = posting_lists.selectExpr(
        """inline(transform(blocks, own -> named_struct(
            'block', xxhash64(token, own.size),
            'target', get(filter(blocks, other -> other.reach >= own.size), 0))))"""
    ).filter("target IS NOT NULL")
    block_entries = prefix_index.selectExpr(
        "xxhash64(token, size) AS block", "set_id", "reach"
    )
    return (
        salted_join(block_entries, targets, "block", "inner", "set_id")
        .filter("reach >= target.size")
        .selectExpr("set_id AS node", "target.leader AS other")
    )


def _get_representative_texts(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each ``set_id`` with the ``text`` of its first document."""
    texts = documents.select(*DOCUMENT_KEY, "row.text")
    joined = join_annotations(texts, sets.select("first.*", "set_id"), "inner")
    return joined.dropDuplicates(DOCUMENT_KEY).select("set_id", "text")
