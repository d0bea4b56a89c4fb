"""Exact similarity join within each family (connected component) of candidate sets, at any size.

Each family is partitioned into tiles, and each pair of tiles is joined independently. That would
take quadratic time for a large family of near-duplicates, so its sets are first compared with the
family's centre: the shingles present in most of them. Sets close enough to the centre form the core.
They provably all link with each other, so their links are counted without pairwise comparison. Only
the non-core sets (``rim_tiles``) are joined against the other tiles.

The choice of centre affects performance only, never which sets are linked.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.shingles import (
    is_near_centre,
    majority_shingles,
    shingle_sets,
    find_similar_sets,
)
from closebook.operators.joins import salted_join, get_shuffle_partitions
from closebook.sources.scratch import materialize

# Approximate maximum number of sets and shingles per tile.
TILE_SETS = 4096
TILE_SHINGLES = 500_000

# Families are split further to increase parallelism, down to this many sets per tile.
MIN_TILE_SIZE = 64

# Families larger than CROWD_SETS get a centre, computed from up to CENTRE_SAMPLE_SIZE sampled sets.
CROWD_SETS = 256
CENTRE_SAMPLE_SIZE = 9


def join_families(
    sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Run the exact similarity join within each family.

    ``sets`` has one row per ``set_id``, with its ``family``, ``n_shingles`` and ``copies``.
    ``texts`` maps each ``set_id`` to its ``text``.

    Returns rows of ``set_id``, a partial ``links`` count and a ``root`` the set is connected to.
    Summing ``links`` for a set gives the total ``copies`` of the other sets it links with.
    """
    core = materialize(_find_core_sets(sets, texts, shingle_words, percent))
    flagged = sets.join(core.selectExpr("set_id", "true AS in_core"), "set_id", "left")
    tiled = _assign_tiles(materialize(flagged.fillna({"in_core": False})))
    tile_links = _join_tiles(_with_texts(tiled, texts), shingle_words, percent)
    return tile_links.unionByName(_count_core_links(core))


def _with_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(sets.hint("shuffle_hash"), "set_id")


def _tile_count(sets: DataFrame, condition: Column) -> Column:
    """Build an aggregate for the number of tiles needed by a family's sets matching ``condition``."""
    tiles_for_parallelism = math.isqrt(2 * get_shuffle_partitions(sets))
    return F.greatest(
        F.ceil(F.count_if(condition) / TILE_SETS),
        F.ceil(F.sum(F.when(condition, F.col("n_shingles"))) / TILE_SHINGLES),
        F.least(
            F.ceil(F.count_if(condition) / MIN_TILE_SIZE), F.lit(tiles_for_parallelism)
        ),
    )


def _find_core_sets(
    sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the sets near the centre of each large family.

    The sampled sets are replicated to every tile, so all tiles compute the same centre.
    """
    set_id = F.col("set_id")
    sample_ids = [
        F.min(F.when(F.pmod(set_id, CENTRE_SAMPLE_SIZE) == bucket, set_id))
        for bucket in range(CENTRE_SAMPLE_SIZE)
    ]
    large_families = (
        sets.groupBy("family")
        .agg(
            F.count("*").alias("size"),
            _tile_count(sets, F.lit(True)).alias("tiles"),
            F.array_compact(F.array(*sample_ids)).alias("voters"),
        )
        .filter(F.col("size") > CROWD_SETS)
    )
    members = salted_join(sets, large_families, "family", "inner", "set_id").selectExpr(
        "family",
        "set_id",
        "copies",
        "tiles",
        "pmod(set_id, tiles) AS home",
        "array_contains(voters, set_id) AS is_voter",
    )
    target_tiles = F.expr("if(is_voter, sequence(0, tiles - 1), array(home))")
    replicated = _with_texts(members, texts).withColumn("tile", F.explode(target_tiles))

    def filter_core_sets(table: pa.Table) -> pa.Table:
        tile_sets = shingle_sets(table["text"].combine_chunks(), shingle_words)
        centre = majority_shingles(
            [tile_sets[idx] for idx in np.flatnonzero(table["is_voter"])]
        )
        is_core = np.array(
            [is_near_centre(shingles, centre, percent) for shingles in tile_sets]
        )
        in_primary_tile = table["home"].to_numpy() == table["tile"].to_numpy()
        return table.select(["family", "set_id", "copies"]).filter(
            is_core & in_primary_tile
        )

    schema = "family bigint, set_id bigint, copies bigint"
    return replicated.groupBy("family", "tile").applyInArrow(filter_core_sets, schema)


def _count_core_links(core: DataFrame) -> DataFrame:
    totals = core.groupBy("family").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("size")
    )
    return salted_join(core, totals, "family", "inner", "set_id").selectExpr(
        "set_id", "root", "size - copies AS links"
    )


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Assign each set a ``tile``, numbering non-core tiles first.

    Each set must be compared against the first ``partners`` tiles of its family.
    """
    tile_counts = sets.groupBy("family").agg(
        _tile_count(sets, ~F.col("in_core")).alias("rim_tiles"),
        _tile_count(sets, F.col("in_core")).alias("core_tiles"),
    )
    families_to_compare = tile_counts.filter("rim_tiles > 0")
    return salted_join(
        sets, families_to_compare, "family", "inner", "set_id"
    ).selectExpr(
        "family",
        "set_id",
        "copies",
        "if(in_core, rim_tiles + pmod(set_id, core_tiles), pmod(set_id, rim_tiles)) AS tile",
        "if(in_core, rim_tiles, rim_tiles + core_tiles) AS partners",
    )


def _join_tiles(tiled: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Join tile pairs, returning each set's ``links`` count and connected ``root`` per pair."""
    replicated = tiled.withColumn(
        "partner", F.explode(F.expr("sequence(0, partners - 1)"))
    ).selectExpr(
        "family",
        "least(tile, partner) AS lower_tile",
        "greatest(tile, partner) AS upper_tile",
        "tile <= partner AS is_probe",
        "tile >= partner AS is_indexed",
        "set_id",
        "copies",
        "text",
    )

    def join_tile_pair(table: pa.Table) -> pa.Table:
        sets = shingle_sets(table["text"].combine_chunks(), shingle_words)
        probe_rows, indexed_rows = (
            np.flatnonzero(table[name]) for name in ("is_probe", "is_indexed")
        )
        set_ids = table["set_id"].to_numpy()
        copies = table["copies"].to_numpy()
        roots = np.arange(len(table))
        link_counts = np.zeros(len(table), np.int64)
        if len(probe_rows) and len(indexed_rows):
            join_sides = [
                [sets[idx] for idx in side] for side in (probe_rows, indexed_rows)
            ]
            for probe_idx, matches in find_similar_sets(*join_sides, percent):
                probe_row = probe_rows[probe_idx]
                matched_rows = indexed_rows[matches]
                if len(probe_rows) == len(table):
                    matched_rows = matched_rows[matched_rows > probe_row]
                link_counts[probe_row] += copies[matched_rows].sum()
                link_counts[matched_rows] += copies[probe_row]
                should_merge = np.zeros(len(table), bool)
                should_merge[roots[matched_rows]] = True
                roots[should_merge[roots]] = roots[probe_row]
        result = pa.table(
            {"set_id": set_ids, "root": set_ids[roots], "links": link_counts}
        )
        return result.filter(link_counts > 0)

    tile_pairs = replicated.groupBy("family", "lower_tile", "upper_tile")
    return tile_pairs.applyInArrow(
        join_tile_pair, "set_id bigint, root bigint, links bigint"
    )
