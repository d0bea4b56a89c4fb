"""Near-duplicate line removal by edit distance, using only built-in Spark functions.

Each line is indexed by ``max_edits + 1`` disjoint segments. The edits cannot affect all of them, so
any near duplicate contains one segment close to its original position. Each line probes the index
with those few substrings, for each length class that a match can have. See Li, Deng, Wang and Feng,
"Pass-Join: A Partition-based Method for Similarity Joins", VLDB 2011.

Exact duplicates are removed first by an aggregation, and the index holds only hashes. Text is
fetched only for candidate lines, which share an index key with another line. One earlier match is
enough to mark a duplicate, so a semi join is used and pairs are never produced. Lines with a hot
key are indexed again by their rarest segments (:mod:`~closebook.llm.segments`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.corpus import (
    DOCUMENT_KEY,
    WORD_CHARACTER,
    repartition_evenly,
    wrap_with_document_key,
    let,
    text_or_empty,
    unwrap_documents,
    join_annotations,
    working_tables,
)
from closebook.llm.edit_distance import (
    MAX_EDITS,
    bounded_levenshtein,
    letter_parity_mask,
)
from closebook.llm.segments import (
    even_partition_probes,
    build_rare_segment_probes,
    select_rare_segments,
)
from closebook.operators.joins import salted_join
from closebook.sources.scratch import materialize

# Each segment's posting list is hash-partitioned into tiles of about this many lines.
TILE_LINES = 128

# A key with more tiles than this is a hot key: scanning them all costs more than a second index.
CROWD_TILES = 8

_POSITION_COLUMNS = [*DOCUMENT_KEY, "line_number"]


def dedupe_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Remove every line that is within ``max_edits`` edits of an earlier line in the input.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position. Lines
    shorter than ``min_chars`` code points must match exactly, because a few edits can turn any
    short line into another. Lines with no words are always kept.

    Every row is returned with its updated ``text`` and with ``removed_lines``, the zero-based
    numbers of the removed lines, which overwrites any column of that name. Null text stays null.
    Texts that share an id are ordered by hash; rows with the same id and text are treated as one
    document and get the same result.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_chars <= max_edits:
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_EDITS}, and below min_chars."
        )
    documents = wrap_with_document_key(docs)
    with working_tables(docs.sparkSession) as persist:
        first_occurrences = materialize(
            _get_first_occurrences(documents, max_edits, min_chars)
        )
        candidates = materialize(
            _with_texts(_find_candidate_lines(first_occurrences), documents)
        )
        near_duplicates = _find_near_duplicates(candidates, max_edits, min_chars)
        unique_lines = first_occurrences.join(near_duplicates, "line_id", "left_anti")
        kept_line_numbers = persist(
            unique_lines.groupBy(DOCUMENT_KEY).agg(
                F.collect_list("line_number").alias("kept")
            )
        )
    return _rewrite_documents(join_annotations(documents, kept_line_numbers))


def _split_lines() -> Column:
    return F.split(text_or_empty("row.text"), "\n")


def _get_first_occurrences(
    documents: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the first position of each distinct line, with a ``line_id`` and its ``probes``."""
    line = F.col("line")
    lines = documents.select(
        *DOCUMENT_KEY, F.posexplode(_split_lines()).alias("line_number", "line")
    )
    probes = let(
        F.length(line),
        lambda length: even_partition_probes(line, length, max_edits, min_chars),
    )
    hashed_lines = lines.filter(line.rlike(WORD_CHARACTER)).select(
        F.xxhash64(line).alias("digest"),
        F.xxhash64(F.lit(1), line).alias("second_digest"),
        F.struct(*_POSITION_COLUMNS).alias("place"),
        probes.alias("probes"),
    )
    return (
        hashed_lines.groupBy("digest", "second_digest")
        .agg(F.min("place").alias("place"), F.any_value("probes").alias("probes"))
        .select(F.monotonically_increasing_id().alias("line_id"), "place.*", "probes")
    )


def _tile_count() -> Column:
    return F.ceil(F.count("*") / TILE_LINES).alias("tiles")


def _find_candidate_lines(first_occurrences: DataFrame) -> DataFrame:
    """Return the lines on either side of an index match, with their ``hits`` and tile counts."""
    probes = first_occurrences.select("line_id", F.inline("probes"))
    index = (
        probes.filter("is_segment")
        .groupBy("key")
        .agg(F.min("line_id").alias("member"), _tile_count())
    )
    hits = salted_join(probes, index.hint("shuffle_hash"), "key", "inner", "line_id")
    # All other lines in a posting list match its representative member, so both sides are covered.
    match_sides = F.array(
        F.struct("line_id", "is_segment"),
        F.struct(F.col("member").alias("line_id"), F.lit(True).alias("is_segment")),
    )
    return (
        hits.filter("line_id != member")
        .select("key", "tiles", F.inline(match_sides))
        .groupBy("line_id")
        .agg(F.collect_set(F.struct("key", "tiles", "is_segment")).alias("hits"))
        .join(first_occurrences.select("line_id", *_POSITION_COLUMNS), "line_id")
    )


def _with_texts(lines: DataFrame, documents: DataFrame) -> DataFrame:
    lines_by_document = lines.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.struct("line_number", "line_id", "hits")).alias("wanted")
    )

    def attach_text(texts: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: entry.withField("line", texts[entry.line_number])
        )

    joined = join_annotations(
        documents.select(*DOCUMENT_KEY, "row"), lines_by_document, "inner"
    )
    line = F.col("line")
    features = F.struct(
        F.struct(*_POSITION_COLUMNS).alias("place"),
        F.length(line).alias("length"),
        letter_parity_mask(line).alias("parities"),
        line.alias("text"),
    )
    lines_with_text = joined.select(
        *DOCUMENT_KEY, F.inline(let(_split_lines(), attach_text))
    )
    return lines_with_text.dropDuplicates(["line_id"]).select(
        "line_id", "hits", features.alias("line")
    )


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the ``line_id`` of each line within ``max_edits`` edits of an earlier line.

    Each line is first compared with the earliest line of each posting list, which resolves a large
    cluster of near duplicates in linear time. Only unresolved lines scan all tiles of their posting
    lists, each tile in its own task, or bypass a hot key through the rare-segment index.
    """
    assigned_tile = F.pmod(F.xxhash64("line_id"), "tiles").alias("tile")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    probes = candidates.select("line_id", "line", F.inline("hits"))
    index = probes.filter("is_segment").drop("is_segment")

    earliest_lines = index.groupBy("key", "tiles").agg(F.min("line").alias("line"))
    confirmed_duplicates = materialize(
        _matching(
            probes.select("*", assigned_tile),
            earliest_lines.select("*", all_tiles),
            max_edits,
        )
    )
    unresolved = candidates.join(confirmed_duplicates, "line_id", "left_anti")
    if not _filter_hot_key_lines(candidates).isEmpty():
        segments = materialize(
            select_rare_segments(
                _filter_hot_key_lines(candidates), max_edits, min_chars
            )
        )
        tile_counts = materialize(segments.groupBy("key").agg(_tile_count())).hint(
            "shuffle_hash"
        )
        rare_entries = salted_join(
            segments.drop("slot"), tile_counts, "key", "inner", "line_id"
        )
        index = index.unionByName(rare_entries.join(candidates.drop("hits"), "line_id"))
        rare_probes = build_rare_segment_probes(
            _filter_hot_key_lines(unresolved), segments, max_edits, min_chars
        )
        unresolved = _reroute_hot_keys(
            unresolved, salted_join(rare_probes, tile_counts, "key", "inner", "line_id")
        )

    tile_probes = unresolved.select("line_id", "line", F.inline("hits")).select(
        "*", all_tiles
    )
    return confirmed_duplicates.union(
        _matching(
            repartition_evenly(tile_probes, "key", "tile"),
            index.select("*", assigned_tile),
            max_edits,
        )
    )


def _is_hot_key(hit: Column) -> Column:
    return hit.tiles > CROWD_TILES


def _filter_hot_key_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.exists("hits", _is_hot_key)).select("line_id", "line.text")


def _reroute_hot_keys(lines: DataFrame, rare_hits: DataFrame) -> DataFrame:
    """Replace each line's hot-key hits with its rare-segment hits if those have fewer tiles.

    Every line under a hot key is in both indexes, so either index finds all matches among them.
    """

    def sum_tiles(hits: Column) -> Column:
        return F.aggregate(
            hits, F.lit(0).cast("bigint"), lambda acc, hit: acc + hit.tiles
        )

    rare_hit = F.struct("key", "tiles", F.lit(False).alias("is_segment"))
    rare_hits_by_line = materialize(
        rare_hits.groupBy("line_id").agg(F.collect_set(rare_hit).alias("detour"))
    )
    hot_hits = F.filter("hits", _is_hot_key)
    alternate_hits = F.col("detour")
    rerouted_hits = F.concat(F.array_except("hits", hot_hits), alternate_hits)
    hits = F.when(
        sum_tiles(alternate_hits) < sum_tiles(hot_hits), rerouted_hits
    ).otherwise(F.col("hits"))
    return lines.join(rare_hits_by_line, "line_id", "left").select(
        "line_id", "line", hits.alias("hits")
    )


def _matching(probes: DataFrame, index: DataFrame, max_edits: int) -> DataFrame:
    index = index.selectExpr(
        "key AS index_key", "tile AS index_tile", "line AS earlier"
    )
    line, earlier = F.col("line"), F.col("earlier")
    length_diff = F.abs(line.length - earlier.length)
    join_condition = (
        F.expr("key = index_key AND tile = index_tile")
        & (length_diff <= max_edits)
        & (
            F.bit_count(line.parities.bitwiseXOR(earlier.parities))
            <= 2 * max_edits - length_diff
        )
        & (earlier.place < line.place)
        & (bounded_levenshtein(line.text, earlier.text, max_edits) <= max_edits)
    )
    return probes.join(index, join_condition, "left_semi").select("line_id")


def _rewrite_documents(documents: DataFrame) -> DataFrame:
    def remove_duplicate_lines(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)
        indices_with_words = F.filter(indices, lambda i: lines[i].rlike(WORD_CHARACTER))

        def rebuild_text(removed_indices: Column) -> Column:
            kept_lines = F.transform(
                F.array_except(indices, removed_indices), lambda i: lines[i]
            )
            return F.struct(
                F.array_join(kept_lines, "\n").alias("text"),
                removed_indices.alias("removed"),
            )

        return let(
            F.array_except(indices_with_words, F.coalesce("kept", F.array())),
            rebuild_text,
        )

    # Unlike a projection, a generator is never inlined into downstream filters and columns.
    rewritten = documents.select(
        "row", F.inline(F.array(let(_split_lines(), remove_duplicate_lines)))
    )
    text = F.when(F.isnotnull("row.text"), F.col("text"))
    return unwrap_documents(rewritten, text=text, removed_lines=F.col("removed"))
