"""Segment index keys and substring probes for an edit-distance join between lines.

By the pigeonhole principle, at least one of any ``max_edits + 1`` disjoint segments of a line is
left unedited. Even partitioning needs only a few probes. Rare segments need more, but distinguish
lines generated from the same template, whose even segments are mostly identical.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.corpus import repartition_evenly
from closebook.operators.joins import salted_join
from closebook.sources.scratch import materialize

# Divisors of the even segment width that give the candidate widths for rare segments.
_GRANULARITIES = (3, 8, 24)
_MIN_SEGMENT_WIDTH = 3


def even_partition_probes(
    line: Column, length: Column, max_edits: int, min_chars: int
) -> Column:
    """Return a line's probes as (``key``, ``is_segment``), flagging its own index entries.

    Some segment i is unedited, with at most i edits before it and ``max_edits - i`` after it. Each
    segment is positioned from the nearer end of the line, so the smaller count bounds its shift.
    """

    def build_class_probes(length_class: Column) -> Column:
        width = _even_segment_width(length_class, max_edits)
        is_own_class = length_class == _length_class(length)
        probes = []
        for edits_before in range(max_edits + 1):
            edits_after = max_edits - edits_before
            start = (
                edits_before * width
                if edits_before <= edits_after
                else length - (edits_after + 1) * width
            )
            for shift in range(
                -min(edits_before, edits_after), min(edits_before, edits_after) + 1
            ):
                substring = F.substring(line, start + (shift + 1), width)
                key = F.xxhash64(length_class, F.lit(edits_before), substring)
                is_segment = F.lit(False) if shift else is_own_class
                probes.append(
                    F.struct(key.alias("key"), is_segment.alias("is_segment"))
                )
        return F.array(*probes)

    length_classes = _length_classes_within(length, max_edits, min_chars)
    return F.when(
        length >= min_chars, F.flatten(F.transform(length_classes, build_class_probes))
    )


def select_rare_segments(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the ``slot`` and ``key`` of the rarest segments of each (``line_id``, ``text``) row.

    All segments of a line use the same width, chosen to minimise their total frequency.
    """
    slots = _explode_slots(lines, max_edits, min_chars, reach=0)
    candidates = materialize(
        slots.select("line_id", "width", "slot", _segment_key_at(F.col("start")))
    )
    key_counts = (
        candidates.groupBy("key").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    with_counts = salted_join(
        candidates, key_counts.hint("shuffle_hash"), "key", "left", "line_id"
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("uses", "slot", "key")))
    total_frequency = F.aggregate(
        "rarest.uses", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        repartition_evenly(with_counts, "line_id")
        .fillna({"uses": 1})
        .groupBy("line_id", "width")
        .agg(F.slice(by_frequency, 1, max_edits + 1).alias("rarest"))
        .groupBy("line_id")
        .agg(
            F.min_by("rarest", F.struct(total_frequency, -F.col("width"))).alias(
                "chosen"
            )
        )
        .select("line_id", F.inline("chosen"))
        .drop("uses")
    )


def build_rare_segment_probes(
    lines: DataFrame, segments: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each ``line_id`` with every ``key`` a matching line could have in ``segments``."""
    # Safe to broadcast for any number of lines: there are only 119 length classes, and each has
    # under 100 slots per even segment.
    used_slots = F.broadcast(segments.select("slot").distinct())
    start = F.col("start")
    positions = F.sequence(F.greatest(start - max_edits, F.lit(0)), start + max_edits)
    return (
        _explode_slots(lines, max_edits, min_chars, reach=max_edits)
        .join(used_slots, "slot", "left_semi")
        .withColumn("place", F.explode(positions))
        .select("line_id", _segment_key_at(F.col("place")))
    )


def _explode_slots(
    lines: DataFrame, max_edits: int, min_chars: int, reach: int
) -> DataFrame:
    """Explode each line into every ``slot`` (class, width, start) possible within ``reach`` edits."""
    length = F.col("length")
    even_width = _even_segment_width(F.col("length_class"), max_edits)
    min_width = F.least(even_width, F.lit(_MIN_SEGMENT_WIDTH))
    widths = [
        F.greatest((even_width / divisor).cast("int"), min_width)
        for divisor in _GRANULARITIES
    ]
    return (
        repartition_evenly(lines.withColumn("length", F.length("text")), "line_id")
        .withColumn(
            "length_class", F.explode(_length_classes_within(length, reach, min_chars))
        )
        .withColumn("width", F.explode(F.array_distinct(F.array(*widths))))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), length + (reach - 1), "width"))
        )
        .withColumn("slot", F.xxhash64("length_class", "width", "start"))
    )


def _segment_key_at(position: Column) -> Column:
    """Hash the slot and the segment at ``position``. A truncated segment matches only at a line end."""
    return F.xxhash64("slot", F.substring("text", position + 1, F.col("width"))).alias(
        "key"
    )


def _even_segment_width(length_class: Column, max_edits: int) -> Column:
    return (length_class / (max_edits + 1)).cast("int")


def _length_classes_within(length: Column, reach: int, min_chars: int) -> Column:
    lengths = F.sequence(F.greatest(length - reach, F.lit(min_chars)), length + reach)
    return F.array_distinct(F.transform(lengths, _length_class))


def _length_class(length: Column) -> Column:
    """Round a length down to its three most significant bits."""
    low_bits = F.greatest(F.length(F.bin(length)) - 3, F.lit(0))
    return F.call_function(
        "shiftleft", F.call_function("shiftright", length, low_bits), low_bits
    )
