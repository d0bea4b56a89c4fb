"""Distributed running totals for datasets too large for a single task.

An unpartitioned window sorts all rows in one task. This module instead sorts across the cluster
and splits the rows into small slices. Each slice is summed independently and offset by the total
of the preceding slices. Only one summary row per sorted partition is shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.money import to_fixed_point_weight
from closebook.operators.joins import broadcast_if_small
from closebook.sources.scratch import materialize

# Each slice contains at most 2**SLICE_BITS rows.
SLICE_BITS = 8

# Low bits of monotonically_increasing_id() used for the row offset; the rest are the partition ID.
_POSITION_BITS = 33


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order_by`` and assign an increasing ``slice`` ID to each small range of rows.

    Spark determines range partition boundaries by sampling, so the result is materialized to keep
    the slices consistent across reads.
    """
    slice_id = F.shiftright(F.monotonically_increasing_id(), SLICE_BITS)
    return materialize(df.orderBy(*order_by).withColumn("slice", slice_id))


def with_weights(sliced: DataFrame, amount_col: str) -> DataFrame:
    """Add ``weight``, a fixed-point integer proportional to a positive amount, for exact sums."""
    return sliced.withColumn("weight", to_fixed_point_weight(amount_col))


def with_running_total(
    sliced: DataFrame,
    order_by: Sequence[Column | str],
    amount_col: str,
    wanted_slices: Column | None = None,
) -> DataFrame:
    """Add a 1-based ``position``, an inclusive ``running_total`` and the ``grand_total``.

    ``sliced`` must come from :func:`assign_range_slices` with the same ``order_by``, which must
    have no ties. ``amount_col`` must have no nulls. Callers that need only a few points on the
    cumulative curve can prune slices with ``wanted_slices``, a predicate on ``grand_total`` and
    the running totals ``slice_start`` and ``slice_end``.
    """
    offsets = _slice_offsets(sliced, amount_col)
    if wanted_slices is not None:
        offsets = offsets.filter(wanted_slices)
    window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(broadcast_if_small(materialize(offsets)), "slice").select(
        *sliced.drop("slice").columns,
        (F.col("rows_before") + F.row_number().over(window)).alias("position"),
        (F.col("slice_start") + F.sum(amount_col).over(window)).alias("running_total"),
        "grand_total",
    )


def _slice_offsets(sliced: DataFrame, amount_col: str) -> DataFrame:
    """Compute each slice's row and amount offsets, first across partitions, then within them."""

    def exclusive_cumsum(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(window) - F.col(column)

    slice_totals = (
        sliced.groupBy("slice")
        .agg(F.count("*").alias("size"), F.sum(amount_col).alias("amount"))
        .withColumn("part", F.shiftright("slice", _POSITION_BITS - SLICE_BITS))
    )
    global_window = Window.orderBy("part")
    partition_offsets = (
        slice_totals.groupBy("part")
        .agg(F.sum("size").alias("size"), F.sum("amount").alias("amount"))
        .select(
            "part",
            exclusive_cumsum("size", global_window).alias("rows_before_part"),
            exclusive_cumsum("amount", global_window).alias("part_start"),
            F.sum("amount").over(Window.partitionBy()).alias("grand_total"),
        )
    )
    part_window = Window.partitionBy("part").orderBy("slice")
    slice_start = F.col("part_start") + exclusive_cumsum("amount", part_window)
    return slice_totals.join(partition_offsets, "part").select(
        "slice",
        (F.col("rows_before_part") + exclusive_cumsum("size", part_window)).alias(
            "rows_before"
        ),
        slice_start.alias("slice_start"),
        (slice_start + F.col("amount")).alias("slice_end"),
        "grand_total",
    )
