"""Exact medians for arbitrarily large groups.

Spark's built-in ``median`` collects a group's distinct values in one task. This module uses
iterative histogram refinement instead: each pass finds the bucket containing a group's median,
and the next subdivides only that bucket. A task never processes more than one histogram,
regardless of group size. Amounts in cents converge in two passes, and any set of doubles in at
most four.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.joins import broadcast_if_small
from closebook.sources.scratch import materialize

_CELLS_PER_DOUBLING = 256
_CELLS_PER_RANGE = 2**20

# Every non-zero double has a magnitude greater than 2**_MIN_EXPONENT.
_MIN_EXPONENT = -1075


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return each group's ``group_size`` and the median of its finite values as ``output_col``.

    Keys must not be null. Null values are skipped, and an even count averages the middle two.
    """
    keys = list(keys)
    values = df.select(*keys, value.alias("value")).filter("value IS NOT NULL")
    log_bucket = F.expr(f"""if(value = 0, 0, cast(
                sign(value) * (log2(abs(value)) - {_MIN_EXPONENT}) * {_CELLS_PER_DOUBLING}
            AS bigint))""")
    linear_bucket = F.expr(
        f"floor(try_divide(value - low, high - low) * {_CELLS_PER_RANGE})"
    )

    bounds = _find_median_bounds(values, keys, log_bucket)
    while not bounds.filter("NOT settled").isEmpty():
        # Clamping values to the current bounds does not change the median.
        clamped = values.join(broadcast_if_small(bounds), keys).withColumn(
            "value", F.expr("least(greatest(value, low), high)")
        )
        bounds = _find_median_bounds(clamped, keys, linear_bucket)
    median = F.expr("if(low = high, low, low / 2 + high / 2)")
    return bounds.select(*keys, "group_size", median.alias(output_col))


def _find_median_bounds(
    values: DataFrame, keys: list[str], bucket: Column
) -> DataFrame:
    """Return the ``low`` and ``high`` bounds that contain each group's middle values.

    ``settled`` is true once the bounds have converged to the middle values.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        values.groupBy(*keys, bucket.alias("cell"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "through": F.sum("size").over(group_window.orderBy("cell")),
                "group_size": F.sum("size").over(group_window),
            }
        )
    )
    median_buckets = histogram.filter(
        "group_size BETWEEN 2 * (through - size) AND 2 * through"
    )
    # With two buckets, the middle values are the max of the first and the min of the second.
    return materialize(
        median_buckets.groupBy(*keys, "group_size").agg(
            F.expr("least(max(low), min(high)) AS low"),
            F.expr("greatest(max(low), min(high)) AS high"),
            F.expr("min(high) <= max(low) AS settled"),
        )
    )
