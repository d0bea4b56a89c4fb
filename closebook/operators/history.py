"""Build SCD Type 2 history (numbered versions with validity periods) from observed states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.sources.scratch import materialize


def build_version_history(
    observations: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    order_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Return one row per key and version, starting a new version when a tracked column changes.

    ``order_cols`` must sort each key's observations without ties (nulls first). ``time_col`` is one
    of those columns and may be null only in a key's first observation. A key may span many range
    partitions: changes are detected within each partition, then reconciled at the boundaries.
    """
    states = observations.select(
        key, *order_cols, F.struct(*tracked_cols).alias("state")
    )
    # Spark picks range boundaries by sampling. Materialize so all readers see the same partitions.
    partitioned = materialize(
        states.repartitionByRange(key, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    window = Window.partitionBy(key, "slice").orderBy(*order_cols)
    changes = (
        partitioned.withColumn(
            "repeats", F.col("state").eqNullSafe(F.lag("state").over(window))
        )
        .filter("NOT repeats")
        .withColumns(
            {
                "place": F.row_number().over(window),
                "next_time": F.lead(time_col).over(window),
            }
        )
    )
    versions = changes.join(
        _compute_slice_boundaries(changes, key, time_col), [key, "slice"]
    ).filter("place > carried")
    return versions.selectExpr(
        key,
        "cast(versions_before + place - carried AS int) AS version",
        "state.*",
        f"{time_col} AS valid_from",
        "coalesce(next_time, later_time) AS valid_to",
        "coalesce(next_time, later_time) IS NULL AS is_current",
    )


def _compute_slice_boundaries(changes: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute the metadata needed to merge a key's versions across slices (range partitions).

    ``carried`` is 1 if the slice's first state equals the previous slice's last state,
    ``versions_before`` counts the versions in earlier slices, and ``later_time`` is the start of
    the first version in a later slice.
    """
    slices = changes.groupBy(key, "slice").agg(
        F.expr("count(*) AS size"),
        F.expr("min_by(state, place) AS opening"),
        F.expr("max_by(state, place) AS closing"),
        F.expr(f"min_by({time_col}, place) AS first_time"),
        F.expr("min_by(next_time, place) AS second_time"),
    )
    window = Window.partitionBy(key).orderBy("slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = preceding.orderBy(F.desc("slice"))
    is_continuation = (
        F.col("opening").eqNullSafe(F.lag("closing").over(window)).cast("int")
    )
    first_version_start = F.expr("if(carried = 1, second_time, first_time)")
    versions_before = F.coalesce(
        F.expr("sum(size - carried)").over(preceding), F.lit(0)
    )
    return slices.withColumn("carried", is_continuation).select(
        key,
        "slice",
        "carried",
        versions_before.alias("versions_before"),
        F.last(first_version_start, ignorenulls=True)
        .over(following)
        .alias("later_time"),
    )
