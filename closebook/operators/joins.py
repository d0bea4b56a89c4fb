"""Join strategies for large tables and skewed keys.

Size estimates and samples affect only the execution strategy, never the result.
"""

import math
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum total source file size for a DataFrame to be broadcast.
BROADCAST_BYTES = 32 * 2**20

# A key is salted when its rows exceed this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.5

# Input bytes sampled per shuffle partition to detect hot keys.
_SAMPLE_BYTES = 16 * 2**10

# Minimum number of sampled rows needed to estimate a key's frequency.
_MIN_SAMPLED_ROWS = 10

_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources. Unknown sizes are treated as very large."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Check whether a DataFrame's sources fit the broadcast threshold, without running a job.

    This sums the sizes of the scanned files. Spark's output size estimate also accounts for filters
    and column pruning, which is unreliable. A source of unknown size is never considered small.
    """
    return estimate_scan_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup table (rates, accounts, codes), falling back to a shuffle if too large.

    These tables have so few keys that shuffling the ledger by them would leave most of a cluster
    idle. The hint is explicit because many clusters disable automatic broadcast joins.
    """
    return F.broadcast(lookup) if is_small(lookup) else lookup


def prefilter_by_batch_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``target`` for a join with ``batch``, keeping at least the rows with matching keys.

    A daily batch is tiny compared with its target table, so a broadcast semi join during the scan
    avoids shuffling the whole table. No filter is applied if the table is small or the batch large.
    """
    if is_small(target) or not is_small(batch):
        return target
    return target.join(F.broadcast(batch.select(key).distinct()), key, "left_semi")


def hot_keys(rows: DataFrame, key: str) -> dict:
    """Map each skewed key value, including null, to the number of salt buckets it needs.

    Hot keys are detected by sampling and cached per DataFrame. The shuffle partition count bounds
    how many are returned.
    """
    num_partitions = get_shuffle_partitions(rows)
    cache = _hot_key_cache.setdefault(rows, {})
    if (key, num_partitions) not in cache:
        fraction = min(
            1.0, _SAMPLE_BYTES * num_partitions / max(estimate_scan_bytes(rows), 1)
        )
        sample = rows.sample(fraction, seed=1).select(key)
        counts = sample.rollup(key).agg(
            F.count("*").alias("size"), F.grouping(key).alias("is_all")
        )
        max_buckets = math.ceil(num_partitions / HOT_PARTITION_SHARE)
        top_counts = counts.orderBy(F.desc("is_all"), F.desc("size")).take(
            1 + max_buckets
        )
        cache[key, num_partitions] = {
            row[key]: math.ceil(max_buckets * row.size / top_counts[0].size)
            for row in top_counts[1:]
            if row.size >= _MIN_SAMPLED_ROWS
            and max_buckets * row.size > top_counts[0].size
        }
    return cache[key, num_partitions]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    spread_by: Column | str | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting hot keys to distribute them across tasks.

    The join reads each side once and replicates only the lookup rows for hot keys. Adaptive query
    execution handles milder skew. It cannot handle all skew because it measures partitions in
    compressed bytes, and duplicate rows compress to almost nothing.

    The salt is derived from a hash of ``spread_by``. It defaults to the input partition id, which
    needs no column but blocks predicate pushdown through the join. If ``rows`` is expensive to
    compute, pass the join key's source table as ``origin`` to sample that instead.
    """
    buckets_by_key = hot_keys(rows if origin is None else origin, key)
    if not buckets_by_key:
        return rows.join(lookup, key, how)

    hot_values = [value for value in buckets_by_key if value is not None]
    num_buckets = F.lit(1)
    if hot_values:
        key_array = F.lit(hot_values).cast(
            f"array<{rows.schema[key].dataType.simpleString()}>"
        )
        bucket_map = F.map_from_arrays(
            key_array, F.lit([buckets_by_key[value] for value in hot_values])
        )
        num_buckets = F.when(
            F.col(key).isin(hot_values), bucket_map[F.col(key)]
        ).otherwise(1)
    salt_source = F.spark_partition_id() if spread_by is None else F.hash(spread_by)
    salt = F.pmod(
        salt_source,
        F.when(F.isnull(key), buckets_by_key.get(None, 1)).otherwise(num_buckets),
    )
    lookup_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted = rows.withColumn("_salt", salt)
    return salted.join(
        lookup.withColumn("_salt", lookup_salts), [key, "_salt"], how
    ).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    spread_by: Column | str | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a lookup that grows with the input, such as journals or customers.

    A small lookup is broadcast. A large lookup is prefiltered by join key if the input is small.
    Otherwise this falls back to :func:`salted_join`.
    """
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    origin = rows if origin is None else origin
    if is_small(origin):
        return rows.join(prefilter_by_batch_keys(lookup, origin, key), key, how)
    return salted_join(rows, lookup, key, how, spread_by, origin)
