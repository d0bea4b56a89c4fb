"""Bloom filters for pruning rows by key before a shuffle.

The filter is stored as a DataFrame: each key sets a few ``bits`` in one ``word``. False positives
are possible but false negatives are not, so an exact check always follows. The row count is
bounded, so the filter can always be broadcast. Beyond roughly ten million keys, the rising false
positive rate affects performance but not correctness.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import is_small, join_lookup
from closebook.sources.scratch import materialize

# Maximum rows in a Bloom filter. At two longs per row, this reaches the broadcast limit.
WORDS = 2**21

_BITS_PER_KEY = 4


def build_bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on ``key``. It can only be applied to columns of the same type."""
    return _bloom_filter_from_hashes(keys, F.xxhash64(key))


def apply_bloom_filter(rows: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Return rows whose key might be in the Bloom filter."""
    return _with_bloom_match(rows, key, bloom_filter).filter("_caught").drop("_caught")


def find_duplicate_candidates(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows with duplicate keys, plus a few false positives. Only hashes are shuffled."""
    duplicate_hashes = (
        rows.groupBy(F.xxhash64(key).alias("hash")).count().filter("count > 1")
    )
    return apply_bloom_filter(
        rows, key, _bloom_filter_from_hashes(duplicate_hashes, F.col("hash"))
    )


def bloom_filter_join(
    rows: DataFrame,
    keys: DataFrame,
    spread_by: Column | str | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run an inner :func:`join_lookup` against a single column that most rows match exactly once.

    Such a join leaves most rows unchanged, so a Bloom filter is built from the missing and
    duplicate keys. Only rows that match the filter need a lookup, against the few keys that also
    match it. The rows are shuffled only if those keys are still too many to broadcast.
    """
    (key,) = keys.columns
    origin = rows if origin is None else origin
    if not (is_small(keys) or is_small(origin)):
        lookup_keys = keys.dropna().withColumn("matches", F.lit(1))
        probe_keys = origin.select(key, F.lit(0).alias("matches"))
        counts = (
            lookup_keys.union(probe_keys)
            .groupBy(key)
            .agg(F.sum("matches").alias("matches"))
        )
        bloom_filter = materialize(
            build_bloom_filter(counts.filter("matches != 1"), key)
        )
        candidate_keys = materialize(apply_bloom_filter(lookup_keys, key, bloom_filter))
        if is_small(candidate_keys):
            joined = join_lookup(
                _with_bloom_match(rows, key, bloom_filter), candidate_keys, key
            )
            return joined.filter("NOT _caught OR matches = 1").select(rows.columns)
    return join_lookup(rows, keys, key, "inner", spread_by, origin).select(rows.columns)


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return F.pmod(key_hash, F.lit(WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _bloom_filter_from_hashes(rows: DataFrame, key_hash: Column) -> DataFrame:
    index, mask = _word_index_and_mask(key_hash)
    return rows.groupBy(index.alias("word")).agg(F.bit_or(mask).alias("bits"))


def _with_bloom_match(rows: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    index, mask = _word_index_and_mask(F.xxhash64(key))
    joined = rows.join(
        F.broadcast(bloom_filter.toDF("_word", "_bits")),
        index == F.col("_word"),
        "left",
    )
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.withColumn("_caught", might_contain).drop("_word", "_bits")
