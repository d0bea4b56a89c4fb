"""Deduplication and anti-join helpers for merging incoming rows into keyed tables."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import prefilter_by_batch_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of the given columns are null."""
    return df.filter(" OR ".join(f"{column} IS NOT NULL" for column in columns))


def dedupe_first_wins(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row according to ``order_by``."""
    return _pick_per_key(df, key, order_by, F.min_by)


def dedupe_last_wins(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row according to ``order_by``."""
    return _pick_per_key(df, key, order_by, F.max_by)


def _pick_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], agg_fn: Callable
) -> DataFrame:
    # Unlike a window, an aggregate combines a hot key's duplicates before the shuffle.
    payload = F.struct(*(column for column in df.columns if column != key))
    deduped = df.groupBy(key).agg(agg_fn(payload, F.struct(*order_by)).alias("_row"))
    return deduped.selectExpr(
        *(key if name == key else f"_row.{name}" for name in df.columns)
    )


def unseen_keys(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return incoming rows whose key does not exist in ``stored``."""
    return incoming.join(
        prefilter_by_batch_keys(stored.select(key), incoming, key), key, "left_anti"
    )


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return incoming rows with no match in ``stored`` on ``columns``, using null-safe equality."""
    condition = " AND ".join(f"incoming.{name} <=> stored.{name}" for name in columns)
    return incoming.alias("incoming").join(
        stored.alias("stored"), F.expr(condition), "left_anti"
    )
