"""Helpers for training on deduplicated, frequency-weighted samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.sources.scratch import materialize

_PATTERNS_PER_TASK = 200_000


def count_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, each with its row count as ``weight``.

    A weighted fit on the result equals a fit on the original rows, but the cost per iteration does
    not grow with the ledger. Partitioning and sort order depend only on the values, so a seeded
    fit is reproducible regardless of the input file layout.
    """
    patterns = materialize(df.groupBy(*columns).agg(F.count("*").alias("weight")))
    num_partitions = patterns.count() // _PATTERNS_PER_TASK + 1
    return patterns.repartition(num_partitions, *columns).sortWithinPartitions(*columns)


def categorical_exprs(expressions: dict[str, str]) -> list[str]:
    """Return aliased SQL that casts each expression to string, with null as its own category."""
    return [
        f"coalesce('=' || string({sql}), '') AS {name}"
        for name, sql in expressions.items()
    ]
