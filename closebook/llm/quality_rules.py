"""Quality rules with thresholds fitted per language and source.

Acceptable capitalization or word length differs between German and English, or between a forum and
a handbook. Each signal is therefore summarised in a quantile sketch per language and source, and a
document is rejected if it falls far outside its own group's quartiles.

A sketch counts values in geometrically growing buckets, so sketches merge by adding counts and the
result does not depend on partitioning. See Masson, Rim and Lee, "DDSketch", VLDB 2019. Counts are
partially aggregated before the shuffle, so skew towards one source adds no cost.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import (
    Words,
    mix64,
    is_run_start,
    run_sums,
    split_words,
    split_batches_by_text_size,
    window_hashes,
)
from closebook.llm.corpus import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    unwrap_documents,
    working_tables,
)
from closebook.operators.joins import join_lookup
from closebook.sources.scratch import materialize


class Rule(NamedTuple):
    """A SQL signal over the count columns, with settings to derive thresholds from quartiles."""

    signal: str
    least_spread: (
        float  # floor on the interquartile range (IQR) for low-variance groups
    )
    two_sided: bool = False


# Signals are smoothed with pseudocounts, so that a short text is not rejected for a single capital
# or duplicate line.
RULES = {
    "word_length": Rule("(word_chars + 50) / (n_words + 10)", 0.5, two_sided=True),
    "symbols": Rule("n_symbols / (word_chars + 100)", 0.008),
    "punctuation": Rule("n_punctuation / (word_chars + 100)", 0.015),
    "digits": Rule("n_digits / (word_chars + 100)", 0.06),
    "capitals": Rule("n_capitals / (word_chars + 100)", 0.025),
    "repeated_lines": Rule("n_dup_lines / (n_lines + 3)", 0.06),
    "repeated_words": Rule("n_repeat_words / (n_words + 20)", 0.03),
    "doubled_words": Rule("n_doubled_words / (n_words + 20)", 0.025),
}

# Counted within words. The patterns use Arrow's regex syntax.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_punctuation": r"[^\pL\pM\pN]",
    "n_digits": r"\pN",
    "n_capitals": r"\p{Lu}",
}
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
]
_REPEAT_WINDOW = 5

# Sketch buckets grow by this factor from the minimum value, bounding relative quantile error at 1%.
_BUCKET_GROWTH = 1.02
_MIN_SKETCH_VALUE = 1e-6

_GROUP_COLUMNS = ["lang", "source"]


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, text counts and ``base_failed`` flag.

    The base rule applies to every group: at least ten words, and no more than a fifth of them in
    repeated five-word windows. Null text is treated as empty.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_text_size(batches):
            passthrough = chunk.drop_columns("text")
            columns = dict(zip(passthrough.column_names, passthrough.columns))
            yield pa.record_batch(columns | _compute_text_counts(chunk["text"]))

    keyed_docs = wrap_with_document_key(docs).select(
        *DOCUMENT_KEY, "row.doc_id", "row.lang", "row.source", "row.text"
    )
    output_template = keyed_docs.drop("text").withColumns(
        dict.fromkeys(_COUNT_COLUMNS, F.lit(None).cast("bigint"))
    )
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return keyed_docs.mapInArrow(compute_metrics, output_template.schema).withColumn(
        "base_failed", base_failed
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Count the ``documents`` that pass the base rule, per group, ``rule`` and ``bucket``."""

    def bucketize(signal: str) -> Column:
        scaled = F.greatest(F.expr(signal) / _MIN_SKETCH_VALUE, F.lit(1.0))
        return (
            F.round(F.log(scaled) / math.log(_BUCKET_GROWTH))
            .cast("int")
            .alias("bucket")
        )

    rule_buckets = [
        F.struct(F.lit(name).alias("rule"), bucketize(rule.signal))
        for name, rule in RULES.items()
    ]
    return (
        metrics.filter(~F.col("base_failed"))
        .select(*_GROUP_COLUMNS, F.inline(F.array(*rule_buckets)))
        .groupBy(*_GROUP_COLUMNS, "rule", "bucket")
        .agg(F.count("*").alias("documents"))
    )


def merge_sketches(
    sketches: DataFrame, group_columns: list[str] = _GROUP_COLUMNS
) -> DataFrame:
    """Merge sketches by summing bucket counts, e.g. across batches or a language's sources."""
    return sketches.groupBy(*group_columns, "rule", "bucket").agg(
        F.sum("documents").alias("documents")
    )


def sketch_quartiles(
    sketches: DataFrame, group_columns: list[str] = _GROUP_COLUMNS
) -> DataFrame:
    """Return ``documents``, ``lower_quartile`` and ``upper_quartile`` per group and ``rule``."""

    def quantile(probability: float) -> Column:
        bucket = F.percentile("bucket", probability, F.col("documents"))
        return _MIN_SKETCH_VALUE * F.pow(F.lit(_BUCKET_GROWTH), bucket)

    return sketches.groupBy(*group_columns, "rule").agg(
        quantile(0.25).alias("lower_quartile"),
        quantile(0.75).alias("upper_quartile"),
        F.sum("documents").alias("documents"),
    )


def fit_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 6.0, min_documents: int = 30
) -> DataFrame:
    """Fit ``limits``, a map from each rule to ``low`` and ``high``, per ``lang`` and ``source``.

    The thresholds lie ``iqr_multiplier`` times the interquartile range outside the quartiles. A
    group with fewer than ``min_documents`` falls back to the thresholds of its language, and has
    none if the language is also too small.
    """

    def compute_thresholds(group_columns: list[str], name: str) -> DataFrame:
        rule = F.col("rule")
        lower = F.col("lower_quartile")
        upper = F.col("upper_quartile")
        min_iqrs = F.lit([spec.least_spread for spec in RULES.values()])
        min_iqr = F.map_from_arrays(F.lit(list(RULES)), min_iqrs)[rule]
        margin = iqr_multiplier * F.greatest(upper - lower, min_iqr)
        is_two_sided = rule.isin(
            [name for name, spec in RULES.items() if spec.two_sided]
        )
        low = F.when(is_two_sided, lower - margin).otherwise(0.0)
        entry = F.struct(
            rule, F.struct(low.alias("low"), (upper + margin).alias("high"))
        )
        return (
            sketch_quartiles(sketches, group_columns)
            .filter(F.col("documents") >= min_documents)
            .groupBy(_group_key(group_columns).alias(f"{name}_key"))
            .agg(F.map_from_entries(F.collect_list(entry)).alias(name))
        )

    groups = sketches.select(*_GROUP_COLUMNS).distinct()
    for group_columns, name in ((_GROUP_COLUMNS, "own"), (["lang"], "language")):
        groups = groups.withColumn(f"{name}_key", _group_key(group_columns))
        groups = join_lookup(
            groups,
            compute_thresholds(group_columns, name),
            f"{name}_key",
            spread_by="source",
        )
    return groups.select(*_GROUP_COLUMNS, F.coalesce("own", "language").alias("limits"))


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the rules that each document violates, and the ``kept`` flag."""

    def name_if_violated(name: str, rule: Rule) -> Column:
        bounds = F.col("limits")[name]
        is_within_bounds = F.expr(rule.signal).between(bounds.low, bounds.high)
        return F.when(F.col("base_failed"), None).when(~is_within_bounds, name)

    lookup = thresholds.select(_group_key(_GROUP_COLUMNS).alias("group"), "limits")
    keyed_metrics = metrics.withColumn("group", _group_key(_GROUP_COLUMNS))
    violations = F.array_compact(
        F.array(*(name_if_violated(name, rule) for name, rule in RULES.items()))
    )
    return (
        join_lookup(keyed_metrics, lookup, "group", spread_by=F.struct(*DOCUMENT_KEY))
        .select(*metrics.columns, violations.alias("broken_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def assess_documents(
    docs: DataFrame, iqr_multiplier: float = 6.0, min_documents: int = 30
) -> DataFrame:
    """Compute document metrics, fit thresholds on the whole input, and apply them to each row.

    Text is read once and never shuffled. A null language or source is a group like any other.
    Duplicate rows are counted and assessed separately, and a null ``doc_id`` stays null.
    """
    metrics = materialize(compute_document_metrics(docs))
    sketches = materialize(sketch_signals(metrics))
    return apply_thresholds(
        metrics, materialize(fit_thresholds(sketches, iqr_multiplier, min_documents))
    )


def filter_documents(
    docs: DataFrame, iqr_multiplier: float = 6.0, min_documents: int = 30
) -> DataFrame:
    """Return the rows that pass :func:`assess_documents`, with all columns unchanged."""
    join_keys = [*DOCUMENT_KEY, "group"]
    with working_tables(docs.sparkSession) as persist:
        rejected = assess_documents(docs, iqr_multiplier, min_documents).filter(
            ~F.col("kept")
        )
        rejected = persist(
            rejected.withColumn("group", _group_key(_GROUP_COLUMNS))
            .select(join_keys)
            .distinct()
        )
    keyed_docs = wrap_with_document_key(docs).withColumn(
        "group", _group_key([f"row.{name}" for name in _GROUP_COLUMNS])
    )
    return unwrap_documents(
        keyed_docs.join(rejected.hint("shuffle_hash"), join_keys, "left_anti")
    )


def _group_key(columns: list[str]) -> Column:
    """Combine several columns into a single null-safe join key."""
    return F.to_json(F.struct(*columns))


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)

    def sum_per_document(word_values: pa.Array) -> np.ndarray:
        return run_sums(
            word_values.to_numpy().astype(np.int64)[words.codes], words.counts
        )

    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_document(pc.utf8_length(words.vocabulary)),
    }
    for name, pattern in _CHARACTER_CLASSES.items():
        counts[name] = sum_per_document(
            pc.count_substring_regex(words.vocabulary, pattern)
        )
    lines_by_document = [
        [line for line in (text or b"").split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    is_doubled = ~is_run_start(words.codes) & ~is_run_start(words.owners())
    return counts | {
        "n_lines": np.array([len(lines) for lines in lines_by_document]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_document]
        ),
        "n_repeat_words": run_sums(_in_repeated_window(words), words.counts),
        "n_doubled_words": run_sums(is_doubled, words.counts),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in their text."""
    starts = words.window_starts(_REPEAT_WINDOW)
    doc_word_hashes = mix64(words.owners().astype(np.int64) << 32 | words.codes)
    windows = window_hashes(doc_word_hashes, _REPEAT_WINDOW)[starts]
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated_starts = starts[counts[inverse] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
