"""An n-gram language model with Katz backoff, fitted on a full corpus and stored in sharded tables.

    P(w | h) = discounted(count(h w)) / total(h)   if h w was seen,
               backoff(h) * P(w | h without its first word)   otherwise.

Counts up to five are discounted by Good-Turing estimates, and ``backoff(h)`` redistributes exactly
the freed mass to the words not seen after h. At the unigram level, it goes to unknown words. See
Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a Speech
Recognizer", IEEE Transactions on Acoustics, Speech and Signal Processing 35, 1987.

No n-gram is pruned and no table is broadcast. Each block of text looks up its distinct n-grams and
contexts in the shards and evaluates the recursion on the results. Masses are fixed-point integers,
so their sums are exact regardless of how the corpus is partitioned.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.batches import (
    concat_ranges,
    run_sums,
    split_words,
    hash_strings,
    split_batches_by_text_size,
)
from closebook.llm.corpus import working_tables
from closebook.llm.sharded_tables import (
    SHARD_SCHEMA,
    ShardLayout,
    ShardedTables,
    iter_rows,
    sum_by_key,
)
from closebook.llm.shards import Columns, compress, decompress, shard_count
from closebook.sources.folders import Folder
from closebook.sources.scratch import materialize

# Higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Fixed-point units of mass per occurrence.
_FIXED_POINT_SCALE = 2**12

# Reserved word ids, which precede the vocabulary ids, and the hash of the end-of-text token.
_UNKNOWN, _START, _FIRST_WORD = range(3)
_END_HASH = 0

# Table n holds the n-gram counts, table -n their contexts, and table 0 the word ids.
_VOCABULARY_TABLE_ID = 0
_VOCABULARY_WIDTHS = {_VOCABULARY_TABLE_ID: (1, 1)}

_METADATA_FILE = "_model.json"


def good_turing_discounts(frequencies: list[int]) -> list[float]:
    """Return the discounts for counts 1, 2, ..., given how many n-grams occur 1, 2, ... times.

    The last frequency belongs to the first undiscounted count. The discount falls back to 0.5 when
    a small or repetitive corpus gives no estimate between zero and the count.
    """

    def discount(count: int) -> float:
        singletons = frequencies[0]
        cutoff_mass = len(frequencies) * frequencies[-1]
        if singletons <= cutoff_mass or not frequencies[count - 1]:
            return 0.5
        adjusted_count = (count + 1) * frequencies[count] / frequencies[count - 1]
        estimate = (count - adjusted_count) / (1 - cutoff_mass / singletons)
        return (
            estimate
            if 1 / _FIXED_POINT_SCALE <= estimate <= count - 1 / _FIXED_POINT_SCALE
            else 0.5
        )

    return [discount(count) for count in range(1, len(frequencies))]


class _SmoothingParams(NamedTuple):
    """The small set of model parameters that every task needs."""

    discounts: dict[
        int, np.ndarray
    ]  # fixed-point discounts per order, indexed by count from 0
    tokens: int
    words: int
    unknown_mass: int

    def freed(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[order][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * _FIXED_POINT_SCALE - self.freed(order, counts)

    def probabilities(self, order: int, lookup: Callable[[int], Columns]) -> tuple:
        """Return each token's probability at this order and the total mass of its context.

        A context with no discounted counts frees no mass. It gets one extra occurrence as backoff
        mass, so that no word has zero probability after it.
        """
        (counts,) = lookup(order)
        if order == 1:
            kept_mass = self.tokens * _FIXED_POINT_SCALE - self.unknown_mass
            freed_mass = self.unknown_mass
            backoff_share = 1.0
        else:
            lower_probs, lower_total = self.probabilities(order - 1, lookup)
            kept_mass, freed_mass, excluded_mass = lookup(-order)
            backoff_share = lower_probs * lower_total / (lower_total - excluded_mass)
        freed_mass = np.where(freed_mass > 0, freed_mass, _FIXED_POINT_SCALE)
        mass = np.where(
            counts > 0, self.kept(order, counts), freed_mass * backoff_share
        )
        return mass / (kept_mass + freed_mass), kept_mass + freed_mass


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. Unless saved, it lasts as long as the application or the scratch scope."""

    order: int
    smoothing: _SmoothingParams
    vocabulary: ShardedTables
    grams: ShardedTables

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents, with the same output schema and semantics as :func:`fit_and_score`."""
        with working_tables(docs.sparkSession) as persist:
            corpus = persist(
                _with_word_ids(
                    materialize(_build_blocks(docs, F.lit(True))), self.vocabulary
                )
            )
        return _scores(corpus, self)

    def save(self, location: str) -> None:
        """Write the model to a new folder, partitioned by table."""
        shards_df = self.vocabulary.rows.unionByName(self.grams.rows)
        shards_df.write.partitionBy("table").parquet(location)
        metadata = {"order": self.order, "shards": self.grams.layout.shards}
        Folder(shards_df.sparkSession, location).create_text(
            _METADATA_FILE, json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "KatzModel":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(Folder(spark, location).read_text(_METADATA_FILE))
        order = metadata["order"]
        num_shards = metadata["shards"]
        shards_df = spark.read.schema(SHARD_SCHEMA).parquet(location)

        def select_tables(widths: dict[int, tuple[int, int]]) -> ShardedTables:
            return ShardedTables(
                shards_df.filter(F.col("table").isin([*widths])),
                ShardLayout(num_shards, widths),
            )

        counts = select_tables(_count_widths(order))
        ngrams = counts.union(select_tables(_context_widths(order)))
        return cls(
            order,
            _estimate_smoothing(counts, order),
            select_tables(_VOCABULARY_WIDTHS),
            ngrams,
        )


def fit_and_score(
    docs: DataFrame, held_out: Column | None = None, order: int = 2
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where ``held_out`` is false (all by default) and score every row.

    Tokens are ASCII-lowercased words plus one end token per text. Words are identified by a 63-bit
    hash. The output has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score``, ``score`` and ``perplexity``. The score is the
    text's log10 probability; the base score is the same under a unigram model with add-0.1
    smoothing.

    Null text is treated as empty. Rows with a null condition are held out. Duplicate rows are
    counted and scored separately. With no training rows, every token is the unknown word and has
    probability one.
    """
    if order < 1:
        raise ValueError("order must be positive.")
    spark = docs.sparkSession
    with working_tables(spark) as persist:
        blocks = materialize(
            _build_blocks(docs, F.lit(False) if held_out is None else held_out)
        )
        num_shards = shard_count(blocks, blocks.agg(F.sum("size")).first()[0])
        vocabulary = _build_vocabulary(blocks, num_shards).stored(persist)
        corpus = persist(_with_word_ids(blocks, vocabulary))
    with working_tables(spark) as persist:
        counts = _count_ngrams(corpus, order, num_shards).stored(persist)
        smoothing = _estimate_smoothing(counts, order)
        ngrams = counts.union(
            _compute_context_masses(counts, smoothing, order).stored(persist)
        )
    model = KatzModel(order, smoothing, vocabulary, ngrams)
    return model, _scores(corpus, model)


def _count_widths(order: int) -> dict[int, tuple[int, int]]:
    return {n: (n, 1) for n in range(1, order + 1)}


def _context_widths(order: int) -> dict[int, tuple[int, int]]:
    return {-n: (n - 1, 3) for n in range(2, order + 1)}


def _build_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Tokenize documents into blocks: ``words`` holds word hashes and ``tokens`` indexes them."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_text_size(batches):
            words = split_words(pc.ascii_lower(chunk["text"]))
            hashes = np.append(
                (hash_strings(words.vocabulary) >> 1).view(np.int64), _END_HASH
            )
            tokens = np.insert(words.codes, np.cumsum(words.counts), len(hashes) - 1)
            doc_metadata = chunk.drop_columns("text").append_column(
                "lengths", pa.array(words.counts + 1)
            )
            columns = [
                pa.ListArray.from_arrays([0, len(chunk)], column)
                for column in doc_metadata.columns
            ]
            columns += [[compress(hashes)], [compress(tokens)], [len(tokens)]]
            yield pa.record_batch(
                columns, names=[*doc_metadata.column_names, "words", "tokens", "size"]
            )

    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        "text",
    )
    schema = """doc_id array<bigint>, held_out array<boolean>, lengths array<bigint>,
        words binary, tokens binary, size bigint"""
    return input_df.mapInArrow(tokenize, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _training_mask(block: dict) -> np.ndarray:
    return np.repeat(~np.array(block["held_out"]), block["lengths"])


def _build_vocabulary(blocks: DataFrame, num_shards: int) -> ShardedTables:
    """Assign an id to each training word. Frequent words get small ids to reduce shuffle size."""

    def count_words(block: dict) -> Iterator[tuple]:
        hashes = decompress(block["words"])
        training_tokens = decompress(block["tokens"])[_training_mask(block)]
        counts = np.bincount(training_tokens, minlength=len(hashes))
        yield _VOCABULARY_TABLE_ID, [hashes[counts > 0]], [counts[counts > 0]]

    def assign_ids_by_rank(shard_id: int, sums: Columns) -> Columns:
        ranks = np.argsort(np.argsort(-sums[0], kind="stable"))
        return [_FIRST_WORD + ranks * num_shards + shard_id]

    layout = ShardLayout(num_shards, _VOCABULARY_WIDTHS)
    return sum_by_key(
        layout.cells(blocks, count_words), layout, finish=assign_ids_by_rank
    )


def _with_word_ids(blocks: DataFrame, vocabulary: ShardedTables) -> DataFrame:
    """Replace the block-local indices in ``tokens`` with vocabulary word ids."""
    schema = blocks.drop("words", "size").schema
    column_names = schema.fieldNames()

    def remap_tokens(block: dict, lookup: Callable[[int], Columns]) -> pa.Table:
        tokens = compress(lookup(_VOCABULARY_TABLE_ID)[0][decompress(block["tokens"])])
        doc_ids = pa.array([block["doc_id"]], pa.list_(pa.int64()))
        return pa.table(
            {name: [block[name]] for name in column_names}
            | {"doc_id": doc_ids, "tokens": [tokens]}
        )

    def get_lookup_keys(block: dict) -> dict[int, Columns]:
        return {_VOCABULARY_TABLE_ID: [decompress(block["words"])]}

    return vocabulary.look_up(blocks, ["words"], get_lookup_keys, remap_tokens, schema)


def _extract_ngrams(block: dict, order: int) -> Columns:
    """Return the ``order``-gram ending at each token, left-padding each text with start tokens."""
    tokens = decompress(block["tokens"])
    positions = concat_ranges(0, np.array(block["lengths"]))
    history = [
        np.where(positions >= lag, np.roll(tokens, lag), _START)
        for lag in range(1, order)
    ]
    return [*reversed(history), tokens]


def _count_ngrams(corpus: DataFrame, order: int, num_shards: int) -> ShardedTables:
    def emit_ngrams(block: dict) -> Iterator[tuple]:
        is_training = _training_mask(block)
        ngrams = [column[is_training] for column in _extract_ngrams(block, order)]
        for n in range(1, order + 1):
            yield n, ngrams[-n:], [1]

    layout = ShardLayout(num_shards, _count_widths(order))
    return sum_by_key(layout.cells(corpus, emit_ngrams), layout)


def _estimate_smoothing(counts: ShardedTables, order: int) -> _SmoothingParams:
    num_bins = MAX_DISCOUNTED_COUNT + 3

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            sorted_counts = np.sort(decompress(shard["values"][0]))
            frequencies = np.bincount(
                np.minimum(sorted_counts, num_bins - 1), minlength=num_bins
            )
            columns = [
                [shard["table"]] * num_bins,
                np.arange(num_bins),
                frequencies,
                run_sums(sorted_counts, frequencies),
            ]
            yield pa.record_batch(columns, names=["table", "seen", "grams", "tokens"])

    histograms = counts.rows.select("table", "values").mapInArrow(
        build_histograms, "table bigint, seen bigint, grams bigint, tokens bigint"
    )
    frequencies, token_counts = np.zeros((2, order + 1, num_bins), np.int64)
    for n, count_bin, *sums in (
        histograms.groupBy("table", "seen").sum("grams", "tokens").collect()
    ):
        frequencies[n, count_bin], token_counts[n, count_bin] = sums

    discounts = {}
    for n in range(1, order + 1):
        estimates = good_turing_discounts(frequencies[n, 1:-1].tolist())
        discounts[n] = np.array(
            [0, *(round(estimate * _FIXED_POINT_SCALE) for estimate in estimates), 0, 0]
        )
    unknown_mass = int(frequencies[1] @ discounts[1])
    return _SmoothingParams(
        discounts, int(token_counts[1].sum()), int(frequencies[1].sum()), unknown_mass
    )


def _compute_context_masses(
    counts: ShardedTables, smoothing: _SmoothingParams, order: int
) -> ShardedTables:
    """Compute the three masses that determine each context's backoff weight.

    These are the mass its n-grams keep, the mass freed by discounting, and the lower-order mass of
    the same words, which is excluded when backing off. Each n-gram shard fetches the lower-order
    counts through the same lookup as a block of text.
    """
    layout = ShardLayout(counts.layout.shards, _context_widths(order))

    def get_suffix_keys(shard: dict) -> dict[int, Columns]:
        return {
            shard["table"] - 1: [decompress(column) for column in shard["keys"][1:]]
        }

    def compute_masses(shard: dict, lookup: Callable[[int], Columns]) -> pa.Table:
        n = shard["table"]
        ngram_counts = decompress(shard["values"][0])
        excluded_mass = smoothing.kept(n - 1, lookup(n - 1)[0])
        contexts = [decompress(column) for column in shard["keys"][:-1]]
        values = [
            smoothing.kept(n, ngram_counts),
            smoothing.freed(n, ngram_counts),
            excluded_mass,
        ]
        return pa.table(layout.partial_sums(-n, contexts, values))

    blocks = counts.rows.filter("table > 1").withColumn(
        "block", F.expr(f"shard * {order} + table")
    )
    return sum_by_key(
        counts.look_up(blocks, ["table", "keys"], get_suffix_keys, compute_masses),
        layout,
    )


def _scores(corpus: DataFrame, model: KatzModel) -> DataFrame:
    order, smoothing = model.order, model.smoothing

    def get_lookup_keys(block: dict) -> dict[int, Columns]:
        ngrams = _extract_ngrams(block, order)
        contexts = {-n: ngrams[-n:-1] for n in range(2, order + 1)}
        return {n: ngrams[-n:] for n in range(1, order + 1)} | contexts

    def score_block(block: dict, lookup: Callable[[int], Columns]) -> pa.Table:
        lengths = np.array(block["lengths"])
        score = run_sums(np.log10(smoothing.probabilities(order, lookup)[0]), lengths)
        (counts,) = lookup(1)
        unigram_probs = (counts + 0.1) / (
            smoothing.tokens + 0.1 * (smoothing.words + 1)
        )
        return pa.table(
            {
                "doc_id": pa.array(block["doc_id"], pa.int64()),
                "held_out": block["held_out"],
                "n_tokens": lengths,
                "n_known": run_sums(counts > 0, lengths),
                "train_tokens": np.full(len(lengths), smoothing.tokens),
                "base_score": run_sums(np.log10(unigram_probs), lengths),
                "score": score,
                "perplexity": 10 ** (-score / lengths),
            }
        )

    schema = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, base_score double, score double, perplexity double"""
    with working_tables(corpus.sparkSession) as persist:
        return persist(
            model.grams.look_up(
                corpus, ["tokens", "lengths"], get_lookup_keys, score_block, schema
            )
        )
