"""Document fingerprinting by winnowing, using only built-in Spark functions.

Each n-gram of ``gram_words`` words gets a 56-bit rolling hash. The minimum of every ``window``
consecutive hashes (the rightmost on ties) is selected along with its position. Two texts that share
``gram_words + window - 1`` consecutive words therefore share a hash, whose positions locate the
match. Overlaps shorter than ``gram_words`` words never match. See Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting", SIGMOD 2003.

A fingerprint is a row-level expression that runs in time linear in the text length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.corpus import WORD_CHARACTER, let, text_or_empty

# Appending to an array copies it, so the rolling hash is restarted after this many steps.
_ROLL_STEPS = 16


def winnow(text: Column | str, gram_words: int = 5, window: int = 8) -> Column:
    """Return a text's fingerprint as an array of (``position``, ``hash``), ordered by position.

    Positions are zero-based word offsets. Fingerprints ignore whitespace differences but are
    case-sensitive. A text that is null or has no words gets an empty fingerprint. A text shorter
    than an n-gram is treated as one n-gram, and one shorter than a window as one window.
    """
    if not (0 < gram_words < 64 and 0 < window <= 256):
        raise ValueError(
            "gram_words must lie between 1 and 63, and window between 1 and 256."
        )
    words = F.regexp_extract_all(text_or_empty(text), F.lit(f"{WORD_CHARACTER}+"), 0)

    def build_fingerprint(hashes: Column) -> Column:
        minima = let(
            _ngram_hashes(hashes, gram_words),
            lambda ngrams: _window_minima(ngrams, window),
        )
        return F.when(F.size(hashes) > 0, minima).otherwise(F.array())

    return let(F.transform(words, lambda word: F.xxhash64(word)), build_fingerprint)


def fingerprint_documents(
    docs: DataFrame, gram_words: int = 5, window: int = 8
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one."""
    return docs.withColumn("fingerprint", winnow("text", gram_words, window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint, lambda entry: F.concat_ws(":", entry.position, F.hex(entry.hash))
    )
    return F.array_join(pairs, " ")


def _rotate_left(value: Column, bits: int) -> Column:
    if not bits:
        return value
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _ngram_hashes(word_hashes: Column, width: int) -> Column:
    """Compute a cyclic polynomial rolling hash (buzhash) for each n-gram.

    Each step rotates the previous hash, removes the outgoing word and adds the incoming word.
    """
    last_start = F.greatest(F.size(word_hashes) - width, F.lit(0))

    def hash_ngram(start: Column) -> Column:
        ngram = [
            F.coalesce(F.get(word_hashes, start + idx), F.lit(0))
            for idx in range(width)
        ]
        rotated = [
            _rotate_left(word_hash, width - 1 - idx)
            for idx, word_hash in enumerate(ngram)
        ]
        return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

    def append_next_hash(hashes: Column, start: Column) -> Column:
        next_hash = (
            _rotate_left(F.element_at(hashes, -1), 1)
            .bitwiseXOR(_rotate_left(word_hashes[start - 1], width))
            .bitwiseXOR(word_hashes[start + (width - 1)])
        )
        return F.concat(hashes, F.array(next_hash))

    def hash_chunk(start: Column) -> Column:
        stop = F.least(start + _ROLL_STEPS, last_start)
        remaining_starts = F.when(stop > start, F.sequence(start + 1, stop)).otherwise(
            F.array()
        )
        return F.aggregate(
            remaining_starts, F.array(hash_ngram(start)), append_next_hash
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_ROLL_STEPS + 1)), hash_chunk
        )
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct sliding-window minima as (``position``, ``hash``) structs.

    The window size doubles on each pass. The low byte of each hash stores 255 minus its offset in
    the window, so ties resolve to the rightmost hash.
    """

    def extend_windows(current_minima: Column, step: int) -> Column:
        def merge_shifted(values: Column) -> Column:
            shifted = F.slice(values, step + 1, F.size(values))
            return F.zip_with(
                values,
                shifted,
                lambda left, right: F.least(left, right - _long_literal(step)),
            )

        return let(current_minima, merge_shifted)

    def decode_position(minimum: Column, start: Column) -> Column:
        return start + F.bitwise_not(minimum).bitwiseAND(offset_mask).cast("int")

    def make_entry(position: Column) -> Column:
        return F.struct(
            position.alias("position"), F.shiftright(hashes[position], 8).alias("hash")
        )

    offset_mask = _long_literal(255)
    minima = F.transform(hashes, lambda value: value.bitwiseOR(offset_mask))
    current_width = 1
    while current_width < window:
        step = min(current_width, window - current_width)
        minima = extend_windows(minima, step)
        current_width = current_width + step
    full_windows = F.slice(minima, 1, F.greatest(F.size(hashes) - window + 1, F.lit(1)))
    return F.transform(
        F.array_distinct(F.transform(full_windows, decode_position)), make_entry
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
