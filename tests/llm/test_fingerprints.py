"""Test winnowing against a naive reference that hashes every n-gram and scans every window."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from closebook.llm.fingerprints import (
    format_fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    winnow,
)
from tests.llm import corpora
from tests.llm.corpora import create_stored_df, random_text
from tests.support import executed_plan


def reference_fingerprint(
    text: str | None, width: int, window: int
) -> list[tuple[int, int]]:
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), seed=42)
        for word in corpora.words_of(text)
    ]
    ngram_hashes = []
    for start in range(max(len(word_hashes) - width, 0) + 1):
        value = 0
        for pos, word_hash in enumerate(word_hashes[start : start + width]):
            high, low = divmod(word_hash << (width - 1 - pos), 2**64)
            value ^= high | low
        ngram_hashes.append((value - 2**64 * (value >> 63)) >> 8)
    windows = [
        range(len(ngram_hashes))[i : i + window]
        for i in range(max(len(ngram_hashes) - window, 0) + 1)
    ]
    selected = {
        min(reversed(positions), key=ngram_hashes.__getitem__) for positions in windows
    }
    return [(pos, ngram_hashes[pos]) for pos in sorted(selected) if word_hashes]


@pytest.mark.parametrize("width, window", [(5, 8), (1, 1), (2, 4)])
def test_selects_rightmost_minimum_hash_per_window(spark, width, window):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=count)) for count in range(60)]
    docs = corpora.assign_doc_ids(
        texts + corpora.EDGE_CASE_TEXTS + [random_text(rng, 60_000)]
    )
    docs += [docs[20], (None, "no id")]
    docs_df = corpora.with_clashing_columns(
        create_stored_df(spark, docs), "fingerprint", "position", "hash"
    )
    result_df = fingerprint_documents(docs_df, width, window)
    assert result_df.columns == docs_df.columns and result_df.count() == len(docs)
    for row in result_df.collect():
        assert row.fingerprint == reference_fingerprint(row.text, width, window)


def test_detects_and_locates_shared_twelve_word_passages(spark):
    rng = random.Random(1)
    passages = [random_text(rng, 12) for _ in range(200)]
    pairs = [
        tuple(
            f"{random_text(rng, prefix_words)} {passage} {random_text(rng, 30)}"
            for prefix_words in (10, 25)
        )
        for passage in passages
    ]
    fingerprints_df = create_stored_df(spark, pairs, "one string, other string").select(
        winnow("one"), winnow("other")
    )
    for left, right in fingerprints_df.collect():
        assert {(position + 15, value) for position, value in left} & set(right)
    assert not re.search("Python|Arrow|Exchange", executed_plan(fingerprints_df))


def test_fingerprint_similarity_and_formatting(spark):
    rng = random.Random(2)
    first, second, third = (random_text(rng, 2000) for _ in range(3))
    pairs = [
        (None, " "),
        (first, first.replace(" ", "\n ")),
        (first, second),
        (first, None),
    ]
    pairs.append((f"{first} {second}", f"{first} {third}"))
    pairs_df = create_stored_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = pairs_df.select(
        "n", winnow("a").alias("a"), winnow("b").alias("b")
    ).orderBy("n")
    left, right = F.col("a"), F.col("b")
    similarities, exact_matches = zip(
        *fingerprints_df.select(
            fingerprint_similarity(left, right),
            format_fingerprint(left) == format_fingerprint(right),
        ).collect()
    )
    assert similarities == (1, 1, 0, 0, pytest.approx(1 / 3, abs=0.03))
    assert exact_matches == (True, True, False, False, False)
    assert fingerprint_documents(create_stored_df(spark, [])).collect() == []
