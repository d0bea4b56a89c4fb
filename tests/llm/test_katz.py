"""Test Katz backoff against a dict-based reference and check that probabilities sum to one."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from closebook.llm import batches
from closebook.llm.katz import KatzModel, fit_and_score, good_turing_discounts
from closebook.llm.queries import run_language_model_scores
from tests.llm import corpora
from tests.llm.corpora import create_stored_df, lowercase_words
from tests.support import assert_same_rows, collect_rows, shared_tables_dir

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    """Naive Katz model that computes each backoff weight by summing over the whole vocabulary."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for *context, word in (
            ngram for text in texts for ngram in self.grams(lowercase_words(text))
        ):
            for start in range(order):
                self.after[tuple(context[start:])][word] += 1
        self.vocabulary = [*self.after[()], UNKNOWN]
        self.discounts = {}
        for size in range(order):
            count_of_counts = Counter(
                n
                for h, counts in self.after.items()
                if len(h) == size
                for n in counts.values()
            )
            discounts = good_turing_discounts(
                [count_of_counts[count] for count in range(1, 7)]
            )
            self.discounts[size] = {
                n: round(discount * 4096) / 4096
                for n, discount in enumerate(discounts, 1)
            }
        self.distribution = cache(self.distribution)

    def grams(self, words: list[str]) -> list[list[str]]:
        padded = [START] * (self.order - 1) + words + [END]
        return [padded[start : start + self.order] for start in range(len(words) + 1)]

    def distribution(self, context: tuple) -> dict[str, float]:
        counts = self.after.get(context, Counter())
        discounted = {
            word: n - self.discounts[len(context)].get(n, 0)
            for word, n in counts.items()
        }
        backoff_mass = counts.total() - sum(discounted.values()) or 1
        lower_order = self.distribution(context[1:]) if context else {UNKNOWN: 1.0}
        unseen_mass = sum(
            prob for word, prob in lower_order.items() if word not in discounted
        )
        masses = {
            word: backoff_mass * prob / unseen_mass
            for word, prob in lower_order.items()
        } | discounted
        return {
            word: mass / (sum(discounted.values()) + backoff_mass)
            for word, mass in masses.items()
        }

    def score(self, text: str | None) -> float:
        words = [
            word if word in self.after[()] else UNKNOWN
            for word in lowercase_words(text)
        ]
        return sum(
            math.log10(self.distribution(tuple(h))[word])
            for *h, word in self.grams(words)
        )


def random_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text in which most words depend on the previous word."""
    word_ids = [0]
    for _ in range(n_words):
        next_id = (3 * word_ids[-1] + rng.randrange(2)) % 40
        word_ids.append(next_id if rng.random() < 0.7 else int(rng.paretovariate(0.6)))
    return " ".join(f"W{word_id}" for word_id in word_ids[1:])


def test_total_discount_equals_singleton_mass():
    count_of_counts = [1000, 300, 150, 90, 60, 43]
    discounts = good_turing_discounts(count_of_counts)
    assert sum(map(math.prod, zip(discounts, count_of_counts))) == pytest.approx(1000)
    assert 1 - discounts[0] == pytest.approx((0.6 - 0.258) / (1 - 0.258))
    assert good_turing_discounts([0, 7, 0, 0, 0, 2]) == [0.5] * 5


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 3000)
    rng = random.Random(order)
    docs = corpora.assign_doc_ids(
        [random_markov_text(rng, 40) for _ in range(60)] + corpora.EDGE_CASE_TEXTS
    )
    docs += [docs[0], (None, "w1 w3 without an id")]
    is_held_out = {doc_id: doc_id is None or doc_id % 4 == 0 for doc_id, _ in docs}
    reference_model = ReferenceKatzModel(
        [text for doc_id, text in docs if not is_held_out[doc_id]], order
    )

    docs_df = corpora.with_clashing_columns(
        create_stored_df(spark, docs), "held_out", "score", "tokens"
    )
    _, scores_df = fit_and_score(docs_df, F.col("doc_id") % 4 == 0, order)
    assert_same_rows(
        collect_rows(scores_df.select("doc_id", "held_out", "score")),
        [
            {
                "doc_id": doc_id,
                "held_out": is_held_out[doc_id],
                "score": reference_model.score(text),
            }
            for doc_id, text in docs
        ],
    )
    for context in list(reference_model.after)[:200]:
        assert sum(reference_model.distribution(context).values()) == pytest.approx(
            1, abs=1e-12
        )


def test_reloaded_model_scores_natural_text_above_shuffled_text(spark, target):
    rng = random.Random(1)
    training_texts = [random_markov_text(rng, 100) for _ in range(50)]
    natural_text = random_markov_text(rng, 200)
    shuffled_text = " ".join(rng.sample(natural_text.split(), 200))
    fitted_model, _ = fit_and_score(
        create_stored_df(spark, corpora.assign_doc_ids(training_texts))
    )
    fitted_model.save(target)
    model = KatzModel.load(spark, target)
    natural, shuffled = sorted(
        model.score(
            create_stored_df(spark, [(1, natural_text), (2, shuffled_text)])
        ).collect()
    )
    assert natural.score == pytest.approx(
        ReferenceKatzModel(training_texts, 2).score(natural_text)
    )
    assert natural.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < natural.base_score < natural.score


def test_empty_training_set(spark):
    assert fit_and_score(create_stored_df(spark, []))[1].collect() == []
    _, scores_df = fit_and_score(create_stored_df(spark, [(None, "a b")]), F.lit(True))
    assert scores_df.collect() == [(None, True, 3, 0, 0, 0.0, 0.0, 1.0)]


def test_generated_documents_match_reference_query(spark):
    scores_df = run_language_model_scores(spark, shared_tables_dir("sf0.01"))
    assert_same_rows(
        collect_rows(scores_df.drop("score", "perplexity")),
        corpora.run_reference_query("additive_scores"),
    )
    gain = (
        scores_df.filter("held_out")
        .agg(F.sum(F.col("score") - F.col("base_score")))
        .first()[0]
    )
    assert gain > 0
