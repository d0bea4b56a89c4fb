"""Test counts against Python and SQL, sketches against exact quartiles, and filtering against labels."""

import random
from collections import Counter

import numpy as np
import pytest

from closebook.llm import quality_rules
from closebook.llm.corpus import read_table
from closebook.llm.quality_rules import (
    assess_documents,
    filter_documents,
    compute_document_metrics,
)
from closebook.llm.queries import run_quality_rules
from closebook.operators import joins
from closebook.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import create_stored_df, random_text, words_of
from tests.support import assert_same_rows, collect_rows, shared_tables_dir

SCHEMA = "doc_id bigint, text string, lang string, source string"


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(1)
    borderline_texts = [
        f"a b c d e {random_text(rng, count)} a b c d e" for count in (39, 40)
    ]
    texts = (
        corpora.EDGE_CASE_TEXTS
        + borderline_texts
        + ["a b c d e"] * 2
        + [random_text(rng, 100_000)]
    )
    docs = corpora.assign_doc_ids(texts)
    docs += [docs[-2], (None, "no id")]
    docs_df = create_stored_df(spark, [(*doc, None, None) for doc in docs], SCHEMA)
    assessed_df = assess_documents(
        corpora.with_clashing_columns(docs_df, "kept", "n_words", "group")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [
        (doc_id, *reference_counts(text), not reference_counts(text)[-1])
        for doc_id, text in docs
    ]
    assert Counter(
        assessed_df.select("doc_id", *metric_cols, "kept").collect()
    ) == Counter(expected)


def test_generated_documents_match_reference_query(spark):
    assessed_df = run_quality_rules(spark, shared_tables_dir("sf0.01")).drop(
        "kept", "broken_rules"
    )
    assert_same_rows(
        collect_rows(assessed_df), corpora.run_reference_query("base_quality_counts")
    )


def test_filter_decisions_match_quality_labels(spark):
    tables_dir = shared_tables_dir("sf0.1")
    labelled_df = run_quality_rules(spark, tables_dir).join(
        read_table(spark, tables_dir, "labels"), "doc_id"
    )
    keep_rates = (
        labelled_df.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.02


def test_sketches_merge_exactly_and_have_bounded_error(spark):
    metrics_df = materialize(
        compute_document_metrics(read_table(spark, shared_tables_dir("sf0.01")))
    )
    full_sketch_df = quality_rules.sketch_signals(metrics_df)
    even_df, odd_df = (
        quality_rules.sketch_signals(metrics_df.where(f"doc_id % 2 = {n}"))
        for n in (0, 1)
    )
    assert_same_rows(
        collect_rows(quality_rules.merge_sketches(even_df.union(odd_df))),
        collect_rows(full_sketch_df),
    )

    valid_pdf = metrics_df.where("NOT base_failed").toPandas()
    for row in (
        quality_rules.sketch_quartiles(full_sketch_df, ["lang"])
        .where("rule = 'word_length'")
        .collect()
    ):
        lengths = valid_pdf.eval(quality_rules.RULES[row.rule].signal)[
            valid_pdf.lang == row.lang
        ]
        exact_quartiles = np.quantile(lengths, [0.25, 0.75])
        assert [row.lower_quartile, row.upper_quartile] == pytest.approx(
            exact_quartiles, rel=0.01
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_filters_documents_using_per_group_thresholds(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    doc_specs = [("xx", None, str.lower)] * 200 + [("xx", "signs", str.upper)] * 40
    doc_specs += [
        (None, "rare", str.upper),
        ("xx", None, str.upper),
        ("xx", "rare", str.upper),
    ]
    rows = [
        (n, convert_case(random_text(rng, 80)), lang, source)
        for n, (lang, source, convert_case) in enumerate(doc_specs)
    ]
    docs_df = corpora.with_clashing_columns(
        create_stored_df(spark, rows, SCHEMA), "group", "kept", "limits"
    )
    assert sorted(filter_documents(docs_df).collect()) == sorted(docs_df.collect())[:-2]


def test_empty_input(spark):
    assert filter_documents(create_stored_df(spark, [], SCHEMA)).collect() == []
