"""Test the pipeline on a synthetic corpus with known defects for each stage to remove."""

import random

import pytest

import corpus_pipeline
from closebook.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import create_stored_df, random_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
JUNK, COPY, NEAR_COPY, RETYPED_LINE, PASTED_PASSAGE, NO_TEXT = range(100, 106)


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rng = random.Random(1)
    clean_texts = {
        n: f"{random_text(rng, 150)}\n{random_text(rng, 150)}"
        for n in [*range(40), None]
    }
    return clean_texts | {
        7: random_text(rng, 50_000),
        JUNK: " ### ".join(random_text(rng, 90).split()),
        COPY: clean_texts[0],
        NEAR_COPY: f"a new start {clean_texts[1]} and a new end",
        RETYPED_LINE: f"{random_text(rng, 50)}\nX{clean_texts[2].splitlines()[0]}",
        PASTED_PASSAGE: f"before {' '.join(clean_texts[3].split()[20:80])} after",
        NO_TEXT: None,
    }


def test_each_stage_removes_its_injected_defects(spark, texts):
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    input_df = corpora.with_clashing_columns(
        create_stored_df(spark, rows + rows[5:6], SCHEMA),
        "removed_lines",
        "removed_spans",
    )
    expected_changes = [
        ({JUNK, NO_TEXT}, {}),
        ({COPY}, {RETYPED_LINE: texts[RETYPED_LINE].splitlines()[0]}),
        ({NEAR_COPY}, {}),
        (set(), {PASTED_PASSAGE: "before  after"}),
    ]
    docs_df = input_df
    for (_, stage), (dropped_ids, edited_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = materialize(stage(spark, docs_df, ""))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | edited_texts
        assert docs_df.dtypes == input_df.dtypes
        assert dict(docs_df.select("doc_id", "text").collect()) == texts
        assert docs_df.filter("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert packed_df.filter("start = 0").count() == len(texts)


def test_empty_input(spark, tmp_path):
    create_stored_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
