"""Test line and passage deduplication against an in-memory reference implementation."""

import random
import re
import unicodedata
from itertools import groupby

import pytest

from closebook.llm import batches
from closebook.llm.substring_dedup import remove_repeats
from tests.llm import corpora
from tests.llm.corpora import create_stored_df, random_text


def normalize_word(word: str) -> str:
    normalized = unicodedata.normalize("NFKD", word).lower()
    return "".join(char for char in normalized if unicodedata.category(char)[0] != "P")


def reference_substring_dedup(
    docs: corpora.Docs, min_newlines: int, min_words: int, width: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        words = [normalize_word(match[0]) for match in matches]
        gaps = [
            text[left.end() : right.start()]
            for left, right in zip(matches, matches[1:])
        ]
        boundaries = [
            0,
            *(n for n, gap in enumerate(gaps, 1) if gap.count("\n") >= min_newlines),
            len(words),
        ]
        units = [
            ("line", *pair)
            for pair in zip(boundaries, boundaries[1:])
            if pair[1] - pair[0] >= min_words
        ]
        units += [
            ("passage", start, start + width) for start in range(len(words) - width + 1)
        ]

        duplicate_positions = set()
        for unit_type, start, end in units:
            if (unit_type, *words[start:end]) in seen:
                duplicate_positions.update(range(start, end))
            seen.add((unit_type, *words[start:end]))
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(words)), duplicate_positions.__contains__
            )
            if is_duplicate
        ]
        spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in runs]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        result.append((doc_id, text, spans))
    return result


@pytest.mark.parametrize(
    "unit, min_words, width", [("line", 1, 7), ("paragraph", 4, 12), ("line", 20, 50)]
)
def test_removes_only_later_occurrences(spark, monkeypatch, unit, min_words, width):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 20_000)
    rng = random.Random(width)
    shared_passages = [
        random_text(rng, count)
        for count in (3, 5, 25, width - 1, width, width + 1, 4 * width)
    ]

    def make_fragment() -> str:
        passage = rng.choice(shared_passages)
        variants = [
            passage,
            passage.upper() + ".",
            corpora.apply_word_edits(rng, passage, 1),
        ]
        return rng.choice([*variants, random_text(rng, 9)]) + rng.choice(
            [" ", "\t ", "\n", "\n \n"]
        )

    texts = ["".join(make_fragment() for _ in range(5)) for _ in range(60)]
    docs = corpora.assign_doc_ids(texts + texts[:3] + corpora.EDGE_CASE_TEXTS)
    result_df = remove_repeats(create_stored_df(spark, docs), unit, min_words, width)
    assert sorted(result_df.collect()) == reference_substring_dedup(
        docs, 1 + (unit != "line"), min_words, width
    )


def test_generated_and_very_long_documents(spark):
    long_text = random_text(random.Random(1), 40_000)
    docs = corpora.load_generated_docs() + [
        (-1, long_text),
        (10**6, f"\ufeffÉa {long_text} 🧾"),
    ]
    assert sorted(
        remove_repeats(create_stored_df(spark, docs)).collect()
    ) == reference_substring_dedup(docs, 1, 20, 50)


def test_null_ids_duplicate_rows_extra_columns_and_empty_input(spark):
    docs_df = create_stored_df(
        spark, [(None, "Shared!\nlast"), (5, "shared\nshared"), (5, "shared\nshared")]
    )
    docs_df = corpora.with_clashing_columns(
        docs_df, "starts", "anchor", "removed_spans"
    )
    result_df = remove_repeats(docs_df, min_words=1)
    assert result_df.columns == docs_df.columns
    assert sorted(
        result_df.select("text", "doc_id", "removed_spans", "starts").collect()
    ) == [
        ("\nlast", None, [(0, 7)], "own starts"),
        *[("shared\n", 5, [(7, 13)], "own starts")] * 2,
    ]
    assert remove_repeats(create_stored_df(spark, [])).collect() == []
