"""Test line deduplication and bounded edit distance against brute-force references."""

import random
import re

import pytest
from pyspark.sql import functions as F

from closebook.llm import line_dedup
from closebook.llm.edit_distance import bounded_levenshtein
from closebook.llm.line_dedup import dedupe_lines
from closebook.llm.segments import build_rare_segment_probes, select_rare_segments
from closebook.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import create_stored_df, words_of
from tests.support import executed_plan


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right:
        return True
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def add_typos(rng: random.Random, line: str, max_edits: int) -> str:
    """Apply up to `max_edits` random character insertions, deletions or substitutions."""
    for _ in range(max_edits):
        pos = rng.randint(0, len(line))
        replacement = rng.choice(["", "a", "b", "é", "🧾"])
        line = line[:pos] + replacement + line[pos + rng.randint(0, 1) :]
    return line


def reference_line_dedup(
    docs: corpora.Docs, max_edits: int, min_chars: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        retained_lines, removed_indices = [], []
        for i, line in enumerate((text or "").split("\n")):
            candidates = (
                previous
                for previous in seen
                if min(len(previous), len(line)) >= min_chars
            )
            is_near_duplicate = any(
                is_within_edit_distance(line, previous, max_edits)
                for previous in candidates
            )
            if words_of(line) and (line in seen or is_near_duplicate):
                removed_indices.append(i)
            else:
                retained_lines.append(line)
            if words_of(line):
                seen.add(line)
        result.append((doc_id, text and "\n".join(retained_lines), removed_indices))
    return result


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_bounded_levenshtein_matches_spark_builtin(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices("abé🧾", k=rng.choice([0, 1, 3, 9, 90])))
        for _ in range(1500)
    ]
    pairs = [
        (line, add_typos(rng, line, rng.randint(0, 2 * max_edits + 2)))
        for line in lines
    ]
    distances_df = create_stored_df(spark, pairs, "one string, other string").select(
        bounded_levenshtein(F.col("one"), F.col("other"), max_edits),
        F.least(F.levenshtein("one", "other"), F.lit(max_edits + 1)),
    )
    actual, expected = zip(*distances_df.collect())
    assert actual == expected and {0, max_edits, max_edits + 1} <= set(actual)


@pytest.mark.parametrize("max_edits, min_chars", [(0, 1), (1, 2), (2, 20), (3, 6)])
def test_removes_only_near_duplicates_of_earlier_lines(
    spark, monkeypatch, max_edits, min_chars
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 3)
    rng = random.Random(max_edits)
    originals = [
        corpora.random_text(rng, 60)[:length]
        for length in (4, 8, 19, 20, 31, 40, 64, 127)
    ]
    texts = [
        "\n".join(
            add_typos(rng, line, rng.randint(0, 6))
            for line in rng.choices(originals, k=6)
        )
        for _ in range(90)
    ]
    docs = corpora.assign_doc_ids(
        texts + corpora.EDGE_CASE_TEXTS + ["x" * 1500 + "y" + "x" * 1500]
    )
    result_df = dedupe_lines(create_stored_df(spark, docs), max_edits, min_chars)
    assert sorted(result_df.collect()) == reference_line_dedup(
        docs, max_edits, min_chars
    )


@pytest.mark.parametrize("max_edits, min_chars", [(1, 2), (2, 20), (3, 6)])
def test_edited_line_matches_rare_segment_of_original(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    lengths = rng.choices([2, 6, 7, 20, 23, 24, 63, 64, 250], k=900)
    originals = ["".join(rng.choices("abé🧾", k=length)) for length in lengths]
    rows = [
        (n, line, add_typos(rng, line, max_edits)) for n, line in enumerate(originals)
    ]
    rows = [row for row in rows if min(map(len, row[1:])) >= min_chars]
    lines_df = create_stored_df(
        spark, rows, "line_id bigint, text string, typed string"
    )
    segments_df = materialize(
        select_rare_segments(lines_df.drop("typed"), max_edits, min_chars)
    )
    edited_df = lines_df.selectExpr("line_id", "typed AS text")
    matched_df = segments_df.join(
        build_rare_segment_probes(edited_df, segments_df, max_edits, min_chars),
        ["line_id", "key"],
    )
    assert segments_df.distinct().count() == (max_edits + 1) * len(rows)
    assert {row.line_id for row in matched_df.collect()} == {row[0] for row in rows}


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 4)
    monkeypatch.setattr(line_dedup, "CROWD_TILES", 2)
    probe_counts = []
    original_matching = line_dedup._matching

    def spy_matching(probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_matching(probes_df, *args)

    monkeypatch.setattr(line_dedup, "_matching", spy_matching)
    rng = random.Random(3)
    prefix, suffix, unrelated_line = (
        corpora.random_text(rng, 40)[:length] for length in (60, 19, 45)
    )
    lines = [f"{prefix}{rng.getrandbits(64):016x}{suffix}" for _ in range(400)]
    lines += [
        add_typos(rng, line, rng.randint(1, 4))
        for line in lines[:200] + [unrelated_line] * 40
    ]
    docs = corpora.assign_doc_ids(lines + corpora.EDGE_CASE_TEXTS)
    assert sorted(
        dedupe_lines(create_stored_df(spark, docs)).collect()
    ) == reference_line_dedup(docs, 2, 20)
    # The posting list for the template's first segment alone spans over 100 tiles.
    assert sum(probe_counts) < 15 * len(lines)


def test_null_ids_duplicate_rows_and_extra_columns(spark):
    docs_df = create_stored_df(
        spark, [(None, "shared\nlast"), (5, "shared\nshared"), (5, "shared\nshared")]
    )
    docs_df = corpora.with_clashing_columns(
        docs_df, "line", "kept", "removed", "removed_lines"
    )
    result_df = dedupe_lines(docs_df)
    assert result_df.columns == docs_df.columns and not re.search(
        "Python|Arrow|Pandas", executed_plan(result_df)
    )
    assert sorted(
        result_df.select("text", "doc_id", "removed_lines", "kept").collect()
    ) == [
        ("last", None, [0], "own kept"),
        *[("shared", 5, [1], "own kept")] * 2,
    ]


def test_very_long_documents_and_empty_input(spark):
    long_line = corpora.random_text(random.Random(1), 30_000)
    short_lines = "\n".join(map(str, range(30_000)))
    result_df = dedupe_lines(
        create_stored_df(
            spark,
            [
                (1, f"{long_line}\n{short_lines}"),
                (2, f"{short_lines}\nX{long_line[1:]}Y\nnew"),
            ],
        )
    )
    assert sorted(result_df.collect())[1] == (2, "new", list(range(30_001)))
    assert dedupe_lines(create_stored_df(spark, [])).collect() == []
