"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from closebook.llm import batches, families
from closebook.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from closebook.llm.queries import run_jaccard_join
from closebook.llm.shingles import InvertedIndex, is_near_centre, find_similar_sets
from tests.brute_force import merge_overlapping
from tests.llm import corpora
from tests.llm.corpora import create_stored_df, random_text, apply_word_edits
from tests.support import assert_same_rows, collect_rows, shared_tables_dir


def reference_jaccard_join(docs: corpora.Docs, width: int, percent: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for words in (corpora.lowercase_words(text) for _, text in docs)
    ]
    neighbours = [
        {i}
        | {
            j
            for j, right in enumerate(shingle_sets)
            if 100 * len(left & right) >= percent * len(left | right) > 0
        }
        for i, left in enumerate(shingle_sets)
    ]
    component_ids = {
        member: min({docs[j][0] for j in component} - {None}, default=None)
        for component in merge_overlapping(neighbours)
        for member in component
    }
    return [
        (doc[0], len(shingle_sets[i]), component_ids[i], len(neighbours[i]) - 1)
        for i, doc in enumerate(docs)
    ]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 60)])
def test_links_and_components_match_reference(spark, monkeypatch, width, percent):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(families, "TILE_SETS", 20)
    monkeypatch.setattr(families, "CROWD_SETS", 25)
    rng = random.Random(percent)
    base_text = random_text(rng, 120)
    edit_chain = [random_text(rng, 100)]
    for _ in range(30):
        edit_chain.append(apply_word_edits(rng, edit_chain[-1], 1))
    texts = edit_chain + [
        apply_word_edits(rng, base_text, rng.randint(0, 7)) for _ in range(120)
    ]
    texts += [" ".join(base_text.split()[:count]) for count in range(1, 45)]
    texts += [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9)))
        for _ in range(80)
    ]
    docs = corpora.assign_doc_ids(
        texts + corpora.EDGE_CASE_TEXTS * 2 + [base_text.replace("k", "K")]
    )
    docs += [docs[3], (None, base_text), (None, "alone without an id")]
    docs_df = corpora.with_clashing_columns(
        create_stored_df(spark, docs), "component_id", "set_id", "first"
    )
    assert Counter(
        link_similar_documents(docs_df, width, percent).collect()
    ) == Counter(reference_jaccard_join(docs, width, percent))


def test_dense_cluster_compares_only_sets_far_from_centre(spark, monkeypatch):
    monkeypatch.setattr(families, "TILE_SETS", 20)
    partner_counts = []
    original_join_tiles = families._join_tiles

    def spy_join_tiles(tiled_df, *args):
        partner_counts.extend(
            row.partners for row in tiled_df.select("partners").collect()
        )
        return original_join_tiles(tiled_df, *args)

    monkeypatch.setattr(families, "_join_tiles", spy_join_tiles)
    rng = random.Random(2)
    base_text = random_text(rng, 200)
    texts = [f"{apply_word_edits(rng, base_text, 1)} visitor{i}" for i in range(400)]
    texts += [apply_word_edits(rng, base_text, 3) for _ in range(12)] + texts[:5]
    docs = corpora.assign_doc_ids(texts)
    linked_rows = link_similar_documents(create_stored_df(spark, docs), 3, 90).collect()
    assert Counter(linked_rows) == Counter(reference_jaccard_join(docs, 3, 90))
    # An all-pairs join of the 21 tiles would replicate each document to 21 tasks.
    assert 0 < sum(partner_counts) < 2 * len(docs)


@pytest.mark.parametrize("percent", [1, 30, 50, 60, 75, 100])
def test_sets_near_centre_are_pairwise_similar(percent):
    subsets = (
        subset for size in range(1, 12) for subset in combinations(range(11), size)
    )
    near_centre = [
        set(s) for s in subsets if is_near_centre(np.array(s), np.arange(8), percent)
    ]
    assert set(range(8)) in near_centre
    assert all(
        100 * len(a & b) >= percent * len(a | b)
        for a, b in combinations(near_centre, 2)
    )


def test_generated_documents_match_reference_query(spark):
    linked_df = run_jaccard_join(spark, shared_tables_dir("sf0.01"))
    assert_same_rows(
        collect_rows(linked_df), corpora.run_reference_query("shingle_components")
    )


def test_keeps_one_row_per_component(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 100_000)
    docs = [
        (None, long_text),
        (9, long_text),
        (4, apply_word_edits(rng, long_text, 50)),
    ]
    docs += [(7, "twice"), (7, "twice"), (1, None), (2, None), (3, "")]
    docs_df = corpora.with_clashing_columns(create_stored_df(spark, docs), "first")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 3, 4, 7]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_input_without_shingles(spark, docs):
    assert link_similar_documents(
        create_stored_df(spark, docs)
    ).collect() == reference_jaccard_join(docs, 5, 80)


def test_similar_sets_read_only_differing_posting_lists(monkeypatch):
    shingle_sets = [np.delete(np.arange(1000), 500 + offset) for offset in range(50)]
    lookups = []
    original_overlaps = InvertedIndex.overlaps
    monkeypatch.setattr(
        InvertedIndex,
        "overlaps",
        lambda index, query: lookups.extend(query) or original_overlaps(index, query),
    )
    assert all(
        len(matches) == 50
        for _, matches in find_similar_sets(shingle_sets, shingle_sets, 99)
    )
    assert len(lookups) == 999 + 2 * 49
