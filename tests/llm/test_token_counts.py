"""Test document boundary detection in flat token files across block sizes."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from closebook.llm.token_counts import count_tokens, write_token_files
from closebook.llm.tokenizing import (
    WORD_TOKENIZER,
    make_document_encoder,
    tokenizer_path,
)
from tests.llm import corpora
from tests.llm.corpora import create_stored_df

END = 49407


@pytest.fixture
def encode(spark):
    return make_document_encoder(
        spark, tokenizer_path(WORD_TOKENIZER), END, specials_as_text=True
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 16), (">u4", 7), ("<u4", 2**23)]
)
def test_finds_document_boundaries_across_blocks(spark, tmp_path, dtype, block_tokens):
    rng, expected = random.Random(block_tokens), []
    # When adjacent, these two token IDs contain the separator's bytes at an unaligned offset.
    content_ids = [0xFF00, 0x00C0]
    for file_name, n_terminated_docs, n_trailing_tokens in [
        ("a", 30, 0),
        ("b c", 9, 40),
        ("d", 0, 5),
        ("empty", 0, 0),
    ]:
        tokens = []
        for doc_index in range(n_terminated_docs + bool(n_trailing_tokens)):
            is_terminated = doc_index < n_terminated_docs
            ids = rng.choices(
                content_ids,
                k=rng.choice([0, 0, 1, 15, 70]) if is_terminated else n_trailing_tokens,
            )
            expected.append(
                (
                    file_name,
                    doc_index,
                    len(tokens),
                    len(ids) + is_terminated,
                    is_terminated,
                )
            )
            tokens += ids + [END] * is_terminated
        np.array(tokens, dtype).tofile(tmp_path / file_name)
    token_counts = count_tokens(
        spark, str(tmp_path), END, dtype, block_tokens
    ).collect()
    assert sorted((Path(path).name, *rest) for path, *rest in token_counts) == expected


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "tokens.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="whole ids"):
        count_tokens(spark, str(tmp_path), END)


def test_token_files_round_trip(spark, target, encode):
    docs = corpora.assign_doc_ids(corpora.EDGE_CASE_TEXTS + ["a b " * 50_000])
    docs += [docs[4], (None, "no id")]
    # Partial output from a failed task attempt must be ignored.
    Path(target).mkdir()
    (Path(target) / "_part-00000-0.bin").write_bytes(b"abc")
    docs_df = corpora.with_clashing_columns(
        create_stored_df(spark, docs), "file", "document"
    )
    doc_id_by_location = {
        row[1:]: row.doc_id
        for row in write_token_files(docs_df, encode, target).collect()
    }

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    token_counts = count_tokens(spark, target, END, block_tokens=5000).collect()
    assert len(token_counts) == len(doc_id_by_location) == len(docs)
    for path, doc_index, start, n_tokens, _ in token_counts:
        file = Path(target) / Path(path).name
        text = dict(docs)[doc_id_by_location[file.name, doc_index]] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.fromfile(file, "<u2")[start : start + n_tokens].tolist() == [
            *ids,
            END,
        ]


def test_empty_input(spark, target, encode):
    assert (
        write_token_files(create_stored_df(spark, []), encode, target).collect() == []
    )
    assert count_tokens(spark, target, END).collect() == []
