"""Test sequence packing and tokenization against the tokenizers library run on whole texts."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from closebook.llm import tokenizing
from closebook.llm.packing import split_power_of_two_pieces, pack_sequences
from closebook.llm.queries import build_packed_sequences
from closebook.llm.tokenizing import (
    WORD_TOKENIZER,
    make_document_encoder,
    tokenizer_path,
)
from tests.llm import corpora
from tests.llm.corpora import create_stored_df


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_library_before_and_after_cache_eviction(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 10)
    texts = corpora.EDGE_CASE_TEXTS + ["   ", "ΟΔΟΣ İ don't"]
    encode = make_document_encoder(spark, tokenizer_path(name), 2)
    for _ in range(2):
        ids, counts = encode(pa.array(texts))
        ids_per_text = np.split(ids, counts.cumsum()[:-1])
        assert [
            token_ids.tolist() for token_ids in ids_per_text
        ] == reference_token_ids(texts, name)
    assert encode(pa.array([None], pa.string()))[0].tolist() == [2]


def test_plain_word_fast_path_matches_library():
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x600)), *"abSt'.,!?  " * 100]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(5000)]
    word_cache = tokenizing.WordIdCache(
        Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    )
    ids, counts = word_cache.encode(pa.array(texts))
    assert [
        [*token_ids, 2] for token_ids in np.split(ids, counts.cumsum()[:-1])
    ] == reference_token_ids(texts)


def test_piece_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_power_of_two_pieces(
        np.array([1, 8, 21, 7]), max_length=8
    )
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 2, 3, 3, 3]
    assert lengths.tolist() == [1, 8, 8, 8, 4, 1, 4, 2, 1]


def test_packs_each_token_into_exactly_one_unpadded_sequence(spark):
    texts = (
        [text for _, text in corpora.load_generated_docs()]
        + corpora.EDGE_CASE_TEXTS
        + ["a b " * 50_000]
    )
    docs = corpora.assign_doc_ids(texts)
    docs_df = corpora.with_clashing_columns(
        create_stored_df(spark, docs), "length", "bucket", "sequence_id"
    )
    pieces = sorted(build_packed_sequences(docs_df).collect())

    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert (piece.start, piece.offset) == (len(tokens_by_doc[piece.doc_id]), 0)
        assert piece.length == 2**piece.bucket == len(piece.token_ids) // 4 <= 4096
        assert piece.ids_crc32 == zlib.crc32(piece.token_ids)
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert [tokens_by_doc[doc_id] for doc_id, _ in docs] == reference_token_ids(texts)
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)


def test_partitions_output_by_bucket_and_handles_edge_cases(spark, target):
    encode = make_document_encoder(spark, tokenizer_path(WORD_TOKENIZER), 2)
    packed_df = pack_sequences(
        create_stored_df(spark, [(None, None), (1, "a b"), (1, "a b")]),
        encode,
        2,
        target,
    )
    assert Counter(packed_df.select("doc_id", "length").collect()) == {
        (None, 1): 1,
        (1, 2): 2,
        (1, 1): 2,
    }
    assert sorted(path.name for path in Path(target).glob("bucket=*")) == [
        "bucket=0",
        "bucket=1",
    ]
    assert pack_sequences(create_stored_df(spark, []), encode).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(create_stored_df(spark, []), encode, 1000)
