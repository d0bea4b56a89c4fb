"""Test SentencePiece encoding and decoding against the library and as a round trip."""

import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from closebook.llm.sentence_pieces import (
    PIECE_MODEL,
    Segmenter,
    decode_pieces,
    encode_pieces,
)
from closebook.llm.tokenizing import tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import create_stored_df


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def unigram_model(scores: dict[str, float]) -> bytes:
    """Build a protobuf-serialized unigram model with `<unk>` and the given scored pieces."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        text_bytes = text.encode()
        body = (
            bytes([10, len(text_bytes)])
            + text_bytes
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(body)]) + body

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def test_unigram_encoding_matches_library(spark, tmp_path):
    rng = random.Random(1)
    pieces = ["".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(60)]
    pieces += ["▁", *(f"▁{piece}" for piece in pieces[:20])]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        unigram_model({piece: -rng.randint(2, 9) for piece in pieces})
    )
    texts = ["".join(rng.choices("aaabbbéé  ?!", k=count)) for count in range(150)]
    reference_model = SentencePieceProcessor(model_file=str(model_path))
    for row in encode_pieces(
        create_stored_df(spark, corpora.assign_doc_ids(texts)), str(model_path)
    ).collect():
        assert row.piece_ids == reference_model.encode(row.text)


def test_batched_and_single_word_bpe_encoding_match_library(model):
    rng = random.Random(1)
    pieces = [
        model.id_to_piece(piece_id).strip("▁") or "x"
        for piece_id in range(259, len(model))
    ]
    texts = ["".join(rng.choices(pieces, k=3)) for _ in range(5000)]
    texts += corpora.random_text(rng, 3000).split()
    texts += [char * count + "a" for char in " -=.*" for count in range(70)]
    segmenter = Segmenter(model)
    batch_result = segmenter.segment(f" {text}" for text in texts)
    for text in texts:
        word = f" {text}"
        assert np.frombuffer(batch_result[word], np.int32).tolist() == model.encode(
            text
        )
        assert segmenter.segment([word]) == {word: batch_result[word]}


def test_round_trip_preserves_text_except_whitespace_markers(spark, model, model_file):
    texts = [
        text for _, text in corpora.load_generated_docs()
    ] + corpora.EDGE_CASE_TEXTS
    texts += [file.read_text() for file in Path(__file__).parent.glob("*.py")]
    docs = corpora.assign_doc_ids(texts + ["  <s> <0x41>  ", "ab" * 100_000])
    docs += [docs[0], (None, "no id")]
    docs_df = corpora.with_clashing_columns(
        create_stored_df(spark, docs), "piece_ids", "decoded"
    )
    result = decode_pieces(
        encode_pieces(docs_df, model_file), model_file, into="decoded"
    ).collect()
    expected = [(doc_id, text and text.replace("▁", " ")) for doc_id, text in docs]
    assert Counter((row.doc_id, row.decoded) for row in result) == Counter(expected)
    for row in result:
        assert row["a.b"] == "own a.b"
        assert row.piece_ids == (None if row.text is None else model.encode(row.text))


def test_decoding_arbitrary_ids_matches_library(spark, model, model_file):
    rng = random.Random(2)
    id_sequences = [[], [0, 1, 2], [1, 272, 2], [3 + 0xFF, 272]]
    id_sequences += [rng.choices(range(259, len(model)), k=9) for _ in range(200)]
    ids_df = create_stored_df(
        spark, [(ids,) for ids in id_sequences], "piece_ids array<int>"
    )
    assert all(
        text == model.decode(ids)
        for ids, text in decode_pieces(ids_df, model_file).collect()
    )
    assert (
        decode_pieces(
            encode_pieces(create_stored_df(spark, []), model_file), model_file
        ).collect()
        == []
    )
