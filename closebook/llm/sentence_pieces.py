"""SentencePiece encoding and decoding, with Viterbi state shared across common word prefixes.

The best segmentation of a prefix does not depend on what follows it. Each task therefore sorts the
distinct normalised words of a chunk, which traverses their trie depth first, and keeps the forward
scores along the current path. Only the characters after the shared prefix need to be processed.

In a unigram model, any piece may follow any other. In a BPE model, two pieces may be adjacent only
if merging their characters yields exactly those two pieces. Exactly one path then reaches each
prefix, and it is the one BPE merging produces; see Berglund and van der Merwe, "Formalizing BPE
Tokenization", NCMA 2023. The ids therefore match SentencePiece's output for both model types.
User-defined symbols are treated as ordinary pieces.
"""

import json
import math
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from closebook.llm.batches import (
    Words,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    sizes_to_offsets,
    run_sums,
    split_batches_by_text_size,
)
from closebook.llm.corpus import let
from closebook.llm.tokenizing import (
    evict_rare_words,
    assemble_token_ids,
    cache_encoder_per_worker,
)

PIECE_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and its penalty and decoded text for an unknown character.
WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "

_PAIR_CACHE_SIZE = 2**18


class MergeRules:
    """Determines which pieces can be adjacent in a BPE model's output."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._history = lru_cache(_PAIR_CACHE_SIZE)(self._history)
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self.may_follow)

    def may_follow(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in priority order and check that none crosses the boundary."""
        left_steps = self._history(left)
        right_steps = self._history(right)
        if not left_steps or not right_steps:
            return bool(right_steps)
        left_idx = right_idx = 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge step of a piece.

        The highest-scoring merge is applied first, with ties going to the leftmost. Return an empty
        list if the characters never merge into the piece.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if max(merge_scores) == -math.inf:
                return []
            steps.append((symbols[0], symbols[-1], max(merge_scores)))
            idx = merge_scores.index(max(merge_scores))
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return [*steps, (piece, piece, -math.inf)]


class Segmenter:
    """Viterbi segmenter that matches pieces backwards from the end of a prefix using a reverse trie.

    The word boundary marker is stored as a space, since normalised text contains no other spaces.
    """

    def __init__(self, model: SentencePieceProcessor):
        self._model, self._known = model, {}
        scores, self._ids, self._byte_ids = {}, {}, {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
            is_special = model.is_control(piece_id) or model.is_unknown(piece_id)
            if model.is_byte(piece_id):
                self._byte_ids[_byte_value(piece)] = _int32_to_bytes(piece_id)
            elif not (is_special or model.is_unused(piece_id)):
                scores[piece], self._ids[piece] = model.get_score(
                    piece_id
                ), _int32_to_bytes(piece_id)
        self._unknown_id = _int32_to_bytes(model.unk_id())
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._may_follow = (
            _allow_any_pair if _is_unigram(model) else MergeRules(scores).may_follow
        )
        self._is_break = _word_breaks(scores)

        # Trie of reversed pieces. Each node is [piece or None, score, children].
        self._endings: dict[str, list] = {}
        for piece, score in scores.items():
            children = self._endings
            for char in reversed(piece):
                node = children.setdefault(char, [None, None, {}])
                children = node[2]
            node[:2] = piece, score

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and the token count of each text."""
        evict_rare_words(self._known)
        words = self._marked_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        self._known |= self.segment(
            word for word in vocabulary if word not in self._known
        )
        ids, counts = assemble_token_ids(
            words, [self._known[word] for word in vocabulary]
        )
        if self._byte_ids:
            return ids, counts
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        is_unknown = ids == self._model.unk_id()
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
        keep_mask[sizes_to_offsets(counts)[:-1][counts > 0]] = True
        return ids[keep_mask], run_sums(keep_mask, counts)

    def _marked_words(self, texts: pa.Array) -> Words:
        normalized = [
            self._model.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_bytes_and_offsets(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_break[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            from_bytes_and_offsets(data, boundaries)
            .view(pa.string())
            .dictionary_encode()
        )
        counts = np.diff(np.searchsorted(boundaries, offsets))
        return Words(
            words.dictionary, words.indices.to_numpy(), boundaries[:-1], counts
        )

    def segment(self, words: Iterable[str]) -> dict[str, bytes]:
        """Return each word's best segmentation as int32 ids. Ties go to the longer last piece."""
        ids_by_word, prev_word = {}, ""
        # Best score and last piece for each prefix on the current trie path.
        scores, last_pieces = [0.0], [""]
        for word in sorted(words):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del scores[prefix_len + 1 :], last_pieces[prefix_len + 1 :]
            self._descend(word, scores, last_pieces)
            ids_by_word[word], prev_word = self._traced_ids(last_pieces), word
        return ids_by_word

    def _descend(self, word: str, scores: list[float], last_pieces: list[str]) -> None:
        """Run the Viterbi forward pass over the rest of the word, extending both lists in place."""
        trie, may_follow = self._endings, self._may_follow
        for end in range(len(scores) - 1, len(word)):
            piece, score, children = trie.get(word[end]) or (None, None, {})
            if piece is None:
                piece, score = word[end], self._unknown_score
            best_score = -math.inf
            best_piece = piece
            start = end
            while True:
                is_better = piece and scores[start] + score >= best_score
                if is_better and may_follow(last_pieces[start], piece):
                    best_score = scores[start] + score
                    best_piece = piece
                start -= 1
                if start < 0 or word[start] not in children:
                    break
                piece, score, children = children[word[start]]
            scores.append(best_score)
            last_pieces.append(best_piece)

    def _traced_ids(self, last_pieces: list[str]) -> bytes:
        """Backtrack the best path into ids. Unknown characters use byte fallback if available."""
        ids, end = [], len(last_pieces) - 1
        while piece := last_pieces[end]:
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            else:
                ids.append(self._unknown_id)
        return b"".join(ids[::-1])


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize ``text`` into ``piece_ids``, replacing any existing column of that name.

    The model's normalisation is applied first, and no BOS or EOS id is added. Null text yields null
    and empty text yields an empty array. Rows are encoded independently, and only the calling
    process reads the model file.
    """
    encode = cache_encoder_per_worker(
        docs.sparkSession,
        SentencePieceProcessor(model_file=model_file).serialized_model_proto(),
        lambda proto: Segmenter(SentencePieceProcessor(model_proto=proto)).encode,
    )

    def append_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_text_size(batches):
            ids, counts = encode(chunk["text"].fill_null(""))
            is_null = chunk["text"].is_null()
            id_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(counts), ids.view(np.int32), mask=is_null
            )
            yield chunk.append_column("piece_ids", id_lists)

    # Temporarily use positional names for columns whose names mapInArrow cannot handle.
    df = docs.drop("piece_ids")
    renamed = df.toDF(
        *(n if n.isidentifier() else f"_{idx}" for idx, n in enumerate(df.columns))
    )
    schema = renamed.withColumn("piece_ids", F.lit(None).cast("array<int>")).schema
    return renamed.mapInArrow(append_ids, schema).toDF(*df.columns, "piece_ids")


def decode_pieces(df: DataFrame, model_file: str, into: str = "text") -> DataFrame:
    """Decode ``piece_ids`` and write the text to the column named by ``into``.

    A null array yields null. Control ids and null elements are skipped, invalid UTF-8 becomes
    U+FFFD, and an out-of-range id raises an error. As in SentencePiece itself, a U+2581 in the
    original text is decoded as a space.
    """
    model = SentencePieceProcessor(model_file=model_file)
    # A piece may be a partial character, so join pieces using one Latin-1 character per byte.
    pieces = [
        _piece_to_bytes(model, piece_id).decode("latin-1")
        for piece_id in range(len(model))
    ]
    vocabulary = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    joined = F.array_join(
        F.transform("piece_ids", lambda piece_id: vocabulary[piece_id]), ""
    )
    decoded = F.make_valid_utf8(F.encode(joined, "ISO-8859-1").cast("string"))
    if model.normalize("a").startswith(WORD_BOUNDARY_MARKER):
        decoded = let(
            decoded,
            lambda text: F.substr(
                text, text.startswith(WORD_BOUNDARY_MARKER).cast("int") + 1
            ),
        )
    return df.withColumn(
        into, F.replace(decoded, F.lit(WORD_BOUNDARY_MARKER), F.lit(" "))
    )


def _word_breaks(pieces: Iterable[str]) -> np.ndarray:
    """Build a byte-pair table of word boundaries: whitespace or punctuation that no piece spans."""
    delimiters = list((string.punctuation + string.whitespace).encode())
    is_break = np.zeros((256, 256), bool)
    is_break[delimiters, :] = True
    is_break[ord(" "), :] = False
    is_break[:, delimiters] = True
    spanned_pairs = {pair for piece in pieces for pair in pairwise(piece.encode())}
    for left_byte, right_byte in spanned_pairs:
        is_break[left_byte, right_byte] = False
    return is_break


def _allow_any_pair(left: str, right: str) -> bool:
    return True


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, since the library does not expose the type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _int32_to_bytes(value: int) -> bytes:
    return np.int32(value).tobytes()


def _byte_value(piece: str) -> int:
    """Parse the value of a byte piece such as '<0x0A>'."""
    return int(piece[1:-1], 16)


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_control(piece_id):
        return b""
    if model.is_byte(piece_id):
        return bytes([_byte_value(model.id_to_piece(piece_id))])
    return (
        _UNKNOWN_TEXT if model.is_unknown(piece_id) else model.id_to_piece(piece_id)
    ).encode()
