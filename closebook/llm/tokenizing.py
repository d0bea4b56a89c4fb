"""Corpus tokenization that encodes each distinct word once and caches its token ids."""

import os
import re
from array import array
from collections.abc import Callable
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from closebook.llm.batches import (
    Words,
    to_bytes_and_offsets,
    sizes_to_offsets,
    split_words,
)

WORD_TOKENIZER = "word_bpe_49k.json"

# Approximate maximum number of words cached per worker process.
_REMEMBERED_WORDS = 600_000

# Latin, Greek and Cyrillic letters, and common trailing punctuation.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PUNCTUATION = ".,;:!?"

# Maps an array of texts to a flat uint32 array of token ids and the token count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def make_document_encoder(
    spark: SparkSession,
    tokenizer_file: str,
    end_id: int,
    specials_as_text: bool = False,
) -> Encoder:
    """Build an executor-side encoder that tokenizes texts and appends ``end_id`` to each.

    Null text is treated as empty. The ids match the ``tokenizers`` library, without added special
    tokens, padding or truncation. With ``specials_as_text``, special tokens in the input are
    encoded as plain text. The tokenizer file is read only on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_word_cache = _drops_white_space(tokenizer)

    def load_encoder(definition: str) -> Encoder:
        loaded = Tokenizer.from_str(definition)
        loaded.encode_special_tokens = specials_as_text
        return (
            WordIdCache(loaded).encode
            if use_word_cache
            else partial(_encode_full_texts, loaded)
        )

    cached_encoder = cache_encoder_per_worker(spark, tokenizer.to_str(), load_encoder)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = cached_encoder(texts)
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    return encode


def cache_encoder_per_worker(
    spark: SparkSession, definition: str | bytes, load: Callable
) -> Encoder:
    """Return an encoder loaded once per worker process, so its cache is reused across tasks."""
    # A worker retains a broadcast value between tasks, including any state that tasks add to it.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = load(state["definition"])
        return state["encoder"](texts)

    return encode


def evict_rare_words(cache: dict[str, bytes]) -> None:
    """Evict the newest entries of an oversized cache, since frequent words tend to appear early."""
    if len(cache) > _REMEMBERED_WORDS:
        for word in list(islice(cache, _REMEMBERED_WORDS // 2, None)):
            del cache[word]


def assemble_token_ids(
    words: Words, word_ids: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Build flat token ids and per-text counts from the uint32 ids of each vocabulary word."""
    data, offsets = to_bytes_and_offsets(
        pa.array(word_ids, pa.large_binary()).take(words.codes)
    )
    return data.view(np.uint32), np.diff(offsets[sizes_to_offsets(words.counts)]) // 4


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only delimits words, making their ids independent of position."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    expected_ids = encode("in") + encode("to")
    return all(
        encode(f"{sep}in{sep}to{sep}{sep}") == expected_ids for sep in " \t\n\v\f\r"
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, np.uint32)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


class WordIdCache(dict):
    """Lazily populated cache of uint32 token ids per word, for tokenizers that drop whitespace.

    Normalization and pre-tokenization dominate the library's runtime. The tokenizer is therefore
    probed once for letters that it maps independently and does not split on. Words made up of
    those letters skip both steps and are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

        def pre_tokenize(text: str) -> list[str]:
            splitter = tokenizer.pre_tokenizer
            return (
                [part for part, _ in splitter.pre_tokenize_str(normalize(text))]
                if splitter
                else []
            )

        char_map = {
            letter: parts[0]
            for letter in _LETTERS
            if len(parts := pre_tokenize(letter)) == 1
            and pre_tokenize(f"a{letter}a") == [f"a{parts[0]}a"]
        }
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if any(set(token) <= {*char_map, *_PUNCTUATION} for token in added_tokens):
            char_map = {}
        punctuation = "".join(
            char for char in _PUNCTUATION if pre_tokenize(f"a{char}") == ["a", char]
        )
        # Words never contain spaces; the space only keeps both character classes non-empty.
        self._plain_word = re.compile(f"([ {''.join(char_map)}]+)([ {punctuation}]?)")
        self._normal_forms = str.maketrans(
            {letter: normalize(letter) for letter in char_map}
        )
        self._spellings = str.maketrans(char_map)

    def __missing__(self, word: str) -> bytes:
        match = self._plain_word.fullmatch(word)
        if not match:
            ids = array(
                "I", self._tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        elif match[2]:
            return self[match[1]] + self[match[2]]
        elif (normalized := word.translate(self._normal_forms)) != word:
            return self[normalized]
        else:
            tokens = self._tokenize(word.translate(self._spellings))
            ids = array("I", [token.id for token in tokens]).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each text."""
        evict_rare_words(self)
        words = split_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        return assemble_token_ids(words, [self[word] for word in vocabulary])
