"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import re
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickerlake.llm.arrays import bounds_of

_REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 48
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PUNCTUATION = ".,:;!?#$%&*)"
# Covers every ASCII whitespace character, between words that a tokenizer might merge or mark.
_WHITESPACE_PROBE = " It's  a\tb\n\nc.\v(d)\f12\r\n3 ́e ' s ".encode()


class Encoder:
    """Tokenizes texts on executors, without special tokens, and appends `end_id` to each.

    The tokenizer file is read once and broadcast, so executors need no local copy. If the
    tokenizer discards whitespace, words can be encoded independently. Each worker then keeps a
    bounded word cache and calls the tokenizer only on a miss, which is faster and gives the same
    ids. Invalid UTF-8 is decoded as U+FFFD.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        self._worker_state = spark.sparkContext.broadcast(
            {"definition": tokenizer_json}
        )

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, returning a flat array of token ids and each text's bounds."""
        state = self._worker_state.value
        if "encode" not in state:
            state["encode"] = _make_text_encoder(
                Tokenizer.from_str(state["definition"])
            )
        end_bytes = array("I", [self.end_id]).tobytes()
        encoded = [
            state["encode"](value) + end_bytes
            for value in text.to_numpy(zero_copy_only=False)
        ]
        bounds = bounds_of([len(ids) // len(end_bytes) for ids in encoded])
        return np.frombuffer(b"".join(encoded), np.uintc), bounds


def ids_to_binary(ids: np.ndarray, bounds: np.ndarray, dtype="<u4") -> pa.Array:
    """Split `ids` at `bounds` into binary values that `numpy.frombuffer` can read."""
    ids = np.ascontiguousarray(ids, dtype)
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _make_text_encoder(tokenizer: Tokenizer):
    """Build a function from text to serialized ids, using the word cache if its output matches."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full_text = partial(_encode, tokenizer)
    word_cache = _WordTokenCache(tokenizer)

    def encode_by_word(text: bytes) -> bytes:
        return b"".join(map(word_cache.__getitem__, text.split()))

    return (
        encode_by_word
        if encode_by_word(_WHITESPACE_PROBE) == encode_full_text(_WHITESPACE_PROBE)
        else encode_full_text
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    encoded = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    return array("I", encoded.ids).tobytes()


class _WordTokenCache(dict):
    """A lazily populated cache mapping each word to its serialized token ids.

    Most cache misses are Latin letters with optional trailing punctuation. For these words,
    normalization and pre-tokenization, which dominate tokenizer time, reduce to a per-letter
    mapping, so a fast path applies it and calls the model directly. The fast path is disabled if
    it produces different ids, or if the tokenizer has added tokens made of these characters.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spellings = _build_letter_normalization_map(tokenizer)
        letters = "".join(map(chr, self._spellings))
        self._plain = letters and re.compile(
            f"([{letters}]+)([{re.escape(_PUNCTUATION)}]*)"
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probes = (
            f"{letters}aBc{suffix}".encode() for suffix in [*_PUNCTUATION, _PUNCTUATION]
        )
        if any(
            set(token) <= set(letters + _PUNCTUATION) for token in added_tokens
        ) or any(self[probe] != _encode(tokenizer, probe) for probe in probes):
            self._plain = None
        self.clear()

    def __missing__(self, word: bytes) -> bytes:
        match = self._plain and self._plain.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = _encode(self._tokenizer, word)
        elif suffix_length := len(match[2]):
            ids = self[word[:-suffix_length]] + self[word[-suffix_length:]]
        else:
            tokens = self._tokenize(match[1].translate(self._spellings))
            ids = array("I", [token.id for token in tokens]).tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            for _ in range(_REMEMBERED_WORDS // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin letters to their model input form, skipping any the pre-tokenizer splits on."""
    normalization_map = {}
    for letter in (
        _LATIN_LETTERS if tokenizer.normalizer and tokenizer.pre_tokenizer else ""
    ):
        word = tokenizer.normalizer.normalize_str(f"a{letter}a")
        if len(pre_tokens := tokenizer.pre_tokenizer.pre_tokenize_str(word)) == 1:
            normalization_map[ord(letter)] = pre_tokens[0][0][1:-1]
    return normalization_map
