"""Load public tokenizer vocabularies and use them to encode batches of texts."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kilocast.llm.batches import to_list_array
from kilocast.llm.text import (
    CAPITAL,
    PUNCTUATION,
    TextBuffer,
    hash_spans,
    to_string_array,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_REMEMBERED_BYTES, _SLOTS = 64 << 20, 1 << 22
_TEXTS_PER_CALL, _WORDS_PER_TEXT = 256, 32
# Latin, Greek and Cyrillic words, which the byte-level pre-tokenizer never splits in any Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]*$"
_WORD_SEPARATOR = "\x01"


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Return the contents of a vocabulary file. The directory only needs to exist on the driver."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Byte-level BPE never merges across word boundaries, so texts are split there and each distinct piece is
    tokenized once and cached. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cuts_words = _can_split_at_word_boundaries(config)
        self._merger = (
            _build_word_tokenizer(self._tokenizer, config) if self._cuts_words else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        buffer = TextBuffer(texts, separator="")
        is_boundary = (
            _word_boundary_mask(buffer)
            if self._cuts_words
            else np.zeros(len(buffer.data) + 1, bool)
        )
        is_boundary[buffer.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_string_array(buffer.data, boundaries).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, buffer.offsets)],
        )

    def _forget(self) -> None:
        """Reset the piece cache. Every hash slot then points to the empty string, which is never a real piece."""
        self._pieces, self._ids = pa.array([""]), pa.array([[]], pa.list_(pa.uint32()))
        self._place_at = np.zeros(_SLOTS, np.int32)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode distinct pieces using the cache. Lookups are checked for equality to handle hash collisions."""
        if self._pieces.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        buffer = TextBuffer(pieces, separator="")
        slots = hash_spans(buffer.data, buffer.offsets[:-1], buffer.offsets[1:]).view(
            np.int64
        ) & (_SLOTS - 1)
        cache_indices = self._place_at[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(cache_indices), pieces))
        uncached_pieces = pieces.take(misses)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode_unknown(uncached_pieces)])
        self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        self._place_at[slots[misses]] = cache_indices[misses]
        return self._ids.take(cache_indices)

    def _encode_unknown(self, pieces: pa.Array) -> pa.ListArray:
        if self._merger is None:
            return _encode_texts(self._tokenizer, pieces)
        is_word = np.asarray(
            pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN), bool
        )
        word_ids = _encode_words(self._merger, pieces.filter(is_word))
        non_word_ids = _encode_texts(self._tokenizer, pieces.filter(~is_word))
        input_order = (
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([word_ids, non_word_ids]).take(input_order)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    batches = (
        texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )
    ids = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return pa.array(ids, pa.list_(pa.uint32()))


def _encode_words(word_tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in separator-delimited groups, since per-text overhead exceeds the cost of encoding a word."""
    joined = TextBuffer(words, _WORD_SEPARATOR)
    texts = to_string_array(
        joined.data, np.append(joined.offsets[:-1:_WORDS_PER_TEXT], joined.offsets[-1])
    )
    ids = _encode_texts(word_tokenizer, texts).flatten().to_numpy()
    is_separator = ids == word_tokenizer.encode(_WORD_SEPARATOR).ids[0]
    return to_list_array(
        ids[~is_separator],
        np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
    )


def _build_word_tokenizer(tokenizer: Tokenizer, config: dict) -> Tokenizer | None:
    """Build a tokenizer without regex splitting, or return None if joining plain words could change their ids."""
    model = config["model"]
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    ((separator, _),) = word_tokenizer.pre_tokenizer.pre_tokenize_str(_WORD_SEPARATOR)
    uses_word_boundaries = any(
        map(
            model.get,
            ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
        )
    )
    has_added_words = any(
        re.match(_PLAIN_WORD_PATTERN, token["content"])
        for token in config.get("added_tokens", [])
    )
    if model.get("type") != "BPE" or uses_word_boundaries or has_added_words:
        return None
    return (
        word_tokenizer
        if [token for token in model["vocab"] if separator in token] == [separator]
        else None
    )


def _word_boundary_mask(texts: TextBuffer) -> np.ndarray:
    """Return a word boundary mask with one entry per byte, plus one for the end of the buffer.

    A boundary is a space or newline after a visible character, or a period or comma after an ASCII letter.
    """
    prev_byte = texts.data[:-1]
    prev_class = texts.kinds[:-1]
    byte = texts.data[1:]
    after_visible = (prev_class <= PUNCTUATION) | (
        (prev_byte > 0x20) & (prev_byte < 0x7F)
    )
    after_letter = (prev_class <= CAPITAL) & (prev_byte < 0x80)
    is_whitespace = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(".")) | (byte == ord(","))
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace & after_visible) | (
        is_punctuation & after_letter
    )
    return is_boundary


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Return whether splitting texts at ``_word_boundary_mask`` is guaranteed to preserve this tokenizer's ids."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
    ):
        return False
    added_tokens = config.get("added_tokens", [])
    contents = TextBuffer(
        pa.array([token["content"] for token in added_tokens], pa.string()),
        separator="\0",
    )
    return not _word_boundary_mask(contents).any() and not any(
        token["rstrip"] or token["single_word"] for token in added_tokens
    )
