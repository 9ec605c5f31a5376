"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

import unicodedata
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Word characters come first so that a single comparison selects them.
LETTER, CAPITAL, MARK, DIGIT, PUNCTUATION, SYMBOL, BLANK = KINDS = range(7)

_PROSE_PUNCTUATION = ".,;:?!'\"()-–—‘’“”«»¿¡…。，、？！"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Constants from the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return BLANK
    if character in _PROSE_PUNCTUATION:
        return PUNCTUATION
    return (
        CAPITAL
        if category == "Lu"
        else {"L": LETTER, "M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
    )


_ASCII_CHAR_CLASSES = bytes(
    _classify_character(chr(code)) for code in range(128)
).ljust(256)


class WordSpans(NamedTuple):
    """Byte spans of words. Text i contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class TextBuffer:
    """Non-null texts stored in a contiguous UTF-8 byte array, each followed by ``separator``."""

    def __init__(self, texts: pa.Array, separator: str = "\n"):
        _, offsets, data = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", separator
        ).buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        self.data = np.frombuffer(data or b"", np.uint8, self.offsets[-1])

    @cached_property
    def kinds(self) -> np.ndarray:
        """The character class of each byte. All bytes of a multibyte character share its class."""
        char_classes = np.frombuffer(
            bytearray(self.data).translate(_ASCII_CHAR_CLASSES), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        codes = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        code_classes = np.array(
            [_classify_character(chr(code)) for code in unique_codes], np.uint8
        )
        char_classes[non_ascii] = np.repeat(
            code_classes[inverse], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return char_classes

    def runs(self, word_mask: np.ndarray) -> WordSpans:
        """Return the maximal runs of bytes where ``word_mask`` is true. The mask must be false for separators."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        return WordSpans(
            edges[::2], edges[1::2], np.searchsorted(edges[::2], self.offsets)
        )

    def split(self) -> WordSpans:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, words.starts, words.ends)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given the sizes of consecutive groups."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and ``offsets`` without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine hashes with integers element-wise. The result depends on the argument order."""
    return first * _GOLDEN + np.asarray(second).astype(np.uint64, copy=False)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full byte span, reading it in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_chunk(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix_hash(
            combine_hashes(
                mix_hash(chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
                remaining,
            )
        )

    lengths = ends - starts
    hashes = hash_chunk(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    group_indices, chunk_indices = expand_group_indices((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[group_indices]
    chunk_offsets = 8 * (chunk_indices + 1)
    np.add.at(
        hashes,
        span_indices,
        hash_chunk(
            starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
        ),
    )
    return hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word, zero-padding past the end of the array."""
    padded = np.concatenate([word_hashes, np.zeros(n, np.uint64)])
    hashes = word_hashes
    for shift in range(1, n):
        hashes = combine_hashes(hashes, padded[shift : shift + len(word_hashes)])
    return mix_hash(hashes)
