"""Language-agnostic line features for separating prose from noise: character classes, word lengths and repetition."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kilocast.llm.text import (
    CAPITAL,
    KINDS,
    PUNCTUATION,
    TextBuffer,
    combine_hashes,
    hash_spans,
    ngram_hashes,
    expand_group_indices,
)

N_FEATURES = len(KINDS) + 10


class LineFeatures(NamedTuple):
    """The ``features`` row and byte size (``sizes``) of each non-blank line in a batch, with line counts per text."""

    features: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features for every line of every text. Blank lines carry no information and are skipped."""
    buffer = TextBuffer(texts)
    words = buffer.split()
    line_idx = np.searchsorted(np.flatnonzero(buffer.data == ord("\n")), words.starts)
    first_word_idx = np.flatnonzero(np.diff(line_idx, prepend=-1))
    n_words = np.diff(first_word_idx, append=len(line_idx))
    starts = words.starts[first_word_idx]
    ends = words.ends[first_word_idx + n_words - 1]
    text_idx = words.owners()
    hashes = buffer.hashes(words)
    word_sizes = words.ends - words.starts

    def mean_by_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_word_idx, dtype=np.float64) / n_words

    def byte_fraction(char_class: int) -> np.ndarray:
        counts = np.add.reduceat(
            buffer.kinds == char_class,
            np.column_stack([starts, ends]).ravel(),
            dtype=np.int32,
        )
        return counts[::2] / (ends - starts)

    features = [
        *map(byte_fraction, KINDS),
        np.log(n_words),
        np.log(np.diff(words.bounds)[text_idx[first_word_idx]]),
        np.log(mean_by_line(word_sizes)),
        mean_by_line(word_sizes == 1),
        mean_by_line(word_sizes <= 3),
        buffer.kinds[starts] == CAPITAL,
        buffer.kinds[ends - 1] == PUNCTUATION,
        mean_by_line(_repetition_scores(hashes, line_idx)),
        mean_by_line(
            _repetition_scores(_trigram_hashes(hashes, words.bounds), text_idx)
        ),
        _repetition_scores(
            hash_spans(buffer.data, starts, ends), text_idx[first_word_idx]
        ),
    ]
    return LineFeatures(
        np.column_stack(features),
        ends - starts,
        np.bincount(text_idx[first_word_idx], minlength=len(texts)),
    )


def add_neighbour_features(
    features: np.ndarray, lines_per_text: np.ndarray
) -> np.ndarray:
    """Append the previous and next line's features to each line, reusing its own features at text boundaries."""
    text_idx, positions = expand_group_indices(lines_per_text)
    rows = np.arange(len(features))
    return np.hstack(
        [
            features,
            features[rows - (positions > 0)],
            features[rows + (positions + 1 < lines_per_text[text_idx])],
        ]
    )


def _trigram_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word together with up to two following words from the same text."""
    pad_positions = np.repeat(offsets[1:], 2)
    return np.delete(
        ngram_hashes(np.insert(hashes, pad_positions, 0), 3),
        pad_positions + np.arange(len(pad_positions)),
    )


def _repetition_scores(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Score each value as ``1 - 1 / n``, where ``n`` is the number of times it occurs in its group."""
    _, inverse, counts = np.unique(
        combine_hashes(hashes, group_ids), return_inverse=True, return_counts=True
    )
    return (1 - 1 / counts)[inverse]
