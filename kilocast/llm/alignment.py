"""Vectorized Smith-Waterman local alignment over batches of word sequence pairs."""

import numpy as np

MATCH_GAIN, MISMATCH_COST, GAP_COST = 2, 1, 1


def local_alignment_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the best local alignment score of each row of ``items`` against the same row of ``passages``.

    Cells within a row of the dynamic programming (DP) table depend on each other only through gaps. With a linear
    gap penalty this reduces to a cumulative maximum, so one iteration per item word fills that row for all pairs.
    Supports sequences of up to 8,000 words.
    """
    gap_penalties = GAP_COST * np.arange(passages.shape[1] + 1, dtype=np.int16)
    dp_row = np.zeros((len(passages), len(gap_penalties)), np.int16)
    best_scores = np.zeros(len(passages), np.int16)
    for words in items.T:
        match_scores = (passages == words[:, None]) * np.int16(
            MATCH_GAIN + MISMATCH_COST
        ) - MISMATCH_COST
        dp_row[:, 1:] = np.maximum(
            np.maximum(dp_row[:, :-1] + match_scores, dp_row[:, 1:] - GAP_COST), 0
        )
        dp_row = np.maximum.accumulate(dp_row + gap_penalties, axis=1) - gap_penalties
        best_scores = np.maximum(best_scores, dp_row.max(axis=1))
    return best_scores
