"""Shingle sets and their one-permutation MinHash signatures, with optimal densification (Shrivastava, 2017)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kilocast.llm.batches import to_list_array, matrix_to_list_array
from kilocast.llm.text import (
    TextBuffer,
    counts_to_offsets,
    combine_hashes,
    mix_hash,
    ngram_hashes,
    expand_group_indices,
)

SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest struct<low: long, high: long>, "
    "buckets array<long>, nibbles array<long>, parity array<long>"
)
SHINGLE_POSTINGS_SCHEMA = "shingle long, lowest long, highest long, holders array<long>"

_PARITY_BITS = 1024
# A pair is pruned only if its estimated similarity is this many standard deviations below the threshold.
_SAFETY_MARGIN_STDDEVS = 6


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using a Jaccard similarity threshold and MinHash locality-sensitive hashing (LSH).

    Texts are split on ASCII whitespace, and only A to Z are lowercased. Each text is represented by its set of
    distinct shingles, or by its whole word sequence if it is shorter than one shingle. With the defaults, a pair
    exactly at the threshold shares no bucket with a probability of about two in a million, and more similar pairs
    are missed far less often.

    Attributes:
        shingle_words: number of words per shingle.
        threshold_percent: minimum Jaccard similarity, as a percentage.
        bands: number of LSH bands. Each text is assigned to one bucket per band.
        bins_per_band: number of signature values that must all match for two texts to share a bucket.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 48
    bins_per_band: int = 5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.bins_per_band) < 1
            or not 0 < self.threshold_percent <= 100
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def n_bins(self) -> int:
        """The length of a signature."""
        return self.bands * self.bins_per_band

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, with per-text offsets."""
        buffer = TextBuffer(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        words = buffer.split()
        # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
        padded_hashes = np.insert(
            buffer.hashes(words), np.repeat(words.bounds[1:], padding), 0
        )
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - padding, n_words > 0)
        text_idx, positions = expand_group_indices(n_shingles)
        shingles = ngram_hashes(padded_hashes, self.shingle_words)[
            words.bounds[text_idx] + text_idx * padding + positions
        ]
        for start, end in pairwise(counts_to_offsets(n_shingles).tolist()):
            shingles[start:end].sort()
        is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
        return shingles[is_first], counts_to_offsets(
            np.bincount(text_idx[is_first], minlength=len(texts))
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum hash per set and bin. Empty bins copy the first non-empty bin in their probe sequence."""
        n_sets = len(offsets) - 1
        bins = ((shingles >> 32) * np.uint64(self.n_bins) >> 32).astype(np.int64)
        flat_idx = np.repeat(np.arange(n_sets) * self.n_bins, np.diff(offsets)) + bins
        min_idx = np.flatnonzero(np.diff(flat_idx, prepend=-1))
        min_hashes = np.zeros((n_sets, self.n_bins), np.uint64)
        is_filled = np.zeros((n_sets, self.n_bins), bool)
        min_hashes.ravel()[flat_idx[min_idx]], is_filled.ravel()[flat_idx[min_idx]] = (
            shingles[min_idx],
            True,
        )
        probe_order, probe_ranks = self._probes
        all_bins = np.arange(self.n_bins)
        for set_idx in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
            first_hits = probe_ranks[is_filled[set_idx]].min(axis=0)
            min_hashes[set_idx] = min_hashes[set_idx][probe_order[all_bins, first_hits]]
        return min_hashes

    def sign(self, documents: pa.RecordBatch) -> dict:
        """Compute the ``SIGNATURE_SCHEMA`` columns: each set's 128-bit digest, LSH buckets and ``may_link`` sketches."""
        shingles, offsets = self.shingle_sets(documents["text"])
        min_hashes = self.signatures(shingles, offsets)
        n_sets = len(documents)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in min_hashes.reshape(n_sets, self.bins_per_band, self.bands).swapaxes(
            0, 1
        ):
            buckets = mix_hash(combine_hashes(buckets, row))
        low_bits = np.zeros((n_sets, 16 * math.ceil(self.n_bins / 16)), np.uint8)
        low_bits[:, : self.n_bins] = min_hashes & 15
        flat_idx = np.repeat(np.arange(n_sets) * _PARITY_BITS, np.diff(offsets)) + (
            shingles % _PARITY_BITS
        ).view(np.int64)
        parity_bits = (
            np.bincount(flat_idx, minlength=n_sets * _PARITY_BITS).astype(np.uint8) & 1
        )
        digest_halves = [
            np.diff(counts_to_offsets(hashes.view(np.int64))[offsets])
            for hashes in (shingles, mix_hash(shingles))
        ]
        return {
            "doc_id": documents["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": pa.StructArray.from_arrays(digest_halves, ["low", "high"]),
            "buckets": matrix_to_list_array(
                np.ascontiguousarray(buckets).view(np.int64)
            ),
            "nibbles": matrix_to_list_array(
                (low_bits[:, ::2] | low_bits[:, 1::2] << 4).view(np.int64)
            ),
            "parity": matrix_to_list_array(
                np.packbits(parity_bits).view(np.int64).reshape(n_sets, -1)
            ),
        }

    def list_holders(self, documents: pa.RecordBatch) -> dict:
        """Build an inverted index of shingles with the ``SHINGLE_POSTINGS_SCHEMA`` columns.

        Each row has the minimum and maximum ``component`` containing the shingle. When the two are equal, ``holders``
        lists the IDs of the documents that contain it.
        """
        shingles, offsets = self.shingle_sets(documents["text"])
        unique_shingles, counts = np.unique(shingles, return_counts=True)
        doc_idx = expand_group_indices(np.diff(offsets))[0][np.argsort(shingles)]
        group_starts = counts_to_offsets(counts)[:-1]
        components = documents["component"].to_numpy()[doc_idx]
        min_component = np.minimum.reduceat(components, group_starts)
        max_component = np.maximum.reduceat(components, group_starts)
        doc_ids = documents["doc_id"].to_numpy()[
            doc_idx[np.repeat(min_component == max_component, counts)]
        ]
        postings = to_list_array(
            doc_ids, counts_to_offsets(counts * (min_component == max_component))
        )
        return {
            "shingle": unique_shingles.view(np.int64),
            "lowest": min_component,
            "highest": max_component,
            "holders": postings,
        }

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Return whether each pair of texts meets the Jaccard threshold, comparing their full shingle sets."""
        (left_shingles, left_offsets), (right_shingles, right_offsets) = (
            self.shingle_sets(left_texts),
            self.shingle_sets(right_texts),
        )
        pairs = zip(
            np.split(left_shingles, left_offsets[1:-1]),
            np.split(right_shingles, right_offsets[1:-1]),
        )
        intersection_sizes = np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ]
        )
        union_sizes = (
            np.diff(left_offsets) + np.diff(right_offsets) - intersection_sizes
        )
        return (intersection_sizes > 0) & (
            100 * intersection_sizes >= self.threshold_percent * union_sizes
        )

    def may_link(self, left_alias: str, right_alias: str) -> Column:
        """Build a cheap prefilter on two aliases of ``SIGNATURE_SCHEMA`` rows.

        It prunes most dissimilar pairs before the full comparison. The difference in set size and the Hamming
        distance between parity sketches are both guaranteed lower bounds on the size of the symmetric difference.
        These bounds are tight for short texts; long texts are pruned by the low four bits of the signature values.
        """

        def xor_sql(sketch: str, index: int) -> str:
            return f"({left_alias}.{sketch}[{index}] ^ {right_alias}.{sketch}[{index}])"

        def count_nonzero_nibbles_sql(bits: str) -> str:
            folded = " | ".join(f"shiftright({bits}, {shift})" for shift in range(4))
            return f"bit_count(({folded}) & {0x1111111111111111})"

        percent = self.threshold_percent
        sizes = (F.col(f"{left_alias}.n_shingles"), F.col(f"{right_alias}.n_shingles"))
        max_scaled_diff = (100 - percent) * (sizes[0] + sizes[1])
        parity_distance_sql = " + ".join(
            f"bit_count({xor_sql('parity', i)})" for i in range(_PARITY_BITS // 64)
        )
        mismatches_sql = " + ".join(
            count_nonzero_nibbles_sql(xor_sql("nibbles", i))
            for i in range(math.ceil(self.n_bins / 16))
        )
        expected_mismatches = self.n_bins * (100 - percent) / 100
        return (
            (F.abs(sizes[0] - sizes[1]) * (100 + percent) <= max_scaled_diff)
            & (F.expr(parity_distance_sql) * (100 + percent) <= max_scaled_diff)
            & (
                F.expr(mismatches_sql)
                <= expected_mismatches
                + _SAFETY_MARGIN_STDDEVS
                * math.sqrt(expected_mismatches * percent / 100)
            )
        )

    @cached_property
    def _probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Each bin's fixed pseudorandom probe sequence, starting with itself, and the inverse lookup.

        The inverse is indexed by (probed bin, probing bin) and gives the position in the probe sequence.
        """
        sort_keys = mix_hash(
            np.arange(1, self.n_bins**2 + 1, dtype=np.uint64)
        ).reshape(self.n_bins, self.n_bins)
        np.fill_diagonal(sort_keys, 0)
        probe_order = sort_keys.argsort(axis=1)
        return probe_order, np.ascontiguousarray(
            probe_order.argsort(axis=1).T, np.min_scalar_type(self.n_bins)
        )
