"""Detect exact and edited benchmark items in training documents using rare n-gram seeds and local alignment.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and layout. An item's n-gram
is a seed if the corpus frequencies of its words make it unlikely to occur by chance. Unlike the n-gram's own count,
this estimate stays low even when the item has leaked thousands of times. A Bloom filter of the seeds selects
candidate passages during the scan, a join on the seeds pairs them with items, and Smith-Waterman alignment scores
each distinct pair once, regardless of how many items share a seed. The benchmark is never broadcast, and the corpus
is never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.llm.alignment import MATCH_GAIN, local_alignment_scores
from kilocast.llm.batches import to_list_array, map_slices, slice_batches
from kilocast.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    replicate_for_block_join,
    sanitized_text,
    workspace,
)
from kilocast.llm.text import (
    DIGIT,
    TextBuffer,
    counts_to_offsets,
    ngram_hashes,
    expand_group_indices,
)
from kilocast.sources.scratch import Materializer, materialize

# Long items are split into segments with 50% overlap. Documents yield one passage around each block with a seed.
SEGMENT_WORDS = 64
_BLOCK_WORDS, _MARGIN_WORDS = 64, 96
_PASSAGE_WORDS = _BLOCK_WORDS + 2 * _MARGIN_WORDS
# Padding codes for short segments and passages. No word is encoded as either value, so padding never matches.
_SEGMENT_PADDING, _PASSAGE_PADDING = 0, 1
_FREQUENCY_BUCKETS = 1 << 15
_MAX_BLOOM_FILTER_WORDS = 1 << 22
_TILE_PASSAGES, _TILE_SEGMENTS = 256, 32


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a passage to a benchmark item. Each matching word scores 1 and each edit costs 0.5.

    Attributes:
        min_share: minimum alignment score as a fraction of the item's word count.
        min_words: minimum absolute alignment score. An item this short must appear in full and unedited.
        enough_words: alignment score that always counts as a match, so excerpts of long items are detected.
        seed_words: seed length in words. Shorter items are indistinguishable from chance matches and are ignored.
        max_seed_chance: an n-gram is rare if the product of its words' corpus frequencies is at most this value.
            All rare n-grams are seeds, as are the rarest n-grams in every window of ``min_words`` words. Each
            window gets one more seed than a single edit can break, so it is still found after one edit, even if
            its words are common.
    """

    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    max_seed_chance: float = 1e-7


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per matching document and benchmark item, with ``key``, ``doc_id``, ``item_id`` and ``score``.

    The score is the best alignment score divided by the word count of the item or segment; a verbatim copy scores 1.
    Null and empty texts never match, null IDs are treated like any other ID, and duplicate rows count once.
    """
    texts = documents.select(document_key(documents).alias("key"), sanitized_text())
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text())
    with workspace(documents.sparkSession) as store:
        segment_items = partial(
            _segment_items, word_counts=_count_words_by_bucket(texts), rule=rule
        )
        segments = map_slices(
            items,
            segment_items,
            "item_id long, n_words long, item binary, seeds array<long>",
        )
        segments = store(segments.withColumn("segment_id", F.xxhash64("item")))
        seeds = store(
            segments.select(F.explode("seeds").alias("seed"), "segment_id").distinct()
        )

        extract_passages = partial(
            _extract_candidate_passages,
            seed_filter=_build_bloom_filter(seeds),
            rule=rule,
        )
        schema = f"key {DOCUMENT_KEY_TYPE}, passage binary, seeds array<long>"
        passages = store(
            map_slices(texts, extract_passages, schema).withColumn(
                "passage_id", F.xxhash64("passage")
            )
        )

        pairs = _find_candidate_pairs(passages, seeds, store)
        pairs = pairs.join(
            store(segments.select("segment_id", "item").distinct()), "segment_id"
        )
        pairs = pairs.join(
            passages.select("passage_id", "passage").dropDuplicates(["passage_id"]),
            "passage_id",
        )
        alignments = map_slices(
            pairs, _align_pairs, "passage_id long, segment_id long, worth double"
        )

        min_score = F.greatest(F.col("n_words") * rule.min_share, F.lit(rule.min_words))
        matched_pairs = alignments.join(
            segments.select("segment_id", "item_id", "n_words"), "segment_id"
        )
        matched_pairs = matched_pairs.filter(
            F.col("worth") >= F.least(min_score, "n_words", F.lit(rule.enough_words))
        )
        matches = passages.join(matched_pairs, "passage_id").groupBy("key", "item_id")
        matches = matches.agg(F.max(F.col("worth") / F.col("n_words")).alias("score"))
        return materialize(matches.select("key", "key.doc_id", "item_id", "score"))


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match's ``item_id`` and ``score`` for each row.

    ``n_items`` is the number of matched items. Ties are broken by the lowest item ID. Clean documents, including all
    null and empty texts, have a null ``item_id`` and score 0. Long texts are not truncated, and duplicate rows get
    identical results. An empty benchmark marks all documents clean, an empty corpus returns no rows, and extra
    columns are ignored.
    """
    best_match = F.min(
        F.struct((-F.col("score")).alias("order"), "item_id", "score")
    ).alias("best")
    summary = (
        benchmark_matches(documents, benchmark, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return (
        documents.select(document_key(documents).alias("key"))
        .join(summary, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.score", F.lit(0.0)).alias("score"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents that match any benchmark item and return the rest unchanged."""
    matches = benchmark_matches(documents, benchmark, rule).select("key")
    return documents.join(
        matches, document_key(documents) == matches["key"], "left_anti"
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets of each text within it."""
    buffer = TextBuffer(pc.utf8_lower(texts))
    words = buffer.runs(buffer.kinds <= DIGIT)
    return buffer.hashes(words), words.bounds


def _bucket_indices(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_buckets - 1)


def _count_words_by_bucket(texts: DataFrame) -> np.ndarray:
    """Count corpus words in a fixed number of hash buckets, which is accurate enough to identify common words."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_BUCKETS, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                _bucket_indices(_hash_words(batch["text"])[0], _FREQUENCY_BUCKETS),
                minlength=_FREQUENCY_BUCKETS,
            )
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.select("text")
        .mapInArrow(count_partition, "slot long, n long")
        .groupBy("slot")
        .sum("n")
    )
    return _to_dense_array(totals, _FREQUENCY_BUCKETS)


def _to_dense_array(values_by_bucket: DataFrame, n_buckets: int) -> np.ndarray:
    indices, values = (
        column.to_numpy() for column in values_by_bucket.toArrow().columns
    )
    dense = np.zeros(n_buckets, np.int64)
    dense[indices] = values
    return dense


def _pack_word_codes(
    word_hashes: np.ndarray, positions: np.ndarray, in_bounds: np.ndarray, padding: int
) -> list[bytes]:
    """Pack the words indexed by each row of ``positions`` into a byte string of 32-bit codes."""
    codes = np.full(positions.shape, padding, "<u4")
    codes[in_bounds] = word_hashes[positions[in_bounds]] >> 32 | 2
    return [row.tobytes() for row in codes]


def _segment_items(
    items: pa.RecordBatch, word_counts: np.ndarray, rule: MatchRule
) -> dict:
    word_hashes, offsets = _hash_words(items["text"])
    lengths = np.diff(offsets)
    stride = SEGMENT_WORDS // 2
    item_idx, segment_idx = expand_group_indices(
        np.where(lengths < rule.seed_words, 0, np.maximum(-(-lengths // stride) - 1, 1))
    )
    # Align the last segment with the end of the item so that it has the same length as the others.
    starts = offsets[item_idx] + np.minimum(
        segment_idx * stride, np.maximum(lengths[item_idx] - SEGMENT_WORDS, 0)
    )
    n_words = np.minimum(lengths[item_idx], SEGMENT_WORDS)
    word_idx = np.arange(SEGMENT_WORDS)
    positions = starts[:, None] + word_idx
    has_ngram = word_idx <= (n_words - rule.seed_words)[:, None]

    n_corpus_words = max(word_counts.sum(), 1)
    frequencies = (
        word_counts[_bucket_indices(word_hashes, _FREQUENCY_BUCKETS)] / n_corpus_words
    )
    probs = np.full(positions.shape, np.inf)
    probs[has_ngram] = frequencies[
        positions[has_ngram][:, None] + np.arange(rule.seed_words)
    ].prod(axis=1)
    is_seed = _choose_seeds(probs, n_words, rule)
    seeds = ngram_hashes(word_hashes, rule.seed_words)[positions[is_seed]]
    return {
        "item_id": items["item_id"].take(item_idx),
        "n_words": n_words,
        "item": _pack_word_codes(
            word_hashes, positions, word_idx < n_words[:, None], _SEGMENT_PADDING
        ),
        "seeds": to_list_array(
            seeds.view(np.int64), counts_to_offsets(is_seed.sum(axis=1))
        ),
    }


def _choose_seeds(
    probs: np.ndarray, n_words: np.ndarray, rule: MatchRule
) -> np.ndarray:
    """Return a mask of each segment's seed n-grams, given n-gram probabilities padded with infinity."""
    # An n-gram containing a word absent from the corpus can never match, so it must not displace another seed.
    probs = np.where(probs > 0, probs, np.inf)
    window_words = min(max(rule.min_words, rule.seed_words), SEGMENT_WORDS)
    window_ngrams = window_words - rule.seed_words + 1
    is_seed = probs <= rule.max_seed_chance
    for start in range(SEGMENT_WORDS - window_words + 1):
        window_probs = probs[:, start : start + window_ngrams]
        cutoff = np.sort(window_probs, axis=1)[
            :, min(rule.seed_words, window_ngrams - 1), None
        ]
        in_bounds = start <= np.maximum(n_words - window_words, 0)
        is_seed[:, start : start + window_ngrams] |= (
            window_probs <= cutoff
        ) & in_bounds[:, None]
    return is_seed & np.isfinite(probs)


def _find_candidate_pairs(
    passages: DataFrame, seeds: DataFrame, store: Materializer
) -> DataFrame:
    """Return the distinct (``passage_id``, ``segment_id``) pairs that share a seed.

    Seeds that occur in exactly the same segments are grouped under one ``family`` key, so a long shared text generates
    its pairs once instead of once per seed. Each group's passages and segments are joined in tiles to avoid skew:
    no single task receives all the pairs for a common template.
    """
    seed_groups = seeds.groupBy("seed").agg(
        F.bit_xor("segment_id").alias("family"), F.count("*").alias("n_segments")
    )
    seed_groups = store(seed_groups)
    group_passages = passages.select(
        "passage_id", F.explode("seeds").alias("seed")
    ).join(seed_groups, "seed")
    group_passages = store(
        group_passages.select("family", "n_segments", "passage_id").distinct()
    )
    group_segments = (
        seeds.join(seed_groups, "seed")
        .select("family", "n_segments", "segment_id")
        .distinct()
    )
    group_sizes = group_passages.groupBy("family").agg(F.count("*").alias("n_passages"))
    passage_axis = "passage_block", F.ceil(F.col("n_passages") / _TILE_PASSAGES)
    segment_axis = "segment_block", F.ceil(F.col("n_segments") / _TILE_SEGMENTS)
    group_passages = replicate_for_block_join(
        group_passages.join(group_sizes, "family"),
        "passage_id",
        passage_axis,
        segment_axis,
    )
    group_segments = replicate_for_block_join(
        group_segments.join(group_sizes, "family"),
        "segment_id",
        segment_axis,
        passage_axis,
    )
    pairs = group_passages.join(
        group_segments, ["family", "passage_block", "segment_block"]
    )
    return pairs.select("passage_id", "segment_id").distinct()


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter that sets four bits per seed within a single 64-bit word.

    The size is capped at 32 MB. Beyond that, additional seeds only increase the false positive rate.
    """
    n_buckets = min(1 << (4 * seeds.count()).bit_length(), _MAX_BLOOM_FILTER_WORDS)

    def compute_masks(batch: pa.RecordBatch) -> dict:
        hashes = batch["seed"].to_numpy().view(np.uint64)
        return {
            "slot": _bucket_indices(hashes, n_buckets),
            "bits": _bloom_filter_masks(hashes).view(np.int64),
        }

    merged_masks = (
        map_slices(seeds, compute_masks, "slot long, bits long")
        .groupBy("slot")
        .agg(F.bit_or("bits"))
    )
    return seeds.sparkSession.sparkContext.broadcast(
        _to_dense_array(merged_masks, n_buckets).view(np.uint64)
    )


def _bloom_filter_masks(hashes: np.ndarray) -> np.ndarray:
    bit1, bit2, bit3, bit4 = (
        np.uint64(1) << (hashes >> shift & 63) for shift in (40, 46, 52, 58)
    )
    return bit1 | bit2 | bit3 | bit4


def _extract_candidate_passages(
    texts: pa.RecordBatch, seed_filter: Broadcast, rule: MatchRule
) -> dict:
    word_hashes, offsets = _hash_words(texts["text"])
    ngrams = ngram_hashes(word_hashes, rule.seed_words)
    masks = _bloom_filter_masks(ngrams)
    hits = np.flatnonzero(
        seed_filter.value[_bucket_indices(ngrams, len(seed_filter.value))] & masks
        == masks
    )
    text_idx = np.searchsorted(offsets, hits, side="right") - 1
    block_starts, first_hit_idx = np.unique(
        hits - (hits - offsets[text_idx]) % _BLOCK_WORDS, return_index=True
    )
    text_idx = text_idx[first_hit_idx]
    positions = block_starts[:, None] - _MARGIN_WORDS + np.arange(_PASSAGE_WORDS)
    in_bounds = (positions >= offsets[text_idx, None]) & (
        positions < offsets[text_idx + 1, None]
    )
    return {
        "key": texts["key"].take(text_idx),
        "passage": _pack_word_codes(
            word_hashes, positions, in_bounds, _PASSAGE_PADDING
        ),
        "seeds": to_list_array(
            ngrams[hits].view(np.int64), np.append(first_hit_idx, len(hits))
        ),
    }


def _align_pairs(pairs: pa.RecordBatch) -> dict:
    items, passages = (
        np.frombuffer(b"".join(pairs[name].to_pylist()), "<u4").reshape(len(pairs), -1)
        for name in ("item", "passage")
    )
    scores = local_alignment_scores(items, passages) / MATCH_GAIN
    return {
        "passage_id": pairs["passage_id"],
        "segment_id": pairs["segment_id"],
        "worth": scores,
    }
