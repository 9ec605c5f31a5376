"""Word-based language identification with backoff to shorter character n-grams (Jauhiainen et al., 2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known n-grams, using the longest n-gram length that has a match. Words are lowercased runs
of letters and combining marks. Frequent words are scored during the scan, and the rest through a join with the full
feature table.
"""

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.llm.batches import map_slices, matrix_to_list_array, broadcast_factory
from kilocast.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    unique_column_name,
    sanitized_text,
    workspace,
)
from kilocast.llm.text import (
    CAPITAL,
    MARK,
    TextBuffer,
    counts_to_offsets,
    combine_hashes,
    hash_spans,
    expand_group_indices,
    to_string_array,
)
from kilocast.sources.scratch import Materializer, materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_MODEL_ENTRIES = 20_000_000

# Sentinel n-gram length that marks whole-word features.
_WORD_FEATURE_LENGTH = 0
# Smoothing: a feature unseen in a language is treated as this many times rarer than the rarest observed feature.
_UNSEEN_PENALTY = 4.0
_COUNT_SLICE_BYTES = 4 << 20
# A text is flagged as an unknown language if its coverage is below this fraction of the predicted language's
# expected coverage and also falls short of the expected coverage by this many standard errors.
_FOREIGN_COVERAGE, _FOREIGN_ERRORS = 0.5, 3.0


@dataclass(frozen=True)
class FrequentFeatures:
    """The subset of the model that is broadcast to every worker, in compressed sparse row (CSR) layout.

    Entries for the feature hash ``features[i]`` are stored in the slice ``bounds[i]:bounds[i + 1]``.
    """

    n_languages: int
    features: np.ndarray
    bounds: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each hash in ``features`` and a mask of the hashes that were found."""
        indices = np.searchsorted(self.features, hashes)
        is_known = indices < len(self.features)
        is_known[is_known] = self.features[indices[is_known]] == hashes[is_known]
        return indices, is_known

    def gains(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash-by-language matrix of gains and a mask of the hashes that were found."""
        indices, is_known = self.find(hashes)
        rows = np.flatnonzero(is_known)
        indices = indices[is_known]
        match_idx, entry_offsets = expand_group_indices(
            self.bounds[indices + 1] - self.bounds[indices]
        )
        entry_idx = self.bounds[indices[match_idx]] + entry_offsets
        gains = np.zeros((len(hashes), self.n_languages))
        gains[rows[match_idx], self.entry_languages[entry_idx]] = self.entry_gains[
            entry_idx
        ]
        return gains, is_known


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram frequencies, stored as gains: log frequency minus the log frequency of an unseen feature.

    Attributes:
        table: one row per ``feature`` seen in training, with a ``gains`` map keyed by the languages it occurs in.
        frequent: in-memory copy of the rows whose feature is frequent in at least one language.
        coverage: for each language, the expected fraction of a new text's longest n-grams that are frequent.
    """

    languages: list[str]
    table: DataFrame
    frequent: FrequentFeatures
    coverage: np.ndarray


def fit_language_model(
    documents: DataFrame, min_frequency: float = 2e-6
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of all documents with a non-null ``lang``.

    The feature table persists for the lifetime of the session. Features that reach ``min_frequency`` among features
    of the same length in a language are also broadcast, at most ``6 / min_frequency`` per language regardless of
    corpus size. Broadcasting is an optimization and does not affect scores. Duplicate rows are not deduplicated.
    """
    labelled = documents.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    with workspace(documents.sparkSession) as store:
        word_counts = map_slices(
            labelled,
            _count_words,
            "lang string, word string, n long",
            _COUNT_SLICE_BYTES,
        )
        word_counts = word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        counts = map_slices(
            word_counts,
            _count_features,
            "lang string, length int, feature long, n long",
            _COUNT_SLICE_BYTES,
        )
        counts = store(
            counts.groupBy("lang", "length", "feature").agg(F.sum("n").alias("n"))
        )
        totals = store(
            counts.groupBy("lang", "length").agg(
                F.sum("n").alias("total"), F.min("n").alias("least")
            )
        )
        min_freq_by_lang = dict(
            totals.groupBy("lang").agg(F.min(F.col("least") / F.col("total"))).collect()
        )
        languages = sorted(min_freq_by_lang)
        unseen_freq = min(min_freq_by_lang.values(), default=1.0) / _UNSEEN_PENALTY
        frequencies = counts.join(totals, ["lang", "length"]).withColumn(
            "frequency", F.col("n") / F.col("total")
        )
        gain = (F.log("frequency") - math.log(unseen_freq)).cast("float")
        gains = F.map_from_entries(F.collect_list(F.struct("lang", gain))).alias(
            "gains"
        )
        table = materialize(
            frequencies.groupBy("feature").agg(
                gains, F.max("frequency").alias("frequency")
            )
        )
        entries = table.filter(F.col("frequency") >= min_frequency)
        entries = entries.select("feature", F.explode("gains").alias("lang", "gain"))
        if (n_entries := entries.count()) > MAX_MODEL_ENTRIES:
            raise ValueError(
                f"a model of {n_entries} entries is too large to broadcast; raise min_frequency"
            )
        frequent_features = _build_frequent_features(entries.toArrow(), languages)
        coverage = _language_coverage(frequencies, languages, min_frequency)
        return LanguageModel(
            languages, table.select("feature", "gains"), frequent_features, coverage
        )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full text.

    Null texts, texts without letters, and all texts under a model with no languages get ``und`` with score 0. Ties
    are broken by language name in code point order, and a text with no known features scores at most 0.5. Duplicate
    rows get identical results, long texts are not truncated, and empty input returns no rows. Existing ``lang_pred``
    and ``score`` columns are overwritten.
    """
    key_col = unique_column_name(documents, "key")
    prediction_col = unique_column_name(documents, "verdict")
    predictions = _predict_languages(documents, model).select(
        F.col("key").alias(key_col), F.struct("lang", "score").alias(prediction_col)
    )
    scored = documents.withColumn(key_col, document_key(documents)).join(
        predictions, key_col, "left"
    )
    scored = scored.withColumns(
        {
            "lang_pred": F.col(prediction_col)["lang"],
            "score": F.col(prediction_col)["score"],
        }
    )
    return scored.drop(key_col, prediction_col)


def filter_by_language_confidence(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that are in a known language and whose ``with_language`` score exceeds ``min_score``.

    Rows are returned unchanged. The score only compares the trained languages with each other, so unknown languages
    are detected separately. A text is flagged if its fraction of frequent character 5-grams is less than half of that
    expected for its predicted language, and the gap is statistically significant given its word count.
    """
    rejected = _predict_languages(documents, model).filter(
        (F.col("score") <= min_score) | F.col("is_foreign")
    )
    rejected = materialize(rejected.select("key"))
    return documents.join(
        rejected, document_key(documents) == rejected["key"], "left_anti"
    )


def _predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``key``, ``lang``, ``score`` and ``is_foreign`` for each distinct document."""
    texts = documents.select(document_key(documents).alias("key"), sanitized_text())
    if not model.languages:
        undetermined = {
            "lang": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "is_foreign": F.lit(False),
        }
        return materialize(texts.select("key").distinct().withColumns(undetermined))
    get_frequent_features = broadcast_factory(
        documents.sparkSession, FrequentFeatures, *astuple(model.frequent)
    )
    with workspace(documents.sparkSession) as store:
        schema = "has_letter boolean, n_words long, covered double, gains array<double>, rare_words array<string>"
        scanned = store(
            map_slices(
                texts,
                lambda batch: _scan(batch, get_frequent_features()),
                f"key {DOCUMENT_KEY_TYPE}, {schema}",
            )
        )
        rare_words = scanned.select("key", F.explode("rare_words").alias("word"))
        word_gains = _rare_word_gains(
            rare_words.select("word").distinct(), model, get_frequent_features, store
        )
        partial_gains = rare_words.join(word_gains, "word").drop("word")
        partial_gains = partial_gains.unionByName(
            scanned.drop("rare_words"), allowMissingColumns=True
        )
        # Each duplicate of a row contributes its gains again, so divide by the number of copies.
        gain_sums = (
            F.sum(F.col("gains")[i]) / F.count("n_words")
            for i in range(len(model.languages))
        )
        text_stats = (
            F.max(name).alias(name) for name in ("has_letter", "n_words", "covered")
        )
        totals = partial_gains.groupBy("key").agg(
            F.array(*gain_sums).alias("gains"), *text_stats
        )
        select_language = partial(
            _select_best_language, languages=model.languages, coverage=model.coverage
        )
        schema = (
            f"key {DOCUMENT_KEY_TYPE}, lang string, score double, is_foreign boolean"
        )
        return materialize(map_slices(totals, select_language, schema))


def _rare_word_gains(
    words: DataFrame,
    model: LanguageModel,
    get_frequent_features: Callable[[], FrequentFeatures],
    store: Materializer,
) -> DataFrame:
    """Return per-language ``gains`` for each ``word``, backing off to the longest known n-grams for unseen words."""
    gains = [
        F.coalesce(F.try_element_at("gains", F.lit(lang)), F.lit(0.0))
        for lang in model.languages
    ]

    def to_gains_array(values: list[Column]) -> Column:
        # Single-precision values sum exactly as doubles, so word order cannot affect tie-breaking.
        return F.array(*values).cast("array<float>").alias("gains")

    words = map_slices(words, _whole_word_features, "word string, feature long")
    words = store(words.join(model.table, "feature", "left").drop("feature"))
    unseen_words = words.filter(F.col("gains").isNull()).select("word")
    ngrams = map_slices(
        unseen_words,
        lambda batch: _backoff_ngrams(batch, get_frequent_features()),
        "word string, length long, feature long",
    )
    mean_gains = (
        ngrams.join(model.table, "feature")
        .groupBy("word", "length")
        .agg(to_gains_array(list(map(F.avg, gains))))
    )
    backoff_gains = mean_gains.groupBy("word").agg(
        F.max_by("gains", "length").alias("gains")
    )
    return store(
        words.filter(F.col("gains").isNotNull())
        .select("word", to_gains_array(gains))
        .unionByName(backoff_gains)
    )


class _TokenizedTexts:
    """A batch of texts split into words. For n-gram extraction, each word is padded with a space on both sides."""

    def __init__(self, texts: pa.Array):
        self.texts = TextBuffer(pc.utf8_lower(texts))
        self.in_word = self.texts.kinds <= MARK
        self.words = self.texts.runs(self.in_word)

    @cached_property
    def different_words(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of each distinct word's first occurrence, and the inverse mapping from words to distinct words."""
        return np.unique(
            self.texts.hashes(self.words), return_index=True, return_inverse=True
        )[1:]

    def strings(self) -> pa.Array:
        """Return all words as a string array."""
        return to_string_array(
            self.texts.data[self.in_word],
            counts_to_offsets(self.words.ends - self.words.starts),
        )

    def features(
        self, selected: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``selected`` words' feature hashes for one length, and each feature's index into ``selected``."""
        starts = self.words.starts[selected]
        ends = self.words.ends[selected]
        if length == _WORD_FEATURE_LENGTH:
            return combine_hashes(
                hash_spans(self.texts.data, starts, ends), _WORD_FEATURE_LENGTH
            ), np.arange(len(selected))
        # Skip padding for unigrams, since a space on its own carries no information.
        padding = int(length > 1)
        word_idx, byte_offsets = expand_group_indices(ends - starts + 2 * padding)
        source_idx = starts[word_idx] + byte_offsets - padding
        padded_bytes = np.where(
            self.in_word[source_idx], self.texts.data[source_idx], np.uint8(0x20)
        )
        char_offsets = np.append(
            np.flatnonzero(padded_bytes & 0xC0 != 0x80), len(padded_bytes)
        )
        ngram_starts = char_offsets[:-length]
        ngram_ends = char_offsets[length:]
        within_word = word_idx[ngram_starts] == word_idx[ngram_ends - 1]
        return (
            combine_hashes(
                hash_spans(
                    padded_bytes, ngram_starts[within_word], ngram_ends[within_word]
                ),
                length,
            ),
            word_idx[ngram_starts[within_word]],
        )


def _count_words(documents: pa.RecordBatch) -> dict:
    tokenized = _TokenizedTexts(documents["text"])
    languages = documents["lang"].dictionary_encode()
    words = tokenized.words
    encoded_words = tokenized.strings().dictionary_encode()
    n_languages = len(languages.dictionary)
    pair_codes = (
        encoded_words.indices.to_numpy().astype(np.int64) * n_languages
        + languages.indices.to_numpy()[words.owners()]
    )
    pair_codes, counts = np.unique(pair_codes, return_counts=True)
    return {
        "lang": languages.dictionary.take(pair_codes % n_languages),
        "word": encoded_words.dictionary.take(pair_codes // n_languages),
        "n": counts,
    }


def _count_features(words: pa.RecordBatch) -> dict:
    tokenized = _TokenizedTexts(words["word"])
    languages = words["lang"].dictionary_encode()
    word_rows = tokenized.words.owners()
    count_tables = []
    for length in range(MAX_NGRAM_LENGTH + 1):
        hashes, word_idx = tokenized.features(np.arange(len(word_rows)), length)
        rows = word_rows[word_idx]
        occurrences = {
            "lang": languages.indices.take(rows),
            "feature": hashes.view(np.int64),
            "n": words["n"].take(rows),
        }
        counts = (
            pa.table(occurrences)
            .group_by(["lang", "feature"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        count_tables.append(
            counts.append_column(
                "length", pa.array(np.full(len(counts), length, np.int32))
            )
        )
    counts = pa.concat_tables(count_tables)
    lang_names = languages.dictionary.take(counts["lang"].combine_chunks())
    return {
        "lang": lang_names,
        "length": counts["length"],
        "feature": counts["feature"],
        "n": counts["n_sum"],
    }


def _language_coverage(
    frequencies: DataFrame, languages: list[str], min_frequency: float
) -> np.ndarray:
    """Return the fraction of each language's longest n-grams that are frequent.

    N-grams seen only once serve as an estimate of the unseen ones and do not count as covered.
    """
    is_covered = (
        (F.col("length") == MAX_NGRAM_LENGTH)
        & (F.col("frequency") >= min_frequency)
        & (F.col("n") > 1)
    )
    coverage_by_lang = dict(
        frequencies.filter(is_covered)
        .groupBy("lang")
        .agg(F.sum("n") / F.max("total"))
        .collect()
    )
    return np.array([coverage_by_lang.get(lang, 0.0) for lang in languages])


def _build_frequent_features(
    entries: pa.Table, languages: list[str]
) -> FrequentFeatures:
    lang_idx = pc.index_in(
        entries["lang"], pa.array(languages, entries["lang"].type)
    ).to_numpy()
    hashes = entries["feature"].to_numpy().view(np.uint64)
    gains = entries["gain"].to_numpy()
    order = np.lexsort((lang_idx, hashes))
    features, n_entries = np.unique(hashes, return_counts=True)
    return FrequentFeatures(
        len(languages),
        features,
        counts_to_offsets(n_entries),
        lang_idx[order],
        gains[order],
    )


def _scan(texts: pa.RecordBatch, frequent_features: FrequentFeatures) -> dict:
    """Sum the gains of each text's frequent words and collect its rare words."""
    tokenized = _TokenizedTexts(texts["text"])
    unique_idx, inverse = tokenized.different_words
    gains, is_frequent = frequent_features.gains(
        tokenized.features(unique_idx, _WORD_FEATURE_LENGTH)[0]
    )
    sum_by_text = partial(np.bincount, tokenized.words.owners(), minlength=len(texts))
    rare_idx = np.flatnonzero(~is_frequent[inverse])
    rare_offsets = np.searchsorted(rare_idx, tokenized.words.bounds).astype(np.int32)
    return {
        "key": texts["key"],
        "has_letter": np.minimum.reduceat(
            tokenized.texts.kinds, tokenized.texts.offsets[:-1]
        )
        <= CAPITAL,
        "n_words": np.diff(tokenized.words.bounds),
        "covered": _text_coverage(tokenized, frequent_features),
        "gains": matrix_to_list_array(
            np.column_stack(
                [sum_by_text(lang_gains[inverse]) for lang_gains in gains.T]
            )
        ),
        "rare_words": pa.ListArray.from_arrays(
            rare_offsets, tokenized.strings().take(rare_idx)
        ),
    }


def _whole_word_features(words: pa.RecordBatch) -> dict:
    tokenized = _TokenizedTexts(words["word"])
    word_rows = tokenized.words.owners()
    hashes, _ = tokenized.features(np.arange(len(word_rows)), _WORD_FEATURE_LENGTH)
    return {"word": words["word"].take(word_rows), "feature": hashes.view(np.int64)}


def _backoff_ngrams(words: pa.RecordBatch, frequent_features: FrequentFeatures) -> dict:
    """Generate each word's n-grams in decreasing length until one is frequent, and thus guaranteed to be known."""
    tokenized = _TokenizedTexts(words["word"])
    word_rows, chunks = tokenized.words.owners(), []
    unresolved = np.arange(len(word_rows))
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        hashes, word_idx = tokenized.features(unresolved, length)
        chunks.append(
            (
                word_rows[unresolved[word_idx]],
                np.full(len(hashes), length),
                hashes.view(np.int64),
            )
        )
        unresolved = np.delete(unresolved, word_idx[frequent_features.find(hashes)[1]])
    rows, lengths, features = map(np.concatenate, zip(*chunks))
    return {"word": words["word"].take(rows), "length": lengths, "feature": features}


def _text_coverage(
    tokenized: _TokenizedTexts, frequent_features: FrequentFeatures
) -> np.ndarray:
    """Return the fraction of each text's longest n-grams that are frequent, or 1 if it has no such n-grams."""
    unique_idx, inverse = tokenized.different_words
    hashes, word_idx = tokenized.features(unique_idx, MAX_NGRAM_LENGTH)
    sum_by_text = partial(
        np.bincount, tokenized.words.owners(), minlength=len(tokenized.words.bounds) - 1
    )
    n_total, n_rare = (
        sum_by_text(np.bincount(indices, minlength=len(unique_idx))[inverse])
        for indices in (word_idx, word_idx[~frequent_features.find(hashes)[1]])
    )
    return 1 - n_rare / np.maximum(n_total, 1)


def _is_unknown_language(
    observed_coverage: np.ndarray, expected_coverage: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    # A word's n-grams tend to be all known or all unknown, so each word counts as a single trial.
    std_error = np.sqrt(
        expected_coverage * (1 - expected_coverage) / np.maximum(n_words, 1)
    )
    return observed_coverage < np.minimum(
        _FOREIGN_COVERAGE * expected_coverage,
        expected_coverage - _FOREIGN_ERRORS * std_error,
    )


def _select_best_language(
    totals: pa.RecordBatch, languages: list[str], coverage: np.ndarray
) -> dict:
    n_words = totals["n_words"].to_numpy()
    has_letter = totals["has_letter"].to_numpy(zero_copy_only=False)
    gains = totals["gains"].flatten().to_numpy().reshape(len(totals), -1)
    # Words are strongly correlated, so assume that evidence grows with the square root of the word count.
    logits = gains / np.sqrt(np.maximum(n_words, 1))[:, None]
    max_logit = logits.max(axis=1)
    best_idx = logits.argmax(axis=1)
    # The softmax includes an extra "none of these languages" class with a logit of zero.
    confidence = 1 / (
        np.exp(logits - max_logit[:, None]).sum(axis=1) + np.exp(-max_logit)
    )
    return {
        "key": totals["key"],
        "lang": np.where(
            has_letter, np.array(languages, object)[best_idx], UNDETERMINED
        ),
        "score": np.where(has_letter, confidence, 0.0),
        "is_foreign": _is_unknown_language(
            totals["covered"].to_numpy(), coverage[best_idx], n_words
        ),
    }
