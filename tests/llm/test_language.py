import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from kilocast.llm import queries
from kilocast.llm.language import (
    fit_language_model,
    filter_by_language_confidence,
    with_language,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_documents_from_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_data_dir

# Two synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "té", "ra"),
    "bb": ("zur", "ßt", "vin", "gr", "ra"),
}
TRAINING_DOCS = [
    (seed, generate_text(seed, 150, syllables=SYLLABLES[lang]), lang)
    for seed, lang in enumerate(["aa", "bb"] * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "cc"),
        (90, "123", "dd"),
        (91, "words without a label", None),
    ]
    return fit_language_model(
        with_clashing_columns(documents(spark, [*TRAINING_DOCS, *invalid_rows]))
    )


def extract_char_ngrams(word, length):
    padded = word if length < 2 else f" {word} "
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def identify_language_reference(text):
    counts = defaultdict(Counter)
    for _, training_text, lang in TRAINING_DOCS:
        for length in range(6):
            counts[lang, length].update(
                ngram
                for word in training_text.split()
                for ngram in extract_char_ngrams(word, length)
            )
    freqs = {
        key: {ngram: n / ngram_counts.total() for ngram, n in ngram_counts.items()}
        for key, ngram_counts in counts.items()
    }
    unseen_freq = (
        min(freq for ngram_freqs in freqs.values() for freq in ngram_freqs.values()) / 4
    )
    totals = dict.fromkeys(SYLLABLES, 0.0)
    tokens = re.findall(r"[^\W\d_]+", text.lower())
    for word in tokens:
        for length in (0, 5, 4, 3, 2, 1):
            known_ngrams = [
                ngram
                for ngram in extract_char_ngrams(word, length)
                if any(ngram in freqs[lang, length] for lang in totals)
            ]
            if known_ngrams:
                for lang in totals:
                    totals[lang] += fmean(
                        math.log(
                            freqs[lang, length].get(ngram, unseen_freq) / unseen_freq
                        )
                        for ngram in known_ngrams
                    )
                break
    odds = {
        lang: math.exp(total / math.sqrt(len(tokens))) for lang, total in totals.items()
    }
    return max(odds, key=odds.get), max(odds.values()) / (sum(odds.values()) + 1)


def test_scores_match_reference_backoff_model(spark, model):
    texts = [
        "KALO, mité!",
        "zurvin rara",
        "kalomitérakalo",
        "xgrx",
        "xéx",
        "rara",
        "kalo9zurvin ßtßtßtßtßt",
        "日本語 z",
    ]
    predictions = collect_by_id(
        with_language(make_documents_from_texts(spark, texts), model)
    )
    for doc_id, text in enumerate(texts):
        lang, score = identify_language_reference(text)
        assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
            lang,
            pytest.approx(score, abs=1e-5),
        ), text


@pytest.mark.parametrize("min_frequency", [0.005, 1.0])
def test_scores_match_reference_for_rare_non_broadcast_features(spark, min_frequency):
    model = fit_language_model(documents(spark, TRAINING_DOCS), min_frequency)
    rare_words = f"{TRAINING_DOCS[0][1].split()[0]} {TRAINING_DOCS[1][1].split()[0]}"
    texts = [
        rare_words,
        f"{rare_words} {rare_words} rara",
        "kalomitérakalo ßtßtßtßtßt",
        "xgrx",
        "xéx",
        "日本語 z",
    ]
    predictions = with_language(
        documents(spark, [*enumerate(texts)] * 2), model
    ).collect()
    assert len(predictions) == 2 * len(texts)
    for row in predictions:
        lang, score = identify_language_reference(row.text)
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(score, abs=1e-5),
        ), row.text


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["aa", "bb"]
    ends_in_bb = (
        generate_text(1, 100_000, syllables=SYLLABLES["aa"])
        + " "
        + generate_text(2, 200_000, syllables=SYLLABLES["bb"])
    )
    rows = [
        (0, None, "aa"),
        (1, ""),
        (2, "12 ́ !"),
        (3, "日本語"),
        (4, ends_in_bb, "aa"),
        *[(None, "kalo")] * 2,
    ]
    corpus_df = with_clashing_columns(documents(spark, rows))
    predictions = with_language(corpus_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "aa",
        "aa",
    ]
    assert [row.score for row in predictions[:5]] == pytest.approx([0, 0, 0, 1 / 3, 1])
    assert (
        filter_by_language_confidence(corpus_df, model).collect()
        == corpus_df.collect()[4:]
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = documents(spark, [])
    assert with_language(empty_df, model).collect() == []
    assert (
        with_language(
            make_documents_from_texts(spark, ["kalo"]), fit_language_model(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )


def test_identifies_language_of_held_out_sample_documents(spark):
    data_dir = get_data_dir("sf0.01")
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and sum(held_out_correct) >= 0.98 * len(
        held_out_correct
    )


def test_drops_unknown_languages_in_a_known_script(spark):
    sample_df = queries.read_table(spark, get_data_dir("sf0.01"), "documents")
    model = fit_language_model(sample_df.filter("doc_id % 4 > 0"))
    # The random strings and the sentences are synthetic; the sample data uses artificial languages.
    rng = random.Random(0)
    unknown_lang_texts = [
        "".join(rng.choices(string.ascii_lowercase + " " * 5, k=300))
        for _ in range(200)
    ]
    unknown_lang_texts += [
        "Every morning my neighbour walks down to the harbour, buys fresh fish and talks about the weather.",
        "Joka aamu naapurini kävelee satamaan, ostaa tuoretta kalaa ja puhuu säästä.",
    ]
    assert (
        filter_by_language_confidence(
            make_documents_from_texts(spark, unknown_lang_texts), model
        ).count()
        == 0
    )
    high_quality_df = queries.read_table(
        spark, get_data_dir("sf0.01"), "labels"
    ).filter("quality = 1 AND doc_id % 4 = 0")
    held_out_df = sample_df.join(high_quality_df, "doc_id", "left_semi")
    assert (
        filter_by_language_confidence(held_out_df, model).count()
        == with_language(held_out_df, model).filter("score > 0.5").count()
        > 0
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    corpus_df = make_documents_from_texts(
        spark, [generate_text(seed, 20) for seed in range(20)]
    )
    lang = F.when(is_held_out, "hidden").otherwise("seen")
    corpus_df.withColumn("lang", lang).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"seen"}
