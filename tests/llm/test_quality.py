"""Tests for quality scoring. All text is synthetic, and the junk lines are deliberately corrupted."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilocast.llm import queries
from kilocast.llm.crf import fit_crf, forward_backward
from kilocast.llm.quality import fit_quality_model, with_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_from_texts,
    generate_text,
    table,
    with_clashing_columns,
    words,
)
from tests.support import get_data_dir, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def good_lines(seed, n):
    return [
        generate_text(1000 * seed + line_no, 8 + (seed + line_no) % 20).capitalize()
        + "."
        for line_no in range(n)
    ]


def junk_lines(seed, n):
    return [
        "### ".join(words(1000 * seed + line_no, 8 + (seed + line_no) % 20)) + "$$$"
        for line_no in range(n)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        "\n".join((good_lines if seed % 2 else junk_lines)(seed, 1 + seed % 5))
        for seed in range(80)
    ]
    return make_documents_from_texts(spark, texts), table(
        spark, LABELS_SCHEMA, [(seed, seed % 2) for seed in range(80)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 7, 2])
    log_odds = rng.normal(size=lengths.sum())
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for sequence_log_odds in filter(len, np.split(log_odds, np.cumsum(lengths)[:-1])):
        paths = np.array(list(product((0, 1), repeat=len(sequence_log_odds))))
        weights = np.exp(
            paths @ sequence_log_odds
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    expected_outputs = marginals, transition_counts, log_partition
    for actual, expected in zip(
        forward_backward(log_odds, transitions, lengths), expected_outputs
    ):
        np.testing.assert_allclose(actual, expected)


def test_crf_outperforms_per_row_classification_on_noisy_data():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = (labels + rng.normal(size=4000))[:, None]
    lengths = np.full(20, 100)
    crf = fit_crf(features[:2000], labels[:2000], lengths, penalty=1.0)
    crf_accuracy = np.mean(
        (crf.marginals(features[2000:], lengths) > 0.5) == labels[2000:]
    )
    assert crf_accuracy > np.mean((features[2000:, 0] > 0.5) == labels[2000:]) + 0.12


def test_document_score_is_byte_weighted_mean_of_line_scores(spark, model):
    lines = [*good_lines(100, 4), *junk_lines(101, 4), *good_lines(102, 4)]
    [row] = with_quality(
        make_documents_from_texts(spark, ["\n\n".join(lines)]), model
    ).collect()
    assert np.round(row.line_scores).tolist() == [1] * 4 + [0] * 4 + [1] * 4
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_edge_case_scores_are_independent_of_adjacent_rows(spark, model):
    mostly_junk = "\n".join([*good_lines(103, 5000), *junk_lines(110, 15_000)])
    texts = [*EDGE_CASE_TEXTS, mostly_junk, *reversed(EDGE_CASE_TEXTS)]
    corpus_df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts])
    ).coalesce(1)
    scores = [
        row.score for row in with_quality(corpus_df, model).select("score").collect()
    ]
    assert (
        scores == scores[::-1]
        and scores[:3] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
    )
    assert 0.1 < scores[len(EDGE_CASE_TEXTS)] < 0.3


def test_invalid_labels_and_duplicate_rows_do_not_affect_weights(
    spark, labelled, model
):
    corpus_df, labels_df = labelled
    extra_docs_df = documents(
        spark, [(None, "no id"), (90, "both labels"), (91, "null label"), (92, None)]
    )
    invalid_labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (90, 0), (90, 1), (91, None), (92, 1), (93, 0)],
    )
    inputs = corpus_df.union(corpus_df).union(extra_docs_df).repartition(
        3
    ), labels_df.union(labels_df).union(invalid_labels_df)
    assert (
        fit_quality_model(*map(with_clashing_columns, inputs)).weights.tolist()
        == model.weights.tolist()
    )


def test_scores_default_to_half_without_training_data(spark, labelled):
    corpus_df, labels_df = labelled
    for untrained_model in (
        fit_quality_model(documents(spark, []), labels_df),
        fit_quality_model(corpus_df, labels_df, max_lines=0),
    ):
        assert with_quality(corpus_df, untrained_model).first().score == 0.5
    assert with_quality(documents(spark, []), untrained_model).collect() == []


def test_classifies_held_out_sample_documents_without_label_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored_rows = collect_rows(queries.document_quality(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in scored_rows
    )
    true_labels = dict(collect_rows(labels_df, "doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored_rows
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    flipped_quality = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(queries.document_quality(spark, str(tmp_path))) == scored_rows
