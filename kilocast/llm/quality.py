"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Each line's features include those of its two neighbours, and the transition weights let surrounding lines resolve
an ambiguous one. A document's quality score is the expected fraction of its bytes that are in good lines.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.llm.batches import to_list_array, map_slices, apply_text_udf
from kilocast.llm.crf import LinearChainCRF, fit_crf
from kilocast.llm.frames import literal_array, sanitized_text, workspace
from kilocast.llm.line_features import (
    N_FEATURES,
    extract_line_features,
    add_neighbour_features,
)
from kilocast.llm.text import counts_to_offsets, expand_group_indices


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 50_000,
    penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF on documents whose ``quality`` in ``labels`` is 0 or 1. Each line inherits its document's label.

    The training set is bounded: up to ``max_documents`` labelled ids are sampled by hash, and their documents are
    added in hash order, skipping any that would exceed ``max_lines``. Only the selected lines' features are
    collected to the driver. Null ids, null labels and ids with conflicting labels are ignored, and duplicate rows
    count once. With no labelled lines, the model scores every line 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = valid_labels.filter("label IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    with workspace(documents.sparkSession) as store:
        sampled_labels = store(
            valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
        )
        sample = documents.select("doc_id", sanitized_text()).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = sample.groupBy(
            F.xxhash64("doc_id").alias("draw"),
            F.col("label").cast("long").alias("label"),
        )
        sample = sample.agg(F.min("text").alias("text"))
        features_df = store(
            map_slices(
                sample,
                _extract_training_features,
                "draw long, label long, n_lines long, lines array<double>",
            )
        )
        selected_hashes, remaining_lines = [], max_lines
        for id_hash, n_lines in sorted(features_df.select("draw", "n_lines").collect()):
            if n_lines <= remaining_lines:
                selected_hashes.append(id_hash)
                remaining_lines -= n_lines
        train_table = features_df.filter(
            F.array_contains(literal_array(selected_hashes, "long"), F.col("draw"))
        ).toArrow()
    train_table = train_table.sort_by("draw")
    lengths = train_table["n_lines"].to_numpy()
    features = (
        train_table["lines"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    line_labels = np.repeat(train_table["label"].to_numpy(), lengths)
    return fit_crf(
        add_neighbour_features(features, lengths), line_labels, lengths, penalty
    )


def with_quality(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and ``line_scores``, the probability that each non-blank line is good.

    Each row is scored independently from its full text, without a shuffle. A null, empty or blank text has no lines
    and scores 0. Long texts are not truncated, duplicate rows get the same score, and empty input gives empty
    output. Existing columns with either name are overwritten.
    """
    prediction = apply_text_udf(
        partial(_score_texts, model=model),
        "struct<score: double, lines: array<double>>",
    )
    return documents.withColumns(
        {"score": prediction["score"], "line_scores": prediction["lines"]}
    )


def _extract_training_features(sample: pa.RecordBatch) -> dict:
    lines = extract_line_features(sample["text"])
    features = to_list_array(
        lines.features.ravel(), counts_to_offsets(lines.per_text) * N_FEATURES
    )
    return {
        "draw": sample["draw"],
        "label": sample["label"],
        "n_lines": lines.per_text,
        "lines": features,
    }


def _score_texts(texts: pa.Array, model: LinearChainCRF) -> pa.Array:
    lines = extract_line_features(texts)
    marginals = model.marginals(
        add_neighbour_features(lines.features, lines.per_text), lines.per_text
    )
    sum_by_text = partial(
        np.bincount, expand_group_indices(lines.per_text)[0], minlength=len(texts)
    )
    scores = np.minimum(
        sum_by_text(marginals * lines.sizes) / np.maximum(sum_by_text(lines.sizes), 1),
        1.0,
    )
    return pa.StructArray.from_arrays(
        [scores, to_list_array(marginals, counts_to_offsets(lines.per_text))],
        ["score", "lines"],
    )
