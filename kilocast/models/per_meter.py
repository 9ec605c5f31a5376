"""Train a separate gradient-boosted forecaster for each meter.

Spark ML distributes a single fit across the cluster, which is inefficient for many small models. Here Spark
partitions the data by meter, and each model is fitted with NumPy inside one task. A meter has at most 8,784
hourly rows per year, so its group always fits in memory. The trees are symmetric (one split per level), so
each level needs only one histogram.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.functions.windows import meter_window
from kilocast.models.settings import DEFAULT_ROUNDS, ROWS_PER_VALIDATION_ROW, SEED
from kilocast.operators.splits import is_train
from kilocast.schemas import (
    BIGINT,
    DOUBLE,
    FEATURE_NAMES,
    METER_HOURS_SCHEMA,
    STRING,
    TARGET,
    build_schema,
)
from kilocast.session import get_shuffle_partitions

_PASSTHROUGH_SCHEMA = build_schema(
    METER_HOURS_SCHEMA, subset=STRING, y_kw_mean=DOUBLE, n_train=BIGINT
)
_N_BINS = 32
# On a few weeks of history, boosting converges once the learning rates of all trees sum to about this value.
_STEPS_TO_CONVERGE = 6.0
# Minimum decrease in the sum of squared errors (kW^2) that counts as an improvement for early stopping.
_MIN_IMPROVEMENT = 1e-6

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PerMeterSettings:
    """Hyperparameters for per-meter gradient boosting with squared-error loss.

    Attributes:
        n_rounds: maximum number of trees. Boosting stops early if the validation error on the latest 20% of the meter's
            training rows does not improve for ``patience`` rounds. The best number of trees is then refitted on all
            training rows.
        leaf_reg: L2 penalty on the leaf values.
        features_per_tree: number of features randomly sampled for each tree. Using fewer than all 35 decorrelates
            the trees, which reduces overfitting on a short history.
    """

    n_rounds: int = DEFAULT_ROUNDS
    patience: int = 20
    depth: int = 4
    learning_rate: float = 0.1
    leaf_reg: float = 5.0
    features_per_tree: int = 12
    seed: int = SEED

    def __post_init__(self):
        if any(value <= 0 for name, value in vars(self).items() if name != "seed"):
            raise ValueError(f"settings out of range: {self}")

    @property
    def step(self) -> float:
        """The effective learning rate, raised to at most 0.3 when ``n_rounds`` is too small to converge."""
        return max(self.learning_rate, min(0.3, _STEPS_TO_CONVERGE / self.n_rounds))


def per_meter_forecasts(split_df: DataFrame, **overrides: float) -> DataFrame:
    """Forecast each meter's training and test rows with a model fitted only on its training rows.

    Meters without training rows are dropped. Keyword arguments are passed to ``PerMeterSettings``.
    """
    settings = PerMeterSettings(**overrides)

    def forecast_meter(meter_rows: pa.Table) -> pa.Table:
        sorted_rows = meter_rows.sort_by("hour_ts")
        features = np.column_stack(
            [sorted_rows[name].to_numpy().astype(float) for name in FEATURE_NAMES]
        )
        train_targets = sorted_rows[TARGET].to_numpy()[
            : sorted_rows["n_train"][0].as_py()
        ]
        predictions = boosted_predictions(features, train_targets, settings)
        return sorted_rows.select(_PASSTHROUGH_SCHEMA.names).append_column(
            "pred_value", pa.array(predictions)
        )

    # Fitting is CPU-heavy relative to the data size. If it reused the feature shuffle, AQE would coalesce the
    # meters into too few tasks, so repartition explicitly on a separate key.
    return (
        split_df.withColumn("n_train", F.count_if(is_train()).over(meter_window()))
        .filter(F.col("n_train") > 0)
        .select(
            *_PASSTHROUGH_SCHEMA.names,
            *FEATURE_NAMES,
            F.xxhash64("meter_id").alias("spread"),
        )
        .repartition(get_shuffle_partitions(split_df.sparkSession), "spread")
        .groupBy("spread", "meter_id")
        .applyInArrow(
            forecast_meter, build_schema(_PASSTHROUGH_SCHEMA, pred_value=DOUBLE)
        )
    )


def boosted_predictions(
    features: np.ndarray, targets: np.ndarray, settings: PerMeterSettings
) -> np.ndarray:
    """Fit on the first ``len(targets)`` rows of ``features`` and predict every row. NaN marks a missing feature."""
    n_fit = len(targets) - len(targets) // ROWS_PER_VALIDATION_ROW
    best_round = 0
    best_error = np.inf
    staged_predictions = _iter_boosting_rounds(
        features[: len(targets)], targets[:n_fit], settings
    )
    for round_index, predictions in enumerate(
        islice(staged_predictions, settings.n_rounds)
    ):
        validation_error = np.sum((targets[n_fit:] - predictions[n_fit:]) ** 2)
        if validation_error < best_error - _MIN_IMPROVEMENT:
            best_round = round_index
            best_error = validation_error
        elif round_index - best_round >= settings.patience:
            break
    return next(
        islice(_iter_boosting_rounds(features, targets, settings), best_round, None)
    )


def _iter_boosting_rounds(
    features: np.ndarray, targets: np.ndarray, settings: PerMeterSettings
) -> Iterator[np.ndarray]:
    """Yield predictions for all rows after each boosting round, indefinitely."""
    n_train = len(targets)
    n_leaves = 2**settings.depth
    bins = _bin_features(features, n_train)
    rng = np.random.default_rng(settings.seed)
    predictions = np.full(len(features), targets[0] + np.mean(targets - targets[0]))
    while True:
        residuals = targets - predictions[:n_train]
        sampled_bins = bins[rng.permutation(len(bins))[: settings.features_per_tree]]
        leaves = np.zeros(len(features), dtype=np.intp)
        for level in range(settings.depth):
            feature, split_bin = _best_split(
                sampled_bins[:, :n_train],
                leaves[:n_train],
                2**level,
                residuals,
                settings.leaf_reg,
            )
            leaves = 2 * leaves + (sampled_bins[feature] > split_bin)
        sums = np.bincount(leaves[:n_train], residuals, n_leaves)
        counts = np.bincount(leaves[:n_train], minlength=n_leaves)
        predictions = (
            predictions + settings.step * (sums / (counts + settings.leaf_reg))[leaves]
        )
        yield predictions


def _bin_features(features: np.ndarray, n_train: int) -> np.ndarray:
    """Return one row of bin indices per feature, using training quantiles as edges. Bin 0 holds missing values."""
    bins = np.zeros(features.T.shape, dtype=np.intp)
    for feature_bins, values in zip(bins, features.T.round(6)):
        non_missing = values[:n_train][~np.isnan(values[:n_train])]
        edges = (
            np.quantile(non_missing, np.linspace(0, 1, _N_BINS)[1:-1], method="lower")
            if len(non_missing)
            else []
        )
        feature_bins[:] = np.where(
            np.isnan(values), 0, 1 + np.searchsorted(edges, values)
        )
    return bins


def _best_split(
    bins: np.ndarray,
    leaves: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    leaf_reg: float,
) -> tuple[int, int]:
    """Return the feature and bin whose split, applied to every leaf, minimizes the regularized squared error."""
    shape = (len(bins), n_leaves, _N_BINS)
    histogram_indices = (
        (np.arange(len(bins))[:, None] * n_leaves + leaves) * _N_BINS + bins
    ).ravel()
    size = len(bins) * n_leaves * _N_BINS
    sums = (
        np.bincount(histogram_indices, np.tile(residuals, len(bins)), size)
        .reshape(shape)
        .cumsum(axis=2)
    )
    counts = (
        np.bincount(histogram_indices, minlength=size).reshape(shape).cumsum(axis=2)
    )
    left_score = sums**2 / (counts + leaf_reg)
    right_score = (sums[..., -1:] - sums) ** 2 / (counts[..., -1:] - counts + leaf_reg)
    return divmod(
        int(np.argmax((left_score + right_score).sum(axis=1).astype(np.float32))),
        _N_BINS,
    )
