"""Chronological train/test splits and expanding-window cross-validation folds."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.windows import unbounded_frame, ordered_meter_window
from kilocast.schemas import TARGET
from kilocast.sources.scratch import Materializer

TRAIN_FRACTION = 0.8
TRAIN, TEST = "train", "test"
DEFAULT_FOLDS = 5


def is_train() -> Column:
    """Return a predicate matching rows whose ``subset`` is train."""
    return F.col("subset") == TRAIN


def is_test() -> Column:
    """Return a predicate matching rows whose ``subset`` is test."""
    return F.col("subset") == TEST


def train_test_split(hourly: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``row_num``, ``total_rows`` and ``subset``: each meter's earliest hours are train, the rest test.

    Hours with a null target count towards the split point. They are then dropped from train, where they cannot
    be used for fitting, but kept in test, where they show when alerting had no ground truth.
    """
    return _assign_subset(_with_row_numbers(hourly), _is_in_train_fraction(fraction))


def fleet_time_split(
    hourly: DataFrame,
    fraction: float = TRAIN_FRACTION,
    store: Materializer = lambda df: df,
) -> DataFrame:
    """Add ``cut_hour`` and ``subset``, splitting all meters at the same timestamp.

    This prevents temporal leakage between meters when training a shared model. The cutoff is chosen from the
    fleet's distinct hours. Every action on the result recomputes it from all rows, unless ``store``
    materializes it.
    """
    n_train = _split_index(F.size("hours").cast("bigint"), fraction).cast("int")
    cut_hour = store(
        _collect_distinct_hours(hourly).select(
            F.get("hours", n_train - 1).alias("cut_hour")
        )
    ).scalar()
    return _assign_subset(
        hourly.withColumn("cut_hour", cut_hour), F.col("hour_ts") <= F.col("cut_hour")
    )


def label_subsets(hourly: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``train_boundary`` (each meter's last train hour) and ``subset`` without dropping any rows.

    Used for evaluation: hours up to and including the boundary are train, and all others are test,
    including those of meters with no train hours.
    """
    train_hour = F.when(
        _is_in_train_fraction(fraction) & F.col(TARGET).isNotNull(), F.col("hour_ts")
    )
    return (
        _with_row_numbers(hourly)
        .withColumn(
            "train_boundary",
            F.max(train_hour).over(unbounded_frame(ordered_meter_window())),
        )
        .withColumn(
            "subset", _subset_label(F.col("hour_ts") <= F.col("train_boundary"))
        )
        .drop("row_num", "total_rows")
    )


def train_boundaries(hourly: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Return each meter's last train hour, or null if it has none."""
    return (
        label_subsets(hourly, fraction).select("meter_id", "train_boundary").distinct()
    )


def with_eval_fold(split: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Add ``train_pos`` and ``eval_fold`` (the fold that evaluates the row) to a DataFrame with a ``subset``.

    Each meter's train rows end in ``n_folds`` equal blocks of ``n_train_rows // (n_folds + 1)`` rows.
    Fold ``k`` evaluates on block ``k`` and fits on all rows with a lower ``eval_fold``; rows before the first
    block get -1. Test rows and meters with too few rows to fill a block get null. A single column therefore
    encodes all folds without duplicating rows.
    """
    _validate_n_folds(n_folds)
    meter_window = ordered_meter_window()
    n_rows = F.col("n_train_rows")
    blocks_from_end = F.floor(
        F.try_divide(n_rows - F.col("train_pos"), F.floor(n_rows / (n_folds + 1)))
    )
    eval_fold = F.when(blocks_from_end >= n_folds, -1).otherwise(
        n_folds - 1 - blocks_from_end
    )
    return (
        split.withColumns(
            {
                "train_pos": F.when(
                    is_train(), F.row_number().over(meter_window).cast("bigint")
                ),
                "n_train_rows": F.count_if(is_train()).over(
                    unbounded_frame(meter_window)
                ),
            }
        )
        .withColumn("eval_fold", eval_fold.cast("int"))
        .drop("n_train_rows")
    )


def with_fleet_eval_fold(split: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Add ``eval_fold`` like ``with_eval_fold``, but derive the blocks from the fleet's distinct hours.

    This prevents temporal leakage: each fold fits only on hours strictly before those it evaluates.
    """
    _validate_n_folds(n_folds)
    block_size = F.floor(F.size("hours") / (n_folds + 1)).cast("int")
    start_hours = (
        F.get("hours", F.size("hours") - n_blocks * block_size)
        for n_blocks in range(1, n_folds + 1)
    )
    block_starts = _collect_distinct_hours(split.filter(is_train())).select(
        F.when(block_size > 0, F.array(*start_hours))
    )
    n_blocks_started = F.array_size(
        F.filter("block_starts", lambda start: start <= F.col("hour_ts"))
    )
    return (
        split.withColumn("block_starts", block_starts.scalar())
        .withColumn("eval_fold", F.when(is_train(), n_blocks_started - 1))
        .drop("block_starts")
    )


def explode_folds(df: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Explode rows with an ``eval_fold`` into one row per ``fold_no`` that uses them, adding ``fold_role``."""
    first_fold = F.greatest("eval_fold", F.lit(0))
    return (
        df.filter(F.col("eval_fold").isNotNull())
        .withColumn("fold_no", F.explode(F.sequence(first_fold, F.lit(n_folds - 1))))
        .withColumn(
            "fold_role",
            F.when(F.col("fold_no") == F.col("eval_fold"), "eval").otherwise("fit"),
        )
    )


def _validate_n_folds(n_folds: int) -> None:
    if n_folds < 1:
        raise ValueError(f"n_folds must be at least 1, not {n_folds}")


def _collect_distinct_hours(hourly: DataFrame) -> DataFrame:
    """Collect the sorted distinct ``hours`` into one row: at most 8,784 per year, regardless of fleet size."""
    return (
        hourly.select("hour_ts")
        .distinct()
        .agg(F.sort_array(F.collect_list("hour_ts")).alias("hours"))
    )


def _with_row_numbers(hourly: DataFrame) -> DataFrame:
    meter_window = ordered_meter_window()
    return hourly.withColumns(
        {
            "row_num": F.row_number().over(meter_window).cast("bigint"),
            "total_rows": F.count("*").over(unbounded_frame(meter_window)),
        }
    )


def _split_index(n_rows: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * n_rows)`` with an integer ratio, as 0.7 * 90 is just below 63 in floating point."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    ratio = Fraction(fraction).limit_denominator()
    return F.floor(n_rows * ratio.numerator / ratio.denominator)


def _is_in_train_fraction(fraction: float) -> Column:
    return F.col("row_num") <= _split_index(F.col("total_rows"), fraction)


def _subset_label(in_train_period: Column) -> Column:
    return F.when(in_train_period, TRAIN).otherwise(TEST)


def _assign_subset(hourly: DataFrame, in_train_period: Column) -> DataFrame:
    return hourly.withColumn("subset", _subset_label(in_train_period)).filter(
        is_test() | F.col(TARGET).isNotNull()
    )
