"""Tests for train/test splits and validation folds."""

import pytest

from kilocast.operators import splits
from kilocast.operators.rollup import hourly_targets
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_column,
    make_hourly_readings,
    make_readings_df,
    collect_rows,
)

SERIES = [1.0, 2.0, None, 4.0, 5.0, None, 7.0]


def make_targets_df(spark, records):
    return hourly_targets(make_readings_df(spark, records))


def test_null_targets_count_towards_cutoff_but_are_kept_only_in_test_set(spark):
    split_df = splits.train_test_split(
        make_targets_df(spark, make_hourly_readings(SERIES))
    )
    assert collect_rows(split_df, "row_num", "subset") == [
        *((row_num, "train") for row_num in (1, 2, 4, 5)),
        (6, "test"),
        (7, "test"),
    ]


def test_single_hour_goes_to_test_set_with_null_boundary(spark):
    targets_df = make_targets_df(spark, make_hourly_readings([1.0]))
    assert collect_rows(splits.train_test_split(targets_df), "subset") == [("test",)]
    assert collect_rows(splits.train_boundaries(targets_df)) == [(7, None)]
    assert collect_rows(splits.fleet_time_split(targets_df), "subset", "cut_hour") == [
        ("test", None)
    ]


def test_cutoff_is_unaffected_by_floating_point_rounding(spark):
    split_df = splits.train_test_split(
        make_targets_df(spark, make_hourly_readings([1.0] * 90)), fraction=0.7
    )
    assert split_df.filter(splits.is_train()).count() == 63


def test_null_targets_between_train_boundary_and_cutoff_are_labelled_test(spark):
    labelled_df = splits.label_subsets(
        make_targets_df(spark, make_hourly_readings([None, 1.0, None, None, 5.0]))
    )
    assert collect_column(labelled_df, "subset") == [
        "train",
        "train",
        "test",
        "test",
        "test",
    ]


def test_fleet_split_can_assign_entire_meter_to_one_subset(spark):
    records = make_hourly_readings([1.0] * 8, meter=1) + make_hourly_readings(
        [1.0] * 2, meter=2, first_hour=500
    )
    split_df = splits.fleet_time_split(make_targets_df(spark, records))
    assert set(collect_rows(split_df, "meter_id", "subset", "cut_hour")) == {
        (1, "train", make_timestamp(7)),
        (2, "test", make_timestamp(7)),
    }


def test_folds_use_expanding_window_and_evaluate_on_next_block(spark):
    split_df = splits.train_test_split(
        make_targets_df(spark, make_hourly_readings([1.0] * 13))
    )
    folds_df = splits.explode_folds(splits.with_eval_fold(split_df, 3), 3)
    assert collect_rows(folds_df, "fold_no", "train_pos", "fold_role") == [
        (fold, position, "fit" if position <= n_fit else "eval")
        for fold, n_fit in enumerate((4, 6, 8))
        for position in range(1, n_fit + 3)
    ]


@pytest.mark.parametrize("n_hours", [4, 23])
def test_fleet_folds_match_per_meter_folds_for_single_meter(spark, n_hours):
    split_df = splits.train_test_split(
        make_targets_df(spark, make_hourly_readings([None, *[1.0] * n_hours]))
    )
    assert_same_rows(
        splits.with_fleet_eval_fold(split_df),
        splits.with_eval_fold(split_df).drop("train_pos"),
    )


def test_rejects_invalid_parameters(spark):
    targets_df = make_targets_df(spark, [])
    with pytest.raises(ValueError, match="fraction"):
        splits.train_test_split(targets_df, fraction=80)
    with pytest.raises(ValueError, match="n_folds"):
        splits.with_eval_fold(splits.train_test_split(targets_df), 0)
