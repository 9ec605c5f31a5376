"""Tests for warehouse tables, the prediction store and scratch storage."""

import math
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from kilocast import schemas
from kilocast.operators.repair import filter_readings_by_hours
from kilocast.queries import tables
from kilocast.sources import scratch
from kilocast.sources.folder import (
    Folder,
    commit,
    find_commit_by_label,
    get_latest_commit,
)
from kilocast.sources.literal import create_local_df
from kilocast.sources.prediction_store import InvalidForecastsError, AppendResult
from kilocast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_timestamp,
    forecast,
    make_forecasts_df,
    get_query_plan,
    collect_rows,
)

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.STRING, value=schemas.BIGINT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, KEY_VALUE_SCHEMA)


@pytest.fixture
def table(warehouse):
    return warehouse.table("pairs", KEY_VALUE_SCHEMA, key=["key"])


def test_new_table_is_empty_with_declared_schema(table):
    assert (table.read().schema, table.read().count()) == (KEY_VALUE_SCHEMA, 0)


def test_latest_upsert_replaces_all_rows_with_matching_key(table, pairs):
    table.replace(pairs(("a", 1), ("a", 1), ("b", 2), ("b", 2)))
    table.append(pairs(("c", 3)))
    table.upsert(pairs(("a", 4), ("d", 5)))
    table.upsert(pairs(("d", 6), ("d", 7)), withdraw=pairs(("c", None), ("d", None)))

    expected = [("a", 4), ("b", 2), ("b", 2), ("d", 6), ("d", 7)]
    assert collect_rows(table.read()) == expected
    assert collect_rows(
        table.read_matching(pairs(("a", 0), ("c", 0)).select("key"))
    ) == [("a", 4)]
    table.compact()
    assert collect_rows(table.read()) == expected
    assert len(table.superseded_paths()) == 4


def test_append_after_upsert_of_same_key_keeps_both_rows(table, pairs):
    table.replace(pairs(("a", 1)))
    table.upsert(pairs(("a", 2)))
    table.append(pairs(("a", 9)))
    assert collect_rows(table.read()) == [("a", 2), ("a", 9)]


KEYS_STRATEGY = st.lists(st.sampled_from(["a1", "a2", "b1", None]), max_size=3)
WRITES_STRATEGY = st.tuples(
    st.sampled_from(["replace", "append", "append", "upsert", "upsert"]),
    KEYS_STRATEGY,
    KEYS_STRATEGY,
    st.booleans(),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@example(
    writes=[
        ("upsert", ["a1", "b1"], [], False),
        ("append", ["a1"], [], True),
        ("upsert", [], ["b1"], True),
    ]
)
@given(writes=st.lists(WRITES_STRATEGY, min_size=3, max_size=6))
def test_compaction_at_any_point_preserves_table_contents(spark, writes):
    table = Warehouse.temporary(spark).table(
        "pairs", KEY_VALUE_SCHEMA, key=["key"], partition=F.left("key", F.lit(1))
    )
    expected = []
    for write_index, (operation, keys, deleted_keys, should_compact) in enumerate(
        writes
    ):
        rows = [(key, write_index) for key in keys]
        if operation == "upsert":
            table.upsert(
                create_local_df(spark, rows, KEY_VALUE_SCHEMA),
                create_local_df(
                    spark, [(key,) for key in deleted_keys], KEY_VALUE_SCHEMA
                ),
            )
            expected = [
                row for row in expected if row[0] not in keys + deleted_keys
            ] + rows
        else:
            getattr(table, operation)(create_local_df(spark, rows, KEY_VALUE_SCHEMA))
            expected = rows if operation == "replace" else expected + rows
        if should_compact:
            table.compact()
        assert sorted(collect_rows(table.read()), key=str) == sorted(expected, key=str)


def test_compacts_only_partitions_exceeding_max_commits(warehouse, pairs):
    table = warehouse.table(
        "pairs", KEY_VALUE_SCHEMA, key=["key"], partition=F.col("key"), max_commits=2
    )
    table.replace(pairs(("a", 0), ("b", 0)))
    for value in (1, 2):
        table.upsert(pairs(("b", value)))
    assert collect_rows(table.read()) == [("a", 0), ("b", 2)]
    active_partitions = sorted(
        Path(file).parts[-3:-1] for file in table.read().inputFiles()
    )
    assert active_partitions == [
        ("commit=0000000000-replace", "part=a"),
        ("commit=0000000003-compact", "part=b"),
    ]
    assert table.superseded_paths()[0].endswith("commit=0000000000-replace/part=b")


def test_commit_lookup_avoids_directory_listing(warehouse):
    folder = warehouse.root / "many"
    for commit_number in range(70):
        commit(folder, "note", f"batch.{commit_number}", lambda _path: commit_number)
    with mock.patch.object(Folder, "children", side_effect=AssertionError):
        assert (
            get_latest_commit(folder).notes,
            find_commit_by_label(folder, "batch.3").notes,
        ) == (69, 3)


def test_reader_keeps_snapshot_when_table_is_replaced(table, pairs):
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_partially_failed_write_is_invisible_and_can_be_retried(spark, table, pairs):
    table.replace(pairs(("a", 1)))
    fails_in_one_task = F.when(F.col("id") == 3, F.raise_error("lost")).otherwise(
        F.col("id")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(4).select(
                F.lit("b").alias("key"), fails_in_one_task.alias("value")
            ),
            "second",
        )
    assert collect_rows(table.read()) == [("a", 1)]

    table.replace(pairs(("b", 2)), "second")
    assert collect_rows(table.read()) == [("b", 2)]


def test_commit_label_survives_compaction_but_not_replace(warehouse, pairs):
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA, max_commits=2)
    for label in ("x", "y", "z", "x"):
        table.append(pairs((label, 1)), label)
    assert collect_rows(table.read(), "key") == [("x",), ("y",), ("z",)]
    assert [path[-1] for path in table.superseded_paths()] == ["x", "y"]

    table.replace(pairs())
    assert not table.has_commit("x")


def test_rejects_invalid_writes(warehouse, table, pairs):
    with pytest.raises(ValueError, match="lack the columns"):
        table.append(pairs().drop("value"))
    with pytest.raises(ValueError, match="label"):
        table.append(pairs(), "../elsewhere")
    with pytest.raises(ValueError, match="no key"):
        warehouse.table("keyless", KEY_VALUE_SCHEMA).upsert(pairs())


def test_read_touched_prunes_date_partitions_and_pushes_down_meter_filter(
    spark, warehouse, awkward_folder
):
    readings_df = tables.readings(spark, awkward_folder)
    warehouse.readings.replace(readings_df)
    hours_df = create_local_df(
        spark,
        [(2, datetime(2024, 3, day, 2)) for day in (23, 31)],
        schemas.METER_HOURS_SCHEMA,
    )

    result_df = warehouse.readings.read_touched(hours_df)

    assert result_df.count() > 0
    assert_same_rows(
        result_df.select(*readings_df.columns),
        filter_readings_by_hours(readings_df, hours_df),
    )
    assert sorted(Path(file).parent.name for file in result_df.inputFiles()) == [
        "part=2024-03-23",
        "part=2024-03-31",
    ]
    assert re.search(
        r"PartitionFilters: \[part#\d+ IN \(2024-03-23,2024-03-31\)",
        get_query_plan(result_df),
    )
    assert (
        "GreaterThanOrEqual(meter_id,2), LessThanOrEqual(meter_id,2)"
        in get_query_plan(result_df)
    )


def test_reads_latest_published_report_by_name(warehouse, pairs):
    with pytest.raises(FileNotFoundError):
        warehouse.read_report("pairs")
    warehouse.publish_report("pairs", pairs(("a", 1)))
    warehouse.publish_report("pairs", pairs(("b", 2)))
    assert collect_rows(warehouse.read_report("pairs")) == [("b", 2)]
    assert warehouse.superseded_paths() == [
        f"{warehouse.root.path}/reports/pairs/commit=0000000000-replace"
    ]


def test_versions_start_at_zero_per_model_and_skip_empty_batches(spark, warehouse):
    def append_forecasts(model_name, n_hours):
        return warehouse.predictions.append(
            make_forecasts_df(spark, [forecast(h, 1.0) for h in range(n_hours)]),
            model_name,
        )

    results = [
        append_forecasts("a", 3),
        append_forecasts("a", 0),
        append_forecasts("a", 2),
        append_forecasts("A's/é=", 1),
    ]

    assert results == [
        AppendResult("a", 0, 3),
        AppendResult("a", None, 0),
        AppendResult("a", 1, 2),
        AppendResult("A's/é=", 0, 1),
    ]
    latest_df = warehouse.predictions.read_versions(results[1:])
    assert collect_rows(latest_df, "model_name", "model_ver") == [
        ("A's/é=", 0),
        ("a", 1),
        ("a", 1),
    ]
    warehouse.predictions.reset()
    assert warehouse.predictions.next_version("a") == 0


def test_version_lookup_is_metadata_only_and_reads_prune_other_versions(
    spark, warehouse
):
    model_names = ["gbt", "GBT", "a/b='é\"" * 60]
    records = [
        forecast(0, 1.0, model=name, version=version)
        for name in model_names
        for version in (2, 10)
    ]
    store = warehouse.predictions
    store.reset(make_forecasts_df(spark, records[:-1]))

    with mock.patch.object(DataFrameReader, "parquet", side_effect=AssertionError):
        assert [store.next_version(name) for name in [*model_names, "new"]] == [
            11,
            11,
            3,
            0,
        ]
    latest_df = store.read_latest()
    single_version_df = store.read_versions([AppendResult("GBT", 2, 1)])
    assert collect_rows(latest_df, "model_name", "model_ver") == sorted(
        zip(model_names, (10, 10, 2))
    )
    assert (
        len(latest_df.inputFiles()),
        len(single_version_df.inputFiles()),
        len(store.read().inputFiles()),
    ) == (3, 1, 5)


def test_labelled_append_is_idempotent_and_returns_original_version(spark, warehouse):
    forecasts_df = make_forecasts_df(spark, [forecast(0, 1.0)])
    results = [
        warehouse.predictions.append(forecasts_df, "a", label)
        for label in ("x", "y", "x")
    ]
    assert results == [
        AppendResult("a", 0, 1),
        AppendResult("a", 1, 1),
        AppendResult("a", 0, 0),
    ]


@pytest.mark.parametrize(
    "flaw",
    [
        {"hour_ts": make_timestamp(0)},
        {"hour_ts": make_timestamp(1, 30)},
        {"meter_id": None},
        {"pred_value": None},
        {"pred_value": math.nan},
    ],
)
def test_rejects_entire_batch_with_one_invalid_row(spark, warehouse, flaw):
    with pytest.raises(InvalidForecastsError):
        warehouse.predictions.append(
            make_forecasts_df(spark, [forecast(0, 1.0), {**forecast(1, 1.0), **flaw}]),
            "a",
        )
    assert warehouse.predictions.read().count() == 0


def test_append_batches_is_idempotent_and_preserves_versions(
    spark, warehouse, awkward_folder
):
    store = warehouse.predictions
    store.reset(tables.predictions(spark, awkward_folder))
    batches_df, batch_rows_df = tables.batches(spark, awkward_folder)
    initial_count = store.read().count()

    store.append_batches(batches_df.filter("batch_id = 2"), batch_rows_df)
    results_df = store.append_batches(batches_df, batch_rows_df).filter(
        "batch_id IN (0, 2, 4, 5)"
    )

    assert collect_rows(
        results_df, "batch_id", "model_ver", "n_inserted", "reason"
    ) == [
        (0, 7, 10, None),
        (2, 6, 0, None),
        (4, None, 0, "no model name"),
        (5, None, 0, "rows without a meter: 2"),
    ]
    assert store.read().count() == initial_count + 40


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, pairs):
    with scratch.materialized(spark, pairs(("a", 1))) as materialized_df:
        assert collect_rows(materialized_df) == [("a", 1)]
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get(scratch.CHECKPOINT_SETTING)
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
            conf={},
        )

    assert scratch.get_shared_root(make_stub_session("local[2]")).path.startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_stub_session("yarn"))
