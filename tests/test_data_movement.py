"""Tests for how many rows large-table jobs shuffle, sort and process per task. All data is synthetic."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kilocast import schemas
from kilocast.operators import repair
from kilocast.operators.rollup import hourly_rollup
from kilocast.plans.refresh import refresh_hourly
from kilocast.queries import loading
from kilocast.session import SMALL_TASK_SETTINGS, session_defaults
from kilocast.sources import table
from kilocast.streaming.readings import build_deduplication_job
from tests.awkward_fleet import write_tables
from tests.support import (
    ManualStreamSource,
    assert_same_rows,
    make_timestamp,
    get_query_plan,
    make_reading,
    make_readings_df,
    collect_rows,
)


def make_minute_readings(n_hours):
    return [
        make_reading(make_timestamp(minutes=minute), 1.0)
        for minute in range(60 * n_hours)
    ]


@pytest.fixture
def compared(spark):
    """Record the input row count of each groupBy whose keys include all measure columns."""
    df_class, row_counts = type(spark.range(0)), []
    original_group_by = df_class.groupBy

    def group_by_spy(df, *keys):
        if set(schemas.MEASURES) <= set(map(str, keys)):
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    with mock.patch.object(df_class, "groupBy", group_by_spy):
        yield row_counts


def test_duplicate_timestamp_check_only_compares_hours_with_duplicate_minutes(
    spark, compared
):
    null_key_records = [
        make_reading(make_timestamp(), 1.0, meter=None),
        make_reading(None, 1.0),
    ] * 2
    records = [
        *make_minute_readings(5),
        make_reading(make_timestamp(1, 59), 2.0),
        make_reading(make_timestamp(1, 3, 30), 1.0),
        *null_key_records,
    ]
    duplicates = collect_rows(
        repair.find_duplicate_timestamps(make_readings_df(spark, records)),
        "meter_id",
        "ts",
        "n_variants",
    )
    assert duplicates == [
        (None, make_timestamp(), 1),
        (7, None, 1),
        (7, make_timestamp(1, 59), 2),
    ]
    assert compared == [66]


def test_streaming_deduplication_only_compares_hours_with_duplicate_minutes(
    spark, warehouse, tmp_path, compared
):
    source = ManualStreamSource(
        spark, tmp_path / "readings", schemas.RECEIVED_READINGS_SCHEMA
    )
    first_batch = make_minute_readings(5)
    new_records = [
        make_reading(make_timestamp(), 2.0),
        make_reading(make_timestamp(9), 1.0),
    ]
    for records in (first_batch, [first_batch[0], *new_records]):
        source.deliver(*records)
        build_deduplication_job(warehouse, source.stream).catch_up()
    stored_df = warehouse.readings.read().select(
        *schemas.RECEIVED_READINGS_SCHEMA.names
    )
    assert_same_rows(stored_df, make_readings_df(spark, first_batch + new_records))
    assert compared == [0, 62]


def test_deduplication_uses_small_input_splits_unless_overridden(spark, tmp_path):
    write_tables(tmp_path, raw_power=[make_reading(make_timestamp(), 1.0)] * 2)
    session = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    time_zone_key = "spark.sql.session.timeZone"
    session.conf.set(time_zone_key, "Asia/Tokyo")
    deduplicated_df = loading.deduplicate_readings(session, str(tmp_path))
    assert collect_rows(deduplicated_df, "ts", "n_copies") == [(make_timestamp(), 2)]
    assert [
        deduplicated_df.sparkSession.conf.get(key)
        for key in (split_size_key, time_zone_key)
    ] == ["16m", "Asia/Tokyo"]
    assert session.conf.get(split_size_key, None) is None

    session.conf.set(split_size_key, "1g")
    assert (
        loading.deduplicate_readings(session, str(tmp_path)).sparkSession.conf.get(
            split_size_key
        )
        == "1g"
    )


def test_large_model_version_is_sorted_and_written_by_multiple_tasks(spark, warehouse):
    columns = (
        "id AS meter_id",
        "'gbt' AS model_name",
        "0L AS model_ver",
        "double(hash(id)) AS pred_value",
    )
    forecasts_df = spark.range(0, 40_000, 1, 4).selectExpr(
        *columns, "TIMESTAMP_NTZ '2024-01-01' AS hour_ts"
    )
    with mock.patch.dict(
        SMALL_TASK_SETTINGS, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        warehouse.predictions.reset(forecasts_df)
    rows_per_file_df = (
        warehouse.predictions.read()
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert collect_rows(rows_per_file_df, "count") == [(10_000,)] * 4


def test_refresh_aggregates_before_join_when_many_hours_are_affected(spark, warehouse):
    stored_df = warehouse.readings.replace(
        make_readings_df(spark, make_minute_readings(3))
    )
    new_readings_df = make_readings_df(
        spark,
        [make_reading(make_timestamp(0), 1.0), make_reading(make_timestamp(2), 1.0)],
    )
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    with (
        session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(table, "_MAX_BROADCAST_PERIODS", 1),
        mock.patch.object(DataFrameWriter, "parquet", write_spy),
    ):
        refreshed_df = refresh_hourly(warehouse, new_readings_df)
    assert_same_rows(
        refreshed_df,
        hourly_rollup(stored_df.filter(F.hour("ts") != make_timestamp(1).hour)),
    )
    assert re.findall(r"^\(\d+\) \w*(Aggregate|Join)", plans[-1], re.MULTILINE) == [
        "Aggregate",
        "Aggregate",
        "Join",
    ]
