"""Tests for streaming jobs with late or out-of-order data and across restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kilocast import schemas
from kilocast.operators.rollup import hourly_rollup, hourly_targets
from kilocast.plans.load import LoadReport
from kilocast.queries import alerting_sql, streams_sql, tables
from kilocast.sources.meter_files import HEADER, stream_meter_files
from kilocast.streaming import readings
from kilocast.streaming.forecasts import TargetHistory
from kilocast.streaming.hours import ClosedHours, build_hourly_rollup_job
from kilocast.streaming.job import StreamJob
from kilocast.streaming.monitoring import DailyErrorTracker, IncidentTracker
from kilocast.streaming.replay import Replay, run_replay, stream_parquet
from tests.support import (
    ManualStreamSource,
    assert_matches_sql,
    make_timestamp,
    run_with_batch_retry,
    forecast,
    make_forecasts_df,
    make_hourly_readings,
    make_reading,
    make_readings_df,
    collect_rows,
    fail_before_commit,
)


@pytest.fixture
def feed(spark, tmp_path):
    return ManualStreamSource(
        spark, tmp_path / "readings", schemas.RECEIVED_READINGS_SCHEMA
    )


def test_replay_delivers_all_rows_in_order(spark):
    readings_df = make_readings_df(spark, make_hourly_readings([1.0] * 12))
    replay = Replay.of_table(readings_df, "received_at", n_deliveries=12)
    for n_delivered in range(1, 4):
        assert replay.deliver_next()
        assert collect_rows(spark.read.parquet(replay.landing.path), "ts") == [
            (make_timestamp(hour),) for hour in range(n_delivered)
        ]


def get_delivery_sizes(spark, records):
    replay = Replay.of_table(make_readings_df(spark, records), "received_at")
    return [
        size
        for _, size in collect_rows(
            spark.read.parquet(replay.waiting.path).groupBy("delivery").count()
        )
    ]


def test_deliveries_are_balanced_with_outlier_or_identical_arrival_times(spark):
    assert get_delivery_sizes(
        spark,
        [*make_hourly_readings([1.0] * 8), make_reading(make_timestamp(50_000_000))],
    ) == [3, 3, 3]
    same_arrival_sizes = get_delivery_sizes(
        spark,
        [
            make_reading(make_timestamp(hour), received_at=make_timestamp())
            for hour in range(300)
        ],
    )
    assert (
        len(same_arrival_sizes) == 3
        and sum(same_arrival_sizes) == 300
        and min(same_arrival_sizes) > 75
    )


def test_backlog_is_processed_in_size_limited_batches(spark, warehouse, feed):
    for hour in range(3):
        feed.deliver(make_reading(make_timestamp(hour)))
    batch_sizes = []
    rate_limited_stream = stream_parquet(
        spark, feed.path, feed.schema, max_batch_bytes=1
    )
    StreamJob(
        "sizes",
        warehouse,
        rate_limited_stream,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    ).catch_up()
    assert batch_sizes == [1, 1, 1]


def test_history_and_incidents_match_reference_sql_with_out_of_order_readings(
    spark, warehouse, awkward_folder
):
    history = TargetHistory(warehouse)
    incidents = IncidentTracker(warehouse)
    incidents.calibrate(
        tables.predictions(spark, awkward_folder), tables.targets(spark, awkward_folder)
    )
    for tracker in (history, incidents):
        tracker.table = replace(tracker.table, max_commits=2)
        replay = Replay.of_table(
            tables.readings(spark, awkward_folder).withColumn("lot", F.hash("*")),
            "lot",
            4,
        )
        run_replay(tracker.job(replay.stream), replay)

    assert_matches_sql(
        history.table.read().drop("kept_hours"),
        streams_sql.TARGET_HISTORY,
        awkward_folder,
    )
    final_incidents_df = incidents.read().drop("model_name")
    assert_matches_sql(final_incidents_df, alerting_sql.ALERT_INCIDENTS, awkward_folder)


def test_job_leaves_session_config_unchanged(spark, warehouse, feed):
    original_conf = spark.conf.getAll
    build_hourly_rollup_job(warehouse, feed.stream).catch_up()
    assert spark.conf.getAll == original_conf


def test_each_file_is_loaded_and_reported_exactly_once(spark, warehouse, tmp_path):
    def write_landing_file(file_id):
        folder = tmp_path / f"landing/delivery={file_id}/meter_id=7/file_id={file_id}"
        folder.mkdir(parents=True)
        (folder / "read-out.txt").write_text(
            f"{HEADER}\n1/1/2024;0:0:0;1.5\nnot a reading\n\t\n  \n"
        )

    reports = []
    write_landing_file(1)
    job = readings.build_file_ingest_job(
        warehouse, stream_meter_files(spark, str(tmp_path / "landing")), reports.append
    )
    run_with_batch_retry(job)
    write_landing_file(2)
    job.catch_up()

    assert collect_rows(warehouse.readings.read(), "file_id", "meter_id", "ts") == [
        (1, 7, make_timestamp()),
        (2, 7, make_timestamp()),
    ]
    assert reports == [LoadReport(3, 2, 1)] * 2


def test_deduplication_drops_late_duplicates_and_keeps_conflicting_readings(
    warehouse, feed
):
    job = readings.build_deduplication_job(warehouse, feed.stream)
    feed.deliver(
        make_reading(make_timestamp(0), 1.0),
        make_reading(make_timestamp(0), 1.0),
        make_reading(make_timestamp(1)),
        make_reading(make_timestamp(9000), 1.0),
    )
    run_with_batch_retry(job)
    feed.deliver(
        make_reading(make_timestamp(0), 1.0, received_at=make_timestamp(9001)),
        make_reading(make_timestamp(0), 2.0),
        make_reading(make_timestamp(1)),
        make_reading(make_timestamp(-9000)),
    )
    job.catch_up()

    stored_rows = collect_rows(warehouse.readings.read(), "ts", "global_active_power")
    assert stored_rows == [
        (make_timestamp(-9000), None),
        (make_timestamp(0), 1.0),
        (make_timestamp(0), 2.0),
        (make_timestamp(1), None),
        (make_timestamp(9000), 1.0),
    ]


def test_stale_update_does_not_overwrite_newer_update(spark, warehouse, tmp_path):
    warehouse.readings.replace(
        make_readings_df(
            spark,
            [
                make_reading(make_timestamp(0), 1.0),
                make_reading(make_timestamp(0), 1.5),
                make_reading(make_timestamp(1), 1.0),
            ],
        )
    )
    update_source = ManualStreamSource(
        spark, tmp_path / "updates", schemas.READING_UPDATES_SCHEMA
    )
    job = readings.build_upsert_job(warehouse, update_source.stream)
    update_source.deliver(
        make_reading(
            make_timestamp(0), 3.0, received_at=make_timestamp(50), update_id=1
        ),
        make_reading(make_timestamp(0), meter=None, update_id=2),
    )
    run_with_batch_retry(job)
    update_source.deliver(
        make_reading(
            make_timestamp(0), 2.0, received_at=make_timestamp(40), update_id=9
        ),
        make_reading(make_timestamp(0), meter=None, update_id=2),
    )
    job.catch_up()

    stored_rows = collect_rows(
        warehouse.readings.read(), "ts", "global_active_power", "update_id"
    )
    assert stored_rows == [(make_timestamp(0), 3.0, 1), (make_timestamp(1), 1.0, None)]
    assert collect_rows(warehouse.quarantined_updates.read(), "update_id") == [(2,)]


def test_very_late_reading_updates_hourly_rollup_after_restart(warehouse, feed):
    job = build_hourly_rollup_job(warehouse, feed.stream)
    feed.deliver(
        make_reading(make_timestamp(0), 1.0), make_reading(make_timestamp(9000), 5.0)
    )
    run_with_batch_retry(job)
    feed.deliver(make_reading(make_timestamp(0, 30), 2.0))
    job.catch_up()

    hourly_rows = collect_rows(
        warehouse.hourly.read(), "hour_ts", "y_kw_mean", "n_minute_rows"
    )
    assert hourly_rows == [(make_timestamp(0), 1.5, 2), (make_timestamp(9000), 5.0, 1)]


def test_hour_is_published_once_after_allowed_lateness_and_late_rows_are_quarantined(
    warehouse, feed
):
    closed_hours = ClosedHours(warehouse)
    job = closed_hours.job(feed.stream)
    future_dated_reading = make_reading(
        make_timestamp(9000), 7.0, received_at=make_timestamp(2)
    )
    feed.deliver(
        make_reading(make_timestamp(0), 1.0),
        future_dated_reading,
        make_reading(make_timestamp(0, 1), 2.0, received_at=make_timestamp(25)),
    )
    run_with_batch_retry(job)
    assert closed_hours.published.read().count() == 0

    feed.deliver(
        make_reading(make_timestamp(0, 2), 3.0, received_at=make_timestamp(25)),
        make_reading(make_timestamp(0, 3), 99.0, received_at=make_timestamp(25, 0, 1)),
    )
    with fail_before_commit("open_hours"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up()
    job.catch_up()
    assert collect_rows(closed_hours.published.read()) == [
        (7, make_timestamp(0), 2.0, 3, 3)
    ]

    feed.deliver(
        make_reading(make_timestamp(0, 4), 99.0, received_at=make_timestamp(1))
    )
    job.catch_up()
    closed_hours.close_remaining()
    closed_hours.close_remaining()
    assert collect_rows(closed_hours.published.read()) == [
        (7, make_timestamp(0), 2.0, 3, 3),
        (7, make_timestamp(9000), 7.0, 1, 1),
    ]
    assert collect_rows(closed_hours.late_readings.read(), "ts") == [
        (make_timestamp(0, 3),),
        (make_timestamp(0, 4),),
    ]


def test_rejects_readings_after_close_remaining(warehouse, feed):
    closed_hours = ClosedHours(warehouse)
    closed_hours.close_remaining()
    feed.deliver(make_reading(make_timestamp(0), 1.0))
    with pytest.raises(StreamingQueryException, match="no more readings"):
        closed_hours.job(feed.stream).catch_up()


def test_history_state_is_bounded_and_retains_last_non_null_target(warehouse, feed):
    history = TargetHistory(warehouse)
    job = history.job(feed.stream)
    feed.deliver(*make_hourly_readings([1.0, 2.0, *[None] * 200]))
    run_with_batch_retry(job)
    feed.deliver(
        make_reading(make_timestamp(0), 9.0), make_reading(make_timestamp(1), 4.0)
    )
    job.catch_up()

    [row] = history.table.read().collect()
    assert (
        row.hour_ts,
        row.y_kw_mean_roll168_lag1,
        row.ffill_pred,
        len(row.kept_hours),
    ) == (make_timestamp(202), None, 3.0, 169)


def test_late_readings_merge_split_and_retract_incidents(spark, warehouse, feed):
    calibration_targets_df = hourly_targets(
        make_readings_df(spark, make_hourly_readings([1.0] * 10))
    )
    incidents = IncidentTracker(warehouse)
    incidents.calibrate(
        make_forecasts_df(spark, [forecast(hour, 0.0) for hour in range(15)]),
        calibration_targets_df,
    )
    job = incidents.job(feed.stream)

    def collect_incidents():
        return collect_rows(
            incidents.read(), "incident_id", "start_hour", "duration_hrs"
        )

    feed.deliver(
        make_reading(make_timestamp(3), 9.0),
        make_reading(make_timestamp(12), 2.0),
        make_reading(make_timestamp(14), 2.0),
    )
    job.catch_up()
    assert collect_incidents() == [
        (1, make_timestamp(12), 1),
        (2, make_timestamp(14), 1),
    ]
    feed.deliver(make_reading(make_timestamp(13), 2.0))
    run_with_batch_retry(job)
    assert collect_incidents() == [(1, make_timestamp(12), 3)]
    feed.deliver(make_reading(make_timestamp(13), 0.0))
    job.catch_up()
    assert collect_incidents() == [
        (1, make_timestamp(12), 1),
        (2, make_timestamp(14), 1),
    ]
    feed.deliver(
        make_reading(make_timestamp(12), 0.0), make_reading(make_timestamp(14), 0.0)
    )
    job.catch_up()
    assert collect_incidents() == []


def test_incident_spans_week_boundary(spark, warehouse, feed):
    incidents = IncidentTracker(warehouse)
    calibration_targets_df = hourly_targets(
        make_readings_df(spark, make_hourly_readings([1.0] * 10))
    )
    incidents.calibrate(
        make_forecasts_df(spark, [forecast(hour, 0.0) for hour in range(200)]),
        calibration_targets_df,
    )
    for first_hour in (168, 166):
        feed.deliver(*make_hourly_readings([2.0, 4.0], first_hour=first_hour))
        incidents.job(feed.stream).catch_up()
    assert collect_rows(incidents.read()) == [
        ("gbt_mae", 7, 1, make_timestamp(166), make_timestamp(169), 4, 3.0, 4.0)
    ]


def test_forecasts_join_readings_regardless_of_arrival_order(
    spark, warehouse, feed, tmp_path
):
    forecast_source = ManualStreamSource(
        spark, tmp_path / "forecasts", schemas.PREDICTIONS_SCHEMA
    )
    error_tracker = DailyErrorTracker(warehouse)
    job = error_tracker.job(forecast_source.stream, feed.stream)
    forecast_source.deliver(forecast(0, 1.0), forecast(5, 1.0))
    feed.deliver(
        make_reading(make_timestamp(0), 2.0), make_reading(make_timestamp(48), 3.0)
    )
    run_with_batch_retry(job)
    forecast_source.deliver(forecast(48, 5.0))
    feed.deliver(make_reading(make_timestamp(0), 8.0))
    job.catch_up()

    assert collect_rows(error_tracker.table.read(), "forecast_date", "n", "bias") == [
        (make_timestamp(0).date(), 1, 4),
        (make_timestamp(48).date(), 1, -2),
    ]
