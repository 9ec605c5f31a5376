"""Helpers for building small test inputs and comparing results."""

import io
import math
import os
from contextlib import redirect_stdout
from dataclasses import replace
from datetime import datetime, timedelta
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from kilocast import schemas
from kilocast.sources.folder import Folder
from kilocast.sources.inputs import INPUT_SCHEMAS
from kilocast.sources.literal import create_local_df
from kilocast.streaming.replay import stream_parquet

# A Monday.
START = datetime(2024, 1, 1)


def get_data_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_timestamp(hours=0, minutes=0, seconds=0):
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_df(spark, schema, records):
    """Build a DataFrame from dicts, filling missing fields with null."""
    return create_local_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def make_reading(ts, power=None, meter=7, **extra_fields):
    return {
        "meter_id": meter,
        "ts": ts,
        "global_active_power": power,
        "received_at": ts,
        **extra_fields,
    }


def make_readings_df(spark, records):
    return make_df(spark, schemas.RECEIVED_READINGS_SCHEMA, records)


def make_hourly_readings(targets, meter=7, first_hour=0):
    """Build one reading per consecutive hour. A None target produces an empty reading."""
    return [
        make_reading(make_timestamp(first_hour + hour), power, meter)
        for hour, power in enumerate(targets)
    ]


def forecast(hour, value, meter=7, model="gbt_mae", version=0):
    return {
        "meter_id": meter,
        "model_name": model,
        "model_ver": version,
        "hour_ts": make_timestamp(hour),
        "pred_value": value,
    }


def make_forecasts_df(spark, records):
    return make_df(spark, schemas.PREDICTIONS_SCHEMA, records)


class ManualStreamSource:
    """A Parquet stream over a landing directory that tests append records to."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.stream = stream_parquet(spark, self.path, schema)

    def deliver(self, *records):
        make_df(self.spark, self.schema, records).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_before_commit(table_name):
    """Return a patch that fails writes to the table after the data files are written but before the commit."""
    original_move_to = Folder.move_to

    def commit_or_fail(staging_dir, destination):
        if f"/{table_name}/" in staging_dir.path:
            raise Stopped
        original_move_to(staging_dir, destination)

    return mock.patch.object(Folder, "move_to", commit_or_fail)


def run_with_batch_retry(job):
    """Fail the job after a batch is written but before Spark checkpoints it, then restart to replay the batch."""

    def write_then_fail(batch_df, label):
        job.store(batch_df, label)
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(job, store=write_then_fail).catch_up()
    job.catch_up()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_column(df, column, order_by="hour_ts"):
    return [value for _, value in collect_rows(df, order_by, column)]


def connect_duckdb(data_dir):
    """Open an isolated in-memory DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        connection.read_parquet(
            os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def assert_matches_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert len(expected) > 0, "the input gives the comparison nothing to check"
    assert_same_table(df.toArrow(), expected)


def assert_near_quantile(estimate, values, probability):
    """Assert that the estimate is within a relative rank error of 0.001 of the exact quantile."""
    sorted_values, n = sorted(values), len(values)
    lower_bound = sorted_values[max(math.floor((probability - 0.001) * n), 1) - 1]
    upper_bound = sorted_values[min(math.ceil((probability + 0.001) * n) + 1, n) - 1]
    assert lower_bound - 1e-12 <= estimate <= upper_bound + 1e-12, (
        lower_bound,
        estimate,
        upper_bound,
    )


def assert_same_rows(actual, expected):
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have equal columns, types and rows, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        is_equal = (
            pc.is_null(actual_col).to_numpy() == pc.is_null(expected_col).to_numpy()
        )
        if pa.types.is_floating(actual_col.type):
            is_equal &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            is_equal &= pc.fill_null(
                pc.equal(actual_col, expected_col), True
            ).to_numpy()
        mismatches = np.flatnonzero(~is_equal)[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual_col.take(mismatches).to_pylist()} != {expected_col.take(mismatches).to_pylist()}"


def _sort_table(table):
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields_floats_last = sorted(
        fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
