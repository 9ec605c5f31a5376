"""Tests for parsing meter log files and loading them into the readings table."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kilocast import schemas
from kilocast.functions.parsing import parse_hour, parse_measure, parse_timestamp
from kilocast.operators.ingest import find_malformed_lines, ingest_audit
from kilocast.operators.rollup import hourly_rollup, with_derived_measures
from kilocast.plans.load import LoadReport, load_meter_files
from kilocast.sources.literal import create_local_df
from kilocast.sources.meter_files import HEADER, restore_meter_files
from tests.support import collect_rows

# Synthetic meter log: three valid lines, one with an invalid date and one with a missing date.
SAMPLE_FILE_LINES = [
    HEADER,
    "1/2/2024;00:00:00;1.5;0.25;240.0;6.0;0;1;17",
    "01/02/2024;00:01:00;2.5;0.75;238.0;10.0;0;2;16",
    "01/02/2024;00:02:00;?;?;?;?;?;?;",
    "31/02/2024;00:03:00;1.0;0.5;241.0;4.0;0;0;0",
    "?;00:04:00;1.0;0.5;241.0;4.0;0;0;0",
]


def apply_parser(spark, parser, *columns):
    column_names = [f"text_{index}" for index in range(len(columns))]
    input_df = create_local_df(
        spark,
        list(zip(*columns)),
        schemas.build_schema(**dict.fromkeys(column_names, schemas.STRING)),
    )
    return input_df.select(parser(*map(F.col, column_names))).toArrow()[0].to_pylist()


def make_file_lines_df(spark, lines_by_file_id):
    rows = [
        (file_id, 7, line_no, text)
        for file_id, lines in lines_by_file_id.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return create_local_df(spark, rows, schemas.FILE_LINES_SCHEMA)


def write_file(path, lines, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(line_end.join(lines).encode())
    return str(path)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0129.+-eEdN, \t", max_size=6), min_size=150, max_size=150))
def test_parse_measure_accepts_only_finite_decimals(spark, texts):
    def reference_parse(text):
        try:
            return (
                float(text) if math.isfinite(float(text)) and "\t" not in text else None
            )
        except ValueError:
            return None

    assert apply_parser(spark, parse_measure, texts) == [
        reference_parse(text) for text in texts
    ]


def test_parse_timestamp_accepts_only_valid_day_first_datetimes(spark):
    def reference_parse(date, time):
        day, month, year, *time_parts = map(int, re.split("[/: ]", f"{date} {time}"))
        try:
            return datetime(year, month, day, *time_parts)
        except ValueError:
            return None

    days = ("0", "1", "09", "29", "30", "31", "32")
    months = ("00", "2", "03", "4", "12", "13")
    dates = [
        f"{day}/{month}/{year}"
        for day in days
        for month in months
        for year in ("1900", "2023", "2024")
    ]
    times = ("0:0:0", "02:30:00", "23:59:59", "24:00:00", "1:60:0", "1:0:60")
    pairs = [(date, time) for date in dates for time in times]
    assert apply_parser(spark, parse_timestamp, *zip(*pairs)) == [
        reference_parse(*pair) for pair in pairs
    ]


def test_parse_hour_requires_exact_format(spark):
    texts = [
        "2024-03-31 02:00:00",
        "2024-03-31 02:30:00",
        "2024-03-31 2:00:00",
        "2024-03-31",
        "NaT",
        None,
    ]
    assert apply_parser(spark, parse_hour, texts) == [
        datetime(2024, 3, 31, 2),
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_file_is_loaded_counted_and_rolled_up(warehouse, tmp_path, line_end):
    source_path = write_file(tmp_path / "household.txt", SAMPLE_FILE_LINES, line_end)

    assert load_meter_files(warehouse, source_path, meter_id=7) == LoadReport(5, 2, 3)

    [row] = with_derived_measures(hourly_rollup(warehouse.readings.read())).collect()
    assert (row.meter_id, row.hour_ts, row.y_kw_mean) == (7, datetime(2024, 2, 1), 2.0)
    assert (row.n_minute_rows, row.n_nonempty_rows) == (3, 2)
    assert (row.sub_1_wh_obs, row.sub_2_wh_obs, row.sub_3_wh_obs, row.sub_1_wh_est) == (
        0,
        3,
        33,
        None,
    )
    assert (row.react_ratio, row.kw_from_vi, row.unmetered_wh_est) == pytest.approx(
        (0.25, 1.912, 1964)
    )


def test_load_reads_meter_id_from_partition_path_and_overwrites_previous_load(
    warehouse, tmp_path
):
    write_file(tmp_path / "old/meter_id=1/file_id=10/a.txt", SAMPLE_FILE_LINES)
    write_file(tmp_path / "new/meter_id=2/file_id=20/a.txt", SAMPLE_FILE_LINES[:2])
    write_file(tmp_path / "new/meter_id=3/file_id=30/a.txt", SAMPLE_FILE_LINES[:2] * 2)

    load_meter_files(warehouse, str(tmp_path / "old"))

    assert load_meter_files(warehouse, str(tmp_path / "new")) == LoadReport(4, 1, 3)
    assert collect_rows(warehouse.readings.read(), "meter_id", "file_id") == [
        (2, 20),
        (3, 30),
        (3, 30),
    ]


def test_load_report_counts_match_ingest_audit(spark, warehouse, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines_df = make_file_lines_df(
        spark,
        {
            1: [HEADER, *SAMPLE_FILE_LINES[1:3], "\t", "", "  ", " \t\x00", HEADER],
            2: [HEADER],
        },
    )
    restore_meter_files(lines_df, str(tmp_path / "files"))

    assert load_meter_files(warehouse, str(tmp_path / "files")) == LoadReport(5, 3, 2)
    assert collect_rows(
        ingest_audit(lines_df), "n_read", "n_bad_timestamp", "n_inserted"
    ) == [(0, 0, 0), (5, 3, 2)]


def test_missing_meter_id_raises_and_preserves_previous_load(warehouse, tmp_path):
    source_path = write_file(tmp_path / "household.txt", SAMPLE_FILE_LINES)
    load_meter_files(warehouse, source_path, meter_id=7)
    with pytest.raises(PySparkException, match="no meter was given"):
        load_meter_files(warehouse, source_path)
    assert warehouse.readings.read().count() == 3


def test_labelled_load_is_idempotent(warehouse, tmp_path):
    source_path = write_file(tmp_path / "household.txt", SAMPLE_FILE_LINES)
    assert load_meter_files(warehouse, source_path, 7, label="monday").n_inserted == 3
    assert load_meter_files(warehouse, source_path, 7, label="monday") is None


def test_empty_directory_loads_empty_table(warehouse, tmp_path):
    (tmp_path / "nothing").mkdir()
    assert load_meter_files(warehouse, str(tmp_path / "nothing")) == LoadReport(0, 0, 0)
    assert warehouse.readings.read().count() == 0


def test_load_counts_lines_when_all_are_rejected(warehouse, tmp_path):
    source_path = write_file(tmp_path / "household.txt", [HEADER, "not a reading"])
    assert load_meter_files(warehouse, source_path, meter_id=7) == LoadReport(1, 1, 0)


def test_restores_archived_lines_to_original_text(spark, tmp_path):
    restore_meter_files(
        make_file_lines_df(spark, {1: SAMPLE_FILE_LINES, 2: [HEADER]}),
        str(tmp_path / "files"),
    )

    restored = {
        path.parent.name: path.read_text().splitlines()
        for path in tmp_path.glob("files/*/*/*.txt")
    }
    assert restored == {"file_id=1": SAMPLE_FILE_LINES, "file_id=2": [HEADER]}


def test_restores_large_file_as_loadable_parts_with_headers(spark, warehouse, tmp_path):
    lines_df = make_file_lines_df(spark, {1: [HEADER, *SAMPLE_FILE_LINES[1:] * 20]})
    restore_meter_files(lines_df, str(tmp_path / "files"), lines_per_part=7)

    assert len(list(tmp_path.glob("files/*/*/*.txt"))) == 8
    assert load_meter_files(warehouse, str(tmp_path / "files")) == LoadReport(
        100, 40, 60
    )


def test_audit_includes_header_only_files_and_always_skips_first_line(spark):
    audit_df = ingest_audit(
        make_file_lines_df(
            spark,
            {
                1: [*SAMPLE_FILE_LINES, "  ", HEADER],
                2: [HEADER],
                3: SAMPLE_FILE_LINES[1:2],
            },
        )
    )
    assert collect_rows(audit_df.drop("meter_id")) == [
        (1, 6, 3, 3, 1, datetime(2024, 2, 1), datetime(2024, 2, 1, 0, 2)),
        (2, 0, 0, 0, 0, None, None),
        (3, 0, 0, 0, 0, None, None),
    ]


def test_malformed_line_reports_first_matching_reason(spark):
    # Synthetic, deliberately malformed lines.
    lines = [
        HEADER,
        "x;y",
        "1/2/2024",
        "1/2/2024;1:2:3;NA",
        "1/2/2024;1:2:3;NA;;;;;;",
        "1/2/2024;1:2:3; ? ;;;;;;",
    ]
    assert collect_rows(
        find_malformed_lines(make_file_lines_df(spark, {1: lines})),
        "line_no",
        "reason",
        "dropped",
    ) == [
        (2, "bad_date", True),
        (3, "bad_time", True),
        (4, "field_count", False),
        (5, "bad_measure", False),
    ]
