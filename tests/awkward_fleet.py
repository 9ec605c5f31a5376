"""Small synthetic input tables covering the edge cases that the jobs must handle."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kilocast.schemas import MEASURES
from kilocast.sources.inputs import INPUT_SCHEMAS
from kilocast.sources.meter_files import HEADER

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
SPECIAL_CHARS_MODEL_NAME = "l'été/2024 = 50% `trees`"

# Synthetic logger lines, deliberately corrupted for the tests.
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    ";;;;;;;;",
    "# logger restart " + "0101 " * 4000,
    ";" * 25_000,
    "1/2/2024",
    "1/2/2024;3:4:5",
    "29/02/2023;10:00:00;1;1;1;1;1;1;1",
    "02/13/2024;10:00:00;1;1;1;1;1;1;1",
    "2024-02-01;10:00:00;1;1;1;1;1;1;1",
    "1/2/24;10:00:00;1;1;1;1;1;1;1",
    "1/2/0000;10:00:00;1;1;1;1;1;1;1",
    "0/2/2024;10:00:00;1;1;1;1;1;1;1",
    "1/2/2024;24:00:00;1;1;1;1;1;1;1",
    "1/2/2024;23:59:60;1;1;1;1;1;1;1",
    "1/2/2024;10:00;1;1;1;1;1;1;1",
    "1/2/2024;10:00:00.5;1;1;1;1;1;1;1",
    "\t1/2/2024;10:00:00;1;1;1;1;1;1;1",
    '"1/2/2024";10:00:00;1;1;1;1;1;1;1',
    " 31/3/2024 ; 02:30:00 ; +1.5 ; .5 ; 2.3E+2 ; 4. ; -0.25 ; ? ; ",
    "1/2/2024;10:01:00;NaN;Infinity;1,25;1d;0x10;1e999;1e",
    '1/2/2024;10:02:00;"1;2";3;\\;5;\t6;7\u2028',
    "1/2/2024;10:03:00;\x001;2;3\x00;4;٥;6;7",
    "1/2/2024;10:04:00;1;2;3;4;5;6;7;8;9",
    "1/2/2024;10:05:00;1;2;3;4;5;6;7" + ";" * 25_000,
    "10/10/1582;10:06:00;1;2;3",
]


def write_tables(output_dir, **tables):
    """Write every input table to the directory as Parquet. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


def write_edge_case_fleet(output_dir):
    rng = random.Random(11)
    readings = _generate_readings(rng)
    meter_hours = sorted(
        {
            (row["meter_id"], row["ts"].replace(minute=0, second=0, microsecond=0))
            for row in readings
        }
    )
    batches, batch_rows = _generate_batches(rng, meter_hours)
    write_tables(
        output_dir,
        raw_power=readings,
        meter_file_lines=_generate_file_lines(rng),
        reading_updates=_generate_updates(rng, readings),
        model_predictions=_generate_predictions(rng, meter_hours),
        prediction_batches=batches,
        prediction_batch_rows=batch_rows,
    )


def _generate_reading(rng, meter, ts, **overrides):
    measures = {
        name: None if rng.random() < 0.04 else rng.lognormvariate(0, 1) - 0.2
        for name in MEASURES
    }
    delay = rng.choice(
        [HOUR, HOUR, HOUR, 25 * HOUR - ts.minute * MINUTE, 90 * HOUR, -3 * HOUR]
    )
    return {
        "meter_id": meter,
        "ts": ts,
        **measures,
        "received_at": ts + delay,
        **overrides,
    }


def _generate_series(rng, meter, start, n_hours, step_minutes, **overrides):
    rows = []
    for hour in range(n_hours):
        random_value = rng.random()
        null_measures = dict.fromkeys(MEASURES) if random_value < 0.1 else {}
        for minute in range(0, 60 if random_value < 0.93 else 0, step_minutes):
            if rng.random() < 0.95:
                rows.append(
                    _generate_reading(
                        rng,
                        meter,
                        start + hour * HOUR + minute * MINUTE,
                        **{**overrides, **null_measures},
                    )
                )
    return rows


def _generate_readings(rng):
    dst_gap_ts = datetime(2024, 3, 31, 2, 30)
    rows = [
        *_generate_series(rng, 2, datetime(2024, 3, 22), 260, 20),
        *_generate_series(rng, 3, datetime(2023, 12, 31, 9, 0, 41, 500), 30, 2),
        *_generate_series(rng, -(2**63), datetime(1969, 12, 31, 12), 24, 4),
        *_generate_series(
            rng,
            2**63 - 1,
            datetime(2024, 2, 28, 20),
            40,
            5,
            **dict.fromkeys(MEASURES, 0.0),
        ),
        *_generate_series(
            rng, 4, datetime(2024, 2, 29, 22), 4, 1, **dict.fromkeys(MEASURES)
        ),
        *_generate_series(
            rng, 5, datetime(2024, 3, 1), 20, 30, **dict.fromkeys(MEASURES)
        ),
        *_generate_series(rng, 5, datetime(2024, 5, 1), 3, 30),
        _generate_reading(rng, 6, dst_gap_ts),
    ]
    rows += [dict(row) for row in rng.sample(rows, 80)]
    rows += [
        _generate_reading(rng, row["meter_id"], row["ts"])
        for row in rng.sample(rows[:600], 80)
    ]
    rows += [
        _generate_reading(rng, 1, dst_gap_ts + rng.randrange(3) * HOUR)
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _generate_file_lines(rng):
    def format_line(row):
        measures = (
            "?" if row[name] is None else f"{row[name]:.3f}" for name in MEASURES
        )
        return ";".join([row["ts"].strftime("%d/%m/%Y;%H:%M:%S"), *measures])

    valid_lines = [
        format_line(row)
        for row in _generate_series(rng, 0, datetime(2024, 3, 28), 90, 15)
    ]
    files = {
        (1, 20): valid_lines,
        (2, 20): valid_lines[:50],
        (3, 21): MALFORMED_LINES * 2,
        (4, 22): [],
        (-5, -23): valid_lines[100:],
    }
    return [
        {"file_id": file_id, "meter_id": meter, "line_no": line_no, "line_text": text}
        for (file_id, meter), lines in files.items()
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def _generate_updates(rng, readings):
    keys = [(row["meter_id"], row["ts"]) for row in rng.sample(readings, 25)] * 2
    keys += [
        (2, datetime(2024, 3, 1)),
        (2, datetime(2024, 6, 1)),
        (99, datetime(2024, 1, 1)),
    ]
    arrival_times = [datetime(2024, 7, 1), datetime(2020, 1, 1)]
    updates = [
        _generate_reading(
            rng,
            meter,
            ts,
            received_at=rng.choice(arrival_times),
            update_id=rng.randrange(-(2**63), 2**63),
        )
        for meter, ts in keys
    ]
    updates[0].update(dict.fromkeys(MEASURES))
    updates[1]["meter_id"] = updates[2]["ts"] = None
    return updates + updates[:6]


def _generate_predictions(rng, meter_hours):
    model_versions = [
        *(("gbt_mae", version) for version in (0, 2, 5)),
        *(
            (name, 0)
            for name in (
                "GBT_MAE",
                "gbt",
                "baseline_gbt_mae",
                "baseline_lag1",
                SPECIAL_CHARS_MODEL_NAME,
                "",
            )
        ),
    ]
    forecast_hours = [
        *meter_hours,
        (2, datetime(2025, 1, 1)),
        (77, datetime(2024, 3, 25)),
    ]
    return [
        {
            "meter_id": meter,
            "model_name": name,
            "model_ver": version,
            "hour_ts": hour,
            "pred_value": rng.gauss(1, 1),
        }
        for name, version in model_versions
        for meter, hour in (forecast_hours[:12] if name == "" else forecast_hours)
        if rng.random() < 0.9
    ]


def _generate_batches(rng, meter_hours):
    batch_overrides = [
        *[{}] * 5,
        {"meter_id": None},
        {"pred_value": None},
        {"pred_value": float("nan")},
        *(
            {"hour_text": text}
            for text in (
                None,
                "2024-02-30 01:00:00",
                "2024-2-1 01:00:00",
                "2024-02-01 24:00:00",
            )
        ),
        *(
            {"hour_text": text}
            for text in (
                " 2024-02-01 01:00:00",
                "2024-02-01 01:00:00\n",
                "2024-02-01T01:00:00",
            )
        ),
    ]
    model_names = [
        "gbt_mae",
        SPECIAL_CHARS_MODEL_NAME,
        "gbt_mae",
        "new",
        None,
        *["gbt_mae"] * 10,
        "repeats",
        "no rows",
    ]
    batches = [
        {
            "batch_id": batch_id,
            "model_name": name,
            "submitted_at": datetime(2024, 7, 1) - batch_id // 2 * HOUR,
        }
        for batch_id, name in enumerate(model_names)
    ]
    rows = []
    for batch_id, overrides in [
        *enumerate(batch_overrides),
        (len(batch_overrides), {}),
        (len(batch_overrides), {}),
        (404, {}),
    ]:
        for position, (meter, hour) in enumerate(meter_hours[20:30]):
            valid_row = {
                "batch_id": batch_id,
                "meter_id": meter,
                "hour_text": str(hour),
                "pred_value": rng.random(),
            }
            rows.append({**valid_row, **(overrides if position < 2 else {})})
    return batches, rows
