"""Parse raw logger file lines into typed readings, and audit dropped or malformed lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.parsing import (
    is_time_of_day,
    parse_date,
    parse_measure,
    parse_timestamp,
)
from kilocast.schemas import (
    FIELD_SEPARATOR,
    MEASURES,
    MISSING_VALUE_MARKER,
    TEXT_FIELDS,
)

HEADER_LINE_NO = 1
DATE_FIELD, TIME_FIELD, *MEASURE_FIELDS = TEXT_FIELDS


def is_blank_line() -> Column:
    """Return whether ``line_text`` is empty or contains only spaces."""
    return F.trim("line_text") == ""


def is_data_line() -> Column:
    """Return whether an archived line is neither a header nor blank."""
    return (F.col("line_no") != HEADER_LINE_NO) & ~is_blank_line()


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into the nine text fields, null where missing, and add the actual count ``n_fields``."""
    fields = {name: F.get("fields", index) for index, name in enumerate(TEXT_FIELDS)}
    return (
        lines.withColumn("fields", F.split("line_text", FIELD_SEPARATOR))
        .withColumns({**fields, "n_fields": F.size("fields")})
        .drop("fields")
    )


def parse_readings(fields: DataFrame) -> DataFrame:
    """Replace the nine text fields with ``ts`` and the seven measures. Unparseable values become null."""
    return fields.select(
        *(name for name in fields.columns if name not in TEXT_FIELDS),
        parse_timestamp(F.col(DATE_FIELD), F.col(TIME_FIELD)).alias("ts"),
        *(
            parse_measure(F.col(field)).alias(name)
            for field, name in zip(MEASURE_FIELDS, MEASURES)
        ),
    )


def drop_invalid_timestamps(parsed: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp. All other rows are kept, even if every measure is null."""
    return parsed.filter(F.col("ts").isNotNull())


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Report each file's counts of read, bad-timestamp, inserted and empty lines, and its time range.

    A header-only file gets a row with zero counts.
    """
    parsed = parse_readings(split_fields(lines))
    valid_ts = F.col("kept_time")
    return (
        parsed.withColumns(
            {
                "is_read": is_data_line(),
                "kept_time": F.when(is_data_line(), F.col("ts")),
            }
        )
        .groupBy("file_id", "meter_id")
        .agg(
            F.count_if("is_read").alias("n_read"),
            F.count_if(F.col("is_read") & valid_ts.isNull()).alias("n_bad_timestamp"),
            F.count(valid_ts).alias("n_inserted"),
            F.count_if(valid_ts.isNotNull() & F.coalesce(*MEASURES).isNull()).alias(
                "n_empty"
            ),
            F.min(valid_ts).alias("min_time"),
            F.max(valid_ts).alias("max_time"),
        )
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that ingestion drops or only partly parses, each with the first matching ``reason``.

    Lines with ``bad_date`` or ``bad_time`` are not loaded, so ``dropped`` is true. Lines with ``field_count`` or
    ``bad_measure`` are loaded, with nulls for missing or unparseable values.
    """
    reason = (
        F.when(parse_date(F.col(DATE_FIELD)).isNull(), "bad_date")
        .when(~is_time_of_day(F.col(TIME_FIELD)), "bad_time")
        .when(F.col("n_fields") != len(TEXT_FIELDS), "field_count")
        .when(
            reduce(
                or_, (_is_malformed_measure(F.col(field)) for field in MEASURE_FIELDS)
            ),
            "bad_measure",
        )
    )
    # The explode blocks predicate pushdown, which would otherwise split each line once per field.
    return (
        split_fields(lines.filter(is_data_line()))
        .withColumn("reason", F.explode(F.array(reason)))
        .filter(F.col("reason").isNotNull())
        .withColumn("dropped", F.col("reason").isin("bad_date", "bad_time"))
        .select("file_id", "line_no", "meter_id", "reason", "dropped", "line_text")
    )


def _is_malformed_measure(field: Column) -> Column:
    return parse_measure(field).isNull() & ~F.trim(field).isin(MISSING_VALUE_MARKER, "")
