"""Validate forecasts against the store's constraints, which Parquet cannot enforce."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.parsing import parse_hour
from kilocast.functions.windows import cumulative_frame
from kilocast.operators.versions import FIRST_VERSION, latest_versions
from kilocast.schemas import HOUR_KEY

ACCEPTED = "accepted"
REFUSED = "refused"
EMPTY = "empty"
# Maps each check's error count column to its description in the rejection reason.
VALIDATION_CHECKS = {
    "n_null_meter": "rows without a meter",
    "n_bad_hour": "rows without a valid hour",
    "n_bad_value": "null or NaN forecasts",
    "n_repeated_keys": "repeated meter-hours",
}


def count_validation_errors(forecasts: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_rows`` and the ``VALIDATION_CHECKS`` error counts, grouped by ``keys`` if any are given."""
    meter = F.col("meter_id")
    hour = F.col("hour_ts")
    value = F.col("pred_value")
    key_count = F.col("n")
    is_whole_hour = (
        hour.isNotNull()
        & (F.minute(hour) == 0)
        & (F.extract(F.lit("SECOND"), hour) == 0)
    )
    return (
        forecasts.groupBy(*keys, *HOUR_KEY)
        .agg(
            F.count("*").alias("n"),
            F.count_if(value.isNull() | F.isnan(value)).alias("n_bad_value"),
        )
        .groupBy(*keys)
        .agg(
            F.sum(key_count).alias("n_rows"),
            F.sum(F.when(meter.isNull(), key_count)).alias("n_null_meter"),
            F.sum(F.when(~is_whole_hour, key_count)).alias("n_bad_hour"),
            F.sum("n_bad_value").alias("n_bad_value"),
            F.count_if(meter.isNotNull() & is_whole_hour & (key_count > 1)).alias(
                "n_repeated_keys"
            ),
        )
        .fillna(0, ["n_rows", *VALIDATION_CHECKS])
    )


def parse_batch_rows(batch_rows: DataFrame) -> DataFrame:
    """Replace ``hour_text`` with ``hour_ts``, which is null unless the text is a valid timestamp on the hour."""
    return batch_rows.withColumn("hour_ts", parse_hour(F.col("hour_text"))).drop(
        "hour_text"
    )


def validate_batches(batches: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Return each submitted batch with its error counts, its ``verdict`` and, if rejected, the ``reason``."""
    error_counts = count_validation_errors(parse_batch_rows(batch_rows), "batch_id")
    error_message = F.concat_ws(
        "; ",
        F.when(F.col("model_name").isNull(), "no model name"),
        *(
            F.when(F.col(name) > 0, F.format_string(f"{text}: %d", name))
            for name, text in VALIDATION_CHECKS.items()
        ),
    )
    verdict = (
        F.when(F.col("n_rows") == 0, EMPTY)
        .when(error_message != "", REFUSED)
        .otherwise(ACCEPTED)
    )
    return (
        batches.join(error_counts, "batch_id", "left")
        .fillna(0, ["n_rows", *VALIDATION_CHECKS])
        .withColumn("verdict", verdict)
        .withColumn("reason", F.when(F.col("verdict") == REFUSED, error_message))
    )


def assign_versions(
    validated_batches: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Assign ``model_ver`` to accepted batches in submission order, and add an ``is_new`` flag.

    ``stored_versions`` has one row per version, with its ``batch_id``. Rejected and empty batches do not consume a
    version. A batch that is already stored keeps its version and is not marked new, so resubmission is idempotent.
    """
    max_versions = latest_versions(stored_versions).withColumnRenamed(
        "model_ver", "highest_ver"
    )
    stored_batches = stored_versions.select(
        "batch_id", F.col("model_ver").alias("stored_ver")
    )
    submission_window = cumulative_frame(
        Window.partitionBy("model_name").orderBy("submitted_at", "batch_id")
    )
    new_ver = F.coalesce("highest_ver", F.lit(FIRST_VERSION - 1)) + F.count_if(
        "is_new"
    ).over(submission_window)
    return (
        validated_batches.join(stored_batches, "batch_id", "left")
        .join(max_versions, "model_name", "left")
        .withColumn(
            "is_new", (F.col("verdict") == ACCEPTED) & F.col("stored_ver").isNull()
        )
        .withColumn(
            "model_ver", F.when(F.col("is_new"), new_ver).otherwise(F.col("stored_ver"))
        )
        .select(*validated_batches.columns, "model_ver", "is_new")
    )
