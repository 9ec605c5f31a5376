"""Model versioning for the predictions table. A version is one fleet-wide batch; model names are matched exactly."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION_KEY = ["model_name", "model_ver"]
FIRST_VERSION = 0
# For up to this many models, the latest versions are selected with a filter that is pushed down to the Parquet scan.
MAX_LISTED_MODELS = 100


def is_in_versions(versions: Iterable[tuple[str, int]]) -> Column:
    """Return a predicate matching predictions from any of the given (model name, version) pairs."""
    conditions = (
        (F.col("model_name") == name) & (F.col("model_ver") == version)
        for name, version in versions
    )
    return reduce(or_, conditions, F.lit(False))


def latest_versions(predictions: DataFrame) -> DataFrame:
    """Return the highest version of each model."""
    return predictions.groupBy("model_name").agg(F.max("model_ver").alias("model_ver"))


def latest_predictions(
    predictions: DataFrame, models: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows of each model's latest version. Missing rows are never backfilled from older versions.

    The versions are collected eagerly. A join would shuffle all predictions on a low-cardinality key,
    so it is used only when there are more than ``MAX_LISTED_MODELS`` models.
    """
    if models is not None:
        predictions = predictions.filter(F.col("model_name").isin(list(models)))
    versions = latest_versions(predictions)
    version_rows = versions.take(MAX_LISTED_MODELS + 1)
    if len(version_rows) > MAX_LISTED_MODELS:
        return predictions.join(versions, VERSION_KEY, "left_semi").select(
            *predictions.columns
        )
    return predictions.filter(is_in_versions(version_rows))


def successive_versions(predictions: DataFrame) -> DataFrame:
    """Pair each stored version with its predecessor, ``previous_ver``, omitting each model's first version."""
    version_window = Window.partitionBy("model_name").orderBy("model_ver")
    return (
        predictions.select(*VERSION_KEY)
        .distinct()
        .withColumn("previous_ver", F.lag("model_ver").over(version_window))
        .filter(F.col("previous_ver").isNotNull())
    )


def version_catalog(predictions: DataFrame) -> DataFrame:
    """Summarize each version: counts, time range, whether it is the latest, and the model's next version number."""
    max_version = F.max("model_ver").over(Window.partitionBy("model_name"))
    return (
        predictions.groupBy(*VERSION_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("meter_id").alias("n_meters"),
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
        )
        .withColumns(
            {
                "is_latest": F.col("model_ver") == max_version,
                "next_ver": max_version + 1,
            }
        )
    )
