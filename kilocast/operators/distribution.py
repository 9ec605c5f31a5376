"""Distribution of the minute readings: summary statistics, histograms and load level clustering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.windows import (
    preceding_frame,
    unbounded_frame,
    cumulative_frame,
)
from kilocast.operators.quantiles import (
    CELLS_PER_DOUBLING,
    METER_CELLS_PER_DOUBLING,
    summaries,
    value_counts,
    with_cells,
)
from kilocast.schemas import MEASURES, POWER

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
POWER_QUANTILES = {**QUARTILES, "q95": 0.95, "q99": 0.99}
HISTOGRAM_BINS = 100
# The rank error of an approximate quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 5000
# A load within this tolerance (kW) of the threshold between two levels is treated as equal to it.
LEVEL_TOLERANCE = 1e-9


def power_counts(readings: DataFrame) -> DataFrame:
    """Count occurrences of each active power ``value`` per meter, as input for ``describe`` and ``histogram``."""
    return value_counts(readings, ["meter_id"], POWER)


def describe(
    counts: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    cells_per_doubling: int = METER_CELLS_PER_DOUBLING,
) -> DataFrame:
    """Compute each group's count, null count, mean, sample stddev, min, max and exact quartiles from value counts."""
    stats = summaries(counts, keys, QUARTILES, cells_per_doubling)
    return stats.select(
        *keys,
        "n",
        "n_null",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def describe_fleet_measures(readings: DataFrame) -> DataFrame:
    """Compute summary statistics for each of the seven measures across all meters."""
    key = ["measure_no"]
    values = readings.select(F.posexplode(F.array(*MEASURES)).alias(*key, "reading"))
    names = readings.sparkSession.range(1).select(
        F.posexplode(F.lit(MEASURES)).alias(*key, "measure_name")
    )
    stats = names.join(
        describe(value_counts(values, key, "reading"), key, CELLS_PER_DOUBLING),
        key,
        "left",
    )
    return stats.fillna(0, ["n", "n_null"]).drop(*key)


def histogram(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Sum ``n`` into equal-width bins between the minimum and maximum ``value``, including empty bins.

    The maximum falls in the last bin, and a zero-width range is widened by 0.5 on each side. Calling this
    function eagerly runs one pass over the values to find the range.
    """
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    n_bins = 0 if low is None else bins
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5

    value, bin_no = F.col("value"), F.col("bin_no")
    bin_index = F.least(F.floor(bins * (value - low) / (high - low)), F.lit(bins - 1))
    bin_counts = (
        counts.filter(value.isNotNull())
        .groupBy(bin_index.alias("bin_no"))
        .agg(F.sum("n").alias("n"))
    )
    all_bins = counts.sparkSession.range(0, n_bins, numPartitions=1).toDF("bin_no")
    return all_bins.join(bin_counts, "bin_no", "left").select(
        bin_no.cast("int").alias("bin_no"),
        (low + bin_no * (high - low) / bins).alias("lower_edge"),
        (low + (bin_no + 1) * (high - low) / bins).alias("upper_edge"),
        F.zeroifnull("n").alias("n"),
    )


def active_power_histogram(
    readings: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the fleet-wide active power ``histogram`` directly from the readings, avoiding a large shuffle."""
    return histogram(
        readings.select(F.col(POWER).alias("value"), F.lit(1).alias("n")), bins
    )


def approx_power_quantiles(
    readings: DataFrame, quantiles: Mapping[str, float] = POWER_QUANTILES
) -> DataFrame:
    """Compute approximate fleet-wide active power quantiles by hour of day, with the exact count, min and max."""
    return (
        readings.filter(F.col(POWER).isNotNull())
        .groupBy(F.hour("ts").alias("hour_of_day"))
        .agg(
            F.count("*").alias("n"),
            F.min(POWER).alias("min_kw"),
            F.percentile_approx(
                POWER, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
            F.max(POWER).alias("max_kw"),
        )
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .select("hour_of_day", "n", "min_kw", *quantiles, "max_kw")
    )


def cluster_load_levels(readings: DataFrame) -> DataFrame:
    """Cluster each meter's active power into low and high load with k-means (k=2), initially split at the mean.

    K-means moves the threshold to the midpoint of the two centroids until convergence. That midpoint is
    non-decreasing in the threshold, so the threshold moves monotonically and stops at the first fixed point.
    Cumulative sums give the midpoint of every candidate split at once, which replaces the iteration with
    a single pass. Meters with fewer than two distinct values are excluded.
    """
    value = F.col("value")
    next_value = F.col("next_value")
    threshold = F.col("split_kw")
    n_low = F.col("n_low")
    n_high = F.col("n_high")
    sum_low = F.col("sum_low")
    mean = F.col("sum_all") / F.col("n_all")
    candidates = (
        _candidate_splits(readings)
        .withColumn("n_high", F.col("n_all") - n_low)
        .withColumns(
            {
                "low_kw": sum_low / n_low,
                "high_kw": F.try_divide(F.col("sum_all") - sum_low, n_high),
            }
        )
        .withColumn("split_kw", (F.col("low_kw") + F.col("high_kw")) / 2)
    )

    # The first and last candidate splits also stop the search, so neither cluster can become empty.
    is_upper_stop = (F.greatest(mean, threshold) + LEVEL_TOLERANCE < next_value) | (
        next_value == F.col("highest")
    )
    is_lower_stop = (value <= F.least(mean, threshold) + LEVEL_TOLERANCE) | (
        n_low == F.col("n")
    )
    levels = F.struct(value, "low_kw", "high_kw", threshold, n_low, n_high)
    converges_upward = F.col("above.value") > F.col("mean") + LEVEL_TOLERANCE
    return (
        candidates.groupBy("meter_id")
        .agg(
            F.min(F.when(is_upper_stop, levels)).alias("above"),
            F.max(F.when(is_lower_stop, levels)).alias("below"),
            F.first(mean).alias("mean"),
        )
        .select(
            "meter_id",
            F.when(converges_upward, F.col("above"))
            .otherwise(F.col("below"))
            .alias("levels"),
        )
        .select("meter_id", "levels.*")
        .drop("value")
    )


def _candidate_splits(readings: DataFrame) -> DataFrame:
    """Return each meter's pairs of adjacent distinct values, with the cumulative count and sum at the lower one.

    Cumulative sums are computed across cells (value buckets) and then within each, so no task sorts a whole meter.
    """
    non_null = readings.filter(F.col(POWER).isNotNull())
    counts = with_cells(power_counts(non_null), METER_CELLS_PER_DOUBLING).withColumn(
        "sum", F.col("n") * F.col("value")
    )
    cross_cell_window = Window.partitionBy("meter_id").orderBy("cell")
    cell_stats = (
        counts.groupBy("meter_id", "cell")
        .agg(
            F.sum("n").alias("n"),
            F.sum("sum").alias("sum"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .select(
            "meter_id",
            "cell",
            F.zeroifnull(F.sum("n").over(preceding_frame(cross_cell_window))).alias(
                "n_below"
            ),
            F.zeroifnull(F.sum("sum").over(preceding_frame(cross_cell_window))).alias(
                "sum_below"
            ),
            F.sum("n").over(unbounded_frame(cross_cell_window)).alias("n_all"),
            F.sum("sum").over(unbounded_frame(cross_cell_window)).alias("sum_all"),
            F.max("greatest").over(unbounded_frame(cross_cell_window)).alias("highest"),
            F.lead("least").over(cross_cell_window).alias("next_cell_value"),
        )
    )
    within_cell_window = Window.partitionBy("meter_id", "cell").orderBy("value")
    return (
        counts.join(cell_stats, ["meter_id", "cell"])
        .withColumns(
            {
                "n_low": F.col("n_below")
                + F.sum("n").over(cumulative_frame(within_cell_window)),
                "sum_low": F.col("sum_below")
                + F.sum("sum").over(cumulative_frame(within_cell_window)),
                "next_value": F.coalesce(
                    F.lead("value").over(within_cell_window), "next_cell_value"
                ),
            }
        )
        .filter(F.col("next_value").isNotNull())
    )
