"""Per-column distribution drift between the train and test subsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.operators.quantiles import with_cells
from kilocast.operators.running import with_prefix_sums
from kilocast.operators.splits import TEST, TRAIN

# Values within this tolerance are treated as equal, so floating-point summation order doesn't show up as drift.
VALUE_TOLERANCE = 1e-9

_SUBSETS = (TRAIN, TEST)


def subset_drift(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, mean, sample stddev, min and max per subset, plus its ``max_share_gap``.

    The gap is the exact Kolmogorov-Smirnov statistic: the largest difference between the subsets' empirical CDFs.
    It is null if a subset has no values. The values are used as shuffle keys, so ``split_df`` must be materialized.
    """
    value_array = F.array(*(F.col(name).cast("double") for name in columns))
    values = split_df.select(
        "subset", F.posexplode(value_array).alias("column_no", "value")
    )
    aggs = []
    for subset in _SUBSETS:
        in_subset = F.col("subset") == subset
        value = F.when(in_subset, F.col("value"))
        count_aggs = {
            "n": F.count(value),
            "n_null": F.count_if(in_subset) - F.count(value),
        }
        stat_aggs = {
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min": F.min(value),
            "max": F.max(value),
        }
        aggs += [
            agg.alias(f"{subset}_{name}")
            for name, agg in {**count_aggs, **stat_aggs}.items()
        ]
    stats = values.groupBy("column_no").agg(*aggs)

    train_cdf, test_cdf = (
        F.try_divide(f"{subset}_up_to", f"{subset}_n") for subset in _SUBSETS
    )
    # The totals have one row per column, so they are small enough to broadcast.
    cdf_counts = _cumulative_counts(values).join(
        F.broadcast(stats.select("column_no", "train_n", "test_n")), "column_no"
    )
    ks_stats = cdf_counts.groupBy("column_no").agg(
        F.max(F.abs(train_cdf - test_cdf)).alias("max_share_gap")
    )

    names = split_df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(columns))).alias("column_no", "column_name")
    )
    report = (
        names.join(stats, "column_no", "left")
        .join(ks_stats, "column_no", "left")
        .drop("column_no")
    )
    return report.fillna(
        0, [f"{subset}_{name}" for subset in _SUBSETS for name in ("n", "n_null")]
    )


def _cumulative_counts(values: DataFrame) -> DataFrame:
    """For each distinct value of a column, count each subset's values up to and including ``value + tolerance``.

    Each value emits two rows: one to be counted, and a zero-weight probe where the cumulative count is evaluated.
    """
    subset_weights = [
        (F.col("subset") == subset).cast("int").alias(subset) for subset in _SUBSETS
    ]
    zero_weights = [F.lit(0).alias(subset) for subset in _SUBSETS]
    entries = F.array(
        F.struct("value", *subset_weights, F.lit(False).alias("is_read")),
        F.struct(
            (F.col("value") + VALUE_TOLERANCE).alias("value"),
            *zero_weights,
            F.lit(True).alias("is_read"),
        ),
    )
    counts = (
        values.filter(F.col("value").isNotNull())
        .select("column_no", F.inline(entries))
        .groupBy("column_no", "value")
        .agg(
            *(F.sum(subset).alias(subset) for subset in _SUBSETS),
            F.bool_or("is_read").alias("is_read"),
        )
    )
    count_cols = {f"{subset}_up_to": F.col(subset) for subset in _SUBSETS}
    prefix_sums = with_prefix_sums(
        with_cells(counts), count_cols, ["column_no"], "cell", ["value"]
    )
    return prefix_sums.filter("is_read").withColumns(
        {name: F.col(name) + count for name, count in count_cols.items()}
    )
