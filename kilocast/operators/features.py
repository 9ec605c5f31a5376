"""Forecasting features: calendar attributes, lags and rolling means.

No feature uses data from another meter, or from the forecast hour or later. Lags and rolling means are
row-based rather than time-based; ``lag_alignment_audit`` reports where the two differ, and
``clock_time_history`` computes the time-based variants.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast import schemas
from kilocast.functions.clock import HOURS_PER_DAY, hours, hours_between
from kilocast.functions.windows import (
    unbounded_frame,
    ordered_meter_window,
    cumulative_frame,
    meter_window,
)
from kilocast.operators.rollup import with_derived_measures
from kilocast.schemas import (
    HISTORY_ROWS,
    HOUR_KEY,
    PREDICTOR_LAGS,
    ROLLING_MEANS,
    TARGET,
    TARGET_LAGS,
)

SUNDAY, SATURDAY = 0, 6
# The hourly grid is filled and windowed in blocks of this size, so an outlier timestamp cannot overload one task.
_GRID_BLOCK_HOURS = 4096


def feature_table(hourly: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the target and the 35 features for every hourly row, followed by ``passthrough_cols``.

    All lags and rolling means share one shuffle and one sort.
    """
    return (
        hourly.transform(with_derived_measures)
        .transform(with_predictor_lags)
        .transform(with_target_lags)
        .transform(with_rolling_means)
        .transform(with_calendar_features)
        .select(*schemas.FEATURES_SCHEMA.names, *passthrough_cols)
    )


def with_calendar_features(hourly: DataFrame) -> DataFrame:
    """Add the hour of day, day of week (Sunday is 0), month and weekend flag derived from ``hour_ts``."""
    weekday = F.dayofweek("hour_ts") - 1
    return hourly.withColumns(
        {
            "hour_of_day": F.hour("hour_ts"),
            "day_of_week": weekday,
            "month_of_year": F.month("hour_ts"),
            "is_weekend": weekday.isin(SUNDAY, SATURDAY).cast("int"),
        }
    )


def with_target_lags(
    hourly: DataFrame, names: Mapping[int, str] = TARGET_LAGS, *extra_keys: str
) -> DataFrame:
    """Add a lagged target column for each row offset in ``names``. Null targets are not skipped."""
    window = ordered_meter_window(*extra_keys)
    return hourly.withColumns(
        {name: F.lag(TARGET, offset).over(window) for offset, name in names.items()}
    )


def with_rolling_means(
    hourly: DataFrame, names: Mapping[int, str] = ROLLING_MEANS, *extra_keys: str
) -> DataFrame:
    """Add the mean target over the preceding rows for each window size in ``names``, allowing partial windows.

    Spark recomputes a sliding frame for every row, so multi-day windows are built from lagged 24-row sums.
    This is much cheaper and, unlike a difference of cumulative sums, loses no precision.
    """
    window = ordered_meter_window(*extra_keys)
    day_window = window.rowsBetween(-HOURS_PER_DAY, -1)

    def sum_daily_totals(column: str, size: int) -> Column:
        lagged_totals = (
            F.lag(column, offset, 0).over(window)
            for offset in range(HOURS_PER_DAY, size, HOURS_PER_DAY)
        )
        return sum(lagged_totals, F.col(column))

    def rolling_mean(size: int) -> Column:
        if size % HOURS_PER_DAY:
            return F.avg(TARGET).over(window.rowsBetween(-size, -1))
        return F.try_divide(
            sum_daily_totals("day_sum", size), sum_daily_totals("day_count", size)
        )

    return (
        hourly.withColumns(
            {
                "day_sum": F.coalesce(F.sum(TARGET).over(day_window), F.lit(0.0)),
                "day_count": F.count(TARGET).over(day_window),
            }
        )
        .withColumns({name: rolling_mean(size) for size, name in names.items()})
        .drop("day_sum", "day_count")
    )


def with_predictor_lags(
    hourly: DataFrame, names: Mapping[str, str] = PREDICTOR_LAGS
) -> DataFrame:
    """Add a one-row lag of each column in ``names``, which maps source columns to output columns."""
    window = ordered_meter_window()
    return hourly.withColumns(
        {lag_name: F.lag(name).over(window) for name, lag_name in names.items()}
    )


def affected_features(hourly: DataFrame, changed_hours: DataFrame) -> DataFrame:
    """Recompute the feature rows affected by ``changed_hours``: each changed row and the 168 rows after it.

    ``hourly`` must already include the changes, and ``changed_hours`` must be unique by meter and hour. Rows
    outside the required range are filtered out before any feature is computed.
    """
    window = ordered_meter_window()
    position = F.col("position")
    changed_position = F.when(F.col("is_changed"), position)
    flagged = (
        hourly.join(
            changed_hours.select(*HOUR_KEY, F.lit(True).alias("is_changed")),
            HOUR_KEY,
            "left",
        )
        .withColumn("position", F.row_number().over(window))
        .withColumns(
            {
                "is_affected": position
                - F.max(changed_position).over(cumulative_frame(window))
                <= HISTORY_ROWS,
                "first_needed": F.min(changed_position).over(unbounded_frame(window))
                - HISTORY_ROWS,
                "last_needed": F.max(changed_position).over(unbounded_frame(window))
                + HISTORY_ROWS,
            }
        )
    )
    required_rows = flagged.filter(
        position.between(F.col("first_needed"), F.col("last_needed"))
    )
    return (
        feature_table(required_rows, "is_affected")
        .filter("is_affected")
        .drop("is_affected")
    )


def with_recency_rank(hourly: DataFrame) -> DataFrame:
    """Add ``age``, the recency rank of each hourly row within its meter, where 1 is the latest."""
    return hourly.withColumn(
        "age", F.row_number().over(meter_window().orderBy(F.desc("hour_ts")))
    )


def next_hour_history_aggs() -> list[Column]:
    """Return per-meter aggregates for the next hour's timestamp, lags and rolling means.

    The input must have the ``age`` column from ``with_recency_rank``.
    """
    recency_rank = F.col("age")
    return [
        (F.max("hour_ts") + hours(1)).alias("hour_ts"),
        *(
            _value_at_recency_rank(TARGET, offset).alias(name)
            for offset, name in TARGET_LAGS.items()
        ),
        *(
            F.avg(F.when(recency_rank <= size, F.col(TARGET))).alias(name)
            for size, name in ROLLING_MEANS.items()
        ),
    ]


def next_hour_features(hourly: DataFrame) -> DataFrame:
    """Compute the 35 features for the hour after each meter's latest hourly row."""
    return (
        with_recency_rank(hourly)
        .filter(F.col("age") <= HISTORY_ROWS)
        .transform(with_derived_measures)
        .groupBy("meter_id")
        .agg(
            *next_hour_history_aggs(),
            *(
                _value_at_recency_rank(name, 1).alias(lag_name)
                for name, lag_name in PREDICTOR_LAGS.items()
            ),
        )
        .transform(with_calendar_features)
        .select(*HOUR_KEY, *schemas.FEATURE_NAMES)
    )


def _value_at_recency_rank(column: str, rank: int) -> Column:
    return F.expr(f"max({column}) FILTER (WHERE age = {rank})")


def _hour_grid_blocks(targets: DataFrame) -> DataFrame:
    """Build a dense hourly grid from each meter's first hour to its last; gap-filled hours have ``has_rows`` false.

    Each ``block`` also gets a copy of the preceding 168 hours as lookback, with ``is_own`` false. Rows are
    repartitioned by block before gap filling, so the generated rows are never shuffled.
    """
    window = ordered_meter_window()
    hour_no = F.col("hour_no")
    last_no = F.col("last_no")
    block_start = F.col("block") * _GRID_BLOCK_HOURS
    blocks = F.sequence(
        *(
            F.floor(bound / _GRID_BLOCK_HOURS)
            for bound in (hour_no, last_no + HISTORY_ROWS)
        )
    )
    first = F.greatest(hour_no, block_start - HISTORY_ROWS)
    last = F.least(last_no, block_start + _GRID_BLOCK_HOURS - 1)
    offset = F.col("filled_no") - hour_no
    return (
        targets.withColumn(
            "hour_no", hours_between(F.first("hour_ts").over(window), F.col("hour_ts"))
        )
        .withColumn("last_no", F.coalesce(F.lead(hour_no).over(window) - 1, hour_no))
        .withColumn("block", F.explode(blocks))
        .repartition("meter_id", "block")
        .withColumn("filled_no", F.explode(F.sequence(first, last)))
        .select(
            "meter_id",
            (F.col("hour_ts") + hours(offset)).alias("hour_ts"),
            (offset == 0).alias("has_rows"),
            F.when(offset == 0, F.col(TARGET)).alias(TARGET),
            "block",
            (F.col("filled_no") >= block_start).alias("is_own"),
        )
    )


def clock_time_history(targets: DataFrame) -> DataFrame:
    """Compute time-based target lags and rolling means, so lag 24 is the same hour a day earlier even across gaps."""
    return (
        _hour_grid_blocks(targets)
        .transform(
            with_target_lags,
            {n_hours: f"lag_{n_hours}h" for n_hours in TARGET_LAGS},
            "block",
        )
        .transform(
            with_rolling_means,
            {n_hours: f"roll_{n_hours}h" for n_hours in ROLLING_MEANS},
            "block",
        )
        .filter("is_own")
        .drop("block", "is_own")
    )


def lag_alignment_audit(hourly: DataFrame) -> DataFrame:
    """Count, per meter and lag, the rows where missing hours make the lag span more hours than its row offset."""
    window = ordered_meter_window()
    lag_spans = {
        f"reach_{offset}": hours_between(
            F.lag("hour_ts", offset).over(window), F.col("hour_ts")
        )
        for offset in TARGET_LAGS
    }
    audits = [
        F.struct(
            F.lit(offset).alias("lag_rows"),
            F.count(span_col).alias("n_with_lag"),
            F.count_if(F.col(span_col) > offset).alias("n_misaligned"),
            F.max(span_col).alias("max_hours_back"),
        )
        for offset, span_col in zip(TARGET_LAGS, lag_spans)
    ]
    return (
        hourly.withColumns(lag_spans)
        .groupBy("meter_id")
        .agg(F.array(*audits).alias("audits"))
        .select("meter_id", F.inline("audits"))
    )
