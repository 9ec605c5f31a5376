"""Hourly aggregation of minute-level readings, and the measures derived from it.

The rollup is the only forecasting step that scans every reading. It pre-aggregates before the shuffle and
partitions by meter and hour, so a skewed meter's readings are distributed across all of its hours.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kilocast import schemas
from kilocast.functions.clock import MINUTES_PER_HOUR, hour_start
from kilocast.schemas import POWER, TARGET

# Hourly energy is extrapolated only when the hour has more than this many non-null active power readings.
ESTIMATION_THRESHOLD_READINGS = 10
WATTS_PER_KW = 1000.0


def group_by_meter_hour(readings: DataFrame, *extra_keys: Column) -> GroupedData:
    """Group readings by ``meter_id`` and ``hour_ts``, the timestamp truncated to the hour.

    Null meter IDs are filtered here, as any downstream join would filter them. This keeps the scans identical
    across the branches of a query plan, so Spark reads and shuffles the readings only once.
    """
    valid_readings = readings.filter(F.col("meter_id").isNotNull())
    return valid_readings.groupBy(
        "meter_id", hour_start("ts").alias("hour_ts"), *extra_keys
    )


def hourly_targets(readings: DataFrame) -> DataFrame:
    """Compute the target for each meter and hour with readings; null if all active power values are null."""
    return group_by_meter_hour(readings).agg(F.avg(POWER).alias(TARGET))


def hourly_rollup(
    readings: DataFrame, estimation_threshold: int = ESTIMATION_THRESHOLD_READINGS
) -> DataFrame:
    """Aggregate readings to one row per meter and hour, with means, sub-meter energy and coverage.

    Readings are not deduplicated, and hours without readings are omitted. Also supports streaming DataFrames.
    """
    return group_by_meter_hour(readings).agg(
        *hourly_means(),
        *hourly_energy_observed(),
        *hourly_energy_estimated(estimation_threshold),
        *hourly_coverage(),
    )


def hourly_means() -> list[Column]:
    """Return aggregates for mean active power, reactive power, voltage and intensity, ignoring nulls."""
    return [
        F.avg(measure).alias(name)
        for measure, name in zip(schemas.MEASURES, schemas.HOURLY_MEANS)
    ]


def hourly_energy_observed() -> list[Column]:
    """Return aggregates for each sub-meter's observed energy; null rather than 0 if all values are null."""
    return [
        F.sum(sub).alias(name)
        for sub, name in zip(schemas.SUB_METERS, schemas.OBSERVED_ENERGY)
    ]


def hourly_energy_estimated(estimation_threshold: int) -> list[Column]:
    """Return aggregates that scale each sub-meter's energy to a full hour by the non-null active power count."""
    n_non_null = F.count(POWER)
    scale = F.when(n_non_null > estimation_threshold, MINUTES_PER_HOUR / n_non_null)
    return [
        (F.sum(sub) * scale).alias(name)
        for sub, name in zip(schemas.SUB_METERS, schemas.ESTIMATED_ENERGY)
    ]


def hourly_coverage() -> list[Column]:
    """Return aggregates for the row count, the non-null active power count, and whether each is exactly 60."""
    n_rows, n_non_null = F.count("*"), F.count(POWER)
    return [
        n_rows.alias("n_minute_rows"),
        n_non_null.alias("n_nonempty_rows"),
        (n_rows == MINUTES_PER_HOUR).cast("int").alias("is_full_hour"),
        (n_non_null == MINUTES_PER_HOUR).cast("int").alias("is_full_data_hour"),
    ]


def with_derived_measures(hourly: DataFrame) -> DataFrame:
    """Add missing minutes, derived electrical measures, sub-meter shares and unmetered energy to hourly rows.

    A null operand or a zero divisor yields null. Missing minutes and unmetered energy may be negative.
    """
    observed_cols = _energy_composition(
        schemas.OBSERVED_ENERGY,
        "sub_total_wh_obs",
        schemas.OBSERVED_SHARES,
        "unmetered_wh_est",
    )
    estimated_cols = _energy_composition(
        schemas.ESTIMATED_ENERGY,
        "sub_total_wh_est",
        schemas.ESTIMATED_SHARES,
        "unmetered_wh_est_from_est",
    )
    return hourly.withColumns(
        {
            "minutes_missing": MINUTES_PER_HOUR - F.col("n_minute_rows"),
            "minutes_missing_power": MINUTES_PER_HOUR - F.col("n_nonempty_rows"),
            "react_ratio": F.try_divide("react_power_kw_mean", TARGET),
            "kw_from_vi": F.col("voltage_v_mean")
            * F.col("intensity_a_mean")
            / WATTS_PER_KW,
            **observed_cols,
            **estimated_cols,
        }
    )


def _energy_composition(
    energy_cols: list[str], total_col: str, share_cols: list[str], unmetered_col: str
) -> dict[str, Column]:
    sub_1, sub_2, sub_3 = map(F.col, energy_cols)
    total = sub_1 + sub_2 + sub_3
    return {
        total_col: total,
        **{
            name: F.try_divide(energy, total)
            for name, energy in zip(share_cols, energy_cols)
        },
        unmetered_col: F.col(TARGET) * WATTS_PER_KW - total,
    }
