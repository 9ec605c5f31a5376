"""Recursive multi-step forecasting: feed a one-hour-ahead model's predictions back in as inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.clock import hours
from kilocast.models.forecaster import Forecaster
from kilocast.operators.features import with_recency_rank, with_calendar_features
from kilocast.schemas import (
    CALENDAR_FEATURES,
    HISTORY_FEATURES,
    HISTORY_ROWS,
    HOUR_KEY,
    ROLLING_MEANS,
    TARGET,
    TARGET_LAGS,
)
from kilocast.sources.scratch import materialize, scratch_tables

# Features that can be recomputed from forecasts alone.
RECURSIVE_FEATURES = [*CALENDAR_FEATURES, *HISTORY_FEATURES]
DAY_AHEAD_HOURS = 24
# Query planning slows down as the lineage grows, so checkpoint the state at this step interval.
_CHECKPOINT_INTERVAL = 4


def recursive_forecast(
    model: Forecaster, history: DataFrame, horizon: int = DAY_AHEAD_HOURS
) -> DataFrame:
    """Forecast the ``horizon`` clock hours after each meter's last row of hourly ``history``.

    Each meter is aggregated to one row with an array of its latest targets, newest first. Each step is then a
    projection that prepends one forecast, so only the initial aggregation needs a shuffle.
    """
    unsupported_features = sorted(set(model.feature_names) - set(RECURSIVE_FEATURES))
    if unsupported_features:
        raise ValueError(
            f"the model reads features that forecasts cannot supply: {unsupported_features}"
        )
    state = (
        with_recency_rank(history)
        .filter(F.col("age") <= HISTORY_ROWS)
        .groupBy("meter_id")
        .agg(
            F.max("hour_ts").alias("hour_ts"),
            F.sort_array(F.collect_list(F.struct("age", TARGET)))[TARGET].alias(
                "recent"
            ),
        )
    )
    history_features = _history_features("recent")
    with scratch_tables(history.sparkSession) as checkpoint:
        for step in range(horizon):
            if step and step % _CHECKPOINT_INTERVAL == 0:
                state = checkpoint(state)
            features = state.withColumns(
                {"hour_ts": F.col("hour_ts") + hours(1), **history_features}
            )
            forecast = model.forecast(with_calendar_features(features))
            state = forecast.select(
                *HOUR_KEY, F.expr("array_prepend(recent, pred_value) AS recent")
            )
        state = materialize(state)
    step_forecasts = state.select(
        "*", F.posexplode(F.slice("recent", 1, horizon)).alias("from_end", "pred_value")
    )
    return step_forecasts.select(
        "meter_id",
        (horizon - F.col("from_end")).alias("horizon"),
        (F.col("hour_ts") - hours(F.col("from_end"))).alias("hour_ts"),
        "pred_value",
    )


def _history_features(targets_col: str) -> dict[str, Column]:
    lags = {
        name: F.get(targets_col, n_rows - 1) for n_rows, name in TARGET_LAGS.items()
    }
    means = {}
    for n_rows, name in ROLLING_MEANS.items():
        non_null = F.array_compact(F.slice(targets_col, 1, n_rows))
        means[name] = F.try_divide(
            F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), F.size(non_null)
        )
    return {**lags, **means}
