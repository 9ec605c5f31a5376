"""Join forecasts to ground truth and compute residuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.operators.splits import label_subsets
from kilocast.operators.versions import latest_predictions
from kilocast.schemas import HOUR_KEY, TARGET

RESIDUAL_COLUMNS = [
    "model_name",
    *HOUR_KEY,
    "subset",
    "gt",
    "pred",
    "resid",
    "abs_resid",
    "sq_resid",
]


def with_residuals(joined: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the residual columns computed from the target and ``pred_value``, followed by ``passthrough_cols``.

    ``resid`` is actual minus forecast, so it is positive when the forecast was too low. Rows without ground
    truth are kept, with null errors.
    """
    resid = F.col(TARGET) - F.col("pred_value")
    return joined.withColumns(
        {
            "gt": F.col(TARGET),
            "pred": F.col("pred_value"),
            "resid": resid,
            "abs_resid": F.abs(resid),
            "sq_resid": resid * resid,
        }
    ).select(*RESIDUAL_COLUMNS, *passthrough_cols)


def join_ground_truth(
    predictions: DataFrame, hourly: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Inner join forecasts to the hourly rows on meter and hour, and return residuals labelled train or test."""
    return with_residuals(
        predictions.join(label_subsets(hourly), HOUR_KEY), *passthrough_cols
    )


def latest_residuals(
    predictions: DataFrame,
    hourly: DataFrame,
    models: Sequence[str] | None = None,
    *passthrough_cols: str
) -> DataFrame:
    """Return residuals for the latest version of each of ``models``, or of all models by default."""
    return join_ground_truth(
        latest_predictions(predictions, models), hourly, *passthrough_cols
    )
