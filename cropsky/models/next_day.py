"""One-day-ahead autoregressive forecasts.

Weather is mean-reverting, so adding trailing weekly and monthly means predicts better than using
the previous day alone. A single global model covers all series, including those with no data
from earlier years.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, dayofyear, lit, sin, when

from cropsky.functions.windows import date_window, previous_day_value
from cropsky.models.training import feature_vector, fit_and_predict, report_errors
from cropsky.operators.grids import observed_cell_days
from cropsky.operators.indicators import FRI0
from cropsky.schemas import CELL_KEY, CELL_SERIES_KEY, REGION_KEY
from cropsky.workspace import materialize

RECENT_DAYS = (2, 7, 30)
RIDGE_PENALTY = 1e-4


def add_lag_features(daily: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Add the ``previous`` day's value and trailing means, dropping rows with no previous value."""
    trailing_means = [
        avg("value")
        .over(date_window(series_key).rangeBetween(-days, -1))
        .alias(f"mean_{days}")
        for days in RECENT_DAYS
    ]
    previous = previous_day_value("value", series_key).alias("previous")
    return daily.select("*", previous, *trailing_means).dropna(subset="previous")


def _lag_differences() -> list[Column]:
    """Return differences between successive lag features, which reduces collinearity."""
    lag_cols = ["previous", *(f"mean_{days}" for days in RECENT_DAYS)]
    return [
        col(longer) - col(shorter) for shorter, longer in zip(lag_cols, lag_cols[1:])
    ]


def forecast_regional_tmax(
    daily_means: DataFrame, year: int, output_dir: str
) -> DataFrame:
    """Return each region's ``predicted`` and ``actual`` daily mean for ``year``.

    The model is trained on day-over-day changes in earlier years and saved to ``output_dir``.
    """
    actual = col("value")
    previous = col("previous")
    dataset = materialize(add_lag_features(daily_means, REGION_KEY)).withColumns(
        {"features": feature_vector(_lag_differences()), "label": actual - previous}
    )
    scored = fit_and_predict(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
        dataset.filter(F.year("date") < year),
        dataset.filter(F.year("date") == year),
        output_dir,
        estimate=col("prediction"),
        default=lit(0.0),
    )
    predicted = previous + col("estimate")
    report_errors(scored, actual, predicted, previous, output_dir)
    return scored.select(
        *REGION_KEY,
        "date",
        previous,
        actual.alias("actual"),
        predicted.alias("predicted"),
    )


def forecast_frost(readings: DataFrame, year: int, output_dir: str) -> DataFrame:
    """Return each cell's daily frost ``probability`` and observed outcome for ``year``.

    A logistic regression is trained on minimum temperatures and seasonal features from earlier
    years, and saved to ``output_dir``.
    """
    daily_tmin = observed_cell_days(
        readings.filter(col("variable") == FRI0.variable), gather=True
    )
    frost = FRI0.condition(col("value"))
    previous_frost = FRI0.condition(col("previous")).cast("double")
    phase = dayofyear("date") / 365.25 + when(col("lat") < 0, 0.5).otherwise(0.0)
    features = [
        "previous",
        *_lag_differences(),
        cos(math.tau * phase),
        sin(math.tau * phase),
    ]
    dataset = materialize(add_lag_features(daily_tmin, CELL_SERIES_KEY)).withColumns(
        {"features": feature_vector(features), "label": frost.cast("double")}
    )
    scored = fit_and_predict(
        LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, tol=1e-4),
        dataset.filter(F.year("date") < year),
        dataset.filter(F.year("date") == year),
        output_dir,
        estimate=vector_to_array(col("probability"))[1],
        default=previous_frost,
    )
    report_errors(scored, col("label"), col("estimate"), previous_frost, output_dir)
    return scored.select(
        *CELL_KEY, "date", frost.alias("frost"), col("estimate").alias("probability")
    )
