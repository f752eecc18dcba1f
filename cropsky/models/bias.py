"""Linear bias correction of forecasts, fitted per type and lead time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, regr_intercept, regr_slope, when

_CORRECTION_KEYS = ["type", "lead_days"]


def fit_corrections(verified: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Regress observations on forecasts using ordinary least squares.

    Groups with fewer than ``min_pairs`` rows or constant forecasts get the identity correction.
    """
    can_fit = (count("*") >= min_pairs) & (F.max("value") > F.min("value"))
    return verified.groupBy(*_CORRECTION_KEYS).agg(
        count("*").alias("pairs"),
        when(can_fit, regr_intercept("observed", "value"))
        .otherwise(0.0)
        .alias("intercept"),
        when(can_fit, regr_slope("observed", "value")).otherwise(1.0).alias("slope"),
    )


def apply_corrections(forecasts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each ``forecast`` and its ``corrected`` value, unchanged if no correction matches."""
    corrected = coalesce(col("intercept") + col("slope") * col("value"), "value")
    return forecasts.join(corrections, _CORRECTION_KEYS, "left").select(
        "id",
        *_CORRECTION_KEYS,
        col("value").alias("forecast"),
        corrected.alias("corrected")
    )
