"""Per-cell models fitted in closed form from aggregated moments."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    datediff,
    greatest,
    hypot,
    lit,
    sin,
    sqrt,
    stddev_samp,
    var_pop,
    year,
)

from cropsky.functions.windows import rolling_sum_by_days
from cropsky.operators.grids import filled_cell_days, observed_cell_days
from cropsky.schemas import CELL_KEY, CELL_SERIES_KEY

CYCLE_ORIGIN = date(2022, 1, 1)
CYCLE_DAYS = 365.25
EULER_GAMMA = 0.5772156649


def fit_annual_cycles(readings: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit an intercept and one annual harmonic per variable and cell by least squares."""
    angle = datediff("date", lit(CYCLE_ORIGIN)) * math.tau / CYCLE_DAYS
    moments = (
        observed_cell_days(readings)
        .withColumns({"cos": cos(angle), "sin": sin(angle)})
        .groupBy("variable", *CELL_KEY)
        .agg(
            count("*").cast("int").alias("days"),
            *(avg(name).alias(f"mean_{name}") for name in ("value", "cos", "sin")),
            *(var_pop(name).alias(f"var_{name}") for name in ("value", "cos", "sin")),
            covar_pop("cos", "sin").alias("cos_sin"),
            covar_pop("cos", "value").alias("cos_value"),
            covar_pop("sin", "value").alias("sin_value"),
        )
        .filter(col("days") >= min_days)
    )
    var_cos = col("var_cos")
    var_sin = col("var_sin")
    cov_cos_sin = col("cos_sin")
    cov_cos_value = col("cos_value")
    cov_sin_value = col("sin_value")
    determinant = var_cos * var_sin - cov_cos_sin * cov_cos_sin
    cos_term = (cov_cos_value * var_sin - cov_sin_value * cov_cos_sin) / determinant
    sin_term = (cov_sin_value * var_cos - cov_cos_value * cov_cos_sin) / determinant
    intercept = (
        col("mean_value") - cos_term * col("mean_cos") - sin_term * col("mean_sin")
    )
    residual_variance = (
        col("var_value") - cos_term * cov_cos_value - sin_term * cov_sin_value
    )
    return moments.select(
        "variable",
        *CELL_KEY,
        "days",
        intercept.alias("level"),
        cos_term.alias("cos_term"),
        sin_term.alias("sin_term"),
        hypot(cos_term, sin_term).alias("amplitude"),
        sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
    )


def rainfall_return_levels(
    readings: DataFrame,
    periods: Sequence[int] = (10, 50),
    window_days: int = 10,
    min_sums: int = 300,
) -> DataFrame:
    """Estimate per-cell return levels of ``window_days``-day rainfall for each period in years.

    Fits a Gumbel distribution to the annual maxima by the method of moments, using only years
    with at least ``min_sums`` rolling sums.
    """
    rolling_total = rolling_sum_by_days(col("value"), CELL_SERIES_KEY, window_days)
    annual_maxima = (
        filled_cell_days(readings.filter(col("variable") == "precip"), gather=True)
        .withColumn("total", rolling_total)
        .groupBy(*CELL_KEY, year("date"))
        .agg(F.max("total").alias("maximum"), count("total").alias("sums"))
        .filter(col("sums") >= min_sums)
    )
    mean = avg("maximum")
    stddev = stddev_samp("maximum")
    return_levels = [
        (mean + _frequency_factor(period) * stddev).alias(f"level_{period}y")
        for period in periods
    ]
    return (
        annual_maxima.groupBy(*CELL_KEY)
        .agg(
            count("*").cast("int").alias("years"),
            mean.alias("mean_maximum"),
            *return_levels,
        )
        .filter(col("years") >= 2)
    )


def _frequency_factor(period: int) -> float:
    """Return the Gumbel return level for ``period``, in standard deviations above the mean."""
    return -math.sqrt(6) / math.pi * (EULER_GAMMA + math.log(-math.log(1 - 1 / period)))
