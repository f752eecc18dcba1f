"""The standardized precipitation index (McKee et al. 1993), with Thom's gamma estimator."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    log,
    month,
    pandas_udf,
    sqrt,
    when,
)

from cropsky.functions.windows import rolling_sum_by_days
from cropsky.schemas import REGION_KEY
from cropsky.workspace import register_pickle_by_value

INDEX_LIMIT = 3.0
MIN_LOG_SPREAD = 1e-6


def trailing_totals(daily_means: DataFrame, window_days: int = 40) -> DataFrame:
    """Compute each region's trailing rainfall ``total``, dropping incomplete windows."""
    total = rolling_sum_by_days(col("value"), REGION_KEY, window_days).alias("total")
    totals = daily_means.select(
        *REGION_KEY, "date", month("date").alias("month"), total
    )
    return totals.dropna(subset="total")


def fit_gamma(totals: DataFrame, min_positive: int = 30) -> DataFrame:
    """Fit a gamma distribution to the positive totals per region and calendar month.

    ``zero_share`` is the fraction of zero totals. ``shape`` and ``scale`` are null if the positive
    totals are too few or nearly constant.
    """
    positive = when(col("total") > 0, col("total"))
    log_spread = log(avg(positive)) - avg(log(positive))
    can_fit = (count(positive) >= min_positive) & (log_spread >= MIN_LOG_SPREAD)
    shape = when(can_fit, (1 + sqrt(1 + 4 * log_spread / 3)) / (4 * log_spread))
    return totals.groupBy(*REGION_KEY, "month").agg(
        count("*").alias("totals"),
        (count_if(positive.isNull()) / count("*")).alias("zero_share"),
        shape.alias("shape"),
        (avg(positive) / shape).alias("scale"),
    )


def standardize(totals: DataFrame, fits: DataFrame) -> DataFrame:
    """Add ``spi``, the normal quantile of each total's fitted CDF value. Null without a fit."""
    register_pickle_by_value()

    @pandas_udf("double")
    def spi_udf(
        zero_share: pd.Series, shape: pd.Series, scaled_total: pd.Series
    ) -> pd.Series:
        cdf = zero_share + (1 - zero_share) * gamma_cdf(
            shape.to_numpy(), scaled_total.to_numpy()
        )
        return pd.Series(_clipped_normal_quantile(cdf.to_numpy()))

    spi = spi_udf("zero_share", "shape", col("total") / col("scale")).alias("spi")
    return totals.join(fits, [*REGION_KEY, "month"]).select(
        *REGION_KEY, "date", "total", spi
    )


def gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the unit-scale gamma CDF at ``x`` using its power series."""
    # Cap x: beyond this the CDF is within 1e-12 of 1, and the first term could underflow.
    x = np.minimum(x, shape + 8 * np.sqrt(shape) + 30)
    with np.errstate(divide="ignore"):
        term = np.exp(
            shape * np.log(x) - x - np.array([math.lgamma(a + 1) for a in shape])
        )
    total, step = term.copy(), 0
    unconverged = np.flatnonzero(term > 0)
    while unconverged.size:
        step += 1
        term[unconverged] *= x[unconverged] / (shape[unconverged] + step)
        total[unconverged] += term[unconverged]
        unconverged = unconverged[term[unconverged] > 1e-15 * total[unconverged]]
    return total


def _clipped_normal_quantile(probability: np.ndarray) -> np.ndarray:
    """Interpolate the inverse normal CDF to within 1e-6, clipped to +/- ``INDEX_LIMIT``."""
    quantiles = np.linspace(-INDEX_LIMIT, INDEX_LIMIT, 4001)
    return np.interp(probability, list(map(NormalDist().cdf, quantiles)), quantiles)
