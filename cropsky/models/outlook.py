"""Mid-season forecast of a crop's cumulative stress exposure at harvest.

Exposure is the sum of daily shares. The forecast is the exposure to date plus an estimate for the
second half of the season. That estimate blends the series' own history with an all-region baseline
for the same months (Buehlmann's credibility model). The mean share is square-root transformed to
stabilise its variance, so that variance can be pooled across low- and high-stress regions.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    last_day,
    least,
    lit,
    month,
    sequence,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from cropsky.functions.dates import season_end, season_start
from cropsky.operators.catalog import filter_to_seasons
from cropsky.schemas import SERIES_KEY
from cropsky.workspace import materialize

# Minimum fraction of second-half days with facts for a past season to count as history.
MIN_COVERAGE = 0.7


def stress_outlook(
    facts: DataFrame, seasons: DataFrame, year: int, confidence: float = 0.8
) -> DataFrame:
    """Forecast ``low``, ``expected`` and ``high`` exposure for each series with first-half facts.

    If the variance cannot be estimated, the interval spans the full feasible range. ``realised``
    is the observed season total so far, for backtesting; no other column uses the season's data
    after ``as_of``.
    """
    baselines = materialize(_second_half_baselines(facts, seasons, year))
    history = _join_season_history(_split_season_halves(facts, seasons), year)
    series = materialize(history.join(baselines, ["crop", "type"], "left"))

    num_seasons = col("earlier_seasons")
    prior = col("usual_root")
    # Floor the variance: sampling noise alone gives the square root of a day count a variance of
    # 1/4, even if the few observed seasons happen to be nearly identical.
    within_var = greatest("within", 0.25 / col("days_left"))
    between_var = col("between")
    credibility = num_seasons * between_var / (num_seasons * between_var + within_var)
    estimate = coalesce(prior + credibility * (col("root") - prior), "root", prior)
    margin = _student_quantile(confidence) * sqrt(
        within_var + (1 - credibility) * between_var
    )

    def project_exposure(sqrt_share: Column, fallback: Column) -> Column:
        clamped = least(greatest(coalesce(sqrt_share, fallback), lit(0)), lit(1))
        return col("exposure_to_date") + clamped * clamped * col("days_left")

    return (
        series.dropna(subset="exposure_to_date")
        .join(materialize(_variance_components(series)), "type")
        .select(
            *SERIES_KEY,
            lit(year).alias("harvest_year"),
            "as_of",
            "days_left",
            "earlier_seasons",
            "exposure_to_date",
            project_exposure(estimate - margin, lit(0)).alias("low"),
            project_exposure(estimate, col("root_to_date")).alias("expected"),
            project_exposure(estimate + margin, lit(1)).alias("high"),
            "realised",
        )
    )


def _season_midpoint(harvest_year: Column) -> dict[str, Column]:
    """Return ``as_of``, the last day of the season's first half, and the ``days_left`` after it."""
    start = season_start(harvest_year, col("start_month"), col("end_month"))
    end = season_end(harvest_year, col("end_month"))
    days_left = floor((datediff(end, start) + 1) / 2).cast("int")
    return {"as_of": date_sub(end, days_left), "days_left": days_left}


def _sqrt_of_mean(shares: Column | str) -> Column:
    return sqrt(greatest(avg(shares), lit(0)))


def _second_half_baselines(
    facts: DataFrame, seasons: DataFrame, year: int
) -> DataFrame:
    """Compute the historical all-region baseline for the remaining days, per crop and type."""
    monthly_means = facts.groupBy("type", last_day("date").alias("month_end")).agg(
        avg("value").alias("mean")
    )
    dates = sequence(date_add("as_of", 1), date_add("as_of", "days_left"))
    remaining = seasons.withColumns(_season_midpoint(lit(year))).withColumn(
        "date", explode(dates)
    )
    return (
        monthly_means.join(remaining, month("month_end") == month("date"))
        .filter(col("month_end") <= col("as_of"))
        .groupBy("crop", "type")
        .agg(_sqrt_of_mean("mean").alias("usual_root"))
    )


def _split_season_halves(facts: DataFrame, seasons: DataFrame) -> DataFrame:
    """Aggregate the facts before and after the season midpoint, per series and harvest year."""
    is_early = col("date") <= col("as_of")
    early = when(is_early, col("value"))
    late = when(~is_early, col("value"))
    return (
        filter_to_seasons(facts, seasons)
        .withColumns(_season_midpoint(col("harvest_year")))
        .groupBy(*SERIES_KEY, "harvest_year", "as_of", "days_left")
        .agg(
            F.sum(early).alias("exposure_to_date"),
            _sqrt_of_mean(early).alias("root_to_date"),
            F.sum("value").alias("realised"),
            count(late).alias("late_days"),
            _sqrt_of_mean(late).alias("late_root"),
        )
    )


def _join_season_history(halves: DataFrame, year: int) -> DataFrame:
    """Combine each series' ``year`` season with second-half statistics from earlier seasons."""
    harvest_year = col("harvest_year")
    is_eligible = (harvest_year < year) & (
        col("late_days") >= MIN_COVERAGE * col("days_left")
    )
    historical_root = when(is_eligible, col("late_root"))
    current_cols = (
        "as_of",
        "days_left",
        "exposure_to_date",
        "root_to_date",
        "realised",
    )
    return halves.groupBy(*SERIES_KEY).agg(
        *(
            F.max(when(harvest_year == year, col(name))).alias(name)
            for name in current_cols
        ),
        count(historical_root).cast("int").alias("earlier_seasons"),
        avg(historical_root).alias("root"),
        var_samp(historical_root).alias("root_variance"),
    )


def _variance_components(series: DataFrame) -> DataFrame:
    """Estimate the ``within``-series (year-to-year) and ``between``-series variance per type."""
    num_seasons = col("earlier_seasons")
    dof = when(num_seasons > 1, num_seasons - 1)
    within_var = F.sum(dof * col("root_variance")) / F.sum(dof)
    observed_var = avg((col("root") - col("usual_root")) ** 2)
    between_var = observed_var - within_var * avg(try_divide(lit(1), num_seasons))
    return series.groupBy("type").agg(
        F.sum(dof).alias("freedom"),
        within_var.alias("within"),
        when(between_var < 0, 0.0).otherwise(between_var).alias("between"),
    )


def _student_quantile(confidence: float) -> Column:
    """Approximate the two-sided Student's t critical value to first order in 1 / ``freedom``.

    This widens the interval when the variance is estimated from few seasons.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return z + (z**3 + z) / (4 * col("freedom"))
