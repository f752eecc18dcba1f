"""Model jobs that fit a model, persist it and return its estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date

from cropsky.models.analogs import find_analog_years, build_monthly_profiles
from cropsky.models.bias import apply_corrections, fit_corrections
from cropsky.models.cell_fits import fit_annual_cycles, rainfall_return_levels
from cropsky.models.next_day import forecast_frost, forecast_regional_tmax
from cropsky.models.outlook import stress_outlook
from cropsky.models.patterns import compute_leading_modes
from cropsky.models.precip_index import fit_gamma, standardize, trailing_totals
from cropsky.models.yields import predict_yields
from cropsky.models.zones import assign_zones, zone_centres
from cropsky.operators.history import (
    get_issued_forecasts,
    join_forecasts_to_observations,
)
from cropsky.operators.indicators import (
    MEAN_INDICATOR_CODES,
    STRESS_CODES,
    compute_daily_indicators,
)
from cropsky.plans.common import (
    read_history,
    read_mask,
    read_observed_facts,
    read_plot_season_weather,
    read_seasons,
)
from cropsky.schemas import TEMPERATURES
from cropsky.settings import REPORT_YEAR
from cropsky.sources.inputs import read_grids
from cropsky.sources.stored import publish
from cropsky.workspace import resolve_job_folder, materialize


def yield_stress_model(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    work_dir: str | None = None,
) -> DataFrame:
    """Train a yield model on earlier seasons' weather and predict the yields for ``year``."""
    model_dir = f"{resolve_job_folder(spark, work_dir)}/yield_model"
    return predict_yields(read_plot_season_weather(spark, data_dir), year, model_dir)


def tmax_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    work_dir: str | None = None,
) -> DataFrame:
    """Train a next-day model of each region's mean tmax and backtest it on ``year``."""
    model_dir = f"{resolve_job_folder(spark, work_dir)}/tmax_model"
    return forecast_regional_tmax(
        _compute_daily_means(spark, data_dir, ["tmax"]), year, model_dir
    )


def frost_risk_model(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    work_dir: str | None = None,
) -> DataFrame:
    """Train a model of each cell's next-night frost probability and backtest it on ``year``."""
    model_dir = f"{resolve_job_folder(spark, work_dir)}/frost_model"
    return forecast_frost(read_grids(spark, data_dir, ["tmin"]), year, model_dir)


def forecast_bias_correction(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    work_dir: str | None = None,
) -> DataFrame:
    """Bias-correct stored temperature forecasts from ``year`` on, using earlier forecast errors."""
    temperature_codes = [MEAN_INDICATOR_CODES[variable] for variable in TEMPERATURES]
    history = read_history(spark, data_dir).filter(col("type").isin(temperature_codes))
    is_training = col("date") < make_date(lit(year), lit(1), lit(1))
    fitted = fit_corrections(
        join_forecasts_to_observations(history.filter(is_training))
    )
    corrections = publish(
        fitted, f"{resolve_job_folder(spark, work_dir)}/forecast_corrections"
    )
    return apply_corrections(
        get_issued_forecasts(history.filter(~is_training)), corrections
    )


def climate_zones(
    spark: SparkSession, data_dir: str, zones: int = 5, work_dir: str | None = None
) -> DataFrame:
    """Cluster grid cells into climate zones, as an alternative to administrative regions."""
    assignments = assign_zones(read_grids(spark, data_dir), zones)
    publish(
        zone_centres(assignments), f"{resolve_job_folder(spark, work_dir)}/zone_centres"
    )
    return assignments


def seasonal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the annual cycle of each cell's maximum and minimum temperature."""
    return fit_annual_cycles(read_grids(spark, data_dir, TEMPERATURES))


def flood_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's 10-year and 50-year return levels of 10-day rainfall."""
    return rainfall_return_levels(read_grids(spark, data_dir, ["precip"]))


def temperature_patterns(
    spark: SparkSession, data_dir: str, modes: int = 3
) -> DataFrame:
    """Compute the leading spatial modes of temperature anomalies, showing which areas covary."""
    return compute_leading_modes(read_grids(spark, data_dir, ["tmax"]), modes)


def standardized_precip_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each region's 40-day Standardized Precipitation Index, comparable across climates."""
    totals = materialize(
        trailing_totals(_compute_daily_means(spark, data_dir, ["precip"]))
    )
    gamma_fits = publish(
        fit_gamma(totals), f"{resolve_job_folder(spark, work_dir)}/rainfall_fits"
    )
    return standardize(totals, gamma_fits)


def analog_year_search(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find the three earlier region-years, from any region, closest to each region's ``year``."""
    return find_analog_years(
        build_monthly_profiles(
            _compute_daily_means(spark, data_dir, ["tmax", "precip"])
        ),
        year,
    )


def season_stress_outlook(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Project each stress indicator's total at harvest from the midpoint of the year's season."""
    facts = read_observed_facts(spark, data_dir, list(STRESS_CODES.values()))
    return stress_outlook(facts, read_seasons(spark, data_dir), year)


def _compute_daily_means(
    spark: SparkSession, data_dir: str, variables: list[str]
) -> DataFrame:
    readings = read_grids(spark, data_dir, variables)
    return compute_daily_indicators(
        readings, read_mask(spark, data_dir), variables, shares=()
    )
