"""Fact table audits: load history, value changes and missing data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cropsky.functions.dates import in_years
from cropsky.operators.catalog import filter_countries
from cropsky.operators.history import (
    as_of,
    get_observed_facts,
    find_superseded_rows,
    summarize_runs,
    build_value_versions,
    join_forecasts_to_observations,
)
from cropsky.operators.indicators import INDICATOR_CODES
from cropsky.operators.series import compute_forecast_errors, find_date_gaps, reconcile
from cropsky.plans.common import read_history, read_observed_facts
from cropsky.plans.runs import crop_weather_facts
from cropsky.schemas import SERIES_KEY
from cropsky.settings import REPORT_RUN, RunSettings
from cropsky.sources.stored import publish
from cropsky.workspace import resolve_job_folder

BACKTEST_TIMESTAMP = datetime(2024, 7, 5)


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that cleanup would delete and their replacements, for review or archiving."""
    return find_superseded_rows(read_history(spark, data_dir))


def history_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = BACKTEST_TIMESTAMP
) -> DataFrame:
    """Return a snapshot of the facts as of ``moment``, including forecasts, for backtesting."""
    return as_of(read_history(spark, data_dir), moment)


def fact_revision_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the load history to one version per change in a fact's value, and publish it."""
    versions = build_value_versions(read_history(spark, data_dir))
    return publish(versions, f"{resolve_job_folder(spark, work_dir)}/fact_versions")


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run to detect duplicate loads, incomplete rows and superseded rows."""
    return summarize_runs(read_history(spark, data_dir))


def history_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges within each stored series, for backfilling."""
    return find_date_gaps(
        read_observed_facts(spark, data_dir, INDICATOR_CODES, gather_by=SERIES_KEY)
    )


def history_reconcile(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_RUN
) -> DataFrame:
    """Recompute the run's target years and count mismatches with the stored facts per series."""
    history = read_history(spark, data_dir).filter(
        in_years(col("date"), settings.target_years)
    )
    stored_facts = get_observed_facts(filter_countries(history, settings.countries))
    return reconcile(stored_facts, crop_weather_facts(spark, data_dir, settings))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the stored forecasts against later observations."""
    return compute_forecast_errors(
        join_forecasts_to_observations(read_history(spark, data_dir))
    )
