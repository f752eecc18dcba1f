"""Reports built from the fact table for analysts and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from cropsky.operators.correlation import region_correlations, region_anomalies
from cropsky.operators.indicators import (
    INDICATOR_CODES,
    MEAN_INDICATOR_CODES,
    STRESS_CODES,
)
from cropsky.operators.seasons import (
    compute_running_season_totals,
    compute_season_totals,
)
from cropsky.operators.series import (
    compute_anomalies,
    compute_year_over_year_changes,
    compute_monthly_rollup,
    find_spells,
    pivot_daily_indicators,
    rank_worst_days,
)
from cropsky.plans.common import read_observed_facts, read_seasons
from cropsky.schemas import CATALOG_ENTRY_KEY, SERIES_KEY
from cropsky.settings import REPORT_YEAR
from cropsky.sources.stored import publish
from cropsky.workspace import resolve_job_folder


def season_stress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize heat, frost, dry-spell and flood exposure per crop region and growing season."""
    facts = read_observed_facts(
        spark, data_dir, [*MEAN_INDICATOR_CODES.values(), *STRESS_CODES.values()]
    )
    return compute_season_totals(facts, read_seasons(spark, data_dir))


def season_to_date_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare season-to-date rainfall with the same day of the previous season."""
    precip = read_observed_facts(
        spark, data_dir, [MEAN_INDICATOR_CODES["precip"]], gather_by=CATALOG_ENTRY_KEY
    )
    return compute_running_season_totals(precip, read_seasons(spark, data_dir))


def stress_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days with at least 25% of a crop region under the same stress."""
    return find_spells(
        read_observed_facts(
            spark, data_dir, list(STRESS_CODES.values()), gather_by=SERIES_KEY
        )
    )


def indicator_anomalies(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute daily anomalies for ``year`` against a monthly baseline from earlier years."""
    return compute_anomalies(
        read_observed_facts(spark, data_dir, gather_by=SERIES_KEY), year
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crop region's monthly indicator means with the same month a year earlier."""
    return compute_year_over_year_changes(read_observed_facts(spark, data_dir))


def dashboard_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write monthly summaries per crop and indicator at region, country and world level."""
    summary = compute_monthly_rollup(read_observed_facts(spark, data_dir))
    return publish(summary, f"{resolve_job_folder(spark, work_dir)}/monthly_summary")


def daily_wide_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one row per crop region and day, with the nine indicators pivoted into columns."""
    wide_df = pivot_daily_indicators(
        read_observed_facts(
            spark, data_dir, INDICATOR_CODES, gather_by=CATALOG_ENTRY_KEY
        )
    )
    return publish(wide_df, f"{resolve_job_folder(spark, work_dir)}/daily_wide")


def worst_stress_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten worst region-days per stress indicator, country, crop and year."""
    return rank_worst_days(
        read_observed_facts(spark, data_dir, list(STRESS_CODES.values()))
    )


def region_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate tmax and rainfall anomalies between a country's regions to assess risk spread."""
    facts = read_observed_facts(
        spark, data_dir, [MEAN_INDICATOR_CODES["tmax"], MEAN_INDICATOR_CODES["precip"]]
    )
    return region_correlations(region_anomalies(facts))
