"""Agricultural climate metrics computed directly from the weather grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropsky.operators.climatology import (
    annual_extremes,
    daily_normals,
    frost_free_periods,
    monthly_box_stats,
)
from cropsky.operators.distributions import (
    count_distinct_stressed_cells,
    estimate_yearly_quantiles,
)
from cropsky.operators.exposure import (
    compute_heating_cooling_degree_days,
    compute_hot_dry_shares,
    compute_growing_degree_days,
    compute_percentile_heat_shares,
)
from cropsky.operators.indicators import FRI0, HI35
from cropsky.operators.masks import Mask
from cropsky.operators.patches import find_droughts, find_hot_patches
from cropsky.operators.spans import compute_interior_spans, remove_span_overlaps
from cropsky.plans.common import (
    read_catalog,
    read_mask,
    read_plot_season_weather,
    read_rings,
    read_seasons,
)
from cropsky.schemas import TEMPERATURES
from cropsky.settings import REPORT_YEAR
from cropsky.sources.inputs import read_grids
from cropsky.sources.stored import publish
from cropsky.workspace import resolve_job_folder


def growing_degree_days(
    spark: SparkSession, data_dir: str, countries: Sequence[str] | None = None
) -> DataFrame:
    """Compute growing degree days over each crop's season to track crop development."""
    readings = read_grids(spark, data_dir, TEMPERATURES)
    catalog = read_catalog(spark, data_dir, countries)
    return compute_growing_degree_days(readings, catalog, read_seasons(spark, data_dir))


def heating_cooling_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly heating and cooling degree days per region, for energy demand models."""
    readings = read_grids(spark, data_dir, TEMPERATURES)
    return compute_heating_cooling_degree_days(readings, read_mask(spark, data_dir))


def compound_hot_dry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region that is both hot and dry on the same day.

    The overlap cannot be derived from the separate hot and dry shares.
    """
    readings = read_grids(spark, data_dir, ["tmax", "precip"])
    return compute_hot_dry_shares(readings, read_mask(spark, data_dir))


def percentile_heat_share(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the share of each region's cells that exceed their local 90th percentile of tmax."""
    readings = read_grids(spark, data_dir, ["tmax"])
    return compute_percentile_heat_shares(readings, read_mask(spark, data_dir), year)


def monthly_coarse_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily grids to monthly means at one-degree resolution, for maps."""
    return monthly_box_stats(read_grids(spark, data_dir))


def cell_annual_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hottest day, coldest night, wettest day and longest dry spell per cell and year."""
    return annual_extremes(read_grids(spark, data_dir))


def frost_free_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's last spring frost, first autumn frost and the days between them."""
    return frost_free_periods(read_grids(spark, data_dir, ["tmin"]))


def cell_daily_normals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish smoothed climate normals per cell and day of year, the baseline for anomaly maps."""
    normals = daily_normals(read_grids(spark, data_dir))
    return publish(normals, f"{resolve_job_folder(spark, work_dir)}/daily_normals")


def plot_season_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported plot's heat days, frost days and precipitation for its crop season."""
    return read_plot_season_weather(spark, data_dir).select(
        "report_id", "cell_lat", "cell_lon", "heat_days", "frost_days", "precip_total"
    )


def heat_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's hot cells into connected components.

    This distinguishes a heat dome from scattered hot spots.
    """
    return find_hot_patches(read_grids(spark, data_dir, ["tmax"]))


def drought_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spatiotemporal drought events, with their duration, footprint and peak extent."""
    return find_droughts(read_grids(spark, data_dir, ["precip"]))


def region_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of cell values per region, for choosing stress thresholds."""
    return estimate_yearly_quantiles(
        read_grids(spark, data_dir), read_mask(spark, data_dir)
    )


def stressed_area_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cells with heat or frost per country, by month and year."""
    country_key = ["location"]
    mask = Mask(
        remove_span_overlaps(
            compute_interior_spans(read_rings(spark, data_dir)), country_key
        ),
        country_key,
    )
    return count_distinct_stressed_cells(
        read_grids(spark, data_dir, TEMPERATURES), mask, [HI35, FRI0]
    )
