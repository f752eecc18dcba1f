"""Input readers shared by most jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropsky.operators.catalog import Catalog, flatten_catalog, filter_countries
from cropsky.operators.history import get_observed_facts
from cropsky.operators.masks import Mask
from cropsky.operators.regions import get_first_rings
from cropsky.operators.seasons import with_season_weather
from cropsky.sources.inputs import read_grids, read_table
from cropsky.sources.stored import WriteLog, read_published

ADOPTED_RINGS_TABLE = "adopted_rings"


def read_rings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read each region's active polygon ring, preferring boundaries adopted in ``work_dir``."""
    if work_dir and WriteLog(spark, f"{work_dir}/{ADOPTED_RINGS_TABLE}").finished():
        return read_published(spark, f"{work_dir}/{ADOPTED_RINGS_TABLE}")
    return get_first_rings(read_table(spark, data_dir, "region_polygons"))


def read_mask(spark: SparkSession, data_dir: str) -> Mask:
    """Build the mask of all regions, including those not in the crop catalog."""
    return Mask.of_rings(read_rings(spark, data_dir))


def read_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened catalog entries without validating them."""
    return flatten_catalog(read_table(spark, data_dir, "crop_regions"))


def read_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the start and end month of each crop's season."""
    return read_table(spark, data_dir, "crop_seasons")


def read_catalog(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] | None = None,
    work_dir: str | None = None,
) -> Catalog:
    """Read the validated catalog, optionally filtered by country."""
    return Catalog(
        filter_countries(read_catalog_entries(spark, data_dir), countries),
        read_seasons(spark, data_dir),
        filter_countries(read_rings(spark, data_dir, work_dir), countries),
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table written by previous loads."""
    return read_table(spark, data_dir, "weather_history")


def read_observed_facts(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] | None = None,
    gather_by: Sequence[str] = (),
) -> DataFrame:
    """Read the latest observed value of each stored fact, optionally filtered by type."""
    return get_observed_facts(read_history(spark, data_dir), types, gather_by)


def read_plot_season_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yield reports, enriched with the weather for each plot and season."""
    reports = read_table(spark, data_dir, "yield_reports")
    return with_season_weather(
        reports, read_grids(spark, data_dir), read_seasons(spark, data_dir)
    )
