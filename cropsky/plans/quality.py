"""Data quality reports for the weather grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropsky.functions.dates import in_years
from cropsky.operators.grids import union_all
from cropsky.operators.masks import Mask
from cropsky.operators.neighbours import impute_from_neighbours, find_spatial_outliers
from cropsky.operators.quality import (
    date_gaps,
    monthly_profile,
    present_dates,
    temperature_conflicts,
)
from cropsky.plans.common import read_catalog
from cropsky.schemas import TEMPERATURES, VARIABLES
from cropsky.settings import RECORD_YEARS
from cropsky.sources.inputs import read_grids, read_raw_grid


def date_gap_check(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = RECORD_YEARS,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Check each crop region and year for missing dates or no grid cells, ahead of a load."""
    catalog = read_catalog(spark, data_dir, countries)
    readings = read_grids(spark, data_dir)
    readings = readings.filter(in_years(readings["date"], years))
    return date_gaps(
        present_dates(readings, Mask.of_rings(catalog.rings)), catalog.entries, years
    )


def grid_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw grids by month: duplicates, missing days and values, off-grid cells, ranges."""
    return union_all(
        monthly_profile(read_raw_grid(spark, data_dir, name), name)
        for name in VARIABLES
    )


def temperature_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell-days where tmin exceeds tmax or only one of the two has a value."""
    return temperature_conflicts(read_grids(spark, data_dir, TEMPERATURES))


def spatial_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatial temperature outliers, which could inflate the heat or frost shares."""
    return find_spatial_outliers(read_grids(spark, data_dir, TEMPERATURES))


def missing_cell_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures from neighbouring cells, a better estimate than zero-filling."""
    return impute_from_neighbours(read_grids(spark, data_dir, TEMPERATURES))
