"""Reports on field-level risks not captured by the nine standard indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropsky.operators.agronomy import (
    exceedance_curves,
    false_springs,
    moisture_deficits,
    workable_days,
)
from cropsky.operators.indicators import (
    SHARE_INDICATORS,
    STRESS_CODES,
    compute_daily_indicators,
)
from cropsky.operators.masks import Mask
from cropsky.operators.plots import compute_regional_yields, with_season_sums
from cropsky.plans.common import read_mask, read_rings, read_seasons
from cropsky.schemas import REGION_KEY, TEMPERATURES
from cropsky.sources.inputs import read_grids, read_table
from cropsky.workspace import materialize


def soil_moisture_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily soil moisture deficit, which unlike a dry spell reflects heat."""
    return moisture_deficits(read_grids(spark, data_dir), read_mask(spark, data_dir))


def false_spring_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region hit by frost after growth began, when damage is greatest."""
    return false_springs(
        read_grids(spark, data_dir, TEMPERATURES), read_mask(spark, data_dir)
    )


def field_work_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per region and month that are dry and warm enough to sow, harvest and haul."""
    readings = read_grids(spark, data_dir, ["tmax", "precip"])
    return workable_days(readings, read_mask(spark, data_dir))


def heat_threshold_curve(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = range(25, 46)
) -> DataFrame:
    """Compute each region's annual heat exposure per threshold, for calibrating crop thresholds."""
    readings = read_grids(spark, data_dir, ["tmax"])
    return exceedance_curves(readings, read_mask(spark, data_dir), thresholds)


def region_yield_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join regional mean yields with season indicators to assess how well they explain yield."""
    rings = read_rings(spark, data_dir)
    reports = read_table(spark, data_dir, "yield_reports")
    yields = materialize(
        compute_regional_yields(reports, rings, read_seasons(spark, data_dir))
    )
    mask = Mask.of_rings(rings.join(yields, REGION_KEY, "left_semi"))
    stress_indicators = [
        indicator
        for indicator in SHARE_INDICATORS
        if indicator.code in STRESS_CODES.values()
    ]
    indicators = compute_daily_indicators(
        read_grids(spark, data_dir), mask, shares=stress_indicators
    )
    sum_cols = ("heat_days", "frost_days", "precip_total", "dry_days", "flood_days")
    panel = with_season_sums(yields, indicators)
    return panel.select(
        *REGION_KEY, "crop", "harvest_year", "reports", "mean_yield", *sum_cols
    )
