"""Daily indicators by region or growing area, over all years of the grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cropsky.operators.indicators import (
    INDICATOR_VARIABLES,
    SHARE_INDICATORS,
    ShareIndicator,
    compute_daily_indicators,
    compute_exceedance_ratios,
)
from cropsky.operators.masks import Mask
from cropsky.operators.spans import compute_interior_spans, remove_span_overlaps
from cropsky.plans.common import read_catalog, read_mask
from cropsky.schemas import REGION_KEY, VARIABLES
from cropsky.sources.inputs import read_grids

INDICATOR_COLUMNS = [*REGION_KEY, "date", "type", "value"]

EXTRA_SHARES = (
    ShareIndicator("ice_day", "tmax", lambda tmax: tmax < 0),
    ShareIndicator("warm_night", "tmin", lambda tmin: tmin > 20),
    ShareIndicator("heavy_rain", "precip", lambda precip: precip > 25),
)


def compute_region_measures(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = VARIABLES,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Compute daily indicators per mapped region, with their ``cells`` and ``points`` counts."""
    readings = read_grids(spark, data_dir, variables)
    return compute_daily_indicators(
        readings, read_mask(spark, data_dir), variables, years
    )


def region_indicators(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Compute the daily indicators of the given variables per mapped region, in long format."""
    return compute_region_measures(spark, data_dir, variables).select(
        *INDICATOR_COLUMNS
    )


def max_temp_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily mean maximum temperature and its three heat shares."""
    return region_indicators(spark, data_dir, ["tmax"])


def min_temp_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily mean minimum temperature and its frost share."""
    return region_indicators(spark, data_dir, ["tmin"])


def precip_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily mean precipitation and its dry-spell and flood shares."""
    return region_indicators(spark, data_dir, ["precip"])


def observed_cell_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine indicators over non-null cells only, so missing data does not bias them."""
    readings = read_grids(spark, data_dir)
    mask = read_mask(spark, data_dir)
    indicators = compute_daily_indicators(
        readings, mask, skip_missing=True, share_of_observed=True
    )
    return indicators.select(*INDICATOR_COLUMNS, "cells")


def custom_exceedance_ratios(
    spark: SparkSession, data_dir: str, shares: Sequence[ShareIndicator] = EXTRA_SHARES
) -> DataFrame:
    """Compute daily area shares for custom conditions, filling missing days with 0."""
    readings = read_grids(spark, data_dir, sorted({share.variable for share in shares}))
    return compute_exceedance_ratios(readings, read_mask(spark, data_dir), shares)


def national_crop_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine indicators per country and crop, counting overlapping areas once."""
    area_key = ["location", "crop"]
    catalog = read_catalog(spark, data_dir)
    mask = Mask(
        remove_span_overlaps(
            catalog.with_crops(compute_interior_spans(catalog.rings)), area_key
        ),
        area_key,
    )
    indicators = compute_daily_indicators(read_grids(spark, data_dir), mask)
    return indicators.select(*area_key, "date", "type", "value", "points")


def longitude_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regional cell counts and mean tmax under longitude wrapping and the legacy shift."""
    mask = read_mask(spark, data_dir)

    def compute_tmax_means(longitude_rule: str, prefix: str) -> DataFrame:
        readings = read_grids(spark, data_dir, ["tmax"], longitude_rule)
        means = compute_daily_indicators(readings, mask, ["tmax"], shares=()).drop(
            "type", "points"
        )
        return means.withColumnsRenamed(
            {"cells": f"{prefix}_cells", "value": f"{prefix}_tmax"}
        )

    return (
        compute_tmax_means("wrap", "wrap")
        .join(compute_tmax_means("abs_shift", "legacy"), [*REGION_KEY, "date"], "full")
        .fillna(0, ["wrap_cells", "legacy_cells"])
        .select(
            *REGION_KEY,
            "date",
            "wrap_cells",
            "legacy_cells",
            "wrap_tmax",
            "legacy_tmax",
        )
    )


def compute_single_indicator(
    spark: SparkSession, data_dir: str, code: str
) -> DataFrame:
    """Compute one indicator per mapped region, skipping unrelated variables and shares."""
    if code not in INDICATOR_VARIABLES:
        raise ValueError(f"unknown indicator {code!r}")
    variables = [INDICATOR_VARIABLES[code]]
    shares = [share for share in SHARE_INDICATORS if share.code == code]
    readings = read_grids(spark, data_dir, variables)
    mask = read_mask(spark, data_dir)
    indicators = compute_daily_indicators(readings, mask, variables, shares=shares)
    return indicators.filter(col("type") == code).select(*INDICATOR_COLUMNS)


def tmax_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean daily maximum temperature."""
    return compute_single_indicator(spark, data_dir, "TMAX")


def heat_hi33(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region above 33 degrees."""
    return compute_single_indicator(spark, data_dir, "HI33")


def heat_hi35(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region above 35 degrees."""
    return compute_single_indicator(spark, data_dir, "HI35")


def heat_hi40(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region above 40 degrees."""
    return compute_single_indicator(spark, data_dir, "HI40")


def tmin_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean daily minimum temperature."""
    return compute_single_indicator(spark, data_dir, "TMIN")


def frost_fri0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region below freezing."""
    return compute_single_indicator(spark, data_dir, "FRI0")


def precip_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean daily precipitation."""
    return compute_single_indicator(spark, data_dir, "PRCP")


def dry_pl40(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region with under 40 mm of rain in 40 days."""
    return compute_single_indicator(spark, data_dir, "PL40")


def flood_pg100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region with over 100 mm of rain in 10 days."""
    return compute_single_indicator(spark, data_dir, "PG100")
