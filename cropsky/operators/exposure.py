"""Regional exposure metrics that combine two grids or several years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    month,
    row_number,
    when,
)

from cropsky.functions.coordinates import area_weight
from cropsky.functions.dates import month_start
from cropsky.functions.windows import cumulative_window
from cropsky.operators.catalog import Catalog, filter_to_seasons
from cropsky.operators.grids import (
    estimate_cell_day_partitions,
    clamp_precip,
    drop_missing,
    fill_missing,
    observed_cell_days,
    pivot_variables,
)
from cropsky.operators.indicators import HI35, PL40
from cropsky.operators.masks import Mask
from cropsky.schemas import (
    CELL_KEY,
    CELL_SERIES_KEY,
    CATALOG_ENTRY_KEY,
    REGION_KEY,
    TEMPERATURES,
)

# In degrees Celsius: the crop growth range, and the base for heating and cooling degree days.
GROWTH_FLOOR, GROWTH_CEILING = 10.0, 30.0
DEGREE_DAY_BASE_TEMPERATURE = 18.0


def _get_temperature_pairs(readings: DataFrame, mask: Mask) -> DataFrame:
    """Return each area's cell-days that have both ``tmax`` and ``tmin``."""
    temperatures = pivot_variables(
        drop_missing(mask.clip(readings)), TEMPERATURES, gather=True
    )
    return mask.attach(temperatures.dropna(subset=TEMPERATURES))


def compute_growing_degree_days(
    readings: DataFrame, catalog: Catalog, seasons: DataFrame
) -> DataFrame:
    """Compute daily and cumulative growing degree days over each catalog entry's season."""

    def clamp_temperature(col_name: str) -> Column:
        return least(greatest(col_name, lit(GROWTH_FLOOR)), lit(GROWTH_CEILING))

    daily_gdd = (
        _get_temperature_pairs(readings, Mask.of_rings(catalog.rings))
        .groupBy(*REGION_KEY, "date")
        .agg(
            avg(
                (clamp_temperature("tmax") + clamp_temperature("tmin")) / 2
                - GROWTH_FLOOR
            ).alias("gdd")
        )
    )
    season_window = cumulative_window([*REGION_KEY, "crop", "harvest_year"])
    crop_gdd = filter_to_seasons(catalog.with_crops(daily_gdd), seasons)
    cumulative_gdd = crop_gdd.withColumn("season_gdd", F.sum("gdd").over(season_window))
    entry_gdd = catalog.fan_out(cumulative_gdd, [*REGION_KEY, "crop"])
    return entry_gdd.select(
        *CATALOG_ENTRY_KEY, "date", "harvest_year", "gdd", "season_gdd"
    )


def compute_heating_cooling_degree_days(readings: DataFrame, mask: Mask) -> DataFrame:
    """Compute monthly heating and cooling degree days per area, weighted by cell area."""
    degrees_above_base = (col("tmax") + col("tmin")) / 2 - DEGREE_DAY_BASE_TEMPERATURE
    weight = area_weight(col("lat"))

    def weighted_mean(degrees: Column) -> Column:
        return F.sum(weight * greatest(degrees, lit(0.0))) / F.sum(weight)

    return (
        _get_temperature_pairs(readings, mask)
        .groupBy(*mask.keys, "date")
        .agg(
            weighted_mean(-degrees_above_base).alias("hdd"),
            weighted_mean(degrees_above_base).alias("cdd"),
        )
        .groupBy(*mask.keys, month_start("date").alias("month"))
        .agg(
            count("*").cast("int").alias("days"),
            F.sum("hdd").alias("hdd"),
            F.sum("cdd").alias("cdd"),
        )
    )


def compute_hot_dry_shares(readings: DataFrame, mask: Mask) -> DataFrame:
    """Compute the daily share of each area that is hot, in a dry spell, and both at once."""
    cleaned = clamp_precip(fill_missing(mask.clip(readings)))
    flagged = pivot_variables(cleaned, ["tmax", "precip"], gather=True).select(
        *CELL_KEY,
        "neighbourhood",
        "date",
        HI35.is_met(col("tmax")).alias("hot"),
        PL40.is_met(col("precip")).alias("dry"),
    )
    conditions = {
        "hot": col("hot"),
        "dry": col("dry"),
        "hot_dry": col("hot") & col("dry"),
    }
    area_day_key = [*mask.keys, "date"]
    # Pre-aggregate by neighbourhood without a shuffle; final partitions scale with the grid size.
    return (
        mask.attach(flagged)
        .groupBy("neighbourhood", *area_day_key, "points")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .repartition(
            estimate_cell_day_partitions(readings.sparkSession, readings.count()),
            *area_day_key,
        )
        .groupBy(*area_day_key)
        .agg(
            *(
                (F.sum(name) / F.max("points")).alias(f"{name}_share")
                for name in conditions
            )
        )
    )


def compute_percentile_heat_shares(
    readings: DataFrame,
    mask: Mask,
    year: int,
    percentile: int = 90,
    min_baseline: int = 20,
) -> DataFrame:
    """Compute the share of cells above their baseline percentile per area and date of ``year``.

    A cell's baseline is its ``tmax`` values for the same calendar month in earlier years, so it
    holds at most 31 values per year.
    """
    tmax_readings = readings.filter(
        (col("variable") == "tmax") & (F.year("date") <= year)
    )
    is_baseline = F.year("date") < year
    rank_window = Window.partitionBy(*CELL_SERIES_KEY, "month").orderBy(
        desc("is_baseline"), "value"
    )
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_percentile = col("is_baseline") & (
        col("rank") * 100 >= col("baseline") * percentile
    )
    with_thresholds = (
        observed_cell_days(mask.clip(tmax_readings), gather=True)
        .withColumns({"month": month("date"), "is_baseline": is_baseline})
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "baseline": count_if("is_baseline").over(month_window),
            }
        )
        .withColumn(
            "threshold",
            F.min(when(reaches_percentile, col("value"))).over(month_window),
        )
        .filter(~col("is_baseline") & (col("baseline") >= min_baseline))
    )
    return (
        mask.attach(with_thresholds)
        .groupBy(*mask.keys, "date")
        .agg(
            count("*").alias("cells"),
            count_if(col("value") > col("threshold")).alias("hot_cells"),
        )
        .withColumn("share", col("hot_cells") / col("cells"))
    )
