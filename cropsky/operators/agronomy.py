"""Agronomic risk indicators accumulated per cell over the growing year."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    month,
    sort_array,
    struct,
    when,
    year,
)

from cropsky.functions.dates import to_northern_season_date, month_start
from cropsky.functions.evaporation import potential_evapotranspiration
from cropsky.functions.windows import cumulative_window, rolling_sum_by_days
from cropsky.operators.grids import (
    clamp_precip,
    drop_missing,
    observed_cell_days,
    pivot_variables,
)
from cropsky.operators.indicators import FRI0
from cropsky.operators.masks import Mask
from cropsky.schemas import CELL_KEY, CELL_SERIES_KEY, TEMPERATURES, VARIABLES
from cropsky.workspace import register_pickle_by_value

# Base for growing degree days (GDD), in degrees Celsius. Plants break dormancy above this mean.
BASE_TEMPERATURE = 5.0

_CELL_YEAR_KEYS = [*CELL_SERIES_KEY, "year"]


def _pivot_complete_days(
    readings: DataFrame, mask: Mask, variables: tuple[str, ...]
) -> DataFrame:
    """Pivot the masked readings to one column per variable, dropping incomplete cell-days."""
    observed = clamp_precip(drop_missing(mask.clip(readings)))
    return pivot_variables(observed, variables, gather=True).dropna(subset=variables)


def moisture_deficits(
    readings: DataFrame,
    mask: Mask,
    capacity_mm: float = 150.0,
    critical_mm: float = 75.0,
) -> DataFrame:
    """Compute the mean soil moisture deficit and share of stressed cells per area and date.

    Each cell uses the bucket model in ``simulate_water_balance``, starting at full capacity and
    carrying its state across years. Days with a missing variable are skipped.
    """
    if not 0 <= critical_mm < capacity_mm:
        raise ValueError(
            "the critical deficit must be at least 0 and below the capacity"
        )
    register_pickle_by_value()

    @arrow_udf("array<double>")
    def deficit_udf(demand_series: pa.Array, precip_series: pa.Array) -> pa.Array:
        return simulate_water_balance(
            demand_series, precip_series, capacity_mm, critical_mm
        )

    demand = potential_evapotranspiration(*map(col, ("tmax", "tmin", "lat", "date")))
    # The collected list is bounded: each cell has at most one element per date.
    daily_series = sort_array(
        collect_list(struct("date", demand.alias("demand"), "precip"))
    )
    cell_days = (
        _pivot_complete_days(readings, mask, VARIABLES)
        .groupBy(*CELL_SERIES_KEY)
        .agg(*(daily_series[name].alias(name) for name in ("date", "demand", "precip")))
        .withColumn("deficit", deficit_udf("demand", "precip"))
        .select(*CELL_KEY, inline(arrays_zip("date", "demand", "deficit")))
    )
    return (
        mask.attach(cell_days)
        .groupBy(*mask.keys, "date")
        .agg(
            count("*").alias("cells"),
            avg("demand").alias("evapotranspiration"),
            avg("deficit").alias("deficit"),
            avg((col("deficit") > critical_mm).cast("int")).alias("stressed_share"),
        )
    )


def simulate_water_balance(
    demand_series: pa.ListArray,
    precip_series: pa.ListArray,
    capacity_mm: float,
    critical_mm: float,
) -> pa.ListArray:
    """Compute each cell's end-of-day soil moisture deficits, vectorised across cells.

    Uptake equals demand up to the critical deficit, then falls linearly to zero at full depletion
    (FAO Irrigation and Drainage Paper 56, equations 84 to 86). Precipitation in excess of the soil
    capacity is lost as runoff.
    """
    lengths = demand_series.value_lengths().to_numpy()
    offsets = np.r_[0, np.cumsum(lengths)]
    demand = demand_series.flatten().to_numpy()
    precip = precip_series.flatten().to_numpy()
    deficits = np.zeros(len(demand))
    for step in range(lengths.max(initial=0)):
        idx = offsets[:-1][lengths > step] + step
        previous = deficits[idx - 1] if step else 0.0
        uptake = (
            np.minimum((capacity_mm - previous) / (capacity_mm - critical_mm), 1)
            * demand[idx]
        )
        deficits[idx] = np.clip(previous + uptake - precip[idx], 0, capacity_mm)
    return pa.ListArray.from_arrays(offsets, deficits)


def false_springs(
    readings: DataFrame, mask: Mask, degree_days: float = 150.0
) -> DataFrame:
    """Count cells with frost before midsummer after ``degree_days`` GDD, per area and year."""
    season_date = to_northern_season_date(col("date"), col("lat"))
    daily_gdd = greatest((col("tmax") + col("tmin")) / 2 - BASE_TEMPERATURE, lit(0))
    is_growing = col("warmth_so_far") - daily_gdd >= degree_days
    late_frost_tmin = when(is_growing & FRI0.condition(col("tmin")), col("tmin"))
    cell_years = (
        _pivot_complete_days(
            readings.filter(month(season_date) <= 6), mask, TEMPERATURES
        )
        .withColumn("year", year(season_date))
        .withColumn(
            "warmth_so_far", F.sum(daily_gdd).over(cumulative_window(_CELL_YEAR_KEYS))
        )
        .groupBy(*_CELL_YEAR_KEYS)
        .agg(F.min(late_frost_tmin).alias("coldest"))
    )
    return (
        mask.attach(cell_years)
        .groupBy(*mask.keys, "year")
        .agg(
            count("*").alias("cells"),
            count("coldest").alias("hit_cells"),
            (count("coldest") / count("*")).alias("share"),
            F.min("coldest").alias("coldest_tmin"),
        )
    )


def workable_days(
    readings: DataFrame,
    mask: Mask,
    daily_limit_mm: float = 5.0,
    three_day_limit_mm: float = 15.0,
) -> DataFrame:
    """Count days suitable for fieldwork per area and month, weighted by share of workable cells.

    A cell is workable when tmax is above freezing and its daily and three-day precipitation are
    below the limits. ``days`` counts the dates on which at least one cell can be evaluated.
    """
    cell_days = (
        _pivot_complete_days(readings, mask, ("tmax", "precip"))
        .withColumn("recent", rolling_sum_by_days(col("precip"), CELL_SERIES_KEY, 3))
        .dropna(subset="recent")
    )
    is_dry = (col("precip") < daily_limit_mm) & (col("recent") < three_day_limit_mm)
    return (
        mask.attach(cell_days)
        .groupBy(*mask.keys, "date")
        .agg(avg((is_dry & (col("tmax") > 0)).cast("int")).alias("share"))
        .groupBy(*mask.keys, month_start("date").alias("month"))
        .agg(
            count("*").cast("int").alias("days"), F.sum("share").alias("workable_days")
        )
    )


def exceedance_curves(
    readings: DataFrame, mask: Mask, thresholds: Sequence[int]
) -> DataFrame:
    """Compute the share of cell-days with tmax above each integer threshold, per area and year.

    All thresholds are evaluated from a single histogram, so adding more needs no extra scan.
    """
    max_exceeded = ceil("value") - 1
    lowest, highest = min(thresholds), max(thresholds)
    bucket = least(greatest(max_exceeded, lit(lowest - 1)), lit(highest)).alias("level")
    daily_tmax = observed_cell_days(
        mask.clip(readings.filter(col("variable") == "tmax"))
    )
    histogram = (
        mask.attach(daily_tmax)
        .groupBy(*mask.keys, year("date").alias("year"), bucket)
        .agg(count("*").alias("cell_days"))
    )
    num_above = F.sum(
        when(col("level") >= col("threshold"), col("cell_days")).otherwise(0)
    )
    return (
        histogram.withColumn("threshold", explode(lit(sorted(set(thresholds)))))
        .groupBy(*mask.keys, "year", "threshold")
        .agg(
            num_above.alias("cell_days"),
            (num_above / F.sum("cell_days")).alias("share"),
        )
    )
