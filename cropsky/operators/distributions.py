"""Distributions of values and weather stress across the cells of regions and countries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    isnull,
    lit,
    month,
    percentile_approx,
    year,
)

from cropsky.operators.grids import observed_cell_days, union_all
from cropsky.operators.indicators import ShareIndicator
from cropsky.operators.masks import Mask
from cropsky.schemas import CELL_KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / accuracy.
QUANTILE_SKETCH_ACCURACY = 1000


def estimate_yearly_quantiles(
    readings: DataFrame, mask: Mask, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of cell values per area, variable and year using mergeable sketches."""
    estimates = percentile_approx(
        "value", list(quantiles.values()), QUANTILE_SKETCH_ACCURACY
    )
    return (
        mask.attach(observed_cell_days(mask.clip(readings), gather=True))
        .groupBy(*mask.keys, "variable", year("date").alias("year"))
        .agg(
            count("*").alias("cell_days"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def count_distinct_stressed_cells(
    readings: DataFrame, mask: Mask, indicators: Sequence[ShareIndicator]
) -> DataFrame:
    """Count the distinct cells in each area that met a single-day condition, by month and year.

    Yearly totals have a null ``month``. Each cell's matches in a year are reduced to a 12-bit
    month bitmask before the shuffle, which makes the exact count as cheap as a sketch.
    """
    stressed_readings = union_all(
        readings.filter(
            (col("variable") == indicator.variable) & indicator.condition(col("value"))
        ).withColumn("type", lit(indicator.code))
        for indicator in indicators
    )
    month_bit = call_function("shiftleft", lit(1), month("date"))
    cell_years = (
        mask.clip(stressed_readings)
        .groupBy(*CELL_KEY, "type", year("date").alias("year"))
        .agg(bit_or(month_bit).alias("months"))
    )
    return (
        mask.attach(cell_years)
        .withColumn("month", explode(lit([None, *range(1, 13)])))
        .filter(isnull("month") | (getbit("months", "month") == 1))
        .groupBy(*mask.keys, "type", "year", "month")
        .agg(count("*").alias("cells"))
    )
