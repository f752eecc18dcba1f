"""Aggregate to one row per series and day with reduced shuffle volume.

Few rows share a day, so a plain ``groupBy`` would shuffle nearly all of them, each with its full
key. Instead, the days of a series are pivoted into *blocks* before the shuffle and exploded after
it. Map-side aggregation still combines any number of duplicates of a day. Repartitioning the
blocks before exploding them is far cheaper than the shuffle that a window over the daily rows
would otherwise add.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    get,
    pmod,
    posexplode,
    unix_date,
)

DAYS_PER_BLOCK = 16


def aggregate_day_blocks(
    df: DataFrame, series_key: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one row per series and block, with an array of daily values per aggregate.

    ``first_day`` is the start of the block, in days since the Unix epoch.

    Args:
        aggregates: Maps each output column to its SQL aggregate function call.
    """
    epoch_day = unix_date("date")
    slot = pmod(epoch_day, DAYS_PER_BLOCK)
    slot_aggregates = {
        name: agg_sql + " FILTER (WHERE slot = {slot})"
        for name, agg_sql in aggregates.items()
    }
    return merge_blocks(
        df.withColumns({"first_day": epoch_day - slot, "slot": slot}),
        series_key,
        slot_aggregates,
    )


def merge_blocks(
    blocks: DataFrame, series_key: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Merge the rows of each series and ``first_day`` into one block, aggregating per day.

    Args:
        aggregates: Maps each output array to the SQL aggregate for its element at ``{slot}``.
    """

    def build_array(template: str) -> Column:
        elements = (template.format(slot=slot) for slot in range(DAYS_PER_BLOCK))
        return expr(f"array({', '.join(elements)})")

    array_cols = (
        build_array(template).alias(name) for name, template in aggregates.items()
    )
    return blocks.groupBy(*series_key, "first_day").agg(*array_cols)


def explode_blocks(blocks: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Explode blocks into one row per ``date``, dropping days that are null in every array."""
    first_array, *other_arrays = array_cols
    passthrough_cols = [name for name in blocks.columns if name != first_array]
    date = date_from_unix_date(col("first_day") + col("slot"))
    return (
        blocks.select(
            *passthrough_cols, posexplode(first_array).alias("slot", first_array)
        )
        .withColumns(
            {"date": date, **{name: get(name, "slot") for name in other_arrays}}
        )
        .filter(coalesce(*array_cols).isNotNull())
        .drop("first_day", "slot")
    )
