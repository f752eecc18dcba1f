"""Operators on daily grids in the normalized schema ``variable, date, lat, lon, value``.

*Readings* may contain duplicates. *Cell-days* have one row per variable, date and cell. In both,
a missing value is null and never NaN.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from cropsky.functions.coordinates import LONGITUDE_RULES, neighbourhood
from cropsky.functions.dates import in_years
from cropsky.functions.facts import nan_to_null, null_to_nan
from cropsky.functions.windows import rolling_sum_by_days
from cropsky.operators.daily import aggregate_day_blocks, explode_blocks
from cropsky.operators.pieces import estimate_task_count
from cropsky.schemas import CELL_KEY, CELL_DAY_KEY, CELL_SERIES_KEY, VARIABLES
from cropsky.workspace import get_shuffle_partitions

# Window lengths, in days, of the rolling precipitation sums.
PRECIP_WINDOW_DAYS = (5, 10, 40)
CELL_DAYS_PER_TASK = 2_000_000
# A task can hold this many times as many cell-days when they are pre-aggregated into blocks.
MIN_PREAGGREGATION_RATIO = 5


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda rows, other: rows.unionByName(other), dfs)


def require_variable(variable: str) -> None:
    """Raise ``ValueError`` if ``variable`` is not a known grid variable."""
    if variable not in VARIABLES:
        raise ValueError(
            f"unknown variable {variable!r}; expected one of {', '.join(VARIABLES)}"
        )


def require_columns(rows: DataFrame, columns: Sequence[str], table_name: str) -> None:
    """Raise ``ValueError`` if ``rows`` is missing any of the required columns."""
    missing_cols = [name for name in columns if name not in rows.columns]
    if missing_cols:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing_cols)}"
        )


def normalize_grid(
    raw_df: DataFrame, variable: str, longitude_rule: str = "wrap"
) -> DataFrame:
    """Convert a batch or streaming ``lat, lon, time, <variable>`` grid to the normalized schema."""
    require_variable(variable)
    require_columns(raw_df, [*CELL_KEY, "time", variable], f"the {variable} grid")
    if longitude_rule not in LONGITUDE_RULES:
        raise ValueError(f"unknown longitude rule {longitude_rule!r}")
    return raw_df.select(
        lit(variable).alias("variable"),
        col("time").cast("date").alias("date"),
        col("lat").cast("double"),
        LONGITUDE_RULES[longitude_rule](col("lon").cast("double")).alias("lon"),
        nan_to_null(col(variable).cast("double")).alias("value"),
    )


def get_source_years(variable: str, years: Iterable[int]) -> list[int]:
    """Return the input years needed for ``years``. Precipitation sums also need the prior year."""
    require_variable(variable)
    year_offsets = (0, 1) if variable == "precip" else (0,)
    return sorted({year - offset for year in years for offset in year_offsets})


def filter_source_years(readings: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter each variable's readings to the years returned by ``get_source_years``."""
    predicate = lit(False)
    for variable in VARIABLES:
        in_source_years = in_years(col("date"), get_source_years(variable, years))
        predicate |= (col("variable") == variable) & in_source_years
    return readings.filter(predicate)


def fill_missing(readings: DataFrame) -> DataFrame:
    """Replace null values with 0 for every variable."""
    return readings.withColumn("value", coalesce("value", lit(0.0)))


def drop_missing(readings: DataFrame) -> DataFrame:
    """Drop rows with a null value."""
    return readings.filter(col("value").isNotNull())


def clamp_precip(readings: DataFrame) -> DataFrame:
    """Clamp negative precipitation to 0. Null values and temperatures are unchanged."""
    is_negative_precip = (col("variable") == "precip") & (col("value") < 0)
    return readings.withColumn(
        "value", when(is_negative_precip, 0.0).otherwise(col("value"))
    )


def pack_cell_blocks(readings: DataFrame) -> DataFrame:
    """Pack each cell's ``value`` into day blocks: NaN for a missing value, null for no row."""
    nan_encoded = readings.withColumn("value", null_to_nan(col("value")))
    return aggregate_day_blocks(
        nan_encoded, ["variable", *CELL_KEY], {"value": "min(value)"}
    )


def deduplicate_readings(readings: DataFrame, gather: bool = False) -> DataFrame:
    """Deduplicate readings to one row per cell-day, keeping the minimum value.

    ``gather`` adds the ``neighbourhood`` column and repartitions by it, for windows over
    ``CELL_SERIES_KEY`` and for daily sums by region.
    """
    nan_encoded = readings.withColumn("value", null_to_nan(col("value")))
    daily_df = _aggregate_cell_days(
        nan_encoded, ["variable", *CELL_KEY], {"value": "min(value)"}, gather
    )
    extra_cols = ["neighbourhood"] if gather else []
    return daily_df.select(
        *CELL_DAY_KEY, nan_to_null(col("value")).alias("value"), *extra_cols
    )


def _aggregate_cell_days(
    readings: DataFrame,
    series_key: Sequence[str],
    values: Mapping[str, str],
    gather: bool,
) -> DataFrame:
    """Aggregate ``values`` per cell series and date, repartitioning by neighbourhood if ``gather``.

    Rows are pre-aggregated into blocks before repartitioning only if the blocks fit in the tasks
    that read and merge them. Those tasks are sized by bytes, and a reading can take less than one
    byte on disk.
    """
    if not gather:
        return explode_blocks(
            aggregate_day_blocks(readings, series_key, values), list(values)
        )
    spark = readings.sparkSession
    row_counts = [
        count for _, count in readings.groupBy(spark_partition_id()).count().collect()
    ]
    if (
        max([*row_counts, sum(row_counts) / get_shuffle_partitions(spark)])
        <= MIN_PREAGGREGATION_RATIO * CELL_DAYS_PER_TASK
    ):
        return explode_cell_blocks(
            aggregate_day_blocks(readings, series_key, values),
            list(values),
            sum(row_counts),
        )
    blocks = aggregate_day_blocks(
        _repartition_by_neighbourhood(readings, sum(row_counts)),
        [*series_key, "neighbourhood"],
        values,
    )
    return explode_blocks(blocks, list(values))


def estimate_cell_day_partitions(spark: SparkSession, cell_days: int) -> int:
    """Estimate the number of partitions needed for the given number of cell-days."""
    # With a single partition, Spark would run all downstream steps in that one task as well.
    return max(estimate_task_count(spark, cell_days, CELL_DAYS_PER_TASK), 2)


def _repartition_by_neighbourhood(cells: DataFrame, cell_days: int) -> DataFrame:
    num_partitions = estimate_cell_day_partitions(cells.sparkSession, cell_days)
    return cells.withColumn("neighbourhood", neighbourhood()).repartition(
        num_partitions, "neighbourhood"
    )


def explode_cell_blocks(
    blocks: DataFrame, array_cols: Sequence[str], cell_days: int | None
) -> DataFrame:
    """Explode cell blocks into daily rows.

    If ``cell_days``, an upper bound on the exploded row count, is given, the blocks are first
    repartitioned by ``neighbourhood``. The bound determines the partition count, because a block's
    size in bytes is a poor predictor of the memory that its exploded rows need.
    """
    if cell_days is not None:
        blocks = _repartition_by_neighbourhood(blocks, cell_days)
    return explode_blocks(blocks, array_cols)


def filled_cell_days(readings: DataFrame, gather: bool = False) -> DataFrame:
    """Return cell-days with missing values and negative precipitation set to 0."""
    return deduplicate_readings(clamp_precip(fill_missing(readings)), gather)


def observed_cell_days(readings: DataFrame, gather: bool = False) -> DataFrame:
    """Return cell-days with a non-null value, with negative precipitation clamped to 0."""
    return deduplicate_readings(clamp_precip(drop_missing(readings)), gather)


def pivot_variables(
    readings: DataFrame, variables: Sequence[str], gather: bool = False
) -> DataFrame:
    """Pivot to one column per variable, with one row per cell and date that has any value.

    A single aggregation both deduplicates and combines the grids, so no join is needed.
    """
    pivot_cols = {
        name: when(col("variable") == name, col("value")) for name in variables
    }
    aggregates = {name: f"min({name})" for name in variables}
    daily_df = _aggregate_cell_days(
        readings.withColumns(pivot_cols), CELL_KEY, aggregates, gather
    )
    return daily_df.select(*daily_df.drop(*variables).columns, *variables)


def with_precip_sums(
    readings: DataFrame,
    window_days: Sequence[int] = PRECIP_WINDOW_DAYS,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return each cell-day's cleaned ``precip`` and rolling ``sum_<days>`` columns.

    A sum is null if any day in its window has no row. The ``years`` filter is applied after
    summing, so that windows at the start of a year include days from the previous year.
    """
    in_input_range = in_years(col("date"), years, max(window_days) - 1)
    value = col("value")
    rolling_sums = (
        rolling_sum_by_days(value, CELL_SERIES_KEY, days).alias(f"sum_{days}")
        for days in window_days
    )
    return (
        filled_cell_days(
            readings.filter((col("variable") == "precip") & in_input_range), gather=True
        )
        .select(*CELL_KEY, "date", value.alias("precip"), *rolling_sums)
        .filter(in_years(col("date"), years))
    )
