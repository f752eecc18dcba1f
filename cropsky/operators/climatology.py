"""Monthly, annual and multi-year weather statistics for grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    month,
    pmod,
    sequence,
    struct,
    when,
    year,
)

from cropsky.functions.coordinates import area_weight
from cropsky.functions.dates import (
    to_northern_season_date,
    noleap_day_of_year,
    day_of_month_bit,
    month_start,
)
from cropsky.functions.windows import previous_day_value, cumulative_window
from cropsky.operators.grids import (
    clamp_precip,
    drop_missing,
    observed_cell_days,
    pivot_variables,
)
from cropsky.operators.indicators import FRI0
from cropsky.schemas import CELL_KEY, CELL_SERIES_KEY, VARIABLES

DRY_DAY_THRESHOLD_MM = 1.0
DAYS_PER_YEAR = 365


def monthly_box_stats(readings: DataFrame) -> DataFrame:
    """Compute each variable's monthly area-weighted mean, min and max per one-degree box."""
    cell_stats = (
        observed_cell_days(readings)
        .groupBy("variable", month_start("date").alias("month"), *CELL_KEY)
        .agg(
            count("*").alias("days"),
            F.sum("value").alias("total"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    box_cols = [floor(name).cast("int").alias(f"box_{name}") for name in CELL_KEY]
    weight = area_weight(col("lat"))
    return cell_stats.groupBy("variable", "month", *box_cols).agg(
        count("*").alias("cells"),
        F.sum("days").alias("cell_days"),
        (F.sum(weight * col("total")) / F.sum(weight * col("days"))).alias(
            "mean_value"
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def annual_extremes(readings: DataFrame) -> DataFrame:
    """Find the hottest day, coldest night, wettest day and longest dry spell per cell and year."""
    cell_year_key = [*CELL_SERIES_KEY, "year"]
    daily_df = pivot_variables(
        clamp_precip(drop_missing(readings)), VARIABLES, gather=True
    )
    is_dry = col("precip") < DRY_DAY_THRESHOLD_MM
    is_spell_start = is_dry & ~coalesce(
        previous_day_value(is_dry, cell_year_key), lit(False)
    )
    spell_start_date = F.max(when(col("opens_run"), col("date"))).over(
        cumulative_window(cell_year_key)
    )
    spell_length = when(is_dry, datediff("date", spell_start_date) + 1).when(~is_dry, 0)

    def first_date_of_min(value: Column) -> Column:
        return F.min(when(value.isNotNull(), struct(value, "date")))["date"]

    return (
        daily_df.withColumn("year", year("date"))
        .withColumn("opens_run", is_spell_start)
        .withColumn("dry_run", spell_length)
        .groupBy(*cell_year_key)
        .agg(
            F.max("tmax").alias("max_tmax"),
            first_date_of_min(-col("tmax")).alias("hottest_date"),
            F.min("tmin").alias("min_tmin"),
            first_date_of_min(col("tmin")).alias("coldest_date"),
            F.max("precip").alias("max_precip"),
            first_date_of_min(-col("precip")).alias("wettest_date"),
            F.max("dry_run").alias("longest_dry_run"),
        )
        .drop("neighbourhood")
    )


def frost_free_periods(readings: DataFrame) -> DataFrame:
    """Compute the frost-free period per cell and year.

    The period lies between the last frost before midsummer and the first frost after it. In the
    southern hemisphere, a year runs from the previous July through June.
    """
    frost_date = when(FRI0.condition(col("value")), col("date"))
    monthly_frosts = (
        drop_missing(readings.filter(col("variable") == FRI0.variable))
        .groupBy(*CELL_KEY, month_start("date").alias("month"))
        .agg(
            bit_count(bit_or(day_of_month_bit("date"))).alias("days"),
            F.min(frost_date).alias("earliest"),
            F.max(frost_date).alias("latest"),
        )
    )
    northern_date = to_northern_season_date(col("month"), col("lat"))
    is_before_midsummer = month(northern_date) <= 6
    return (
        monthly_frosts.groupBy(*CELL_KEY, year(northern_date).alias("year"))
        .agg(
            F.sum("days").cast("int").alias("days"),
            F.max(when(is_before_midsummer, col("latest"))).alias("last_frost"),
            F.min(when(~is_before_midsummer, col("earliest"))).alias("first_frost"),
        )
        .withColumn("frost_free_days", datediff("first_frost", "last_frost") - 1)
    )


def daily_normals(readings: DataFrame, days_each_side: int = 7) -> DataFrame:
    """Compute the multi-year mean over a centred window per variable, cell and day of year.

    Each day's total is exploded across its window within the cell's existing partition, so the
    exploded rows are never shuffled.
    """
    series_key = ["variable", *CELL_SERIES_KEY]
    daily_totals = (
        observed_cell_days(readings, gather=True)
        .select(*series_key, noleap_day_of_year(col("date")).alias("day"), "value")
        .dropna(subset="day")
        .groupBy(*series_key, "day")
        .agg(count("*").alias("samples"), F.sum("value").alias("total"))
    )
    day_offsets = explode(sequence(lit(-days_each_side), lit(days_each_side)))
    day_of_year = pmod(col("day") + col("shift") - 1, DAYS_PER_YEAR) + 1
    return (
        daily_totals.withColumn("shift", day_offsets)
        .groupBy(*series_key, day_of_year.alias("day_of_year"))
        .agg(
            F.sum("samples").cast("int").alias("samples"),
            (F.sum("total") / F.sum("samples")).alias("normal"),
        )
        .drop("neighbourhood")
    )
