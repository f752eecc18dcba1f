"""Growing-season weather aggregates for crop regions and individual plots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    explode,
    lit,
    month,
    sequence,
    try_divide,
    when,
)

from cropsky.functions.coordinates import nearest_lattice_line
from cropsky.functions.dates import (
    day_of_month_bit,
    harvest_year,
    month_start,
    season_start,
)
from cropsky.functions.windows import cumulative_window
from cropsky.operators.catalog import filter_to_seasons
from cropsky.operators.grids import observed_cell_days
from cropsky.operators.indicators import FRI0, HI35, STRESS_CODES
from cropsky.operators.joins import salted_lookup_join
from cropsky.schemas import CELL_KEY, CATALOG_ENTRY_KEY, VARIABLES

PLOT_SEASON_KEY = ["cell_lat", "cell_lon", "crop", "harvest_year"]
# Maps each season total column to the code of the indicator it sums.
SEASON_SUM_CODES = {
    "precip_total": "PRCP",
    **{f"{kind}_days": code for kind, code in STRESS_CODES.items()},
}


def compute_season_totals(facts: DataFrame, seasons: DataFrame) -> DataFrame:
    """Aggregate temperature, precipitation and stress shares per catalog entry and harvest year.

    Temperatures are averaged; precipitation and stress shares are summed.
    """

    def value_for_type(code: str) -> Column:
        return when(col("type") == code, col("value"))

    mean_codes = {"mean_tmax": "TMAX", "mean_tmin": "TMIN"}
    monthly_totals = facts.groupBy(
        *CATALOG_ENTRY_KEY, month_start("date").alias("month")
    ).agg(
        bit_count(bit_or(day_of_month_bit("date"))).alias("days"),
        *(
            F.sum(value_for_type(code)).alias(name)
            for name, code in (mean_codes | SEASON_SUM_CODES).items()
        ),
        *(
            count(value_for_type(code)).alias(f"{name}_facts")
            for name, code in mean_codes.items()
        ),
    )
    return (
        filter_to_seasons(monthly_totals.withColumnRenamed("month", "date"), seasons)
        .groupBy(*CATALOG_ENTRY_KEY, "harvest_year")
        .agg(
            F.sum("days").cast("int").alias("days"),
            *(
                try_divide(F.sum(name), F.sum(f"{name}_facts")).alias(name)
                for name in mean_codes
            ),
            *(F.sum(name).alias(name) for name in SEASON_SUM_CODES),
        )
    )


def compute_running_season_totals(facts: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute season-to-date totals, with the previous season's total for the same season day.

    ``facts`` must contain a single indicator type.
    """
    season_to_date_window = cumulative_window([*CATALOG_ENTRY_KEY, "harvest_year"])
    previous_season_window = (
        Window.partitionBy(*CATALOG_ENTRY_KEY, "season_day")
        .orderBy("harvest_year")
        .rangeBetween(-1, -1)
    )
    start_date = season_start(col("harvest_year"), col("start_month"), col("end_month"))
    return (
        filter_to_seasons(facts, seasons)
        .select(
            *CATALOG_ENTRY_KEY,
            "date",
            "harvest_year",
            (datediff("date", start_date) + 1).alias("season_day"),
            count("*").over(season_to_date_window).cast("int").alias("days_counted"),
            F.sum("value").over(season_to_date_window).alias("total"),
        )
        .withColumn("previous_total", F.max("total").over(previous_season_window))
    )


def compute_cell_season_weather(readings: DataFrame, seasons: DataFrame) -> DataFrame:
    """Aggregate weather per cell, crop and harvest year.

    Returns heat days, frost days, total precipitation and each variable's count of days with data.
    """

    def count_days(condition: Column) -> Column:
        return F.sum(condition.cast("int"))

    value_cols = {
        name: when(col("variable") == name, col("value")) for name in VARIABLES
    }
    aggregations = {
        "heat_days": count_days(HI35.condition(value_cols["tmax"])),
        "frost_days": count_days(FRI0.condition(value_cols["tmin"])),
        "precip_total": F.sum(value_cols["precip"]),
        **{f"{name}_days": count(value_cols[name]) for name in VARIABLES},
    }
    # Seasons are whole months, so pre-aggregate by month to sum each day once, not once per crop.
    monthly_totals = (
        observed_cell_days(readings)
        .groupBy(*CELL_KEY, month_start("date").alias("date"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )
    crop_months = seasons.withColumn("month", explode(sequence(lit(1), lit(12))))
    harvest_year_col = harvest_year(col("date"), col("start_month"), col("end_month"))
    return (
        monthly_totals.join(crop_months, month("date") == col("month"))
        .withColumn("harvest_year", harvest_year_col)
        .dropna(subset="harvest_year")
        .withColumnsRenamed({"lat": "cell_lat", "lon": "cell_lon"})
        .groupBy(*PLOT_SEASON_KEY)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .withColumns(
            {name: col(name).cast("int") for name in ("heat_days", "frost_days")}
        )
    )


def with_season_weather(
    reports: DataFrame, readings: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Deduplicate harvest reports and join the season weather of each plot's nearest grid point."""
    snapped_lon = nearest_lattice_line(col("lon"))
    plots = reports.distinct().withColumns(
        {
            "cell_lat": nearest_lattice_line(col("lat")),
            "cell_lon": when(snapped_lon == 180, -180.0).otherwise(snapped_lon),
        }
    )
    return salted_lookup_join(
        plots,
        compute_cell_season_weather(readings, seasons),
        PLOT_SEASON_KEY,
        "report_id",
        "left",
    )
