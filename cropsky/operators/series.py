"""Time-series operators on observed facts, with one ``value`` per catalog entry, type and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    isnull,
    lag,
    month,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from cropsky.functions.dates import month_index, month_start
from cropsky.functions.windows import (
    date_window,
    previous_day_value,
    trailing_days_window,
    consecutive_run_id,
)
from cropsky.operators.indicators import INDICATOR_CODES
from cropsky.schemas import CATALOG_ENTRY_KEY, FACT_KEY, REGION_KEY, SERIES_KEY

# Standard deviations below this threshold are treated as zero.
MIN_DEVIATION = 1e-9


def find_date_gaps(facts: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between consecutive facts in each series."""
    return facts.select(
        *SERIES_KEY,
        date_add(lag("date").over(date_window(SERIES_KEY)), 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", lag("date").over(date_window(SERIES_KEY))) - 1).alias("days"),
    ).filter(col("days") > 0)


def find_spells(
    facts: DataFrame, min_share: float = 0.25, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates with values at or above ``min_share``."""
    return (
        facts.filter(col("value") >= min_share)
        .withColumn("run", consecutive_run_id(SERIES_KEY))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.max("value").alias("peak_share"),
            F.min(struct(-col("value"), "date"))["date"].alias("peak_date"),
            F.sum("value").alias("severity"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def compute_anomalies(facts: DataFrame, year: int) -> DataFrame:
    """Compare each fact in ``year`` with its series' baseline: the same month in earlier years."""
    month_window = Window.partitionBy(*SERIES_KEY, "month")
    baseline = when(F.year("date") < year, col("value"))
    anomaly = col("value") - col("normal")
    stddev = col("deviation")
    return (
        facts.withColumn("month", month("date"))
        .select(
            *FACT_KEY,
            "value",
            count(baseline).over(month_window).cast("int").alias("baseline_days"),
            avg(baseline).over(month_window).alias("normal"),
            stddev_samp(baseline).over(month_window).alias("deviation"),
        )
        .filter(F.year("date") == year)
        .withColumns(
            {
                "anomaly": anomaly,
                "z_score": when(stddev >= MIN_DEVIATION, anomaly / stddev),
            }
        )
        .drop("deviation")
    )


def compute_year_over_year_changes(facts: DataFrame) -> DataFrame:
    """Compare each series' monthly mean with that of the same month in the previous year."""
    previous_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("number").rangeBetween(-12, -12)
    )
    return (
        facts.groupBy(*SERIES_KEY, month_start("date").alias("month"))
        .agg(count("*").cast("int").alias("days"), avg("value").alias("mean_value"))
        .withColumn("number", month_index("month"))
        .withColumns(
            {
                "previous_days": F.max("days").over(previous_year_window),
                "previous_mean": F.max("mean_value").over(previous_year_window),
            }
        )
        .withColumn("change", col("mean_value") - col("previous_mean"))
        .drop("number")
    )


def compute_monthly_rollup(facts: DataFrame) -> DataFrame:
    """Roll up monthly statistics per type and crop at the region, country and world ``level``.

    Higher levels are derived from the region aggregates, so each fact is aggregated only once.
    """
    base_keys = ["type", "crop", "month"]
    by_region = facts.withColumn("month", month_start("date")).groupBy(
        *base_keys, *REGION_KEY
    )
    region_stats = by_region.agg(
        count("*").alias("facts"),
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    level = (
        when(isnull("location"), "world")
        .when(isnull("sub_location"), "country")
        .otherwise("region")
    )
    return (
        region_stats.groupingSets(
            [[*base_keys, *REGION_KEY], [*base_keys, "location"], base_keys],
            *base_keys,
            *REGION_KEY,
        )
        .agg(
            F.sum("facts").alias("facts"),
            (F.sum("total") / F.sum("facts")).alias("mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .select(level.alias("level"), "*")
    )


def pivot_daily_indicators(facts: DataFrame) -> DataFrame:
    """Pivot indicators into columns per catalog entry and date, and add lag and rolling metrics."""
    indicator_cols = (
        F.max(when(col("type") == code, col("value"))).alias(code.lower())
        for code in INDICATOR_CODES
    )
    return (
        facts.groupBy(*CATALOG_ENTRY_KEY, "date")
        .agg(*indicator_cols)
        .withColumns(
            {
                "tmax_day_before": previous_day_value("tmax", CATALOG_ENTRY_KEY),
                "tmax_mean_7d": avg("tmax").over(
                    trailing_days_window(CATALOG_ENTRY_KEY, 7)
                ),
                "prcp_sum_30d": F.sum("prcp").over(
                    trailing_days_window(CATALOG_ENTRY_KEY, 30)
                ),
            }
        )
    )


def rank_worst_days(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank and return the ``top_n`` highest positive values per country, crop, type and year.

    Spark applies the limit within each task before the shuffle, so large countries cause no skew.
    """
    group_keys = ["location", "crop", "type", "year"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("value"), "date", "sub_location", "sub_sub_location"
    )
    return (
        facts.filter(col("value") > 0)
        .withColumn("year", F.year("date"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select(
            *group_keys, "rank", "sub_location", "sub_sub_location", "date", "value"
        )
    )


def reconcile(
    stored: DataFrame, computed: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Count the dates per series on which two fact tables match, differ or only one has a value."""

    def select_value_as(facts: DataFrame, name: str) -> DataFrame:
        return facts.select(*FACT_KEY, col("value").alias(name))

    difference = F.abs(col("stored") - col("computed"))
    return (
        select_value_as(stored, "stored")
        .join(select_value_as(computed, "computed"), FACT_KEY, "full")
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(difference <= tolerance).alias("matching"),
            count_if(difference > tolerance).alias("differing"),
            count_if(isnull("computed")).alias("only_stored"),
            count_if(isnull("stored")).alias("only_computed"),
            F.max(difference).alias("max_difference"),
        )
    )


def compute_forecast_errors(verified_forecasts: DataFrame) -> DataFrame:
    """Compute forecast bias, MAE and RMSE per country, type and lead time."""
    error = col("value") - col("observed")
    return verified_forecasts.groupBy("location", "type", "lead_days").agg(
        count("*").alias("pairs"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )
