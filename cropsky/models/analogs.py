"""Analog year search: find past region-years with weather similar to a region's target year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    month,
    size,
    sort_array,
    struct,
)

from cropsky.operators.indicators import MEAN_INDICATOR_CODES
from cropsky.operators.nearest import find_nearest_neighbours
from cropsky.schemas import REGION_KEY
from cropsky.workspace import materialize

PROFILE_TYPES = (MEAN_INDICATOR_CODES["tmax"], MEAN_INDICATOR_CODES["precip"])


def build_monthly_profiles(daily_means: DataFrame) -> DataFrame:
    """Build a ``vector`` of monthly tmax and precipitation means per region and complete year."""
    monthly_means = sort_array(collect_list(struct("type", "month", "mean")))
    return (
        daily_means.filter(col("type").isin(*PROFILE_TYPES))
        .groupBy(
            *REGION_KEY,
            F.year("date").alias("year"),
            "type",
            month("date").alias("month"),
        )
        .agg(avg("value").alias("mean"))
        .groupBy(*REGION_KEY, "year")
        .agg(monthly_means["mean"].alias("vector"))
        .filter(size("vector") == 12 * len(PROFILE_TYPES))
    )


def find_analog_years(profiles: DataFrame, year: int, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest earlier-year profiles, from any region, for each one in ``year``."""
    profiles = materialize(profiles)
    queries = profiles.filter(col("year") == year).select(
        struct(*REGION_KEY).alias("id"), "vector"
    )
    analog_id = struct(
        *(col(name).alias(f"analog_{name}") for name in [*REGION_KEY, "year"])
    )
    candidates = profiles.filter(col("year") < year).select(
        analog_id.alias("id"), "vector"
    )
    return find_nearest_neighbours(queries, candidates, k).select(
        "id.*", "rank", "match.*", "distance"
    )
