"""Incrementally maintained heat-wave alerts that support arbitrarily late temperature data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff

from cropsky.functions.coordinates import grid_box
from cropsky.operators.grids import deduplicate_readings
from cropsky.operators.indicators import HI35, filter_qualifying_readings
from cropsky.schemas import CELL_KEY
from cropsky.sources.stored import SpatialBucketSpec, StoredTable

MIN_WAVE_DAYS = 3

_RUN_SCHEMA = (
    "lat double, lon double, start_date date, end_date date, days int, peak_tmax double"
)


class HeatWaveAlertTable:
    """A heat-wave alert table stored in a work directory.

    The state table holds each cell's runs of consecutive hot days, including short runs, since a
    late reading may merge them into a heat wave. A run can span any date boundary, so both tables
    are partitioned by location only, and a batch rewrites the partitions in which it has hot days.
    Runs never shrink, so a partition with alerts never becomes empty.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        buckets = SpatialBucketSpec(grid_box(), 16)
        self._runs = StoredTable(
            spark, f"{work_dir}/hot_runs", _RUN_SCHEMA, places=buckets
        )
        self._alerts = StoredTable(
            spark, f"{work_dir}/alerts", _RUN_SCHEMA, self._runs.partitions
        )

    def read(self) -> DataFrame:
        """Return one alert per cell and heat wave, including ongoing heat waves."""
        return self._alerts.read()

    def add_batch(self, readings: DataFrame, batch_id: int) -> None:
        """Update the runs and alerts from a batch of readings. Replaying a day has no effect."""
        hot_readings = filter_qualifying_readings(readings, HI35)
        hot_days = deduplicate_readings(hot_readings).select(
            *CELL_KEY,
            col("date").alias("start_date"),
            col("date").alias("end_date"),
            col("value").alias("peak_tmax"),
        )
        label = f"batch{batch_id}"
        self._runs.expire()
        self._alerts.expire()
        existing_runs = self._runs.read_partitions_of(hot_readings).drop("days")
        self._runs.replace_partitions(
            merge_runs(existing_runs.unionByName(hot_days)), label
        )
        heat_waves = self._runs.read_write(label).filter(col("days") >= MIN_WAVE_DAYS)
        self._alerts.replace_partitions(heat_waves, label)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent date ranges within each cell (gaps and islands)."""
    window = Window.partitionBy(*CELL_KEY).orderBy("start_date", "end_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("after_break", datediff("start_date", prev_max_end) > 1)
        .withColumn("run", count_if("after_break").over(window))
        .groupBy(*CELL_KEY, "run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            (datediff(F.max("end_date"), F.min("start_date")) + 1).alias("days"),
            F.max("peak_tmax").alias("peak_tmax"),
        )
        .drop("run")
    )
