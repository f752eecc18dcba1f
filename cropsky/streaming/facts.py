"""Incrementally maintained fact tables for streaming rows and export files.

Each batch is merged into the month and location partitions it touches. Conflicts are resolved by a
deterministic ordering, so the merges are idempotent and independent of batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, struct

from cropsky.functions.dates import month_key
from cropsky.functions.facts import is_forecast
from cropsky.operators.history import forecast_rows, get_latest_rows
from cropsky.operators.pieces import aggregate_by_key
from cropsky.schemas import FACT_COLUMNS, FACT_SCHEMA, HISTORY_SCHEMA, NO_FILE_ID
from cropsky.sources.export_lines import parse_lines
from cropsky.sources.fact_table import monthly_table
from cropsky.sources.quarantine import REJECTED_LINES_SCHEMA, Quarantine
from cropsky.workspace import materialize


class RetainedHistoryTable:
    """A fact table that retains only the latest row per fact, plus the forecasts."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self._table = monthly_table(
            spark, f"{work_dir}/retained_history", HISTORY_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the currently retained rows."""
        return self._table.read()

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge loaded rows and delete those they supersede. Repeated ids are deduplicated."""
        label = f"batch{batch_id}"
        if not self._table.log.has(label):
            self._table.expire()
            candidates = self._table.read_partitions_of(batch_df).unionByName(batch_df)
            observed = get_latest_rows(candidates).filter(~is_forecast())
            forecasts = aggregate_by_key(
                forecast_rows(candidates), [month_key("date")], {}
            )
            self._table.replace_partitions(
                observed.unionByName(forecasts), label, gathered=True
            )


class CurrentFactsTable:
    """A table with one current row per fact, upserted from export files."""

    def __init__(self, spark: SparkSession, work_dir: str):
        schema = f"{FACT_SCHEMA}, file_id bigint"
        self._table = monthly_table(spark, f"{work_dir}/current_facts", schema)
        self.rejected = Quarantine(
            spark, f"{work_dir}/rejected_lines", REJECTED_LINES_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with its source ``file_id``, if any."""
        return self._table.read()

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table with the latest row per fact, unless it has already been written."""
        if not self._table.log.finished():
            null_file_id = lit(None).cast("bigint")
            latest = get_latest_rows(history).withColumn("file_id", null_file_id)
            self._table.replace(latest, "history", gathered=True)

    def add_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert lines from complete files, keeping each fact's last line in its latest file."""
        self._table.expire()
        parsed = materialize(parse_lines(lines))
        self.rejected.add(parsed)
        valid = parsed.filter(isnull("reason")).select(
            *FACT_COLUMNS, "file_id", "line_no"
        )
        updates = get_latest_rows(valid, order=struct("file_id", "line_no")).drop(
            "line_no"
        )
        candidates = self._table.read_partitions_of(valid).unionByName(updates)
        merged = get_latest_rows(candidates, order=coalesce("file_id", lit(NO_FILE_ID)))
        self._table.replace_partitions(merged, f"batch{batch_id}", gathered=True)
