"""Incremental loading of export files, with each file parsed and stored exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from cropsky.schemas import FACT_COLUMNS, FACT_SCHEMA
from cropsky.sources.export_lines import parse_lines, read_lines
from cropsky.sources.landing import stage_files
from cropsky.sources.quarantine import REJECTED_LINES_SCHEMA, Quarantine
from cropsky.sources.stored import StoredTable
from cropsky.workspace import new_scratch_path, scratch_scope, session_setting

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_NUM_PARTITION_KINDS = 3
_FILE_COLUMNS = ["file_id", "file_name"]
_SCHEMA = f"kind string, {REJECTED_LINES_SCHEMA}, {FACT_SCHEMA}"


class LoadedLinesTable:
    """Table of accepted export lines, stored in a work folder.

    Each load commits its accepted lines, rejected lines and file manifest as three partitions of
    one atomic write, so a file is marked as loaded if and only if its lines are stored.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        partitions = {"kind": col("kind")}
        self._table = StoredTable(
            spark, f"{work_dir}/loaded_lines", _SCHEMA, partitions
        )
        self.rejected = Quarantine(
            spark, f"{work_dir}/rejected_lines", REJECTED_LINES_SCHEMA
        )

    def loads(self) -> list[str]:
        """Return the labels of the committed loads, oldest first."""
        return self._table.log.labels()

    def read(self, load_label: str | None = None) -> DataFrame:
        """Read the accepted lines of one load or all loads, with ``file_id`` and ``line_no``."""
        df = self._table.read_write(load_label) if load_label else self._table.read()
        return df.filter("kind = 'accepted'").select(
            "file_id", "line_no", *FACT_COLUMNS
        )

    @scratch_scope()
    def add(self, files_df: DataFrame) -> None:
        """Load files given as ``file_id, file_name, content``, skipping those already loaded."""
        spark = files_df.sparkSession
        loaded_df = self._table.read().filter("kind = 'file'").select(*_FILE_COLUMNS)
        new_files_df = files_df.join(loaded_df, _FILE_COLUMNS, "left_anti")
        staging_dir = new_scratch_path(spark)
        stage_files(new_files_df, staging_dir)
        line_status = when(isnull("reason"), "accepted").otherwise("rejected")
        lines_df = parse_lines(read_lines(spark, staging_dir)).withColumn(
            "kind", line_status
        )
        manifest_df = new_files_df.select(*_FILE_COLUMNS, lit("file").alias("kind"))
        output_df = lines_df.unionByName(manifest_df, allowMissingColumns=True)
        # Allow a concurrent writer per partition, or each task would sort all its rows by kind.
        with session_setting(spark, MAX_FILE_WRITERS_SETTING, _NUM_PARTITION_KINDS + 1):
            self._table.append(output_df, f"load{len(self.loads()) + 1}")
        self.rejected.add(self._table.read().filter("kind = 'rejected'"))
