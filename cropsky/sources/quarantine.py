"""Tables of rejected records and data quality findings."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cropsky.sources.stored import StoredTable, publish

logger = logging.getLogger(__name__)

REJECTED_FILES_SCHEMA = "file_id bigint, file_name string, reason string"
REJECTED_LINES_SCHEMA = (
    "file_id bigint, file_name string, line_no bigint, line string, reason string"
)


class Quarantine:
    """Table of rejected records and their reasons. Reloading a file does not add duplicates."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._table = StoredTable(spark, folder, schema)

    def add(self, validated_df: DataFrame) -> None:
        """Append the rows with a non-null ``reason``, skipping files already in quarantine."""
        file_key = ["file_id", "file_name"]
        known_files_df = self.read().select(*file_key).distinct()
        rejected_df, observation = _observe_row_count(
            validated_df.dropna(subset="reason").join(known_files_df, file_key, "anti")
        )
        self._table.append(rejected_df)
        _warn_if_nonempty(observation, "rejects were set aside", self._table.log.folder)

    def read(self) -> DataFrame:
        """Read all quarantined records."""
        return self._table.read()


def report_findings(findings_df: DataFrame, folder: str, description: str) -> int:
    """Replace the stored findings, log a warning if there are any, and return the row count."""
    findings_df, observation = _observe_row_count(findings_df)
    publish(findings_df, folder)
    return _warn_if_nonempty(observation, description, folder)


def report_rejected_files(validated_df: DataFrame, folder: str) -> None:
    """Pass the files with a non-null ``reason`` to ``report_findings``, for jobs that skip them."""
    rejected_df = validated_df.dropna(subset="reason").select(
        "file_id", "file_name", "reason"
    )
    report_findings(rejected_df, folder, "files were rejected")


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def _warn_if_nonempty(observation: Observation, description: str, folder: str) -> int:
    count = observation.get["rows"]
    if count:
        logger.warning("%d %s; see %s", count, description, folder)
    return count
