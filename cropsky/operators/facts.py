"""Convert indicators to facts and prepare them for export and loading into the fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    equal_null,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cropsky.functions.dates import timestamp_literal, truncate_to_seconds
from cropsky.functions.facts import any_null, any_label_too_long, nan_to_null
from cropsky.operators.catalog import Catalog
from cropsky.schemas import EXPORT_KEY, FACT_COLUMNS, FACT_LABELS


def add_run_metadata(indicators: DataFrame, run_time: datetime) -> DataFrame:
    """Convert per-entry indicators to facts, with the run's start time as ``ts``."""
    ts = timestamp_literal(run_time.replace(microsecond=0))
    return indicators.withColumn("ts", ts).select(*FACT_COLUMNS)


def to_facts(indicators: DataFrame, catalog: Catalog, run_time: datetime) -> DataFrame:
    """Join regional indicators to their catalog entries and convert them to facts for a run."""
    return add_run_metadata(catalog.fan_out(indicators), run_time)


def select_export_columns(facts: DataFrame) -> DataFrame:
    """Select the eight fact columns in order, with ``ts`` truncated to whole seconds."""
    return facts.withColumn("ts", truncate_to_seconds(col("ts"))).select(*FACT_COLUMNS)


def aggregate_export_rows(facts: DataFrame) -> DataFrame:
    """Average the non-NaN values per export key. Rows with a null key are dropped."""
    return (
        select_export_columns(facts)
        .dropna(subset=EXPORT_KEY)
        .groupBy(*EXPORT_KEY)
        .agg(avg(nan_to_null(col("value"))).alias("value"))
    )


def split_overlong(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows that fit the fact table's text columns and rejects with a ``reason``."""
    return _split_valid_rejected(
        facts, any_label_too_long(FACT_LABELS), "overlong_text"
    )


def split_unexportable(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows that can be exported losslessly and rejects with a ``reason``.

    The export format cannot distinguish null labels from empty ones or store fractional seconds.
    """
    labelled_df, null_label_df = _split_valid_rejected(
        facts, any_null(FACT_LABELS), "null_label"
    )
    has_subsecond_ts = ~equal_null("ts", truncate_to_seconds(col("ts")))
    valid_df, subsecond_df = _split_valid_rejected(
        labelled_df, has_subsecond_ts, "fraction_of_second"
    )
    return valid_df, null_label_df.unionByName(subsecond_df)


def _split_valid_rejected(
    facts: DataFrame, is_invalid: Column, reason: str
) -> tuple[DataFrame, DataFrame]:
    return facts.filter(~is_invalid), facts.filter(is_invalid).withColumn(
        "reason", lit(reason)
    )


def assign_fact_ids(facts: DataFrame, last_id: int) -> DataFrame:
    """Assign unique IDs above ``last_id`` that increase in row order but are not consecutive.

    The row order must be deterministic (e.g. read from files or sorted by a unique key) so that a
    retried task assigns the same IDs.
    """
    new_id = monotonically_increasing_id() + lit(last_id + 1)
    return facts.select(new_id.alias("id"), *FACT_COLUMNS)


def exclude_matching_keys(facts: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return existing rows whose export key is not in ``facts``, using a null-safe anti join."""
    join_key = struct(*EXPORT_KEY)
    return existing_df.join(
        facts.select(join_key.alias("new_key")), join_key == col("new_key"), "left_anti"
    )


def compute_content_hash(facts: DataFrame) -> str:
    """Return a short content hash that is independent of row order and partitioning."""
    row_hash = xxhash64(*FACT_COLUMNS).cast("decimal(38, 0)")
    row_count, hash_sum = facts.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % (1 << 64):016x}"
