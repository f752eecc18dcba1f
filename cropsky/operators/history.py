"""Operators on the fact table's load history, where a higher ``id`` means a later load.

Fact keys can be arbitrarily skewed. Every operation that selects among a key's rows therefore
either pre-aggregates before the shuffle or splits the hot keys.
"""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from cropsky.functions.dates import month_key, timestamp_literal
from cropsky.functions.facts import any_null, is_forecast, lead_days
from cropsky.operators.daily import aggregate_day_blocks, explode_blocks
from cropsky.operators.joins import (
    find_hot_keys,
    get_salt_bucket_count,
    salted_lookup_join,
)
from cropsky.operators.pieces import aggregate_by_key, shuffle_by_key
from cropsky.schemas import (
    EXPORT_KEY,
    FACT_COLUMNS,
    FACT_KEY,
    HISTORY_COLUMNS,
    SERIES_KEY,
)


def get_latest_rows(
    history: DataFrame,
    keys: Sequence[str] = FACT_KEY,
    order: Column | str = "id",
    period: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Null keys compare equal.

    ``keys`` consists of ``date`` and the series keys. Rows are shuffled by ``period``, which must
    be derivable from the keys and defaults to the month. If the selected row has a null
    ``order``, its non-key columns are set to null.
    """

    def keep_latest(table: pa.Table) -> pa.Table:
        return table.filter(
            _find_latest_positions(table, keys, "_order") == np.arange(len(table))
        )

    with_order = history.withColumn(
        "_order", col(order) if isinstance(order, str) else order
    )
    series_keys = [name for name in keys if name != "date"]
    latest = shuffle_by_key(
        with_order, period or [month_key("date")], series_keys, keep_latest, keep_latest
    )
    non_key_cols = (name for name in history.columns if name not in keys)
    masked_cols = {name: when(isnotnull("_order"), col(name)) for name in non_key_cols}
    return latest.withColumns(masked_cols).select(*history.columns)


def _find_latest_positions(
    table: pa.Table, keys: Sequence[str], order: str
) -> np.ndarray:
    """For each row, return the position of the row with the same key and the highest ``order``."""
    sort_indices = pc.array_sort_indices(
        table[order].combine_chunks(), null_placement="at_start"
    )
    sorted_keys = (
        table.select(keys).take(sort_indices).append_column("position", sort_indices)
    )
    groups = sorted_keys.group_by(keys, use_threads=False).aggregate(
        [("position", "list")]
    )
    positions = pc.list_flatten(groups["position_list"]).to_numpy()
    group_sizes = pc.list_value_length(groups["position_list"]).to_numpy()
    latest_positions = np.empty(len(table), np.int64)
    latest_positions[positions] = np.repeat(
        positions[np.cumsum(group_sizes) - 1], group_sizes
    )
    return latest_positions


def forecast_rows(history: DataFrame) -> DataFrame:
    """Return the rows dated later than the run that produced them."""
    return history.filter(is_forecast())


def retained_rows(history: DataFrame) -> DataFrame:
    """Return the rows that cleanup retains: the latest row of each fact, plus all forecasts."""
    return (
        get_latest_rows(history)
        .filter(~is_forecast())
        .unionByName(forecast_rows(history))
    )


def find_superseded_rows(history: DataFrame) -> DataFrame:
    """Return the rows that cleanup deletes, each with the id and value of its replacement."""
    is_hot = find_hot_keys(history, FACT_KEY)
    if is_hot is None:
        return _find_superseded_within_partitions(history)
    non_hot_superseded = _find_superseded_within_partitions(history.filter(~is_hot))
    return non_hot_superseded.unionByName(
        _find_superseded_for_hot_keys(history.filter(is_hot))
    )


def _find_superseded_within_partitions(history: DataFrame) -> DataFrame:
    def pair_with_latest(table: pa.Table) -> pa.Table:
        latest_positions = _find_latest_positions(table, FACT_KEY, "id")
        for name, source in successor_cols.items():
            table = table.set_column(
                table.column_names.index(name),
                name,
                table[source].take(latest_positions),
            )
        return table.filter(pc.less(table["id"], table["superseded_by"]))

    successor_cols = {"superseded_by": "id", "new_value": "value"}
    dtypes = dict(history.dtypes)
    with_placeholders = history.withColumns(
        {
            name: lit(None).cast(dtypes[source])
            for name, source in successor_cols.items()
        }
    )
    paired = shuffle_by_key(
        with_placeholders, [month_key("date")], SERIES_KEY, finish=pair_with_latest
    )
    return paired.filter(~is_forecast())


def _find_superseded_for_hot_keys(history: DataFrame) -> DataFrame:
    successors = (
        history.groupBy(*FACT_KEY)
        .agg(
            F.max("id").alias("superseded_by"),
            max_by("value", "id").alias("new_value"),
            count("*").alias("loads"),
        )
        .filter(col("loads") > 1)
        .drop("loads")
    )
    paired = salted_lookup_join(
        history.filter(~is_forecast()), successors, FACT_KEY, "id"
    )
    return paired.filter(col("id") < col("superseded_by"))


def get_observed_facts(
    history: DataFrame,
    types: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the key and ``value`` of the latest complete, non-forecast row of each fact.

    Args:
        types: The indicators to keep, or ``None`` for all.
        partition_by: Label columns to partition the result by, for downstream steps.
    """
    observed = history.filter(~any_null(FACT_COLUMNS) & ~is_forecast())
    if types is not None:
        observed = observed.filter(col("type").isin(list(types)))
    blocks = aggregate_day_blocks(observed, SERIES_KEY, {"value": "max_by(value, id)"})
    latest = explode_blocks(
        blocks.repartition(*partition_by) if partition_by else blocks, ["value"]
    )
    return latest.select(*FACT_KEY, "value")


def get_issued_forecasts(history: DataFrame) -> DataFrame:
    """Return the latest complete forecast per run and fact, with its ``lead_days``."""
    complete = forecast_rows(history).filter(~any_null(FACT_COLUMNS))
    return get_latest_rows(complete, EXPORT_KEY).withColumn("lead_days", lead_days())


def join_forecasts_to_observations(history: DataFrame) -> DataFrame:
    """Inner join each issued forecast to the ``observed`` value of its fact."""
    # Most dates have no forecast. Distinct dates are bounded by the calendar, so broadcast is safe.
    forecast_dates = broadcast(forecast_rows(history).select("date").distinct())
    observed = get_observed_facts(history.join(forecast_dates, "date", "left_semi"))
    observed = observed.withColumnRenamed("value", "observed")
    return salted_lookup_join(get_issued_forecasts(history), observed, FACT_KEY, "id")


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the latest row of each fact among the runs started at or before ``timestamp``."""
    snapshot = history.filter(col("ts") <= timestamp_literal(timestamp))
    return get_latest_rows(snapshot).withColumn("is_forecast", is_forecast())


def summarize_runs(history: DataFrame) -> DataFrame:
    """Summarize each run (``ts``) with row and key counts, and date and id ranges.

    Incomplete, forecast and superseded rows are also counted separately.
    """
    per_row = history.select(
        *EXPORT_KEY,
        lit(1).cast("bigint").alias("row_count"),
        any_null(FACT_COLUMNS).cast("bigint").alias("incomplete_rows"),
        col("id").alias("first_id"),
        col("id").alias("last_id"),
    )
    aggregations = {
        "row_count": "sum",
        "incomplete_rows": "sum",
        "first_id": "min",
        "last_id": "max",
    }
    per_fact = aggregate_by_key(per_row, [month_key("date")], aggregations)
    # A non-forecast row is superseded unless it is the latest row for its key.
    latest = get_latest_rows(history.select("id", *EXPORT_KEY))
    latest_observed = latest.filter(~is_forecast()).select(
        "ts", lit(True).alias("leads")
    )
    forecast_count = F.sum(when(is_forecast(), col("row_count")).otherwise(0))
    return (
        per_fact.unionByName(latest_observed, allowMissingColumns=True)
        .groupBy("ts")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("row_count").alias("fact_keys"),
            F.sum("incomplete_rows").alias("incomplete_rows"),
            forecast_count.alias("forecast_rows"),
            (F.sum("row_count") - forecast_count - count("leads")).alias(
                "superseded_rows"
            ),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
    )


def build_value_versions(history: DataFrame) -> DataFrame:
    """Return one row per change in a fact's value, numbered by ``version``.

    Each version has its ``previous_value``, the number of consecutive ``loads`` with its value,
    and the ``next_id`` that superseded it. Hot keys are split into blocks at id quantiles; the
    blocks are versioned independently and then merged.
    """
    columns = [*HISTORY_COLUMNS, "version", "previous_value", "loads", "next_id"]
    is_hot = find_hot_keys(history, FACT_KEY)
    if is_hot is None:
        return _build_versions_by_key(history, FACT_KEY).select(*columns)
    hot_rows = history.filter(is_hot).select(
        struct(*FACT_KEY).alias("fact"), "id", "ts", "value"
    )
    num_buckets = get_salt_bucket_count(history.sparkSession)
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets,
        relativeError=0.25 / num_buckets,
        inputCol="id",
        outputCol="block",
    )
    bucketed = discretizer.fit(hot_rows).transform(hot_rows)
    hot_versions = _merge_block_versions(
        _build_versions_by_key(bucketed, ["fact", "block"])
    ).select("*", "fact.*")
    non_hot_versions = _build_versions_by_key(history.filter(~is_hot), FACT_KEY)
    return non_hot_versions.select(*columns).unionByName(hot_versions.select(*columns))


def _build_versions_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    load_window = Window.partitionBy(*keys).orderBy("id")
    full_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = df.withColumns(
        {
            "position": row_number().over(load_window),
            "last_position": count("*").over(full_window),
            "previous_value": lag("value").over(load_window),
        }
    ).filter((col("position") == 1) | ~equal_null("value", "previous_value"))
    next_position = coalesce(
        lead("position").over(load_window), col("last_position") + 1
    )
    return version_starts.withColumns(
        {
            "version": row_number().over(load_window),
            "loads": next_position - col("position"),
            "next_id": lead("id").over(load_window),
        }
    )


def _merge_block_versions(block_versions: DataFrame) -> DataFrame:
    """Renumber per-block versions across each key, merging those that span block boundaries."""
    block_summaries = block_versions.groupBy("fact", "block").agg(
        count("*").alias("versions"),
        F.min("id").alias("first_id"),
        min_by("value", "id").alias("first_value"),
        max_by("value", "id").alias("last_value"),
    )
    block_window = Window.partitionBy("fact").orderBy("block")
    value_before = lag("last_value").over(block_window)
    continues_previous = (row_number().over(block_window) > 1) & equal_null(
        value_before, "first_value"
    )
    block_offsets = block_summaries.withColumn(
        "opened", col("versions") - continues_previous.cast("int")
    ).select(
        "fact",
        "block",
        (F.sum("opened").over(block_window) - col("versions")).alias("offset"),
        value_before.alias("value_before"),
        lead("first_id").over(block_window).alias("id_after"),
    )
    previous_value = when(col("version") == 1, col("value_before")).otherwise(
        col("previous_value")
    )
    return (
        block_versions.join(block_offsets, ["fact", "block"])
        .groupBy("fact", (col("version") + col("offset")).cast("int").alias("version"))
        .agg(
            F.min("id").alias("id"),
            min_by("ts", "id").alias("ts"),
            min_by("value", "id").alias("value"),
            min_by(previous_value, "id").alias("previous_value"),
            F.sum("loads").alias("loads"),
            max_by(coalesce("next_id", "id_after"), "id").alias("next_id"),
        )
    )
