"""Null handling and predicates for values, labels and fact rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    isnull,
    length,
    lit,
    nanvl,
)

from cropsky.schemas import MAX_LABEL_LENGTH


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def null_to_nan(value: Column) -> Column:
    """Replace null with NaN so that aggregates propagate missing values instead of skipping them."""
    return coalesce(value, lit(float("nan")))


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, (isnull(name) for name in columns))


def any_label_too_long(label_columns: Sequence[str]) -> Column:
    """Return whether any label exceeds the fact table's length limit, ignoring nulls."""
    return (
        greatest(lit(0), *(length(name) for name in label_columns)) > MAX_LABEL_LENGTH
    )


def is_forecast() -> Column:
    """Return whether a fact's date begins after its run timestamp. False if either is null."""
    return coalesce(col("date").cast("timestamp_ntz") > col("ts"), lit(False))


def lead_days() -> Column:
    """Return the lead time in days from a fact's run date to the date it describes."""
    return datediff("date", col("ts").cast("date"))
