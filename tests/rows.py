"""Helpers for building small test inputs, simulating write failures and overriding Spark config."""

from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropsky.schemas import GRID_SCHEMA
from cropsky.sources.stored import WriteLog

UNIT_SQUARE = [[0, 0], [0, 1], [1, 1], [1, 0]]


def day(number, first=date(2024, 1, 1)):
    """Return the date of day ``number``, where ``first`` is day 1."""
    return first + timedelta(number - 1)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker in each test."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_readings_df(spark, rows):
    """Create a readings DataFrame from ``(variable, date, lat, lon, value)`` tuples."""
    return create_df(spark, rows, GRID_SCHEMA)


def rings(spark, rings_by_name):
    """Create a DataFrame of polygon rings for the named regions, all in one country."""
    schema = "location string, sub_location string, coordinates array<array<double>>"
    return create_df(
        spark,
        [("Land", str(name), ring) for name, ring in rings_by_name.items()],
        schema,
    )


@contextmanager
def stopping_at_write(label, occurrence=1):
    """Inject a failure into a write whose label starts with ``label`` and expect the job to raise.

    The failed write leaves its data files behind without a ``_SUCCESS`` marker.
    """
    original_save = WriteLog.save
    match_counter = count(1)

    def failing_save(log, writer, mode, write_label="rows"):
        if write_label.startswith(label) and next(match_counter) == occurrence:
            number = len(log.finished()) + 1
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            writer.save(f"{log.folder}/write={number:06d}-{mode}-{write_label}")
            raise RuntimeError("stopped by the test")
        original_save(log, writer, mode, write_label)

    with patch.object(WriteLog, "save", failing_save), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


@contextmanager
def session_setting(spark, name, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)
