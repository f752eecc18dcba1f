"""Helpers for comparing Spark results with DuckDB queries and plain Python reference results."""

import math
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cropsky.plans.common import read_history
from cropsky.schemas import INPUT_SCHEMAS


def run_sql(query: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query on the input tables in ``data_dir``, with ``tables`` as overrides."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in INPUT_SCHEMAS.keys() - tables.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.from_arrow(table).create(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(
    actual_df: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name}"
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values of {name}"


def assert_rows(
    actual_df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame contains exactly the expected tuples, in any order."""
    schema = pa.schema(
        field.with_nullable(True) for field in actual_df.limit(0).toArrow().schema
    )
    rows = [dict(zip(schema.names, row, strict=True)) for row in expected]
    assert_same_table(actual_df, pa.Table.from_pylist(rows, schema), tolerance)


def assert_table_ignoring_new_ids(spark, facts_df, query, data_dir):
    """Assert that a fact table has unique ids and matches a query, treating new ids as null."""
    max_existing_id = read_history(spark, data_dir).agg(F.max("id")).first()[0]
    assert facts_df.select("id").dropna().distinct().count() == facts_df.count()
    masked_df = facts_df.withColumn("id", when(col("id") <= max_existing_id, col("id")))
    assert_same_table(masked_df, run_sql(query, data_dir))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def root_mean_square(values: Iterable[float]) -> float:
    """Return the root mean square of the values."""
    return math.sqrt(np.mean(np.square(list(values))))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the exact columns first, so that floating-point error cannot reorder the keys."""

    def is_computed_float(name: str) -> bool:
        return pa.types.is_floating(table[name].type) and name not in ("lat", "lon")

    sort_columns = sorted(table.column_names, key=is_computed_float)
    return table.sort_by([(name, "ascending") for name in sort_columns])
