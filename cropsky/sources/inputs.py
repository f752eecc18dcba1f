"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cropsky.operators.grids import (
    require_columns,
    require_variable,
    normalize_grid,
    union_all,
)
from cropsky.schemas import CELL_KEY, INPUT_SCHEMAS, VARIABLES


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[table])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table))
        .select(*schema.names)
    )


def validate_raw_grid_columns(
    spark: SparkSession, data_dir: str, variable: str
) -> None:
    """Raise if a grid is missing a column, which the declared schema would fill with nulls."""
    require_variable(variable)
    table = f"grid_{variable}"
    raw_df = spark.read.parquet(table_path(data_dir, table))
    require_columns(raw_df, [*CELL_KEY, "time", variable], table)


def read_raw_grid(spark: SparkSession, data_dir: str, variable: str) -> DataFrame:
    """Read one variable's raw grid after validating its columns."""
    validate_raw_grid_columns(spark, data_dir, variable)
    return read_table(spark, data_dir, f"grid_{variable}")


def read_grids(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = VARIABLES,
    longitude_rule: str = "wrap",
) -> DataFrame:
    """Read and normalize the variables' grids, and union them into one long-format DataFrame."""
    return union_all(
        normalize_grid(
            read_raw_grid(spark, data_dir, variable), variable, longitude_rule
        )
        for variable in variables
    )
