"""Import downloaded grid files and boundary files into a data folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, pmod

from cropsky.folders import SUCCESS_MARKER, exists, list_paths, replace_files, status
from cropsky.schemas import HISTORY_SCHEMA, REGION_KEY, VARIABLES
from cropsky.sources.decoders import ALL_DECODERS, Decoder
from cropsky.sources.grid_store import GridStore
from cropsky.sources.inputs import table_path
from cropsky.sources.landing import read_files
from cropsky.sources.region_files import load_region_files
from cropsky.sources.stored import create_empty_df
from cropsky.sources.us_catalog import build_catalog_tables
from cropsky.workspace import scratch_scope


@scratch_scope()
def import_files(
    spark: SparkSession,
    data_dir: str,
    grid_folder: str,
    region_folder: str,
    catalog: Mapping[str, DataFrame] | None = None,
    decoders: Mapping[str, Decoder] = ALL_DECODERS,
) -> None:
    """Create or update the input tables of the yearly run. Safe to rerun after an interruption.

    Grid files are merged with earlier imports, and only the affected variables and years are
    rewritten. Boundaries and catalog are overwritten. The history table is initialized empty.

    Args:
        grid_folder: Folder with files named like ``tmax.2024.nc``.
        region_folder: Folder with files named like ``crop_regions_US.json``.
        catalog: The result of ``build_catalog_tables``. If omitted, a new data folder gets the US
            catalog and an existing one keeps its current catalog.
    """
    imports_dir = f"{data_dir}/imports"
    grid_paths = {
        variable: table_path(data_dir, f"grid_{variable}") for variable in VARIABLES
    }
    if not exists(spark, imports_dir) and any(
        exists(spark, path) for path in grid_paths.values()
    ):
        raise FileExistsError(f"{data_dir} holds grids that no import made")

    def overwrite_parquet(df: DataFrame, path: str) -> None:
        replace_files(spark, df.write.format("parquet"), path)

    store = GridStore(spark, imports_dir)
    for variable, year in store.merge_files(
        read_files(spark, grid_folder), decoders
    ).collect():
        cell_days_df = store.read().filter(col("year") == year)
        overwrite_parquet(
            _to_raw_grid(cell_days_df, variable), f"{grid_paths[variable]}/year={year}"
        )
    for variable, path in grid_paths.items():
        if not list_paths(spark, f"{path}/*/{SUCCESS_MARKER}"):
            overwrite_parquet(
                _to_raw_grid(store.read().limit(0), variable), f"{path}/year=0"
            )

    boundaries_df = load_region_files(read_files(spark, region_folder), imports_dir)
    record_id = monotonically_increasing_id().alias("record_id")
    polygons_df = boundaries_df.select(record_id, *REGION_KEY, "coordinates")
    overrides = {"region_polygons": polygons_df, **(catalog or {})}
    defaults = {
        "weather_history": create_empty_df(spark, HISTORY_SCHEMA),
        **build_catalog_tables(spark),
    }
    for name, df in (defaults | overrides).items():
        path = table_path(data_dir, name)
        if name in overrides or not _table_exists(spark, path):
            overwrite_parquet(df, path)


def _table_exists(spark: SparkSession, path: str) -> bool:
    is_file = exists(spark, path) and not status(spark, path).is_folder
    return is_file or bool(list_paths(spark, f"{path}/[!_.]*"))


def _to_raw_grid(cell_days_df: DataFrame, variable: str) -> DataFrame:
    return cell_days_df.filter(col("variable") == variable).select(
        col("lat").cast("float"),
        pmod("lon", 360).cast("float").alias("lon"),
        col("date").cast("timestamp_ntz").alias("time"),
        col("value").cast("float").alias(variable),
    )
