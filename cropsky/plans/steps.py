"""Individual steps of the yearly run, each exposed as its own table.

Use these to inspect intermediate results when a published value looks wrong. They use the same
operators as the run and follow its order: inputs, regions, cells, days, facts, load.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, sequence

from cropsky.functions.coordinates import LONGITUDE_RULES
from cropsky.functions.rings import is_valid_ring
from cropsky.functions.windows import rolling_sum_by_days
from cropsky.operators import grids
from cropsky.operators.catalog import attach_seasons, filter_countries
from cropsky.operators.facts import (
    select_export_columns,
    aggregate_export_rows,
    split_unexportable,
    add_run_metadata,
)
from cropsky.operators.history import forecast_rows, get_latest_rows, retained_rows
from cropsky.operators.indicators import (
    SHARE_INDICATORS,
    compute_daily_indicators,
    count_exceedances,
    compute_exceedance_ratios,
    zero_fill_calendar,
)
from cropsky.operators.masks import Mask
from cropsky.operators.quality import present_dates
from cropsky.operators.regions import compute_bounding_boxes, box_points
from cropsky.operators.spans import count_points, compute_interior_spans
from cropsky.plans.common import (
    read_catalog,
    read_catalog_entries,
    read_history,
    read_mask,
    read_rings,
    read_seasons,
)
from cropsky.plans.runs import SELECTED_RUN
from cropsky.schemas import (
    CELL_KEY,
    CELL_SERIES_KEY,
    EXPORT_KEY,
    FACT_KEY,
    REGION_KEY,
    VARIABLES,
)
from cropsky.settings import REPORT_RUN
from cropsky.sources.export_lines import parse_lines, read_lines
from cropsky.sources.exports import export_facts
from cropsky.sources.grid_files import check_grid_files, decode_grid_files
from cropsky.sources.inputs import read_grids, read_raw_grid, read_table
from cropsky.sources.landing import stage_files
from cropsky.sources.quarantine import report_findings, report_rejected_files
from cropsky.sources.region_files import region_records, scan_region_files
from cropsky.sources.sql_tables import (
    CatalogTable,
    filter_insertable_facts,
    rebuild_table,
)
from cropsky.workspace import resolve_job_folder, materialize, scratch_scope


def grid_file_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the accepted grid files into cell-days, without resolving overlaps between files."""
    files = read_table(spark, data_dir, "grid_files")
    job_dir = resolve_job_folder(spark, work_dir)
    report_rejected_files(check_grid_files(files), f"{job_dir}/skipped_grid_files")
    return decode_grid_files(files)


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three grids into a common schema, keeping duplicates and missing values."""
    return read_grids(spark, data_dir)


def year_slice_scan(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_RUN.years
) -> DataFrame:
    """Return the readings for ``years``, plus each preceding year's precipitation."""
    return grids.filter_source_years(read_grids(spark, data_dir), years)


def union_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_RUN.years
) -> DataFrame:
    """Return each cell's deduplicated precipitation for ``years`` and each preceding year."""
    readings = grids.filter_source_years(read_grids(spark, data_dir, ["precip"]), years)
    return grids.deduplicate_readings(readings)


def lon_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw cell with its normalized longitude under each rule."""
    raw_grids = (read_raw_grid(spark, data_dir, variable) for variable in VARIABLES)
    cells = grids.union_all(grid.select(*CELL_KEY) for grid in raw_grids)
    lat, lon = (col(name).cast("double") for name in CELL_KEY)
    normalized_lons = (
        rule(lon).alias(f"{name}_lon") for name, rule in LONGITUDE_RULES.items()
    )
    return cells.distinct().select(lat, lon, *normalized_lons)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated cell-days with missing values replaced by 0."""
    return grids.deduplicate_readings(grids.fill_missing(read_grids(spark, data_dir)))


def clamp_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precipitation used in aggregations, with missing and negative values set to 0."""
    return grids.filled_cell_days(read_grids(spark, data_dir, ["precip"]))


def region_json_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return every record from the valid boundary files, with its position in the file."""
    files = read_table(spark, data_dir, "region_files")
    return region_records(scan_region_files(files, resolve_job_folder(spark, work_dir)))


def crop_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested catalog into distinct entries."""
    return read_catalog_entries(spark, data_dir)


def country_filter(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = SELECTED_RUN.countries,
) -> DataFrame:
    """Filter the catalog entries to ``countries``."""
    return filter_countries(read_catalog_entries(spark, data_dir), countries)


def crop_season_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog entry to its crop's season months."""
    return attach_seasons(
        read_catalog_entries(spark, data_dir), read_seasons(spark, data_dir)
    )


def polygon_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary record selected for each region and whether its ring is valid."""
    ring = col("coordinates")
    return read_rings(spark, data_dir).select(
        *REGION_KEY,
        "record_id",
        array_size(ring).alias("vertices"),
        is_valid_ring(ring).alias("usable"),
    )


def polygon_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of each region's ring."""
    return compute_bounding_boxes(read_rings(spark, data_dir))


def polygon_lattice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the quarter-degree points of each region's bounding box."""
    return box_points(polygon_bbox(spark, data_dir))


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-degree points strictly inside each region."""
    return read_mask(spark, data_dir).points().select(*REGION_KEY, *CELL_KEY)


def region_point_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's interior points, the denominator of its share indicators."""
    return count_points(compute_interior_spans(read_rings(spark, data_dir)), REGION_KEY)


def region_grid_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated cell-days to their regions, keeping the raw values."""
    mask = read_mask(spark, data_dir)
    cell_days = grids.deduplicate_readings(mask.clip(read_grids(spark, data_dir)))
    return mask.attach(cell_days).select(*REGION_KEY, *cell_days.columns)


def sort_cell_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the cleaned precipitation by cell and date, the order used by the rolling sums."""
    return clamp_precip(spark, data_dir).orderBy(*CELL_KEY, "date")


def rolling_sum_days(
    spark: SparkSession, data_dir: str, days: int = 40, min_values: int | None = None
) -> DataFrame:
    """Sum each cell's precipitation over a rolling calendar-day window, if it has enough values."""
    rolling_sum = rolling_sum_by_days(col("value"), CELL_SERIES_KEY, days, min_values)
    precip = grids.filled_cell_days(
        read_grids(spark, data_dir, ["precip"]), gather=True
    )
    return precip.select(*CELL_KEY, "date", rolling_sum.alias("rolling_sum"))


def rolling_attach(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Return each region's precipitation cell-days with 5-day, 10-day and 40-day rolling sums."""
    mask = read_mask(spark, data_dir)
    sums = grids.with_precip_sums(
        mask.clip(read_grids(spark, data_dir, ["precip"])), years=years
    )
    return mask.attach(sums).select(*REGION_KEY, *sums.columns)


def year_filter(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_RUN.years
) -> DataFrame:
    """Filter ``rolling_attach`` to ``years``. The sums still look back into the previous year."""
    return rolling_attach(spark, data_dir, years)


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the six stress conditions each cell-day meets."""
    readings = grids.clamp_precip(grids.fill_missing(read_grids(spark, data_dir)))
    flags = (
        share.is_met(col(share.variable)).alias(share.code.lower())
        for share in SHARE_INDICATORS
    )
    return grids.pivot_variables(readings, VARIABLES, gather=True).select(
        *CELL_KEY, "date", *flags
    )


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily means and the number of contributing cells."""
    readings = read_grids(spark, data_dir)
    mask = read_mask(spark, data_dir)
    return compute_daily_indicators(readings, mask, shares=()).drop("points")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a date spine per region and variable, from its first to its last date with rows."""
    region_dates = present_dates(
        read_grids(spark, data_dir), read_mask(spark, data_dir)
    )
    date_sequence = sequence(F.min("date"), F.max("date"))
    date_ranges = region_dates.groupBy(*REGION_KEY, "variable").agg(
        date_sequence.alias("date")
    )
    return date_ranges.withColumn("date", explode("date"))


def exceedance_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's cells that meet each stress condition, on dates that have rows."""
    return count_exceedances(
        read_grids(spark, data_dir), read_mask(spark, data_dir), SHARE_INDICATORS
    )


def calendar_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand ``exceedance_count`` to a continuous calendar, filling missing dates with 0."""
    return zero_fill_calendar(
        exceedance_count(spark, data_dir), [*REGION_KEY, "rule"], "cells"
    )


def exceedance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the ``calendar_zero_fill`` counts by each region's point count."""
    return compute_exceedance_ratios(
        read_grids(spark, data_dir), read_mask(spark, data_dir), SHARE_INDICATORS
    )


def crop_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each region's indicators for all years to every catalog entry in that region."""
    catalog = read_catalog(spark, data_dir)
    indicators = compute_daily_indicators(
        read_grids(spark, data_dir), Mask.of_rings(catalog.rings)
    )
    return catalog.fan_out(indicators).select(*FACT_KEY, "value")


def stamp_metadata(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORT_RUN.run_time
) -> DataFrame:
    """Add run metadata to the ``crop_fanout`` rows to produce facts."""
    return add_run_metadata(crop_fanout(spark, data_dir), run_time)


def export_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the pending facts to the export columns, truncating the run time to seconds."""
    return select_export_columns(read_table(spark, data_dir, "run_facts"))


def duplicate_key_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the pending facts by averaging the values for each key."""
    return aggregate_export_rows(read_table(spark, data_dir, "run_facts"))


def sort_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the ``duplicate_key_mean`` rows by the export key."""
    return duplicate_key_mean(spark, data_dir).orderBy(*EXPORT_KEY)


@scratch_scope()
def csv_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the cleaned fact table to CSV for a downstream system and read it back.

    Rows are written unchanged. Any that the format would alter are quarantined instead.
    """
    job_dir = resolve_job_folder(spark, work_dir)
    facts, unexportable = split_unexportable(
        materialize(retained_rows(read_history(spark, data_dir)))
    )
    report_findings(
        unexportable,
        f"{job_dir}/unexportable_rows",
        "rows cannot be exported unchanged",
    )
    return export_facts(facts, f"{job_dir}/history_export")


def csv_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse each data line of the incoming export files into a fact or a rejection reason."""
    landing_dir = f"{resolve_job_folder(spark, work_dir)}/export_landing"
    stage_files(read_table(spark, data_dir, "export_files"), landing_dir)
    return parse_lines(read_lines(spark, landing_dir))


def table_recreate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Recreate the SQL table ``waiting_facts`` from the pending facts, for review before a load.

    Rows that exceed the column length limits are quarantined in the work directory.
    """
    table = CatalogTable(spark, schema, "waiting_facts")
    rebuild_table(
        table, duplicate_key_mean(spark, data_dir), resolve_job_folder(spark, work_dir)
    )
    return table.read()


def table_append(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild the SQL table ``uncleaned_facts`` from the pending facts, then append the history.

    Rows that exceed the column length limits are quarantined in the work directory.
    """
    table = CatalogTable(spark, schema, "uncleaned_facts")
    job_dir = resolve_job_folder(spark, work_dir)
    rebuild_table(table, duplicate_key_mean(spark, data_dir), job_dir)
    table.append(
        filter_insertable_facts(
            read_history(spark, data_dir), f"{job_dir}/overlong_stored_rows"
        )
    )
    return table.read()


def forecast_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecast rows, which the retention cleanup always keeps."""
    return forecast_rows(read_history(spark, data_dir))


def latest_id_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the latest row for each fact key."""
    return get_latest_rows(read_history(spark, data_dir)).select(*FACT_KEY, "id")


def union_keep_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids kept by the retention cleanup: the latest per fact key and all forecasts."""
    return retained_rows(read_history(spark, data_dir)).select("id")
