"""Jobs that process region boundaries and the crop catalog."""

from pyspark.sql import DataFrame, SparkSession

from cropsky.operators.belts import find_crop_belts
from cropsky.operators.catalog import validate_entries
from cropsky.operators.masks import Mask
from cropsky.operators.regions import (
    compute_boundary_changes,
    coverage,
    overlaps,
    find_regions_without_points,
)
from cropsky.plans.common import (
    read_catalog,
    read_catalog_entries,
    read_mask,
    read_rings,
    read_seasons,
)
from cropsky.schemas import CELL_KEY, REGION_KEY
from cropsky.sources.inputs import read_grids, read_table
from cropsky.sources.landing import read_files, stage_files
from cropsky.sources.quarantine import report_findings
from cropsky.sources.region_files import (
    latest_boundaries,
    load_region_files,
    scan_region_files,
)
from cropsky.sources.stored import publish
from cropsky.workspace import resolve_job_folder


def region_file_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the polygon table from each country's latest valid boundary file.

    Rejected files, and any countries left without boundaries, are written alongside the table.
    """
    job_dir = resolve_job_folder(spark, work_dir)
    landing_dir = f"{job_dir}/region_landing"
    stage_files(read_table(spark, data_dir, "region_files"), landing_dir)
    return load_region_files(read_files(spark, landing_dir), job_dir)


def region_mask_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the lattice points strictly inside each region, and report regions that have none."""
    job_dir = resolve_job_folder(spark, work_dir)
    rings = read_rings(spark, data_dir)
    mask = Mask.of_rings(rings)
    unmapped = find_regions_without_points(rings, mask)
    report_findings(
        unmapped, f"{job_dir}/unmapped_regions", "regions have no lattice point"
    )
    return publish(mask.points().select(*REGION_KEY, *CELL_KEY), f"{job_dir}/mask")


def crop_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog entry with its season and validation status."""
    seasons = read_seasons(spark, data_dir)
    return validate_entries(
        read_catalog_entries(spark, data_dir), seasons, read_rings(spark, data_dir)
    )


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's grid coverage, which is the upper bound of its share indicators."""
    return coverage(read_rings(spark, data_dir), read_grids(spark, data_dir))


def region_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions that share lattice points and therefore count the same cells."""
    return overlaps(read_mask(spark, data_dir))


def boundary_change_impact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview how the incoming boundaries would change each region's mask."""
    files = read_table(spark, data_dir, "region_files")
    incoming = latest_boundaries(
        scan_region_files(files, resolve_job_folder(spark, work_dir))
    )
    return compute_boundary_changes(read_rings(spark, data_dir, work_dir), incoming)


def crop_belts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each crop's neighbouring regions into belts exposed to the same weather events."""
    return find_crop_belts(read_catalog(spark, data_dir))
