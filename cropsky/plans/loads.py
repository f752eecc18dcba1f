"""Jobs that export facts, load them and clean up the fact table."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cropsky.operators.facts import compute_content_hash, aggregate_export_rows
from cropsky.operators.pieces import sort_by_key
from cropsky.plans.common import read_history
from cropsky.schemas import EXPORT_KEY
from cropsky.sources.exports import export_facts
from cropsky.sources.fact_table import FactTable
from cropsky.sources.inputs import read_table
from cropsky.sources.loaded_lines import LoadedLinesTable
from cropsky.sources.sql_tables import (
    COLUMN_DEFINITION,
    CatalogTable,
    ExistingFactTable,
    SqlTable,
    create_schema,
    filter_insertable_facts,
    rebuild_table,
)
from cropsky.workspace import resolve_job_folder, scratch_scope


def facts_csv_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the completed runs' facts as sorted pipe-delimited text, and read them back."""
    facts = aggregate_export_rows(read_table(spark, data_dir, "run_facts"))
    return export_facts(facts, f"{resolve_job_folder(spark, work_dir)}/export")


def facts_csv_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the valid lines of the incoming export files to a table, and quarantine the rest.

    Files that are already loaded are skipped, so restarts are idempotent.
    """
    table = LoadedLinesTable(spark, resolve_job_folder(spark, work_dir))
    table.add(read_table(spark, data_dir, "export_files"))
    return table.read()


def history_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate a copy of the fact table, keeping each fact's latest row and all forecasts."""
    table = FactTable(spark, resolve_job_folder(spark, work_dir))
    table.start_from(read_history(spark, data_dir))
    table.clean()
    return table.read()


@scratch_scope()
def incremental_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the completed runs, load them into the fact table and remove superseded rows.

    Loads are identified by content hash. Rerunning the latest load is a no-op, while replaying an
    earlier one restores its values.
    """
    folder = resolve_job_folder(spark, work_dir)
    table = FactTable(spark, folder)
    table.start_from(read_history(spark, data_dir))
    facts = read_table(spark, data_dir, "run_facts")
    content_hash = compute_content_hash(facts)
    if not table.is_latest_load(content_hash):
        exported_facts = export_facts(aggregate_export_rows(facts), f"{folder}/export")
        insertable_facts = filter_insertable_facts(
            exported_facts, f"{folder}/overlong_facts/{content_hash}"
        )
        table.load(insertable_facts.orderBy(*EXPORT_KEY), content_hash)
    table.clean()
    return table.read()


def weather_table_rebuild(
    spark: SparkSession,
    data_dir: str,
    target: SqlTable | None = None,
    work_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Drop and recreate the SQL fact table, and load the stored facts that fit its column limits.

    ``target`` defaults to the Spark catalog table ``weather``, in ``schema`` or the current schema.
    """
    target = target or CatalogTable(spark, schema)
    rebuild_table(
        target, read_history(spark, data_dir), resolve_job_folder(spark, work_dir)
    )
    return target.read()


def sql_table_append_clean(
    spark: SparkSession,
    data_dir: str,
    target: SqlTable | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Append the incoming exports to an existing SQL fact table, and deduplicate it in place.

    Earlier years and forecasts are preserved. Fails if the table does not exist, or lacks ``id`` or
    a fact column. ``work_dir`` tracks the loaded files, so use a separate one for each table.
    ``target`` defaults to a table in the work directory, seeded from ``weather_history``.
    """
    folder = resolve_job_folder(spark, work_dir)
    sql_table = target or _get_work_dir_table(spark, folder)
    fact_table = ExistingFactTable(sql_table, folder)
    staging_table = LoadedLinesTable(spark, folder)
    completed_loads = fact_table.loads()
    if not target and not completed_loads:
        sql_table.keep_only(read_history(spark, data_dir))
    staging_table.add(read_table(spark, data_dir, "export_files"))
    for load_id in staging_table.loads():
        if load_id not in completed_loads:
            fact_table.load(
                sort_by_key(staging_table.read(load_id), ["file_id", "line_no"]),
                load_id,
            )
    return sql_table.read()


def _get_work_dir_table(spark: SparkSession, folder: str) -> CatalogTable:
    """Get or create the SQL fact table under ``folder``, in a schema named by the path's hash."""
    schema = f"cropsky_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    create_schema(spark, schema, f"{folder}/sql")
    table = CatalogTable(spark, schema)
    table.create(f"{folder}/sql/weather", f"id BIGINT, {COLUMN_DEFINITION}")
    return table
