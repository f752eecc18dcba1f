import uuid
from datetime import date, datetime
from unittest.mock import patch

import pytest

from cropsky.plans.common import read_history
from cropsky.plans.loads import sql_table_append_clean, weather_table_rebuild
from cropsky.plans.loads_sql import TABLE_AFTER_APPENDING_EXPORTS, WEATHER_TABLE_REBUILD
from cropsky.schemas import FACT_COLUMNS, FACT_SCHEMA
from cropsky.sources.sql_tables import (
    COLUMN_DEFINITION,
    CatalogTable,
    DatabaseTable,
    create_schema,
    rebuild_table,
)
from cropsky.sources.stored import read_published
from tests.awkward import LONG_NAME, SPECIAL_CHARS_NAME
from tests.comparing import (
    assert_rows,
    assert_same_table,
    assert_table_ignoring_new_ids,
    run_sql,
)
from tests.rows import create_df, stopping_at_write

INSERTABLE_ROWS = [
    (
        datetime(2025, 1, 15, 6),
        date(2024, 1, 1),
        "TMAX",
        "it's",
        SPECIAL_CHARS_NAME,
        "",
        "x" * 50,
        0.1,
    ),
    (None,) * 8,
]
OVERLONG_LABEL_ROWS = [
    (None, None, "TMAX", None, name, "", "rye", 1.0) for name in (LONG_NAME, " " * 51)
]


@pytest.fixture(params=["catalog", "database"])
def target(request, spark, database_url, tmp_path):
    """Return a catalog or JDBC target table that already exists with different columns."""
    schema = f"farm_{uuid.uuid4().hex}"
    if request.param == "catalog":
        create_schema(spark, schema, f"{tmp_path}/farm's")
        spark.range(3).write.saveAsTable(f"{schema}.weather")
        return CatalogTable(spark, schema)
    spark.range(3).write.jdbc(database_url, f"{schema}.weather")
    return DatabaseTable(spark, database_url, schema)


def test_rebuild_replaces_existing_table_and_quarantines_overlong_rows(
    spark, target, tmp_path
):
    facts_df = create_df(
        spark, INSERTABLE_ROWS + OVERLONG_LABEL_ROWS, FACT_SCHEMA
    ).select(FACT_COLUMNS[::-1])
    for _ in range(2):
        rebuild_table(target, facts_df, str(tmp_path))
        assert_rows(target.read(), INSERTABLE_ROWS)
    rejected_df = read_published(spark, f"{tmp_path}/overlong_rows")
    assert_rows(rejected_df.select(*FACT_COLUMNS), OVERLONG_LABEL_ROWS)


def test_recreated_table_contains_only_appended_rows(spark, target):
    target.recreate()
    assert target.read().dtypes == create_df(spark, [], FACT_SCHEMA).dtypes
    for rows in ([], INSERTABLE_ROWS, INSERTABLE_ROWS):
        target.append(create_df(spark, rows, FACT_SCHEMA))
    assert_rows(target.read(), INSERTABLE_ROWS * 2)


def test_rebuild_loads_facts_into_catalog_and_jdbc_tables(spark, target, tiny_dir):
    rebuilt_df = weather_table_rebuild(spark, tiny_dir, target)
    assert_same_table(rebuilt_df, run_sql(WEATHER_TABLE_REBUILD, tiny_dir))


def test_appends_exports_to_history_table_and_cleans_it(spark, sample_dir):
    result_df = sql_table_append_clean(spark, sample_dir)
    assert_table_ignoring_new_ids(
        spark, result_df, TABLE_AFTER_APPENDING_EXPORTS, sample_dir
    )


def test_retry_after_failures_preserves_user_table_schema_and_rows(
    spark, awkward_dir, tmp_path
):
    def run_job():
        return sql_table_append_clean(spark, awkward_dir, table, f"{tmp_path}/work")

    def truncate_and_fail(_, df):
        df.select(*table.read().columns).limit(0).write.insertInto(
            table.name, overwrite=True
        )
        raise RuntimeError("stopped by the test")

    table = CatalogTable(spark, name=f"weather_{uuid.uuid4().hex}")
    table.create(f"{tmp_path}/mine", f"note STRING, {COLUMN_DEFINITION}, ID BIGINT")
    table.append(read_history(spark, awkward_dir).selectExpr("*", "'old' AS note"))
    original_schema = spark.sql(f"DESCRIBE {table.name}").collect()
    with stopping_at_write("load1", occurrence=2):
        run_job()
    with patch.object(CatalogTable, "keep_only", truncate_and_fail), pytest.raises(
        RuntimeError
    ):
        run_job()
    result_df = run_job()
    facts_df = result_df.select(result_df["ID"].alias("id"), *FACT_COLUMNS)
    assert_table_ignoring_new_ids(
        spark, facts_df, TABLE_AFTER_APPENDING_EXPORTS, awkward_dir
    )
    assert_rows(result_df.select("note").distinct(), [("old",), (None,)])
    assert spark.sql(f"DESCRIBE {table.name}").collect() == original_schema


def test_rejects_missing_table_or_missing_id_column(spark, awkward_dir):
    table = CatalogTable(spark, name=f"weather_{uuid.uuid4().hex}")
    with pytest.raises(ValueError, match="there is no table"):
        sql_table_append_clean(spark, awkward_dir, table)
    table.create()
    with pytest.raises(ValueError, match="required columns: id"):
        sql_table_append_clean(spark, awkward_dir, table)
