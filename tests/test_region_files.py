from collections import defaultdict

import pyarrow as pa

from cropsky.plans.common_sql import inner_points
from cropsky.plans.regions import boundary_change_impact, region_file_load
from cropsky.plans.steps import region_json_scan
from cropsky.sources.quarantine import REJECTED_FILES_SCHEMA, Quarantine
from cropsky.sources.stored import read_published
from tests.awkward import TABLE_COLUMN_TYPES
from tests.brute_force import (
    read_delivered_files,
    get_latest_boundaries,
    select,
    read_valid_region_files,
)
from tests.comparing import assert_rows


def test_scan_returns_records_from_all_valid_files(spark, data_dir):
    expected = [
        (country, *record, index, file_id)
        for file_id, country, records in read_valid_region_files(data_dir)
        for index, record in enumerate(records)
    ]
    records_df = region_json_scan(spark, data_dir).orderBy("file_id", "record_index")
    assert records_df.collect() == expected


def test_load_keeps_first_record_from_latest_valid_file(spark, data_dir, tmp_path):
    loaded_df = region_file_load(spark, data_dir, str(tmp_path))
    assert sorted(loaded_df.collect()) == sorted(get_latest_boundaries(data_dir))
    valid_file_ids = {file[0] for file in read_valid_region_files(data_dir)}
    rejected_df = Quarantine(
        spark, f"{tmp_path}/rejected_region_files", REJECTED_FILES_SCHEMA
    ).read()
    expected = [
        file[:2]
        for file in read_delivered_files(data_dir, "region_files")
        if file[0] not in valid_file_ids
    ]
    assert_rows(rejected_df.dropna().drop("reason"), expected)


def test_country_without_valid_file_is_reported(spark, awkward_dir, tmp_path):
    region_file_load(spark, awkward_dir, str(tmp_path))
    assert_rows(
        read_published(spark, f"{tmp_path}/countries_without_file"), [("Lost", 1)]
    )


def test_boundary_change_impact_counts_added_and_removed_points(spark, data_dir):
    schema = pa.schema(TABLE_COLUMN_TYPES["region_polygons"]).remove(0)
    records = [dict(zip(schema.names, row)) for row in get_latest_boundaries(data_dir)]
    delivered = pa.Table.from_pylist(records, schema)
    old_points = defaultdict(set)
    new_points = defaultdict(set)
    for points_by_region, table_name in (
        (old_points, "rings"),
        (new_points, "delivered"),
    ):
        for row in select(
            f"SELECT * FROM ({inner_points(table_name)})", data_dir, delivered=delivered
        ):
            points_by_region[row[:2]].add(row[2:])

    def summarize_change(before, after):
        if before and after:
            status = "same" if before == after else "redrawn"
        else:
            status = "removed" if before else "added"
        return len(before), len(after), len(after - before), len(before - after), status

    expected = [
        (*region, *summarize_change(old_points[region], new_points[region]))
        for region in {*old_points, *new_points}
    ]
    assert_rows(boundary_change_impact(spark, data_dir), expected)
