"""Check that salting skewed keys (locations and belts with many regions) does not change results."""

import pytest
from pyspark.sql.functions import col, count_distinct

from cropsky.operators import joins, masks, regions
from cropsky.operators.masks import Mask
from cropsky.plans import regions_sql
from cropsky.plans.regions import crop_belts, region_overlaps
from tests.awkward import box
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.rows import create_df, rings


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(masks, "CROWDED_AREAS", 1)
    monkeypatch.setattr(regions, "STACKED_SHAPES", 1)


def is_salted(df, capsys):
    df.explain()
    return "salt#" in capsys.readouterr().out


@pytest.mark.parametrize("job", [region_overlaps, crop_belts])
def test_salted_results_match_reference_sql(spark, awkward_dir, capsys, job):
    result_df = job(spark, awkward_dir)
    assert is_salted(result_df, capsys)
    assert_same_table(
        result_df, run_sql(vars(regions_sql)[job.__name__.upper()], awkward_dir)
    )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_skewed_cell_joins_each_area_exactly_once(spark, monkeypatch, capsys, kind):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    overlapping_rings = {str(i): box(-0.25, 0, 0.25, 0.5) for i in range(40)}
    mask = Mask.of_rings(
        rings(spark, {**overlapping_rings, "alone": box(5, 5, 5.5, 5.5)})
    )
    rows = [
        (0.0, 0.25, 1),
        (-0.0, 0.25, 2),
        (5.25, 5.25, 3),
        (9.0, 9.0, 4),
        (None, 0.25, 5),
    ]
    joined_df = mask.attach(
        create_df(spark, rows, f"lat {kind}, lon {kind}, reading int")
    )
    assert is_salted(joined_df, capsys)
    expected = [(name, reading) for name in overlapping_rings for reading in (1, 2)]
    assert_rows(joined_df.select("sub_location", "reading"), [*expected, ("alone", 3)])


def test_only_hot_key_is_salted_and_replicated(spark):
    df = spark.range(3_000).withColumn("key", col("id") % 3)
    salted_df, replicated_df = joins.add_salt(
        df, spark.range(3).toDF("key"), col("key") == 0, ["id"]
    )
    expected_counts = [(0, joins.get_salt_bucket_count(spark)), (1, 1), (2, 1)]
    assert_rows(salted_df.groupBy("key").agg(count_distinct("salt")), expected_counts)
    assert_rows(replicated_df.groupBy("key").count(), expected_counts)
