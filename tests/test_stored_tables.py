from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import col, floor

from cropsky.folders import list_paths
from cropsky.sources import stored
from cropsky.sources.stored import (
    SPATIAL_BUCKETS_SETTING,
    SpatialBucketSpec,
    StoredTable,
    publish,
    read_published,
)
from cropsky.workspace import materialize, scratch_scope, get_shared_folder
from tests.comparing import assert_rows
from tests.rows import create_df, session_setting, stopping_at_write

SCHEMA = "number int, word string"


@pytest.fixture
def table(spark, tmp_path):
    partitions = {"tens": floor(col("number") / 10)}
    return StoredTable(spark, f"{tmp_path}/a table", SCHEMA, partitions)


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("number", "int"), ("word", "string")]
    assert table.read().isEmpty()


def test_append_matches_columns_by_name(spark, table):
    table.append(create_df(spark, [(1, "a")], SCHEMA))
    table.append(create_df(spark, [("b", -2)], "word string, number bigint"))
    table.append(create_df(spark, [], SCHEMA))
    assert_rows(table.read(), [(1, "a"), (-2, "b")])


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    table.append(create_df(spark, [(1, "a"), (2, "b"), (11, "c")], SCHEMA))
    untouched_files = {path for path in table.read().inputFiles() if "tens=1" in path}
    table.replace_partitions(create_df(spark, [(3, "d")], SCHEMA))
    assert_rows(table.read(), [(3, "d"), (11, "c")])
    assert untouched_files < set(table.read().inputFiles())
    assert_rows(table.read_appended_partitions(), [(11, "c")])
    assert_rows(
        table.read_partitions_of(create_df(spark, [(9, "x"), (99, "y")], SCHEMA)),
        [(3, "d")],
    )
    assert [Path(folder).parts[-2:] for folder in table.obsolete_folders()] == [
        ("write=000001-append-rows", "tens=0")
    ]


def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(create_df(spark, [(1, "a"), (11, "b")], SCHEMA))
    with stopping_at_write("shrink"):
        table.replace(table.read().filter("number > 5"), "shrink")
    assert not table.log.has("shrink")
    assert_rows(table.read(), [(1, "a"), (11, "b")])
    table.replace(table.read().filter("number > 5"), "shrink")
    assert table.log.has("shrink")
    assert_rows(table.read(), [(11, "b")])


def test_read_skips_listing_old_commits_and_tolerates_missing_manifest(
    spark, table, tmp_path
):
    for i in range(6):
        table.replace_partitions(create_df(spark, [(7 * i % 20, "a")], SCHEMA))
    with patch.object(stored, "list_paths", wraps=list_paths) as list_paths_spy:
        result_df = table.read()
    assert list_paths_spy.call_count == 1
    assert_rows(result_df, [(8, "a"), (15, "a")])
    with patch.object(stored, "write_note", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.replace_partitions(create_df(spark, [(9, "b")], SCHEMA))
    assert_rows(table.read(), [(9, "b"), (15, "a")])


def test_expire_deletes_only_obsolete_files_written_by_same_instance(spark, table):
    table.append(create_df(spark, [(1, "a")], SCHEMA))
    reopened_table = StoredTable(spark, table.log.folder, SCHEMA, table.partitions)
    for rows in ([(2, "b"), (11, "c")], [(3, "d")]):
        reopened_table.replace_partitions(create_df(spark, rows, SCHEMA))
    reopened_table.expire()
    assert_rows(table.read(), [(3, "d"), (11, "c")])
    assert [Path(folder).parent.name for folder in table.obsolete_folders()] == [
        "write=000001-append-rows"
    ]


def test_spatial_bucket_count_is_fixed_at_table_creation(spark, table, tmp_path):
    def open_bucketed_table(folder):
        return StoredTable(
            spark, folder, SCHEMA, places=SpatialBucketSpec(col("word"), 1)
        )

    df = create_df(spark, list(enumerate("abcdef")), SCHEMA)
    open_bucketed_table(f"{tmp_path}/placed").append(df)
    with session_setting(spark, SPATIAL_BUCKETS_SETTING, 50):
        assert (
            open_bucketed_table(f"{tmp_path}/placed")
            .read_partitions_of(df.limit(1))
            .count()
            == 6
        )
    table.append(df)
    with pytest.raises(ValueError, match="not split by place"):
        open_bucketed_table(table.log.folder)


def test_rejects_path_traversal_in_write_label(spark, table):
    with pytest.raises(ValueError, match="folder name"):
        table.append(create_df(spark, [], SCHEMA), "a/../../b")


def test_publish_overwrites_previous_result(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish(create_df(spark, [(1, "a")], SCHEMA), str(tmp_path))
    publish(create_df(spark, [(2, "b")], SCHEMA), str(tmp_path))
    assert_rows(read_published(spark, str(tmp_path)), [(2, "b")])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark, table):
    outer_df = materialize(create_df(spark, [(1, "a")], SCHEMA))
    with scratch_scope():
        inner_df = materialize(outer_df)
        table.append(inner_df)
    assert not any(list_paths(spark, path) for path in inner_df.inputFiles())
    assert_rows(outer_df, [(1, "a")])
    assert_rows(table.read(), [(1, "a")])


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(conf={"spark.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
