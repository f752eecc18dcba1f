import random
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cropsky.llm.sharding import assign_shards, record_bytes, write_shards
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table


@pytest.fixture
def many_ranges(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


def test_shards_match_cumulative_sum_reference(spark, many_ranges):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, *("é" * rng.randrange(2_000) for _ in range(500))]
    sizes = [len((text or "").encode()) + 8 for text in texts]
    midpoints = [end - size / 2 for size, end in zip(sizes, accumulate(sizes))]
    shards = [int(7 * midpoint // sum(sizes)) for midpoint in midpoints]
    docs_df = (
        documents(spark, texts)
        .repartition(5)
        .withColumns({"key": lit(1), "Slot": lit("")})
    )
    expected = [
        (doc_id, 1, shard, doc_id - shards.index(shard))
        for doc_id, shard in enumerate(shards)
    ]
    assert_rows(assign_shards(docs_df, 7, record_bytes()).drop("text"), expected)


def test_duplicate_rows_with_null_ids_are_distributed_evenly_without_gaps(
    spark, many_ranges
):
    docs_df = table(spark, [(None, "same")] * 120, "doc_id long, text string")
    sharded_df = assign_shards(docs_df, 6, record_bytes()).select("shard", "slot")
    assert_rows(sharded_df, [(shard, slot) for shard in range(6) for slot in range(20)])


def test_size_times_shard_count_does_not_overflow_int64(spark):
    sharded_df = assign_shards(documents(spark, ["a"] * 4), 4_000, lit(1 << 60))
    assert Counter(row.shard for row in sharded_df.collect()) == {
        500: 1,
        1_500: 1,
        2_500: 1,
        3_500: 1,
    }


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, ["text"] * 90).repartition(4), f"{tmp_path}/shards", 3
    )
    for shard in range(3):
        (file,) = (tmp_path / f"shards/shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == list(
            range(30 * shard, 30 * shard + 30)
        )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3, record_bytes()).collect() == []
