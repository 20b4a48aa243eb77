"""Tests for the utilities that handle large and skewed inputs."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from chargegrid.operators import scaling
from chargegrid.session import run_concurrently, ensure_checkpoint_dir
from tests.helpers import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(600, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 0, IF(id % 6 = 1, NULL, id)) AS k"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_regular_join(spark, skewed, any_size, how):
    lookup_df = spark.range(400).selectExpr("id DIV 2 AS k", "id AS value")
    assert collect_sorted_tuples(
        scaling.lookup_join(skewed, lookup_df, ["k"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "k", how))


def test_lookup_join_spreads_hot_keys_across_partitions(spark, skewed, huge_paths):
    joined_df = scaling.lookup_join(
        skewed, spark.range(600).selectExpr("id AS k"), ["k"], table_size=600
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        key_partitions = collect_sorted_tuples(
            joined_df.select("k", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for hot_key in (0, None):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            > 2
        )


def test_hot_keys_are_detected_at_default_threshold(spark):
    df = spark.range(10 * scaling.ROWS_PER_KEY).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS k"
    )
    [(key, num_salts)] = collect_sorted_tuples(scaling.find_hot_keys(df, ["k"]))
    assert key == 0 and num_salts in (3, 4, 5)
    assert scaling.find_hot_keys(df, ["id"]) is None


def test_join_hint_broadcasts_only_within_row_threshold(spark):
    def get_join_plan(row_count):
        return get_physical_plan(
            spark.range(10).join(
                scaling.with_join_hint(spark.range(10), row_count), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(scaling.BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(scaling.BROADCAST_ROWS + 1)


def test_row_numbers_are_contiguous(spark, any_size):
    numbered_df = scaling.with_row_number(
        spark.range(500, numPartitions=3), [desc("id")], "position", size=500
    )
    assert collect_sorted_tuples(numbered_df) == [
        (value, 499 - value) for value in range(500)
    ]


def test_materialize_uses_reliable_checkpoint(spark):
    materialized = scaling.materialize(spark.range(5), top=F.max("id"))
    assert (materialized.size, materialized.facts) == (5, {"top": 4})
    assert b"ReliableCheckpointRDD" in materialized.rows.rdd.toDebugString()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert ensure_checkpoint_dir(session) == "hdfs:///work"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


@pytest.mark.parametrize("per", [["k"], []])
def test_prefix_sum_matches_window_function(skewed, per):
    expected_col = F.sum("id").over(Window.partitionBy(*per).orderBy(desc("id"))) - col(
        "id"
    )
    actual_df = scaling.with_prefix_sum(skewed, per, [desc("id")], col("id"))
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        skewed.withColumn("before", expected_col)
    )
