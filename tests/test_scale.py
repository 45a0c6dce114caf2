"""Scalability tests for skew handling, scan pruning and query plan size."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recgraph import Sources, Study
from recgraph.operators import joins, similarity
from recgraph.operators.ranking import top_per_group, with_preceding_sum
from recgraph.plans.export.audiences import rolling_channel_audience
from recgraph.plans.export.edges import build_edges
from recgraph.scratch import materialize
from tests.support import get_physical_plan, collect_rows, settings

ROW_COUNT = 60_000

# Disable automatic broadcast joins and partition coalescing to simulate large inputs.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return a skewed fact table in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def measure_max_task_fraction(df: DataFrame) -> float:
    """Return the largest fraction of the rows in ``df`` produced by a single task."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts().max() / len(partition_ids)


def test_lookup_allows_aqe_skew_join_against_aggregate(spark, facts, as_if_large):
    counts_df = facts.groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        assert measure_max_task_fraction(facts.join(counts_df, "key", "left")) > 0.33
        assert measure_max_task_fraction(joins.lookup(facts, counts_df, ["key"])) < 0.15


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salted_lookup_balances_hot_key_and_matches_plain_join(
    facts, as_if_large, monkeypatch, columns
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    facts = facts.select(*columns)
    counts_df = facts.groupBy("key").count().where("key % 2 = 0")
    joined_df = joins.salted_lookup(facts, counts_df, ["key"])
    assert measure_max_task_fraction(joined_df) < 0.15
    assert collect_rows(joined_df) == collect_rows(facts.join(counts_df, "key", "left"))


def test_tiled_join_balances_hot_key_and_matches_plain_join(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    key = F.when(F.col("id") < 200, 0).otherwise(F.col("id") % 50).alias("key")
    left_df = spark.range(300).select(key, F.col("id").alias("a"))
    right_df = spark.range(50, 400).select(key, F.col("id").alias("b"))
    joined_df = joins.tiled_join(left_df, right_df, ["key"])
    assert measure_max_task_fraction(joined_df) < 0.15
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))


def test_tiled_pairs_balances_hot_key_and_emits_each_pair_once(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    df = spark.range(300).select(F.expr("if(id < 200, 0, id % 50) AS key"), "id")
    pairs_df = joins.tiled_pairs(df, ["key"])
    assert measure_max_task_fraction(pairs_df) < 0.15
    assert collect_rows(pairs_df) == collect_rows(
        df.join(df.toDF("key", "to"), "key").where("id <= to")
    )


def test_preceding_sum_distributes_hot_key_across_tasks(facts, as_if_large):
    assert (
        measure_max_task_fraction(with_preceding_sum(facts, ["key"], ["id"], F.lit(1)))
        < 0.2
    )


def test_near_duplicates_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    join_row_counts = []

    def tiled_join_spy(*args) -> DataFrame:
        joined_df = joins.tiled_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(similarity, "tiled_join", tiled_join_spy)
    num_sets = 3000
    near_duplicates_df = (
        spark.range(num_sets)
        .withColumn("item", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .where("item != id % 12")
    )
    index = similarity.PrefixIndex(materialize(near_duplicates_df), "id", ["item"], 0.7)
    assert list(collect_rows(index.similar_groups(), "group").values()) == [num_sets]
    assert sum(join_row_counts) < num_sets


def test_top_per_group_applies_partial_limit_before_shuffle(facts):
    assert "Partial" in get_physical_plan(top_per_group(facts, ["key"], ["id"], 10))


def test_scans_push_down_date_filter_and_prune_columns(spark, messy):
    edges_df = build_edges(Sources(spark, messy), Study())
    for df in (edges_df, rolling_channel_audience(spark, messy)):
        plan = get_physical_plan(df)
        assert "LessThanOrEqual(creation_date,2020-02-20)" in plan
        for unwanted in (
            "description",
            "retrieved_at",
            "Python",
            "Cartesian",
            "NestedLoop",
        ):
            assert unwanted not in plan


def test_audience_plan_size_is_independent_of_period_length(spark, messy):
    short_period_lines, long_period_lines = (
        get_physical_plan(
            rolling_channel_audience(spark, messy, Study(end=date(year, 2, 20)))
        ).count("\n")
        for year in (2020, 2030)
    )
    assert short_period_lines == long_period_lines
