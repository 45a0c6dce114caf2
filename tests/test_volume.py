"""Tests for broadcast, shuffle and storage volume. All IDs are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import combinations_with_replacement, groupby
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recgraph import Period
from recgraph.operators import joins, overlap
from recgraph.operators.daysets import build_day_sets
from recgraph.operators.graphs import axes
from recgraph.operators.graphs.communities import WeightedGraph
from recgraph.operators.joins import lookup
from recgraph.operators.keys import require_unique
from recgraph.plans.export import audiences as export
from recgraph.plans.export.audiences import build_overlap_matrix, get_overlap_table
from recgraph.plans.export.edges import deduplicate_edges, with_channel_facts
from recgraph.plans.export.stats import TOTAL_COLUMNS, compute_daily_stats
from recgraph.plans.models import links
from recgraph.scratch import materialize
from recgraph.sources.tables import KeyedTable
from tests.support import make_df, jan, get_physical_plan, collect_rows, settings

KEY = ["creation_date", "channel_id"]


def channel_days(spark, num_channels: int, num_days: int) -> DataFrame:
    """Return one row per channel per day for the first ``num_days`` days of the year."""
    return spark.range(num_channels * num_days, numPartitions=4).select(
        F.date_add(F.lit(jan(1)), (F.col("id") % num_days).cast("int")).alias(
            "creation_date"
        ),
        F.expr(f"md5(string(id div {num_days}))").alias("channel_id"),
    )


def test_read_does_not_broadcast_large_key_set_in_small_files(spark, folder):
    keys_df = materialize(channel_days(spark, 12_000, 7))
    table = KeyedTable(folder, keys_df.schema, KEY, "creation_date")
    table.upsert(keys_df)
    result_df = table.read(keys_df)
    assert result_df.toArrow().num_rows == 84_000
    assert "Broadcast" not in get_physical_plan(result_df)


def test_with_stored_joins_latest_values_without_broadcast(spark, folder):
    incoming_df = materialize(channel_days(spark, 12_000, 4).withColumn("n", F.lit(9)))
    table = KeyedTable(folder, incoming_df.schema, KEY, "creation_date")
    table.upsert(channel_days(spark, 13_000, 3).withColumn("n", F.lit(1)))
    table.upsert(
        channel_days(spark, 12_000, 1).withColumn("n", F.lit(0)),
        removed=incoming_df.filter(F.col("creation_date") == jan(2)),
    )
    joined_df = table.with_stored(incoming_df).select("creation_date", "n", "stored.n")
    expected_by_day = {jan(1): 0, jan(2): None, jan(3): 1, jan(4): None}
    assert collect_rows(joined_df) == {
        (day, 9, n): 12_000 for day, n in expected_by_day.items()
    }
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_read_by_date_avoids_join(spark, folder):
    schema = "creation_date date, channel_id string"
    table = KeyedTable(folder, schema, KEY, "creation_date")
    table.upsert(make_df(spark, schema, [(jan(1), "A"), (jan(2), "B"), (None, "C")]))
    for days, expected_channels in (
        ([jan(1)], "A"),
        ([jan(2), None], "BC"),
        ([None], "C"),
        ([], ""),
    ):
        result_df = table.read(
            make_df(spark, "creation_date date", [(day,) for day in days])
        )
        assert sorted(row.channel_id for row in result_df.collect()) == list(
            expected_channels
        )
        assert "Join" not in get_physical_plan(result_df)


def test_salted_lookup_does_not_broadcast_large_fact_table_in_small_files(spark):
    facts_df = materialize(channel_days(spark, 12_000, 7))
    channels_df = materialize(
        channel_days(spark, 40_000, 1).toDF("since", "channel_id")
    )
    joined_df = joins.salted_lookup(facts_df, channels_df, ["channel_id"], "inner")
    assert joined_df.toArrow().num_rows == 84_000
    assert "Broadcast" not in get_physical_plan(joined_df)


def measure_stored_bytes(folder) -> int:
    return sum(path.stat().st_size for path in Path(folder.path).rglob("*.parquet"))


def test_overlap_table_stores_rows_clustered_by_channel_pair(spark, folder):
    audiences_df = channel_days(spark, 30, 1).selectExpr(
        "'u' AS user_id", "channel_id", "creation_date AS block", "-1L AS days"
    )
    table = get_overlap_table(folder)
    table.replace_days(build_overlap_matrix(audiences_df), Period(jan(1), jan(31)))
    pairs = table.read().select("channel_1", "channel_2").collect()
    assert [len(list(run)) for _, run in groupby(pairs)] == [31] * 900
    assert measure_stored_bytes(folder) < len(pairs)


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action`` with automatic broadcast joins disabled."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    thresholds = ("autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold")
    with settings(spark, {f"spark.sql.{name}": -1 for name in thresholds}):
        action()
    return get_total_shuffle_bytes() - bytes_before


def test_channel_facts_join_avoids_shuffling_ids_per_day(spark):
    channel_days_df = channel_days(spark, 300, 100)
    facts_df = materialize(
        channel_days_df.withColumn("n", F.dayofyear("creation_date")).filter("n != 92")
    )
    edges_df = channel_days_df.withColumn("other", F.md5("channel_id"))
    edges_df = materialize(
        edges_df.toDF("recommendation_date", "seed_channel_id", "other")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 100}):
        joined_df = with_channel_facts(edges_df, facts_df, ["seed"])
        assert measure_shuffle_bytes(spark, joined_df.collect) < 60 * 30_000
    assert collect_rows(joined_df, "seed_n") == {
        (None if n == 92 else n,): 300 for n in range(1, 101)
    }


def test_lookup_shuffles_no_more_than_plain_join(spark):
    facts_df = spark.range(50_000)
    dimension_df = spark.range(0, 50_000, 2).withColumn("n", F.lit(1))
    baseline_bytes = measure_shuffle_bytes(
        spark, facts_df.join(dimension_df, "id", "left").toArrow
    )
    for nulls_match in (False, True):
        joined_df = lookup(facts_df, dimension_df, ["id"], nulls_match=nulls_match)
        assert measure_shuffle_bytes(spark, joined_df.toArrow) < 1.1 * baseline_bytes


def test_common_members_filters_most_unmatched_members_before_shuffle(
    spark, monkeypatch
):
    probe_counts = []

    def lookup_spy(facts_df, dimension_df, on, how):
        if "member" in on:
            probe_counts.append(facts_df.count())
        return lookup(facts_df, dimension_df, on, how)

    monkeypatch.setattr(overlap, "lookup", lookup_spy)
    members_df = spark.range(2000).selectExpr(
        "id div 20 AS owner", "id - id div 20 AS member"
    )
    pairs_df = spark.range(99).selectExpr("id AS owner_1", "id + 1 AS owner_2")
    common_df = overlap.common_members(
        pairs_df, materialize(members_df), "owner", ["member"]
    )
    assert collect_rows(common_df, "owner_2", "member") == {
        (n, 19 * n): 1 for n in range(1, 100)
    }
    assert sum(probe_counts) < 99 * 5


def test_numeric_node_ids_yield_same_communities_with_less_shuffle(spark):
    edges_df = spark.range(3000).selectExpr(
        "sha2(string(id % 600), 512) AS src",
        "sha2(string(id % 600 div 30 * 30 + pmod(hash(id), 30)), 512) AS dst",
    )
    edges_df, results = materialize(edges_df.filter("src != dst").distinct()), {}

    def run_with_string_ids() -> None:
        weighted_edges_df = edges_df.selectExpr(
            "'c' || src src", "'c' || dst dst", f"{links.LINK_WEIGHT} weight"
        )
        graph = WeightedGraph(weighted_edges_df)
        communities_df = graph.improve(
            graph.divide(), links.CONVERGENCE_NODE_FRACTION
        ).groups
        results["by name"] = collect_rows(
            communities_df.selectExpr("substr(node, 2)", "group")
        )

    def run_with_numeric_ids() -> None:
        empty_audience_df = make_df(spark, "user_id string, channel_id string", [])
        results["by number"] = collect_rows(
            links.detect_channel_communities(edges_df, empty_audience_df)
        )

    assert measure_shuffle_bytes(
        spark, run_with_numeric_ids
    ) < 0.7 * measure_shuffle_bytes(spark, run_with_string_ids)
    assert results["by number"] == results["by name"]


def test_keyed_table_stores_daily_rows_clustered_by_channel(spark, folder):
    df = channel_days(spark, 50, 5)
    table = KeyedTable(folder, df.schema, KEY, "creation_date")
    table.upsert(df)
    channels = table.read().select("channel_id").collect()
    assert [len(list(run)) for _, run in groupby(channels)] == [5] * 50


def test_require_unique_shuffles_hashes_and_tolerates_collisions(spark):
    df = channel_days(spark, 20_000, 1)
    key_shuffle_bytes = measure_shuffle_bytes(spark, df.repartition(*KEY).toArrow)
    assert (
        measure_shuffle_bytes(spark, lambda: require_unique(df, KEY, "days"))
        < key_shuffle_bytes / 2
    )
    hash_collision_df = make_df(spark, "a string, b string", [("x", None), (None, "x")])
    require_unique(hash_collision_df, ["a", "b"], "pairs")


def test_sparse_lookup_avoids_shuffle_up_to_row_threshold(spark, monkeypatch):
    facts_df = channel_days(spark, 20_000, 2)
    keys_df = channel_days(spark, 15_000, 1)
    for max_rows, expect_shuffle in ((15_000, False), (14_999, True)):
        monkeypatch.setattr(joins, "FEW_ROWS", max_rows)
        result_df = joins.sparse_lookup(facts_df, keys_df, KEY, "semi")
        assert ("hashpartitioning" in get_physical_plan(result_df)) == expect_shuffle
        assert result_df.count() == 15_000


def test_daily_stats_does_not_shuffle_history_before_period(spark):
    non_monotonic_total = F.abs(F.dayofyear("creation_date") - 20).cast("long")
    snapshots_df = channel_days(spark, 500, 31).withColumns(
        dict.fromkeys(TOTAL_COLUMNS, non_monotonic_total)
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, snapshots_df.repartition(*KEY).toArrow
    )
    stats_df = compute_daily_stats(snapshots_df, Period(jan(31), jan(31)))
    assert measure_shuffle_bytes(spark, stats_df.toArrow) < full_shuffle_bytes
    assert collect_rows(stats_df, "view_count", "cumulative_view_count") == {
        (1, 11): 500
    }


def test_read_shuffles_only_uncompacted_partitions(spark, folder):
    df = channel_days(spark, 300, 140).withColumn("n", F.lit(1))
    table = KeyedTable(folder, df.schema, KEY, "creation_date")
    table.upsert(df)
    table.upsert(channel_days(spark, 300, 1).withColumn("n", F.lit(2)))
    full_shuffle_bytes = measure_shuffle_bytes(spark, df.repartition(*KEY).toArrow)
    assert measure_shuffle_bytes(spark, table.read().toArrow) < full_shuffle_bytes / 3
    assert collect_rows(table.read(), "n") == {(1,): 300 * 139, (2,): 300}


def test_correspondence_axes_does_not_shuffle_ids_every_iteration(spark, monkeypatch):
    monkeypatch.setattr(axes, "FAN_SIZE", 64, raising=False)
    members_df = spark.range(20_000).selectExpr(
        "md5(string(pmod(id div 4 % 2 * 20 + pmod(hash(id), 24), 40))) AS node",
        "sha2(string(id div 4), 512) AS member",
    )
    members_df = materialize(members_df.distinct())
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, members_df.repartition("node").toArrow
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: axes.correspondence_axes(members_df, 1, 1e-3)
        )
        < 6 * full_shuffle_bytes
    )


def test_new_rows_are_detected_with_single_shuffle(spark, folder):
    incoming_df = materialize(
        channel_days(spark, 12_000, 3).union(channel_days(spark, 12_000, 3))
    )
    table = KeyedTable(folder, incoming_df.schema, KEY, "creation_date")
    table.upsert(channel_days(spark, 13_000, 2))
    table.upsert(
        incoming_df.limit(0),
        incoming_df.filter(F.col("creation_date") == jan(2)).distinct(),
    )
    new_df = table.lacking(incoming_df)
    assert get_physical_plan(new_df).count("hashpartitioning") == 1
    assert collect_rows(new_df, "creation_date") == {
        (jan(2),): 12_000,
        (jan(3),): 12_000,
    }


def test_small_set_pairs_are_shuffled_without_daily_counters(spark):
    sets_df = channel_days(spark, 3000, 1).selectExpr(
        "channel_id",
        "pmod(hash(channel_id), 100) user_id",
        "creation_date block",
        "7L days",
    )
    sets_df = materialize(sets_df)
    pairs_df = materialize(
        joins.tiled_pairs(sets_df.select("channel_id", "user_id"), ["user_id"])
    )
    id_columns = overlap.pair_columns("channel_id")
    with settings(spark, {"spark.sql.shuffle.partitions": 50}):
        id_shuffle_bytes = measure_shuffle_bytes(
            spark, pairs_df.select(*id_columns).repartition(*id_columns).toArrow
        )
        overlaps_df = overlap.count_daily_overlaps(sets_df, "channel_id", "user_id")
        assert measure_shuffle_bytes(spark, overlaps_df.toArrow) < id_shuffle_bytes / 2
    assert collect_rows(overlaps_df, *id_columns, "common") == {
        (*pair, 1): 3 for pair in collect_rows(pairs_df, *id_columns)
    }


def test_daily_overlaps_are_independent_of_small_set_threshold(spark, monkeypatch):
    sizes = {None: 4, "A": 1, "B": 5, "C": 2, "D": 6}
    members = [
        (owner, n, jan(1), 1 + n % 3)
        for owner, size in sizes.items()
        for n in range(size)
    ]
    sets_df = make_df(
        spark, "owner string, member int, block date, days bigint", members
    )
    expected = Counter()
    for left, right in combinations_with_replacement(sizes, 2):
        for bit in range(2):
            if overlap_count := sum(
                (1 + n % 3) >> bit & 1 for n in range(min(sizes[left], sizes[right]))
            ):
                expected[jan(1 + bit), left, right, overlap_count] = 1
    for max_rows in (1, 3, 6):
        monkeypatch.setattr(overlap, "SMALL_SET_ROWS", max_rows)
        assert (
            collect_rows(overlap.count_daily_overlaps(sets_df, "owner", "member"))
            == expected
        )


def test_day_sets_shuffle_each_key_once_when_window_spans_multiple_blocks(spark):
    df = channel_days(spark, 5000, 1)
    period = Period(jan(1), jan(31).replace(month=12))
    short_window_df, long_window_df = (
        build_day_sets(df, ["channel_id"], "creation_date", period, n)
        for n in (64, 256)
    )
    assert measure_shuffle_bytes(
        spark, long_window_df.toArrow
    ) < 1.1 * measure_shuffle_bytes(spark, short_window_df.toArrow)
    assert collect_rows(long_window_df, "block", "days") == {
        (day, -1): 5000 for day in period.days()[:256:64]
    }


def test_deduplicate_edges_shuffles_once_per_video_join(spark):
    recommendations_df = spark.range(30_000, numPartitions=4).selectExpr(
        "date_add(DATE '2020-01-01', int(id div 3000)) AS recommendation_date",
        "md5(string(id % 3000 div 10)) AS seed_video_id",
        "md5(string(pmod(hash(id), 300))) AS recommended_video_id",
        "id % 10 AS rank",
    )
    video_versions_df = spark.range(300).selectExpr(
        "md5(string(id)) AS video_id",
        "'t' AS published_at",
        "'A' AS channel_id",
        "'c' AS category",
    )
    recommendations_df = materialize(recommendations_df)
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, recommendations_df.repartition("recommended_video_id").toArrow
    )
    edges_df = deduplicate_edges(recommendations_df, materialize(video_versions_df))
    assert measure_shuffle_bytes(spark, edges_df.toArrow) < 2.8 * full_shuffle_bytes
    assert collect_rows(
        edges_df.filter("NOT conflict"), *recommendations_df.columns
    ) == collect_rows(recommendations_df)


def test_daily_stats_shuffles_period_snapshots_once(spark):
    increasing_total = F.dayofyear("creation_date").cast("long")
    snapshots_df = channel_days(spark, 500, 31).withColumns(
        dict.fromkeys(TOTAL_COLUMNS, increasing_total)
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, snapshots_df.repartition("channel_id").toArrow
    )
    stats_df = compute_daily_stats(snapshots_df, Period(jan(2), jan(31)))
    assert measure_shuffle_bytes(spark, stats_df.toArrow) < 1.4 * full_shuffle_bytes
    assert collect_rows(stats_df, "view_count") == {(1,): 500 * 30}


def test_recommended_pairs_shuffle_less_than_distinct_and_are_clustered_by_pair(spark):
    edges_df = channel_days(spark, 300, 20).withColumn("other", F.md5("channel_id"))
    edges_df = edges_df.toDF(
        "recommendation_date", "seed_channel_id", "recommended_channel_id"
    )
    null_key_rows = [(None, "A", "B"), (jan(1), None, "B"), (jan(1), "A", None)]
    input_df = edges_df.union(edges_df).union(
        make_df(spark, "day date, one string, other string", null_key_rows)
    )
    pairs_df = export.get_recommended_pairs(input_df)
    assert measure_shuffle_bytes(spark, pairs_df.toArrow) < measure_shuffle_bytes(
        spark, input_df.distinct().toArrow
    )
    assert [
        len(list(run)) for _, run in groupby(row[1:] for row in pairs_df.collect())
    ] == [20] * 300
    assert collect_rows(pairs_df) == collect_rows(edges_df)


def test_grouped_lookup_shuffles_less_than_plain_lookup_with_many_partitions(spark):
    probes_df = spark.range(40_000, numPartitions=4).selectExpr(
        "sha2(string(id div 20), 512) AS member", "id % 20 AS owner"
    )
    members_df = materialize(probes_df.filter("owner = 3"))
    with settings(spark, {"spark.sql.shuffle.partitions": 50}):
        baseline_df = lookup(probes_df, members_df, ["member", "owner"], "inner")
        grouped_df = joins.grouped_lookup(probes_df, members_df, ["member"], ["owner"])
        assert (
            measure_shuffle_bytes(spark, grouped_df.toArrow)
            < measure_shuffle_bytes(spark, baseline_df.toArrow) / 2
        )
    assert collect_rows(grouped_df) == collect_rows(members_df)


def test_grouped_lookup_distributes_hot_key_and_returns_all_matches(spark):
    probes_df = spark.range(6000).selectExpr(
        "if(id < 5000, 0, id) member", "nullif(id, 2) owner"
    )
    members_df = materialize(probes_df.filter("coalesce(owner, 0) % 2 = 0"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = joins.grouped_lookup(
            probes_df.union(probes_df), members_df, ["member"], ["owner"]
        )
        assert (
            max(collect_rows(result_df.select(F.spark_partition_id())).values()) < 3000
        )
    assert collect_rows(result_df) == dict.fromkeys(
        collect_rows(members_df.dropna()), 2
    )
