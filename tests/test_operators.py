"""Test the generic operators against brute-force implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recgraph import Period
from recgraph.operators import joins, similarity
from recgraph.operators.counters import previous_value, with_gains
from recgraph.operators.daysets import count_by_day, build_day_sets
from recgraph.operators.keys import (
    DuplicateKeyError,
    require_unique,
    deduplicate_by_key,
)
from recgraph.operators.overlap import (
    count_daily_overlaps,
    count_daily_overlaps_for_pairs,
)
from recgraph.operators.ranking import exact_median, with_preceding_sum
from recgraph.operators.similarity import PrefixIndex, minhash_pairs, nearest_sets
from recgraph.operators.sketches import estimated_size, rolling_sketches, sketch_by
from recgraph.scratch import materialize
from tests.support import collect_values_by_key, make_df, jan, collect_rows, settings

EVENT_SCHEMA = "owner string, member int, at date"
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 13,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def generate_events(period: Period, window_days: int) -> list[tuple]:
    rng = random.Random(period.length)
    days = (
        Period(period.first, period.last + timedelta(3))
        .extend_back(window_days + 3)
        .days()
    )
    events = [
        (rng.choice("aaabcd "), rng.randrange(9), rng.choice(days)) for _ in range(300)
    ]
    return events + events[:20] + [("a", 0, None)]


def compute_expected_daily_sets(
    events: list[tuple], period: Period, window_days: int
) -> dict:
    sets = defaultdict(lambda: defaultdict(set))
    for day in period.days():
        for owner, member, event_date in events:
            if event_date and 0 <= (day - event_date).days < window_days:
                sets[day][owner].add(member)
    return sets


@pytest.mark.parametrize(
    ("length", "window_days"), [(1, 1), (64, 1), (65, 64), (200, 7), (70, 150)]
)
def test_rolling_counts_across_block_boundaries(spark, length, window_days):
    period = Period(jan(1), jan(1) + timedelta(length - 1))
    events = generate_events(period, window_days)
    expected = Counter(
        (day, owner, len(members))
        for day, sets in compute_expected_daily_sets(
            events, period, window_days
        ).items()
        for owner, members in sets.items()
    )
    df = make_df(spark, EVENT_SCHEMA, events)

    day_sets = build_day_sets(df, ["owner", "member"], "at", period, window_days)
    assert (
        collect_rows(count_by_day(day_sets, ["owner"], size=F.col("days"))) == expected
    )

    daily_sketches = sketch_by(df, ["owner", "at"], "member")
    sketches = rolling_sketches(daily_sketches, "owner", "at", period, window_days)
    assert (
        collect_rows(sketches.select("at", "owner", estimated_size("sketch")))
        == expected
    )


def test_daily_overlaps_for_all_and_selected_pairs(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    period = Period(jan(1), jan(1) + timedelta(99))
    events = generate_events(period, 10)
    expected = [
        (day, left, right, len(sets[left] & sets[right]))
        for day, sets in compute_expected_daily_sets(events, period, 10).items()
        for left, right in combinations_with_replacement(sorted(sets), 2)
        if sets[left] & sets[right]
    ]
    df = make_df(spark, EVENT_SCHEMA, events)
    day_sets = materialize(build_day_sets(df, ["owner", "member"], "at", period, 10))
    assert collect_rows(count_daily_overlaps(day_sets, "owner", "member")) == Counter(
        expected
    )

    selected_pairs = {
        (day, *pair) for day in period.days()[::3] for pair in ("ab", " a", "cd", "az")
    }
    pairs_df = make_df(spark, "at date, owner_1 string, owner_2 string", selected_pairs)
    pair_day_sets = build_day_sets(pairs_df, ["owner_1", "owner_2"], "at", period)
    assert collect_rows(
        count_daily_overlaps_for_pairs(pair_day_sets, day_sets, "owner", "member")
    ) == Counter(row for row in expected if row[:3] in selected_pairs)


@pytest.mark.parametrize("threshold", ["0.25", "0.7", "1"])
def test_prefix_index_finds_all_similar_pairs(spark, threshold):
    rng = random.Random(5)
    popularity = [1 / (rank + 1) for rank in range(14)]
    sets = {
        f"s{n}": set(rng.choices(range(14), popularity, k=rng.randint(1, 25)))
        for n in range(60)
    }
    sets |= {"": set(range(7)), "exactly 0.7": set(range(10)), "copy": set(range(10))}
    sets["robot"] = set(range(400))
    expected = Counter(
        (left, right, len(a), len(b), len(a & b))
        for (left, a), (right, b) in combinations(sorted(sets.items()), 2)
        if min(len(a), len(b)) >= 2
        and Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    )
    df = make_df(
        spark, "owner string, item int", [(s, i) for s in sets for i in sets[s]]
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        index = PrefixIndex(df, "owner", ["item"], float(threshold), 2)
        assert collect_rows(index.similar_pairs()) == expected


@pytest.mark.parametrize("crowded_from", [0, 6, 1000])
def test_similar_groups_are_exact_for_any_hot_bucket_threshold(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET_SETS", crowded_from)
    rng = random.Random(11)
    sets = {
        f"s{n}": set(rng.sample(range(n % 5 * 6, n % 5 * 6 + 11), 6)) for n in range(70)
    }
    sets |= {"": {100, 101}, "copy": {100, 101}, "tiny": {200}, "tiny copy": {200}}
    groups = {name: {name} for name in sets}
    for (left, a), (right, b) in combinations(sets.items(), 2):
        if len(a & b) >= 2 and 10 * len(a & b) >= 7 * len(a | b):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    expected = {frozenset(names) for names in groups.values() if len(names) > 1}
    assert len(expected) > 3

    df = make_df(
        spark, "owner string, item int", [(s, i) for s in sets for i in sets[s]]
    )
    index = PrefixIndex(df, "owner", ["item"], 0.7, min_common=2)
    actual = collect_values_by_key(index.similar_groups(), "node", "group")
    assert {
        frozenset(n for n in actual if actual[n] == g) for g in actual.values()
    } == expected


@pytest.mark.parametrize("busy_from", [0, 20, 1000])
def test_nearest_sets_are_exact_for_any_hot_key_threshold(
    spark, monkeypatch, busy_from
):
    monkeypatch.setattr(similarity, "BUSY_MEMBER_SETS", busy_from)
    rng = random.Random(7)
    bot_ids = [-1, -2, -3]
    sets = {
        f"s{n}": {
            *rng.sample(range(300), rng.randint(0, 5)),
            *rng.sample(bot_ids, rng.randint(0, 3)),
        }
        for n in range(150)
    }
    expected = Counter()
    for owner, a in sets.items():
        candidates = [
            (-len(a & b) / len(a | b), -len(a & b), neighbor)
            for neighbor, b in sets.items()
            if a & b
        ]
        nearest = sorted(entry for entry in candidates if entry[2] != owner)[:3]
        for rank, (neg_jaccard, neg_overlap, neighbor) in enumerate(nearest, start=1):
            expected[owner, neighbor, -neg_overlap, -neg_jaccard, rank] += 1
    df = make_df(
        spark, "owner string, item int", [(s, i) for s in sets for i in sets[s]]
    )
    assert collect_rows(nearest_sets(df, "owner", "item", 3)) == expected


def test_minhash_avoids_all_pairs_join_in_hot_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET_SETS", 4)
    pair_rows = [(f"s{n:03d}", 3 * (n // 2) + k) for n in range(300) for k in range(3)]
    bot_rows = [(f"s{n:03d}", -1) for n in range(300)]
    df = make_df(spark, "owner string, item int", pair_rows + bot_rows)
    actual = collect_rows(minhash_pairs(df, "owner", "item", 0.5))
    assert {(f"s{n:03d}", f"s{n + 1:03d}") for n in range(0, 300, 2)} <= actual.keys()
    assert actual.total() < 300


def test_minhash_pairs_are_independent_of_hot_bucket_threshold(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MINHASH_BANDS", 4)
    rng = random.Random(5)
    sets = {n: set(rng.sample(range(25), 5)) for n in range(60)}
    df = make_df(
        spark, "owner int, item int", [(n, item) for n in sets for item in sets[n]]
    )
    baseline_pairs = collect_rows(minhash_pairs(df, "owner", "item", 0.2))
    monkeypatch.setattr(similarity, "CROWDED_BUCKET_SETS", 3)
    assert collect_rows(minhash_pairs(df, "owner", "item", 0.2)) == baseline_pairs
    exact_pairs = {
        (a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 2
    }
    assert set() < baseline_pairs.keys() < exact_pairs


def test_preceding_sum_and_median_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), n, rng.randrange(9))
        for n in range(500)
    ]
    df = make_df(spark, "g string, n int, value bigint", [*rows, ("nothing", -1, None)])
    with settings(spark, MANY_PARTITIONS_CONF):
        running_totals = with_preceding_sum(
            df.dropna(subset="value"), ["g"], [F.desc("n")], F.col("value")
        )
        assert collect_values_by_key(running_totals, "n", "preceding") == {
            n: sum(
                value
                for row_group, row_n, value in rows
                if row_group == group and row_n > n
            )
            for group, n, _ in rows
        }
        assert collect_values_by_key(
            exact_median(df, ["g"], "value"), "g", "median"
        ) == {
            group: statistics.median(
                value for row_group, _, value in rows if row_group == group
            )
            for group in ("hot", "a", "b", None)
        }


def test_gains_and_previous_values_handle_counter_decreases_and_nulls(spark):
    totals = [
        ("c", jan(2 * n + 1), x) for n, x in enumerate([100, 130, 120, 150, None, 170])
    ]
    snapshots = make_df(spark, "k string, d date, x bigint", totals)
    gains = with_gains(snapshots, ["k"], "d", {"gain": "x"})
    previous_col = previous_value("x", Window.partitionBy("k").orderBy("d"))
    rows = gains.withColumn("before", previous_col).orderBy("d").collect()
    assert [row.gain for row in rows] == [0, 30, 0, 30, 0, 0]
    assert [row.before for row in rows] == [100, 100, 130, 120, 150, None]


def test_duplicate_detection_is_null_safe(spark):
    pairs = [(None, "a"), (None, "a"), (1, None), (1, ""), (2, None)]
    df = make_df(spark, "k int, v string", pairs)
    assert collect_values_by_key(deduplicate_by_key(df, ["k"]), "k", "conflict") == {
        None: False,
        1: True,
        2: False,
    }
    with pytest.raises(DuplicateKeyError, match=r"things: 2 values of the key \(k\)"):
        require_unique(df, ["k"], "things")


def test_as_of_lookup_matches_latest_row_with_unbounded_lookback(spark):
    facts = make_df(
        spark, "k string, day date", [("a", jan(10)), ("a", jan(12)), ("b", jan(10))]
    )
    history = [
        ("a", jan(1)),
        ("a", jan(2)),
        ("a", jan(12)),
        ("a", jan(30)),
        ("b", jan(11)),
    ]
    history = make_df(spark, "k string, since date", history)
    matched = joins.as_of_lookup(
        facts, history, ["k"], "day", "since", Period(jan(10), jan(20))
    )
    assert collect_rows(matched, "k", "day", "since") == Counter(
        [("a", jan(10), jan(2)), ("a", jan(12), jan(12)), ("b", jan(10), None)]
    )


def test_lookup_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        joins.lookup(
            make_df(spark, "k int", [(1,)]), make_df(spark, "k bigint", [(1,)]), ["k"]
        )
