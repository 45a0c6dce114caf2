"""Test reports against small, hand-computed examples. All accounts and URLs are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from recgraph.plans.audiences.migration import audience_migration
from recgraph.plans.channels.onsets import exposure_event_study
from recgraph.plans.quality.collection import arrival_delays
from recgraph.plans.quality.inflation import audience_inflation, sharer_rings
from recgraph.plans.steps.intermediates import join_url_video
from tests.samples import EXAMPLE_STUDY, make_example_tables
from tests.support import collect_values_by_key, jan, collect_rows, write_sources


def write_example_sources(data_dir, **overrides) -> str:
    return write_sources(data_dir, **{**make_example_tables(), **overrides})


def test_migration_counts_full_months_including_shares_outside_windows(spark, tmp_path):
    shares = [("mover", "t3", date(2019, 12, 2)), ("mover", "t1", jan(30))]
    shares += [("gone", "t1", date(2019, 12, 1)), ("gone", "t1", date(2020, 2, 1))]
    study = replace(EXAMPLE_STUDY, window_days=5)
    transitions = audience_migration(
        spark, write_example_sources(tmp_path, url_shares=shares), study
    )
    assert collect_rows(transitions) == Counter(
        [(jan(1), "LEFT", "RIGHT", 1, 1.0), (jan(1), "RIGHT", "ABSENT", 1, 1.0)]
    )


def test_flags_high_volume_and_repetitive_single_channel_users_as_bots(spark, tmp_path):
    # A three-day window allows up to 15 posts and 6 repeats before a user is flagged.
    shares = [("heavy", url, jan(3)) for url in ("t1", *map(str, range(15)))]
    shares += [("repetitive", "t1", jan(4))] * 8 + [("keen", "t1", jan(4))] * 7
    shares += [("formerly heavy", "t1", jan(1))] * 50 + [
        ("formerly heavy", "t1", jan(2))
    ]
    actual = audience_inflation(
        spark, write_example_sources(tmp_path, url_shares=shares), EXAMPLE_STUDY
    )
    assert collect_rows(actual) == Counter([("A", 4, 2, 0, 2)])


def test_sharer_rings_group_similar_accounts_transitively(spark, tmp_path):
    # Pairs (a, b) and (b, c) each have 9 of 11 URLs in common; (c, d) has only 8 of 12.
    url_offsets = {"a": 0, "b": 1, "c": 2, "d": 4}
    shares = [
        (user, f"l{offset + n}", jan(1))
        for user, offset in url_offsets.items()
        for n in range(10)
    ]
    rings = sharer_rings(spark, write_sources(tmp_path, url_shares=shares))
    assert collect_rows(rings) == Counter((user, "a", 3) for user in "abc")


def test_arrival_delays_report_cumulative_distribution(spark, tmp_path):
    shares = [("u", "l", jan(1), datetime(2020, 1, day, 23)) for day in (1, 1, 2, 11)]
    shares.append(("u", "l", None, datetime(2020, 1, 1)))
    assert collect_rows(
        arrival_delays(spark, write_sources(tmp_path, url_shares=shares))
    ) == Counter(
        [
            ("url_shares", 0, 2, 0.5),
            ("url_shares", 1, 1, 0.75),
            ("url_shares", 10, 1, 1.0),
        ]
    )


def test_event_study_controls_for_common_trend(spark, tmp_path):
    # B is first recommended on January 4, when its daily gain rises from 9 to 99. A's stays at 9.
    totals = {"A": [1, 10, 19, 28], "B": [1, 10, 109, 208]}
    stats = [
        (jan(day), channel, n)
        for channel in totals
        for day, n in enumerate(totals[channel], start=2)
    ]
    data_dir = write_example_sources(
        tmp_path, channel_stats=stats, related_videos=[(jan(4), "a1", "b1", 1)]
    )
    lifts = exposure_event_study(
        spark, data_dir, EXAMPLE_STUDY, quiet_days=1, span_days=1
    )
    expected_lift = math.log(10) / 2
    assert collect_values_by_key(
        lifts, "days_since_onset", "mean_log_lift"
    ) == pytest.approx({-1: 0, 0: expected_lift, 1: expected_lift})


def test_join_url_video_drops_videos_without_channel(spark, example):
    assert collect_rows(
        join_url_video(spark, example).filter("user_id = 'u3'")
    ) == Counter([("u3", "c1", jan(4), "C")])
