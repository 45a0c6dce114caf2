"""Check that models beat their baselines on held-out data without data leakage."""

from __future__ import annotations

import zlib
from collections import Counter
from datetime import date

import numpy as np
import pytest

from recgraph import Period
from recgraph.plans.export.shares import CHANNEL_SHARE_SCHEMA
from recgraph.plans.models.evaluation import get_score_table
from recgraph.plans.models.ideal_points import (
    channel_ideal_points,
    compute_channel_positions,
)
from recgraph.plans.models.leaning import classify_channels
from recgraph.plans.models.links import predict_recommendation_links
from recgraph.plans.models.views import (
    forecast_channel_views,
    forecast_gains,
    fit_least_squares,
)
from tests.samples import generate_dirty_tables
from tests.support import (
    collect_values_by_key,
    run_reference_sql,
    make_df,
    collect_rows,
    settings,
    write_sources,
)

LABEL_SCHEMA = "channel_id string, leaning string"
ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def filter_tables_through_date(
    tables: dict[str, list[tuple]], cutoff: date
) -> dict[str, list[tuple]]:
    """Return the tables with rows dated after ``cutoff`` removed."""
    return {
        name: [
            row for row in rows if not any(type(v) is date and v > cutoff for v in row)
        ]
        for name, rows in tables.items()
    }


@pytest.mark.parametrize(("labels", "probability"), [([], 0.5), ([("a", "LEFT")], 0.0)])
def test_leaning_classifier_handles_empty_or_single_class_labels(
    spark, labels, probability
):
    shares = make_df(spark, CHANNEL_SHARE_SCHEMA, [("u", "a", None), (None, "", None)])
    edges = make_df(
        spark, "seed_channel_id string, recommended_channel_id string", [("b", None)]
    )
    predictions = classify_channels(shares, edges, make_df(spark, LABEL_SCHEMA, labels))
    expected = dict.fromkeys(["a", "", "b"], probability)
    assert (
        collect_values_by_key(predictions, "channel_id", "right_probability")
        == expected
    )


def test_ideal_points_recover_channel_order_from_two_labels(spark):
    edges = [(f"u{n}", f"c{c}") for n in range(6) for c in range(n, n + 4)]
    members = make_df(
        spark, "user_id string, channel_id string", [*edges, ("loner", "island")]
    )
    leanings = make_df(
        spark, LABEL_SCHEMA, [("c2", "LEFT"), ("c6", "RIGHT"), ("unshared", "RIGHT")]
    )
    positions = collect_values_by_key(
        compute_channel_positions(members, leanings, 1e-4), "channel_id", "position"
    )
    assert sorted(positions, key=positions.get) == [f"c{n}" for n in range(9)]
    values = list(positions.values())
    assert (np.mean(values), np.std(values)) == pytest.approx((0, 1))


def test_ideal_points_separate_unlabeled_clusters_and_ignore_disconnected_pair(spark):
    schema = "user_id string, channel_id string"
    edges = [
        (f"{cluster}{n}", f"{cluster}{(n + k) % 4}")
        for cluster in "ab"
        for n in range(8)
        for k in range(3)
    ]
    edges += [("bridge", "a0"), ("bridge", "b0")]
    positions, positions_with_disconnected_pair = (
        collect_values_by_key(
            compute_channel_positions(make_df(spark, schema, rows), labels, 1e-4),
            "channel_id",
            "position",
        )
        for rows, labels in (
            (edges, make_df(spark, LABEL_SCHEMA, [])),
            (
                [*edges, ("own", "x"), ("own", "y")],
                make_df(spark, LABEL_SCHEMA, [("x", "RIGHT")]),
            ),
        )
    )
    assert {channel: round(position) for channel, position in positions.items()} == {
        f"{cluster}{n}": sign
        for cluster, sign in (("a", -1), ("b", 1))
        for n in range(4)
    }
    assert positions_with_disconnected_pair == pytest.approx(positions)


def test_forecast_weights_full_history_by_recency(spark):
    # 70 days with a daily gain of 10, followed by 30 days with a daily gain of 1,000.
    days = Period(date(2019, 9, 23), date(2019, 12, 31)).days()
    rows = [(day, "A", 10 if n < 70 else 1000) for n, day in enumerate(days)]
    history = make_df(
        spark, "creation_date date, channel_id string, view_count long", rows
    )
    horizon = Period(date(2020, 1, 1), date(2020, 1, 1))
    fast_decay, slow_decay = (
        forecast_gains(history, horizon, 14, half_life).first()[2]
        for half_life in (10, 1000)
    )
    assert (fast_decay, slow_decay) == pytest.approx((1000, 10), rel=0.1)


def test_ideal_points_separate_held_out_labels(spark, collections, folder):
    data_dir = collections["sample"]
    points = channel_ideal_points(spark, data_dir, output=folder.path).toPandas()
    points = points.set_index(["kind", "id"])
    test_points = points[points.split == "test"]
    accuracy = (
        (test_points.position >= 0) == (test_points.known_leaning == "RIGHT")
    ).mean()
    saved_scores = get_score_table(folder, "ideal_points").read().first()
    assert saved_scores.model == pytest.approx(accuracy)
    assert accuracy > saved_scores.baseline

    members = run_reference_sql("user_channel_shares", data_dir).to_pandas().dropna()
    members = members[["user_id", "channel_id"]].drop_duplicates()
    means = (
        members.channel_id.map(points.position["channel"])
        .groupby(members.user_id)
        .mean()
    )
    np.testing.assert_allclose(points.position["user"].sort_index(), means, atol=1e-12)


def test_link_prediction_ignores_rows_after_cutoff(spark, messy, tmp_path):
    truncated_dir = write_sources(
        tmp_path,
        **filter_tables_through_date(generate_dirty_tables(seed=1), date(2020, 1, 20)),
    )
    full_result = collect_rows(
        predict_recommendation_links(spark, messy).drop("appeared")
    )
    assert full_result
    assert (
        collect_rows(
            predict_recommendation_links(spark, truncated_dir).drop("appeared")
        )
        == full_result
    )


def test_forecast_beats_naive_baseline(spark, collections, folder):
    data_dir = collections["sample"]
    stats = (
        run_reference_sql("channel_daily_stats", data_dir)
        .to_pandas()
        .sort_values("creation_date")
    )
    history = (
        stats[stats.creation_date <= date(2020, 2, 13)].groupby("channel_id").view_count
    )
    actual_views = stats.set_index(["channel_id", "creation_date"]).view_count
    forecast = forecast_channel_views(spark, data_dir, output=folder.path)
    assert collect_rows(forecast.drop("predicted_view_count")) == Counter(
        (channel, day, actual_views.get((channel, day)), latest_gain)
        for channel, latest_gain in history.last()[history.size() >= 14].items()
        for day in (date(2020, 2, n) for n in range(14, 21))
    )

    log_views = np.log1p(forecast.toPandas().filter(like="view_count"))
    assert (
        np.isfinite(log_views.predicted_view_count)
        & (log_views.predicted_view_count >= 0)
    ).all()
    errors = log_views.sub(log_views.actual_view_count, axis=0).abs().mean()
    assert errors.predicted_view_count < errors.naive_view_count
    saved_scores = get_score_table(folder, "view_forecast").read().first()
    assert saved_scores[1:3] == pytest.approx(
        (errors.predicted_view_count, errors.naive_view_count)
    )


def test_forecast_ignores_snapshots_after_cutoff(spark, messy, tmp_path):
    truncated_dir = write_sources(
        tmp_path,
        **filter_tables_through_date(generate_dirty_tables(seed=1), date(2020, 2, 13)),
    )
    full_result = collect_rows(
        forecast_channel_views(spark, messy).drop("actual_view_count")
    )
    assert full_result
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        truncated_result = collect_rows(
            forecast_channel_views(spark, truncated_dir).drop("actual_view_count")
        )
    assert truncated_result == full_result


@pytest.mark.parametrize(
    ("rows", "coefficients"),
    [
        ([(1, 0.1, 0.3), (2, 0.2, 0.6), (5, 0.7, 2.1)], [None] * 3),
        ([(1, 1, 0.1), (2, 2, 0.1), (5, 3, 0.1)], [None] * 3),
        ([(4, 1, 1), (4, 2, 5), (4, 3, 2)], [4, 0, 0]),
    ],
    ids=["collinear", "constant predictor", "constant outcome"],
)
def test_degenerate_fits_are_null(spark, rows, coefficients):
    observed = make_df(spark, "y double, a double, b double", rows)
    fit = fit_least_squares(observed, "y", ["a", "b"]).collect()
    assert [row.coefficient for row in fit] == coefficients
    assert {(row.observations, row.r_squared) for row in fit} == {(3, None)}
