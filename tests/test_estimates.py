"""Check that approximate results match exact results within their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recgraph import Study
from recgraph.plans.estimates.audiences import (
    approx_similar_channels,
    audience_sketches,
    build_daily_sketches,
    find_similar_channels_minhash,
    with_estimated_user_counts,
)
from recgraph.plans.estimates.gains import QUANTILES, compute_gain_quantiles
from recgraph.plans.export.shares import get_audience_members
from tests.support import run_reference_sql, make_df, jan, collect_rows_by_key

BOTH = pytest.mark.parametrize("collection", ["sample", "messy"])

# User ID ranges per channel. Most far exceed the capacity of a sketch.
LARGE_AUDIENCES = {
    "a": range(90_000),
    "b": range(45_000, 135_000),
    "small": range(89_900, 90_100),
}


@pytest.fixture
def large_shares(spark):
    bounds = [
        (channel, users.start, users.stop - 1)
        for channel, users in LARGE_AUDIENCES.items()
    ]
    return (
        make_df(spark, "channel_id string, low int, high int", bounds)
        .withColumn("user", F.explode(F.sequence("low", "high")))
        .withColumn("creation_date", F.explode(F.lit([jan(1), jan(2)])))
        .select(
            F.col("user").cast("string").alias("user_id"), "channel_id", "creation_date"
        )
    )


def test_large_audiences_are_estimated_from_bounded_sketches(spark, large_shares):
    daily_sketches = build_daily_sketches(large_shares)
    assert daily_sketches.agg(F.max(F.length("sketch"))).first()[0] < 33_000

    pairs = [
        (jan(3), src, dst)
        for src in LARGE_AUDIENCES
        for dst in (*LARGE_AUDIENCES, "unshared")
    ]
    schema = "recommendation_date date, seed_channel_id string, recommended_channel_id string"
    sketches = audience_sketches(
        daily_sketches, Study(start=jan(3), end=jan(4), window_days=5)
    )
    rows = with_estimated_user_counts(make_df(spark, schema, pairs), sketches).collect()
    assert len(rows) == len(pairs)
    for _, src, dst, seed_count, recommended_count, common_count in rows:
        a = set(LARGE_AUDIENCES[src])
        b = set(LARGE_AUDIENCES.get(dst, ()))
        assert (seed_count, recommended_count) == pytest.approx(
            (len(a), len(b)), rel=0.05
        )
        assert abs(common_count - len(a & b)) <= 0.05 * math.sqrt(len(a) * len(b))
        assert common_count <= min(seed_count, recommended_count)
        assert src != dst or seed_count == recommended_count == common_count


@BOTH
def test_approx_similar_channels_has_high_recall(spark, collections, collection):
    data_dir = collections[collection]
    key_cols = ["channel_1", "channel_2"]
    links = collect_rows_by_key(run_reference_sql("audience_links", data_dir), key_cols)
    exact = {(left, right): row for (left, right), row in links.items() if left < right}
    actual = collect_rows_by_key(
        approx_similar_channels(spark, data_dir).toArrow(), key_cols
    )
    high_jaccard_pairs = {key for key, row in exact.items() if row["jaccard"] >= 0.3}
    assert len(high_jaccard_pairs - actual.keys()) <= math.ceil(
        0.05 * len(high_jaccard_pairs)
    )
    assert actual
    for key, row in actual.items():
        assert 0.2 <= row["approx_jaccard"] == pytest.approx(exact[key]["jaccard"])
        assert (row["users_1"], row["users_2"]) == (
            exact[key]["users_1"],
            exact[key]["users_2"],
        )


def test_minhash_estimates_jaccard_for_large_audiences(large_shares):
    (row,) = find_similar_channels_minhash(
        get_audience_members(large_shares), 0.2
    ).collect()
    assert row[:4] == ("a", "b", 90_000, 90_000)
    assert row.approx_jaccard == pytest.approx(1 / 3, abs=0.03)


def assert_near_quantiles(row, values) -> None:
    sorted_values = np.sort(values)
    count = len(values)
    assert row["value_count"] == count
    for name, quantile in QUANTILES.items():
        ranks = np.flatnonzero(sorted_values == row[name]) + 1
        assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_gain_quantiles_stay_accurate_beyond_summary_capacity(spark):
    stats = spark.range(200_000, numPartitions=7).select(
        F.lit(jan(1)).alias("creation_date"),
        F.col("id").cast("string").alias("channel_id"),
        (F.col("id") * 7919 % 200_000).alias("view_count"),
    )
    schema = "recommendation_date date, recommended_channel_id string"
    edges = make_df(spark, schema, [(jan(1), None)])
    (row,) = compute_gain_quantiles(edges, stats).collect()
    assert_near_quantiles(row, np.arange(200_000))
