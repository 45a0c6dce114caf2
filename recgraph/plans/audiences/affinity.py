"""Channel similarity by audience overlap, and account similarity by post overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.functions.values import jaccard
from recgraph.operators.daysets import count_by_day
from recgraph.operators.similarity import PrefixIndex, nearest_sets
from recgraph.plans.export.audiences import (
    shift_to_report_dates,
    build_audiences,
    get_last_window_members,
    get_recommended_pairs,
    with_user_counts,
)
from recgraph.plans.export.edges import build_edges
from recgraph.plans.export.leanings import (
    LEANING_PAIR_COLUMNS,
    compute_daily_leanings,
    with_leanings,
)
from recgraph.scratch import materialize, materialize_all
from recgraph.sources.readers import Sources

# Minimum posts for an account to be compared, and minimum similarity for two accounts to match.
MIN_POSTS = 10
MIN_POST_JACCARD = 0.7


def nearest_channels(members: DataFrame, neighbours: int) -> DataFrame:
    """Return each channel's nearest ``neighbours`` by Jaccard similarity of their audiences."""
    return nearest_sets(members, "channel_id", "user_id", neighbours).select(
        F.col("channel_id_1").alias("channel_id"),
        "position",
        F.col("channel_id_2").alias("neighbour_id"),
        F.col("common").alias("common_users"),
        "jaccard",
    )


def daily_active_users(audiences: DataFrame) -> DataFrame:
    """Count distinct ``active_users`` per ``day`` across all channel audiences."""
    users = audiences.groupBy("user_id", "block").agg(F.bit_or("days").alias("days"))
    return count_by_day(users, [], active_users=F.col("days"))


def overlap_lift(
    pairs: DataFrame, active_users: DataFrame, leanings: DataFrame
) -> DataFrame:
    """Compare observed audience overlap with that expected under independence, by leaning pair."""
    # Small enough to broadcast: one row per day of the study.
    daily_users = F.broadcast(
        active_users.withColumnRenamed("day", "recommendation_date")
    )
    valid_pairs = pairs.dropna(subset=["seed_user_count", "recommended_user_count"])
    expected = (
        F.col("seed_user_count")
        / F.col("active_users")
        * F.col("recommended_user_count")
    )
    return (
        with_leanings(
            materialize(valid_pairs.fillna(0, ["common_user_count"])), leanings
        )
        .join(daily_users, "recommendation_date")
        .groupBy(*LEANING_PAIR_COLUMNS)
        .agg(
            F.count("*").alias("pair_days"),
            F.sum("common_user_count").alias("observed_common"),
            F.sum(expected).alias("expected_common"),
            (F.sum("common_user_count") / F.sum(expected)).alias("lift"),
            F.avg(
                jaccard(
                    "common_user_count", "seed_user_count", "recommended_user_count"
                )
            ).alias("mean_jaccard"),
        )
    )


def build_post_index(
    shares: DataFrame, min_posts: int, min_jaccard: float
) -> PrefixIndex:
    """Build a prefix index of each account's distinct posts, where a post is a (URL, date) pair."""
    posts = materialize(
        shares.select("user_id", "url", "creation_date").dropna().distinct()
    )
    return PrefixIndex(
        posts, "user_id", ["url", "creation_date"], min_jaccard, min_posts
    )


def find_similar_accounts(
    shares: DataFrame, min_posts: int, min_jaccard: float
) -> DataFrame:
    """Return all account pairs whose post sets have a similarity of at least ``min_jaccard``."""
    pairs = build_post_index(shares, min_posts, min_jaccard).similar_pairs()
    return pairs.select(
        F.col("user_id_1").alias("user_1"),
        F.col("user_id_2").alias("user_2"),
        F.col("size_1").alias("posts_1"),
        F.col("size_2").alias("posts_2"),
        F.col("common").alias("common_posts"),
        jaccard("common", "size_1", "size_2").alias("jaccard"),
    )


def similar_channels(
    spark: SparkSession, data_dir: str, study: Study = STUDY, neighbours: int = 10
) -> DataFrame:
    """Find each channel's most similar channels, based on the last audience window.

    Returns up to ``neighbours`` rows per channel, ranked by exact Jaccard similarity, then common
    users, then id.
    """
    return nearest_channels(
        get_last_window_members(Sources(spark, data_dir), study), neighbours
    )


def overlap_lift_by_leaning(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Measure whether recommendations connect channels whose audiences already overlap.

    Returns one row per leaning pair, comparing the common users of recommended channel pairs with
    the number expected if all active users shared independently. A ``lift`` above 1 means more
    overlap than expected by chance.
    """
    sources = Sources(spark, data_dir)
    cross_channel_edges = build_edges(sources, study).filter(
        "seed_channel_id != recommended_channel_id"
    )
    pairs, audiences = materialize_all(
        get_recommended_pairs(cross_channel_edges), build_audiences(sources, study)
    )
    return overlap_lift(
        with_user_counts(pairs, audiences, study),
        daily_active_users(shift_to_report_dates(audiences, study)),
        compute_daily_leanings(sources.classifications, study),
    )


def coordinated_sharers(
    spark: SparkSession,
    data_dir: str,
    min_posts: int = MIN_POSTS,
    min_jaccard: float = MIN_POST_JACCARD,
) -> DataFrame:
    """Find account pairs with coordinated posting, which inflates audience sizes.

    A post is a (URL, date) pair, and all dates are included. Returns one row per pair of accounts
    with at least ``min_posts`` posts each and a Jaccard similarity of at least ``min_jaccard``.
    """
    return find_similar_accounts(
        Sources(spark, data_dir).shares, min_posts, min_jaccard
    )
