"""Audience inflation caused by bots and coordinated accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.operators.graphs.components import label_groups
from recgraph.operators.joins import salted_lookup
from recgraph.plans.audiences.affinity import (
    MIN_POST_JACCARD,
    MIN_POSTS,
    build_post_index,
)
from recgraph.plans.export.audiences import get_last_window_members
from recgraph.plans.export.shares import filter_eligible_shares
from recgraph.session import run_concurrently
from recgraph.sources.readers import Sources


def detect_account_rings(
    shares: DataFrame, min_posts: int, min_jaccard: float
) -> DataFrame:
    """Group accounts into rings, the connected components of the post similarity graph."""
    groups = build_post_index(shares, min_posts, min_jaccard).similar_groups()
    return label_groups(groups.select("node"), groups).toDF(
        "user_id", "ring_id", "ring_size"
    )


def detect_bot_accounts(
    posts: DataFrame,
    members: DataFrame,
    max_channels: int,
    max_posts: float,
    max_repeats: float,
) -> DataFrame:
    """Return accounts that exceed the threshold for shared channels, posts or repeated links."""
    over_channel_limit = (
        members.groupBy("user_id").count().filter(F.col("count") > max_channels)
    )
    url_counts = posts.groupBy("user_id", "url").count()
    post_count = F.sum("count")
    url_count = F.count("*")
    is_excessive = (
        (post_count > max_posts) | (post_count - url_count > max_repeats)
    ).alias("excessive")
    over_post_limits = (
        url_counts.groupBy("user_id").agg(is_excessive).filter("excessive")
    )
    return (
        over_channel_limit.select("user_id")
        .union(over_post_limits.select("user_id"))
        .distinct()
    )


def compute_audience_composition(
    members: DataFrame, rings: DataFrame, bots: DataFrame
) -> DataFrame:
    """Count each channel's users by type, and its audience with bots excluded and rings collapsed.

    A bot that belongs to a ring is counted only as a bot.
    """
    flagged_users = bots.withColumn("robot", F.lit(True)).join(rings, "user_id", "full")
    is_bot = F.col("robot").isNotNull()
    ring_id = F.when(~is_bot, F.col("ring_id"))
    is_unflagged = ~is_bot & ring_id.isNull()
    return (
        salted_lookup(members, flagged_users, ["user_id"])
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("users"),
            F.count_if(is_bot).alias("robots"),
            F.count(ring_id).alias("ring_members"),
            (F.count_if(is_unflagged) + F.count_distinct(ring_id)).alias(
                "independent_users"
            ),
        )
    )


def sharer_rings(
    spark: SparkSession,
    data_dir: str,
    min_posts: int = MIN_POSTS,
    min_jaccard: float = MIN_POST_JACCARD,
) -> DataFrame:
    """Group accounts with coordinated posting into rings.

    Returns one row per account in any ``coordinated_sharers`` pair. A ring is a connected component
    of those pairs, identified by its smallest account id.
    """
    return detect_account_rings(Sources(spark, data_dir).shares, min_posts, min_jaccard)


def audience_inflation(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    max_channels: int = 100,
    max_daily_posts: float = 5.0,
    max_daily_repeats: float = 2.0,
) -> DataFrame:
    """Count the bots and ring members in each channel's audience for the final window.

    An account is a bot if, in that window, it shared more than ``max_channels`` channels, or its
    daily average exceeded ``max_daily_posts`` posts of any link or ``max_daily_repeats`` posts of
    links it had already posted. ``independent_users`` excludes bots and counts each ring once.
    """
    sources = Sources(spark, data_dir)
    members, rings = run_concurrently(
        spark,
        lambda: get_last_window_members(sources, study),
        lambda: detect_account_rings(sources.shares, MIN_POSTS, MIN_POST_JACCARD),
    )
    limits = (
        daily_limit * study.window_days
        for daily_limit in (max_daily_posts, max_daily_repeats)
    )
    posts = filter_eligible_shares(sources.shares, study.last_window)
    return compute_audience_composition(
        members, rings, detect_bot_accounts(posts, members, max_channels, *limits)
    )
