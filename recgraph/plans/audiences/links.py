"""Top hosts of shared links, and the lag between a video's first share and recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.functions.dates import days_between
from recgraph.functions.urls import url_host
from recgraph.functions.values import prevent_inlining
from recgraph.operators.joins import lookup, salted_lookup
from recgraph.operators.ranking import top_per_group
from recgraph.plans.export.shares import build_video_shares
from recgraph.sources.readers import Sources


def weekly_top_hosts(
    shares: DataFrame, resolutions: DataFrame, top_n: int
) -> DataFrame:
    """Return each week's ``top_n`` hosts by distinct users, with their distinct link counts."""
    host = prevent_inlining(F.lower(url_host(F.col("validated_url"))))
    hosts = resolutions.select("url", host.alias("host"))
    valid_shares = shares.dropna(subset=["user_id", "creation_date"])
    weekly = (
        salted_lookup(valid_shares, hosts.dropna().distinct(), ["url"], "inner")
        .groupBy(F.trunc("creation_date", "week").alias("week"), "host")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("url").alias("links"),
        )
    )
    ranked = top_per_group(weekly, ["week"], [F.desc("users"), "host"], top_n)
    return ranked.select("week", "position", "host", "users", "links")


def first_mentions(shares: DataFrame, related: DataFrame, early_days: int) -> DataFrame:
    """Return each video's first share date, first recommendation date and early sharer count."""
    first_recommendations = (
        related.filter(F.col("recommendation_date").isNotNull())
        .groupBy(F.col("recommended_video_id").alias("video_id"))
        .agg(F.min("recommendation_date").alias("first_recommended"))
        .filter(F.col("video_id") != "")
    )
    is_early = days_between("creation_date", "first_recommended").between(1, early_days)
    first_shares = (
        lookup(
            shares.filter(F.col("video_id") != ""), first_recommendations, ["video_id"]
        )
        .groupBy("video_id")
        .agg(
            F.min("creation_date").alias("first_shared"),
            F.count_distinct(F.when(is_early, F.col("user_id"))).alias("early"),
        )
    )
    return first_shares.join(first_recommendations, "video_id", "full").select(
        "video_id",
        "first_shared",
        "first_recommended",
        days_between("first_shared", "first_recommended").alias("lag_days"),
        F.when(F.isnotnull("first_recommended"), F.zeroifnull("early")).alias(
            "early_sharers"
        ),
    )


def shared_host_ranking(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Rank the hosts that shared links resolve to, by week.

    Returns the ``top_n`` lowercased hosts by distinct users for each week (starting Monday), with
    their distinct link counts. This shows how the video site compares with other sites.
    """
    sources = Sources(spark, data_dir)
    return weekly_top_hosts(sources.shares, sources.resolutions, top_n)


def share_to_recommendation_lag(
    spark: SparkSession, data_dir: str, study: Study = STUDY, early_days: int = 7
) -> DataFrame:
    """Compute the lag between each video's first share and its first recommendation.

    Returns one row per shared or recommended video, across all dates. ``lag_days`` is positive when
    the share came first, and ``early_sharers`` counts the users who shared the video in the
    ``early_days`` days before its first recommendation.
    """
    sources = Sources(spark, data_dir)
    return first_mentions(
        build_video_shares(sources, study), sources.related, early_days
    )
