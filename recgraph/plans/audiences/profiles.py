"""Political leaning profiles of users and channels, based on co-sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import LEFT, RIGHT, STUDY, Study
from recgraph.operators.joins import salted_lookup
from recgraph.plans.export.leanings import latest_leanings
from recgraph.plans.export.shares import (
    get_audience_members,
    filter_known_users,
    channel_shares,
)
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources


def user_profiles(shares: DataFrame, leanings: DataFrame) -> DataFrame:
    """Return each user's channel counts by camp, active days and right-leaning fraction."""
    shares = materialize(filter_known_users(shares).distinct())
    labelled = salted_lookup(
        get_audience_members(shares), leanings, ["channel_id"], like=shares
    )
    active_days = shares.groupBy("user_id").agg(
        F.count_distinct("creation_date").alias("active_days")
    )
    left = F.col("left_channels")
    right = F.col("right_channels")
    profiles = _count_channels_by_camp(labelled).join(active_days, "user_id")
    return profiles.withColumn("right_share", F.try_divide(right, left + right))


def audience_profiles(members: DataFrame, leanings: DataFrame) -> DataFrame:
    """For each channel, aggregate the leanings of the other labelled channels its users share.

    ``members`` must be materialized. The channel's own label is subtracted from each user's totals,
    which avoids generating channel pairs.
    """
    labelled = salted_lookup(members, leanings, ["channel_id"])
    left, right = (
        F.col(total_col) - F.col("leaning").eqNullSafe(camp).cast("long")
        for camp, total_col in ((LEFT, "left_channels"), (RIGHT, "right_channels"))
    )
    return (
        salted_lookup(
            labelled,
            _count_channels_by_camp(labelled),
            ["user_id"],
            "inner",
            like=members,
        )
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("users"),
            F.count_if(left + right > 0).alias("scored_users"),
            F.count_if((left > 0) & (right > 0)).alias("mixed_users"),
            F.avg(F.try_divide(right, left + right)).alias("mean_right_share"),
        )
    )


def user_leaning_mix(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Summarize the leanings of the channels each user shared over the whole study.

    Returns one row per known user, counting their active days and distinct channels by latest label.
    ``right_share`` is the fraction of labelled channels that lean right, or null if there are none.
    """
    sources = Sources(spark, data_dir)
    leanings = latest_leanings(sources.classifications, study)
    return user_profiles(channel_shares(sources, study), leanings)


def channel_audience_leaning(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Score each shared channel by the leanings of the other channels its users share.

    A user's score is the fraction of their other labelled channels that lean right, and
    ``mean_right_share`` averages it over the ``scored_users``. The channel's own label is excluded,
    so the result is an independent check on that label.
    """
    sources = Sources(spark, data_dir)
    members = materialize(get_audience_members(channel_shares(sources, study)))
    return audience_profiles(members, latest_leanings(sources.classifications, study))


def _count_channels_by_camp(labelled: DataFrame) -> DataFrame:
    leaning = F.col("leaning")
    return labelled.groupBy("user_id").agg(
        F.count_if(leaning == LEFT).alias("left_channels"),
        F.count_if(leaning == RIGHT).alias("right_channels"),
        F.count_if(leaning.isNull()).alias("other_channels"),
    )
