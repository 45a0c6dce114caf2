"""Recommendation list analyses: rank profiles, churn between crawls and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.functions.values import jaccard
from recgraph.operators.joins import lookup, salted_lookup
from recgraph.operators.ranking import exact_median
from recgraph.plans.export.dataset import build_dataset
from recgraph.plans.export.edges import PLACEMENT_COLUMNS, build_edges
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources

DATE_COLUMN = "recommendation_date"


def profile_by_rank(dataset: DataFrame) -> DataFrame:
    """Summarise similarity to the seed and recommended channel size for each rank."""
    is_cross_leaning = F.col("seed_political_leaning") != F.col(
        "recommended_political_leaning"
    )
    features = materialize(
        dataset.select(
            "rank",
            (F.col("seed_channel_id") == F.col("recommended_channel_id")).alias(
                "same_channel"
            ),
            (F.col("category_seed") == F.col("category_recommended")).alias(
                "same_category"
            ),
            is_cross_leaning.alias("crosses"),
            F.zeroifnull("common_user_count").alias("common_users"),
            F.col("recommended_cumulative_subscriber_count").alias("subscribers"),
        )
    )
    counts = features.groupBy("rank").agg(
        F.count("*").alias("recommendations"),
        F.count_if("same_channel").alias("same_channel"),
        F.count_if("same_category").alias("same_category"),
        F.count("crosses").alias("both_labelled"),
        F.count_if("crosses").alias("cross_leaning"),
        F.avg("common_users").alias("mean_common_users"),
    )
    medians = exact_median(features, ["rank"], "subscribers")
    profile = lookup(counts, medians, ["rank"], nulls_match=True)
    return profile.withColumnRenamed("median", "median_subscribers")


def compute_list_changes(edges: DataFrame) -> DataFrame:
    """Count the videos kept, added and removed between consecutive lists for the same seed."""
    seed_column = "seed_video_id"
    video_column = "recommended_video_id"
    best_ranks = materialize(
        edges.groupBy(seed_column, DATE_COLUMN, video_column).agg(
            F.min("rank").alias("place")
        )
    )

    seed_window = Window.partitionBy(seed_column).orderBy(DATE_COLUMN)
    list_sizes = (
        best_ranks.groupBy(seed_column, DATE_COLUMN)
        .agg(F.count("*").alias("size"))
        .withColumn("previous_date", F.lag(DATE_COLUMN).over(seed_window))
        .withColumn("previous_size", F.lag("size").over(seed_window))
        .dropna(subset="previous_date")
    )
    # A video counts as kept if its previous appearance for this seed was in the previous list.
    video_window = Window.partitionBy(seed_column, video_column).orderBy(DATE_COLUMN)
    overlaps = (
        best_ranks.withColumn("previous_date", F.lag(DATE_COLUMN).over(video_window))
        .withColumn("shift", F.abs(F.col("place") - F.lag("place").over(video_window)))
        .groupBy(seed_column, DATE_COLUMN, "previous_date")
        .agg(F.count("*").alias("kept"), F.avg("shift").alias("mean_rank_shift"))
    )
    joined = list_sizes.join(
        overlaps, [seed_column, DATE_COLUMN, "previous_date"], "left"
    ).fillna(0, ["kept"])
    return joined.select(
        seed_column,
        DATE_COLUMN,
        "previous_date",
        "kept",
        (F.col("size") - F.col("kept")).alias("added"),
        (F.col("previous_size") - F.col("kept")).alias("removed"),
        jaccard("kept", "size", "previous_size").alias("jaccard"),
        "mean_rank_shift",
    )


def find_video_streaks(edges: DataFrame) -> DataFrame:
    """Find each streak of consecutive crawl days on which a video was recommended."""
    placements = edges.select(*PLACEMENT_COLUMNS).withColumnRenamed(
        "recommended_video_id", "video_id"
    )
    materialized_placements = materialize(placements)
    # One row per study day, so it is small enough for an unpartitioned window and a broadcast.
    crawl_days = materialized_placements.select(DATE_COLUMN).distinct()
    crawl_days = crawl_days.withColumn(
        "crawl", F.row_number().over(Window.orderBy(DATE_COLUMN))
    )

    # Gaps and islands: the crawl number minus the video's row number is constant within a streak.
    video_row_number = F.row_number().over(
        Window.partitionBy("video_id").orderBy(DATE_COLUMN)
    )
    streak_days = (
        materialized_placements.select("video_id", DATE_COLUMN)
        .distinct()
        .join(F.broadcast(crawl_days), DATE_COLUMN)
        .select(
            "video_id",
            DATE_COLUMN,
            (F.col("crawl") - video_row_number).alias("streak"),
            "crawl",
        )
    )
    return (
        salted_lookup(
            materialized_placements, streak_days, ["video_id", DATE_COLUMN], "inner"
        )
        .groupBy("video_id", "streak")
        .agg(
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            (F.max("crawl") - F.min("crawl") + 1).cast("long").alias("crawl_days"),
            F.count("*").alias("recommendations"),
            F.count_distinct("seed_video_id").alias("seed_videos"),
            F.min("rank").alias("best_rank"),
        )
        .drop("streak")
    )


def rank_profile(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Profile recommendations by their rank in the list.

    Returns one row per rank, with counts of same-channel, same-category and cross-leaning
    recommendations, mean common users and the recommended channels' exact median subscriber count.
    """
    return profile_by_rank(build_dataset(Sources(spark, data_dir), study))


def recommendation_list_churn(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Measure the churn in each seed video's recommendation list between crawls.

    Returns one row per list that has an earlier list for the same seed, however old, with counts of
    videos kept, added and removed, the Jaccard similarity, and the kept videos' mean rank shift.
    """
    return compute_list_changes(build_edges(Sources(spark, data_dir), study))


def recommendation_streaks(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Count the consecutive crawl days on which each video is recommended.

    Returns one row per video and streak. A day with no crawl data neither breaks nor extends a
    streak.
    """
    return find_video_streaks(build_edges(Sources(spark, data_dir), study))
