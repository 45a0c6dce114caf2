"""Recommendation flows between channels, political leanings and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.operators.joins import salted_lookup
from recgraph.plans.export.edges import CHANNEL_PAIR_KEY, build_edges
from recgraph.plans.export.leanings import (
    LEANING_PAIR_COLUMNS,
    compute_daily_leanings,
    with_leanings,
)
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources


def aggregate_channel_pairs(edges: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``recommendations`` and any extra aggregates per directed pair of known channels."""
    valid_edges = edges.dropna(subset=CHANNEL_PAIR_KEY)
    return valid_edges.groupBy(*CHANNEL_PAIR_KEY).agg(
        F.count("*").alias("recommendations"), *aggregates
    )


def build_channel_graph(edges: DataFrame) -> DataFrame:
    """Compute each channel pair's counts, rank statistics, share of seed and reverse count."""
    pairs = materialize(
        aggregate_channel_pairs(
            edges,
            F.count_distinct("recommendation_date").alias("days"),
            F.count_distinct("seed_video_id").alias("seed_videos"),
            F.min("rank").alias("best_rank"),
            F.avg("rank").alias("mean_rank"),
        )
    )
    seed_totals = pairs.groupBy("seed_channel_id").agg(
        F.sum("recommendations").alias("given")
    )
    reverse_pairs = pairs.select(*CHANNEL_PAIR_KEY, "recommendations").toDF(
        *CHANNEL_PAIR_KEY[::-1], "reverse"
    )
    return (
        salted_lookup(pairs, seed_totals, ["seed_channel_id"])
        .join(reverse_pairs, CHANNEL_PAIR_KEY, "left")
        .select(
            *pairs.columns,
            (F.col("recommendations") / F.col("given")).alias("share_of_source"),
            F.zeroifnull("reverse").alias("reverse_recommendations"),
        )
    )


def compute_leaning_flows(edges: DataFrame, leanings: DataFrame) -> DataFrame:
    """Compute daily recommendation shares between leanings, unweighted and weighted by 1/rank."""
    reciprocal_rank = F.when(F.col("rank") >= 1, 1 / F.col("rank")).otherwise(0.0)
    pairs = edges.groupBy("recommendation_date", *CHANNEL_PAIR_KEY).agg(
        F.count("*").alias("recommendations"), F.sum(reciprocal_rank).alias("weight")
    )
    flows = (
        with_leanings(materialize(pairs), leanings)
        .groupBy("recommendation_date", *LEANING_PAIR_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in ("recommendations", "weight")))
    )
    seed_window = Window.partitionBy("recommendation_date", "seed_leaning")
    return flows.select(
        "recommendation_date",
        *LEANING_PAIR_COLUMNS,
        "recommendations",
        (F.col("recommendations") / F.sum("recommendations").over(seed_window)).alias(
            "share"
        ),
        "weight",
        F.try_divide("weight", F.sum("weight").over(seed_window)).alias(
            "weighted_share"
        ),
    )


def compute_category_flows(edges: DataFrame) -> DataFrame:
    """Roll up recommendation counts by month, seed category and recommended category."""
    group_columns = ["month", "category_seed", "category_recommended"]
    # Pre-aggregate, because the rollup and its distinct counts expand each input row a dozen times.
    video_counts = (
        edges.withColumn("month", F.trunc("recommendation_date", "month"))
        .groupBy(*group_columns, "recommended_video_id", "recommended_channel_id")
        .count()
    )
    level = F.get(
        F.lit(["pair", "seed", "month", "total"]), F.bit_count(F.grouping_id())
    )
    totals = video_counts.rollup(*group_columns).agg(
        level.alias("level"),
        F.sum("count").alias("recommendations"),
        F.count_distinct("recommended_video_id").alias("videos"),
        F.count_distinct("recommended_channel_id").alias("channels"),
    )
    return totals.select(
        "level", *group_columns, "recommendations", "videos", "channels"
    )


def channel_recommendation_graph(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build the channel-to-channel recommendation graph for the whole study period.

    Returns one row per directed pair of known channels, with recommendation, day and seed video
    counts, rank statistics, its share of the seed channel's recommendations, and the count in the
    reverse direction.
    """
    return build_channel_graph(build_edges(Sources(spark, data_dir), study))


def leaning_flow_matrix(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the daily distribution of recommended political leanings for each seed leaning.

    Returns one row per day and pair of leanings, including NONE. Weighted metrics count each
    recommendation as 1/rank, since viewers mostly see the top of a list.
    """
    sources = Sources(spark, data_dir)
    leanings = compute_daily_leanings(sources.classifications, study)
    return compute_leaning_flows(build_edges(sources, study), leanings)


def category_flow_rollup(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Count category-to-category recommendations by month, with all subtotals.

    ``level`` identifies a row as a category pair, a seed category, a month or the grand total. Each
    row has exact distinct counts of recommended videos and channels, which are not additive across
    levels.
    """
    return compute_category_flows(build_edges(Sources(spark, data_dir), study))
