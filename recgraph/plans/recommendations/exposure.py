"""Recommendation exposure metrics: top channels, concentration, amplification and video age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.functions.dates import days_between, parse_utc_date
from recgraph.operators.joins import lookup
from recgraph.operators.ranking import order_statistics, top_per_group
from recgraph.plans.export.edges import build_edges, compute_daily_exposure
from recgraph.plans.export.leanings import NO_LEANING, compute_daily_leanings
from recgraph.plans.export.stats import STATS_KEY, compute_daily_stats
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources


def rank_daily_top_channels(edges: DataFrame, top: int) -> DataFrame:
    """Rank each day's ``top`` channels by recommendations from other channels.

    Includes the previous day's rank, computed by counting the channels ahead to avoid a full sort.
    """
    date_column = "recommendation_date"
    daily_counts = materialize(
        edges.filter("seed_channel_id != recommended_channel_id")
        .groupBy(date_column, F.col("recommended_channel_id").alias("channel_id"))
        .agg(
            F.count("*").alias("recommendations"),
            F.count_distinct("seed_channel_id").alias("seed_channels"),
        )
    )
    top_channels = top_per_group(
        daily_counts, [date_column], [F.desc("recommendations"), "channel_id"], top
    )

    sort_key = F.struct(-F.col("recommendations"), "channel_id").alias("standing")
    previous_day = daily_counts.select(
        F.date_add(date_column, 1).alias(date_column), "channel_id", sort_key
    )
    # Both broadcast tables have at most ``top`` rows per day.
    top_channel_sort_keys = previous_day.join(
        F.broadcast(top_channels), [date_column, "channel_id"], "semi"
    )
    previous_ranks = (
        previous_day.select(date_column, F.col("standing").alias("rival"))
        .join(F.broadcast(top_channel_sort_keys), date_column)
        .groupBy(date_column, "channel_id")
        .agg(F.count_if(F.col("rival") <= F.col("standing")).alias("previous_position"))
    )
    return top_channels.join(
        previous_ranks, [date_column, "channel_id"], "left"
    ).select(
        date_column,
        "position",
        "channel_id",
        "recommendations",
        "seed_channels",
        "previous_position",
    )


def compute_daily_concentration(edges: DataFrame) -> DataFrame:
    """Compute daily Herfindahl and Gini indices and how many channels receive half the exposure.

    Uses a histogram of recommendation counts per channel. T recommendations yield fewer than
    sqrt(2T) distinct counts, which keeps each day's window partition small.
    """
    histogram = (
        compute_daily_exposure(edges.dropna(subset="recommended_channel_id"))
        .groupBy(F.col("creation_date").alias("recommendation_date"), "recommendations")
        .agg(F.count("*").alias("channels"))
    )
    exposure = F.col("recommendations")
    channel_count = F.col("channels")
    day_window = Window.partitionBy("recommendation_date")
    preceding_window = day_window.orderBy(exposure.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative = histogram.withColumns(
        {
            "all_channels": F.sum(channel_count).over(day_window),
            "total": F.sum(exposure * channel_count).over(day_window),
            "above": F.zeroifnull(F.sum(channel_count).over(preceding_window)),
            "taken": F.zeroifnull(
                F.sum(exposure * channel_count).over(preceding_window)
            ),
        }
    )
    share = exposure / F.col("total")
    channels_below = F.col("all_channels") - F.col("above") - channel_count
    channels_needed = F.greatest(
        F.ceil((F.col("total") / 2 - F.col("taken")) / exposure), F.lit(0)
    )
    return cumulative.groupBy("recommendation_date").agg(
        F.sum(channel_count).alias("channels"),
        F.sum(exposure * channel_count).alias("recommendations"),
        F.sum(channel_count * share * share).alias("hhi"),
        (
            F.sum(channel_count * share * (channels_below - F.col("above")))
            / F.sum(channel_count)
        ).alias("gini"),
        F.sum(F.least(channel_count, channels_needed)).alias("channels_for_half"),
    )


def compute_amplification_by_leaning(
    edges: DataFrame, stats: DataFrame, leanings: DataFrame
) -> DataFrame:
    """Compute the ratio of recommendation share to view gain share per day and leaning."""
    leaning_totals = (
        stats.join(leanings, STATS_KEY, "left")
        .join(compute_daily_exposure(edges), STATS_KEY, "left")
        .fillna({"leaning": NO_LEANING, "recommendations": 0})
        .groupBy(F.col("creation_date").alias("day"), "leaning")
        .agg(
            F.count("*").alias("channels"),
            F.sum("recommendations").alias("recommendations"),
            F.sum("view_count").alias("view_gain"),
        )
    )
    share_metrics = {
        "recommendation_share": "recommendations",
        "view_share": "view_gain",
    }
    share_columns = {
        name: F.try_divide(metric, F.sum(metric).over(Window.partitionBy("day")))
        for name, metric in share_metrics.items()
    }
    return leaning_totals.withColumns(share_columns).withColumn(
        "amplification", F.try_divide(*share_columns)
    )


def compute_video_age_by_category(edges: DataFrame) -> DataFrame:
    """Compute exact quantiles of video age in days at recommendation time, per category."""
    category_column = "category_recommended"
    age = F.col("age")
    row_count = F.col("count")
    publish_date = parse_utc_date(F.col("recommended_published_at"))
    histogram = materialize(
        edges.groupBy(
            category_column,
            days_between(publish_date, "recommendation_date").alias("age"),
        ).count()
    )
    counts = histogram.groupBy(category_column).agg(
        F.sum(row_count).alias("recommendations"),
        F.sum(F.when(age.isNull(), row_count).otherwise(0)).alias("undated"),
        F.sum(F.when(age < 0, row_count).otherwise(0)).alias("future"),
        F.sum(F.when(age.between(0, 6), row_count).otherwise(0)).alias("first_week"),
    )
    quantiles = order_statistics(
        histogram.filter(age >= 0),
        [category_column],
        "age",
        median_age=lambda n: F.ceil(n / 2),
        p90_age=lambda n: F.ceil(n * 9 / 10),
    )
    return lookup(counts, quantiles, [category_column], nulls_match=True)


def top_recommended_channels(
    spark: SparkSession, data_dir: str, study: Study = STUDY, top: int = 10
) -> DataFrame:
    """Return the daily ranking of the channels most recommended by other channels.

    Keeps the ``top`` channels per day, breaking ties by smallest id. ``previous_position`` is the
    previous day's rank, even if outside the top channels, and is null if the channel was absent
    that day.
    """
    return rank_daily_top_channels(build_edges(Sources(spark, data_dir), study), top)


def exposure_concentration(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Measure the daily concentration of recommendations across channels.

    Returns one row per day, with the Herfindahl index ``hhi``, the ``gini`` coefficient and the
    minimum number of channels that together receive half of the recommendations.
    """
    return compute_daily_concentration(build_edges(Sources(spark, data_dir), study))


def leaning_amplification(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Measure how often each political leaning is recommended relative to its views.

    Returns one row per day and leaning, over the channels with a snapshot that day.
    ``amplification`` is its share of recommendations divided by its share of views gained.
    """
    sources = Sources(spark, data_dir)
    return compute_amplification_by_leaning(
        build_edges(sources, study),
        compute_daily_stats(sources.snapshots, study.period),
        compute_daily_leanings(sources.classifications, study),
    )


def recommended_video_age(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Summarise the age distribution of recommended videos by category.

    Returns one row per recommended category, with the exact median and 90th percentile of age in
    days. Unparseable and future publish timestamps are counted separately.
    """
    return compute_video_age_by_category(build_edges(Sources(spark, data_dir), study))
