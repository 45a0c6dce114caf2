"""Approximate quantiles of daily view gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.plans.export.edges import build_edges, with_channel_facts
from recgraph.plans.export.stats import STATS_KEY, compute_daily_stats
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# For n values, the rank error of a reported quantile is at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def compute_gain_quantiles(edges: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute daily quantiles of channel view gains, unweighted and weighted by recommendations."""
    gains = materialize(stats.select(*STATS_KEY, "view_count"))
    channel_gains = gains.select("creation_date", F.lit("channels"), "view_count")
    recommended = materialize(
        edges.select("recommendation_date", "recommended_channel_id")
    )
    recommendation_gains = with_channel_facts(
        recommended, gains, ["recommended"]
    ).select("recommendation_date", F.lit("recommendations"), "recommended_view_count")
    quantiles = F.percentile_approx(
        "gain", list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        channel_gains.union(recommendation_gains)
        .toDF("day", "population", "gain")
        .dropna(subset="gain")
        .groupBy("day", "population")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_view_gain_quantiles(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compare the daily view gains of recommended channels with those of all channels.

    Returns two rows per day with the approximate median, 90th and 99th percentile of the view gain:
    one over all channels, and one over the recommended channel of every recommendation.
    """
    sources = Sources(spark, data_dir)
    return compute_gain_quantiles(
        build_edges(sources, study),
        compute_daily_stats(sources.snapshots, study.period),
    )
