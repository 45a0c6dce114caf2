"""Intermediate tables of the export pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recgraph.config import STUDY, Study
from recgraph.operators.joins import salted_lookup
from recgraph.operators.shaping import conform_to_schema
from recgraph.plans.export.edges import (
    EDGE_SCHEMA,
    build_edge_candidates,
    build_video_versions,
)
from recgraph.plans.export.leanings import get_anchor_classifications
from recgraph.plans.export.shares import get_video_channels, build_video_shares
from recgraph.plans.export.stats import compute_gain_history, deduplicate_snapshots
from recgraph.plans.steps.scans import scan_related, scan_shares
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources


def join_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cleaned video versions whose category is either known or unset."""
    sources = Sources(spark, data_dir)
    return build_video_versions(sources.videos, sources.categories).distinct()


def join_videos(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Return the distinct candidate recommendations, including those with key conflicts."""
    placements = scan_related(spark, data_dir, study).distinct()
    return conform_to_schema(
        build_edge_candidates(placements, join_categories(spark, data_dir)), EDGE_SCHEMA
    )


def join_resolved_urls(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Join each share in the study to all of its distinct resolved URLs, regardless of host."""
    resolved_urls = (
        Sources(spark, data_dir).resolutions.select("url", "validated_url").distinct()
    )
    resolved_shares = salted_lookup(
        scan_shares(spark, data_dir, study), resolved_urls, ["url"], "inner"
    )
    return resolved_shares.select("user_id", "url", "creation_date", "validated_url")


def join_url_video(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Join video shares (user, video and date) to each video's channels, over all dates."""
    sources = Sources(spark, data_dir)
    shares = materialize(build_video_shares(sources, study))
    joined = salted_lookup(
        shares, get_video_channels(sources.videos), ["video_id"], "inner"
    )
    return joined.select(*shares.columns, "channel_id")


def filter_relationships(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return the classifications that assign a channel a leaning, including conflicting ones."""
    return get_anchor_classifications(Sources(spark, data_dir).classifications, study)


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily gains and cumulative totals over its full history."""
    return compute_gain_history(
        deduplicate_snapshots(Sources(spark, data_dir).snapshots)
    )
