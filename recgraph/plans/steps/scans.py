"""Scans of the export's raw source tables, flattened but not cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recgraph.config import STUDY, Study
from recgraph.functions.dates import is_in_period
from recgraph.plans.export.edges import get_placements
from recgraph.sources.readers import Sources


def scan_related(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Read the ranked recommendations that were crawled during the study."""
    return get_placements(Sources(spark, data_dir).related, study.period)


def scan_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all video metadata records, one per fetch."""
    return Sources(spark, data_dir).videos


def scan_shares(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Read the shares that fall into any of the study's audience windows."""
    return Sources(spark, data_dir).shares.filter(
        is_in_period("creation_date", study.share_period)
    )


def scan_resolved_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all URL resolution attempts for posted links."""
    return Sources(spark, data_dir).resolutions


def scan_classifications(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Read the channel classifications in the study period, for all anchors."""
    return Sources(spark, data_dir).classifications.filter(
        is_in_period("related_date", study.period)
    )


def scan_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history of channel snapshots."""
    return Sources(spark, data_dir).snapshots
