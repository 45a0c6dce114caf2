"""Resolve shared URLs to videos and channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Period, Study
from recgraph.functions.dates import is_in_period
from recgraph.functions.urls import url_parameter_for_host, url_host, url_parameter
from recgraph.functions.values import prevent_inlining
from recgraph.operators.joins import lookup, salted_lookup
from recgraph.scratch import resolve_output_folder
from recgraph.sources.readers import Sources
from recgraph.sources.tables import Table

CHANNEL_SHARE_COLUMNS = ["user_id", "channel_id", "creation_date"]
CHANNEL_SHARE_SCHEMA = "user_id string, channel_id string, creation_date date"


def extract_video_id(study: Study) -> Column:
    """Extract the video id from ``validated_url``, or null if not on the study's exact host."""
    return url_parameter_for_host(
        F.col("validated_url"), study.host, study.video_parameter
    )


def map_urls_to_videos(resolutions: DataFrame, study: Study) -> DataFrame:
    """Map each shared ``url`` to its ``video_id``, one row per resolution with a video id."""
    return resolutions.select(
        "url", prevent_inlining(extract_video_id(study)).alias("video_id")
    ).dropna()


def get_video_channels(videos: DataFrame) -> DataFrame:
    """Return distinct (video, channel) pairs. Null channel ids are dropped; empty ones are kept."""
    return (
        videos.filter(F.col("channel_id").isNotNull())
        .select("video_id", "channel_id")
        .distinct()
    )


def map_urls_to_channels(
    resolutions: DataFrame, videos: DataFrame, study: Study
) -> DataFrame:
    """Map each shared ``url`` to the distinct channels it resolves to."""
    url_videos = map_urls_to_videos(resolutions, study)
    url_channels = lookup(url_videos, get_video_channels(videos), ["video_id"], "inner")
    return url_channels.select("url", "channel_id").distinct()


def build_url_channel_lookup(sources: Sources, study: Study) -> DataFrame:
    """Apply ``map_urls_to_channels`` to all URLs in ``sources``."""
    return map_urls_to_channels(sources.resolutions, sources.videos, study)


def join_shares_to_channels(shares: DataFrame, url_channels: DataFrame) -> DataFrame:
    """Join shares to channels, returning (user, channel, date) rows including duplicates.

    URLs are resolved to channels beforehand, so shares, by far the largest table, are joined only
    once. The join is salted to spread viral URLs across tasks.
    """
    return salted_lookup(shares, url_channels, ["url"], "inner").select(
        *CHANNEL_SHARE_COLUMNS
    )


def channel_shares(
    sources: Sources, study: Study, period: Period | None = None
) -> DataFrame:
    """Resolve shares to channels for ``period``, which by default spans all audience windows."""
    shares = sources.shares.filter(
        is_in_period("creation_date", period or study.share_period)
    )
    return join_shares_to_channels(shares, build_url_channel_lookup(sources, study))


def build_video_shares(sources: Sources, study: Study) -> DataFrame:
    """Return distinct (user, video, date) rows over all dates. Does not require video metadata."""
    dated_shares = sources.shares.filter(F.col("creation_date").isNotNull())
    url_videos = map_urls_to_videos(sources.resolutions, study).distinct()
    shares = salted_lookup(dated_shares, url_videos, ["url"], "inner")
    return shares.select("user_id", "video_id", "creation_date").distinct()


def filter_known_users(shares: DataFrame) -> DataFrame:
    """Keep shares with a non-null ``user_id``, as only these count towards audiences."""
    return shares.filter(F.col("user_id").isNotNull())


def filter_eligible_shares(shares: DataFrame, period: Period) -> DataFrame:
    """Keep known users' shares in ``period``. Apply before the URL join for predicate pushdown."""
    return filter_known_users(shares).filter(is_in_period("creation_date", period))


def get_audience_members(shares: DataFrame) -> DataFrame:
    """Return distinct (user, channel) pairs for known users."""
    return filter_known_users(shares).select("user_id", "channel_id").distinct()


def link_host_and_video(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Parse each resolved URL into its host, video id and ``on_site`` flag.

    One row per distinct URL, for debugging why a link did or did not map to a video. ``on_site``
    requires an exact match on the study's host. Malformed URLs have a null host and video id.
    """
    url = F.col("validated_url")
    resolved_urls = (
        Sources(spark, data_dir).resolutions.select(url).filter(url.isNotNull())
    )
    parsed_urls = resolved_urls.distinct().withColumns(
        {"host": url_host(url), "video_id": url_parameter(url, study.video_parameter)}
    )
    return parsed_urls.withColumn("on_site", F.col("host").eqNullSafe(study.host))


def user_channel_shares(
    spark: SparkSession, data_dir: str, study: Study = STUDY, output: str | None = None
) -> DataFrame:
    """Write the channels each user shared per day, resolving each URL through its video.

    One row per user, channel and day, from one audience window before the study to its end. A URL
    with several resolutions counts for all of them. Unknown users are kept with a null ``user_id``.
    """
    table = Table(
        resolve_output_folder(spark, output) / "channel_shares", CHANNEL_SHARE_SCHEMA
    )
    return table.replace(channel_shares(Sources(spark, data_dir), study).distinct())
