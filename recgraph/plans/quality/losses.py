"""Completeness checks that report which data is missing from the research table and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.functions.dates import is_in_period
from recgraph.functions.urls import url_host, url_parameter, url_path
from recgraph.functions.values import prevent_inlining, is_blank
from recgraph.operators.joins import lookup, salted_lookup
from recgraph.operators.keys import CONFLICT
from recgraph.operators.shaping import rename_columns
from recgraph.plans.export.dataset import build_dataset
from recgraph.plans.export.edges import (
    EDGE_KEY,
    EDGE_SIDES,
    PLACEMENT_COLUMNS,
    get_placements,
    deduplicate_edges,
    build_video_versions,
)
from recgraph.plans.export.shares import (
    filter_known_users,
    extract_video_id,
    get_video_channels,
    build_video_shares,
)
from recgraph.sources.readers import Sources

# The stages a share must pass, in order, to be attributed to a channel.
FUNNEL_STAGES = ("resolved", "on_site", "with_video_id", "known_video", "with_channel")


def find_dropped_placements(
    placements: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return distinct placements that yield no recommendation, each with its first ``reason``."""
    versions = build_video_versions(videos, categories)
    retained = (
        deduplicate_edges(placements, versions)
        .filter(~F.col(CONFLICT))
        .select(*PLACEMENT_COLUMNS)
    )
    dropped = lookup(
        placements.distinct(), retained, PLACEMENT_COLUMNS, "anti", nulls_match=True
    )

    fetched_videos = videos.select("video_id", F.lit(False).alias("categorised"))
    video_status = (
        fetched_videos.union(versions.select("video_id", F.lit(True)))
        .groupBy("video_id")
        .agg(F.bool_or("categorised").alias("categorised"))
    )
    for side in EDGE_SIDES:
        dropped = lookup(
            dropped, rename_columns(video_status, f"{side}_{{}}"), [f"{side}_video_id"]
        )
    seed_categorised = F.col("seed_categorised")
    recommended_categorised = F.col("recommended_categorised")
    reason = (
        F.when(seed_categorised.isNull(), "seed_video_missing")
        .when(recommended_categorised.isNull(), "recommended_video_missing")
        .when(~seed_categorised, "seed_category_unknown")
        .when(~recommended_categorised, "recommended_category_unknown")
        .otherwise("key_conflict")
    )
    return dropped.select(*PLACEMENT_COLUMNS, reason.alias("reason"))


def build_resolution_funnel(
    shares: DataFrame, resolutions: DataFrame, videos: DataFrame, study: Study
) -> DataFrame:
    """Count distinct shares per day, and how many pass each stage in ``FUNNEL_STAGES``."""
    resolved_url = F.col("validated_url")
    fetched_videos = videos.groupBy("video_id").agg(
        (F.count("channel_id") > 0).alias("has_channel")
    )
    stages_passed = (
        F.when(is_blank(resolved_url), 0)
        .when(~url_host(resolved_url).eqNullSafe(study.host), 1)
        .when(is_blank(F.col("video_id")), 2)
        .when(F.col("has_channel").isNull(), 3)
        .when(~F.col("has_channel"), 4)
        .otherwise(5)
    )
    max_stage_by_url = (
        lookup(
            resolutions.withColumn("video_id", extract_video_id(study)),
            fetched_videos,
            ["video_id"],
        )
        .groupBy("url")
        .agg(F.max(stages_passed).alias("passed"))
    )
    distinct_shares = shares.select("user_id", "url", "creation_date").distinct()
    return (
        lookup(
            distinct_shares.groupBy("url", "creation_date").count(),
            max_stage_by_url,
            ["url"],
        )
        .groupBy("creation_date")
        .agg(
            F.sum("count").alias("shares"),
            *(
                F.sum(
                    F.when(F.col("passed") >= stage, F.col("count")).otherwise(0)
                ).alias(name)
                for stage, name in enumerate(FUNNEL_STAGES, start=1)
            ),
        )
    )


def find_videos_missing_metadata(
    related: DataFrame, shares: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return crawled or shared videos without metadata, with their crawl day and sharer counts."""
    crawled_videos = related.filter(F.col("recommendation_date").isNotNull()).unpivot(
        F.col("recommendation_date").alias("creation_date"),
        [F.col(f"{side}_video_id").alias(side) for side in EDGE_SIDES],
        "end",
        "video_id",
    )
    references = crawled_videos.distinct().unionByName(shares, allowMissingColumns=True)
    fetched_videos = videos.select("video_id").distinct()
    return (
        lookup(
            references.filter(F.col("video_id") != ""),
            fetched_videos,
            ["video_id"],
            "anti",
        )
        .groupBy("video_id")
        .agg(
            *(
                F.count_if(F.col("end") == side).alias(f"{side}_days")
                for side in EDGE_SIDES
            ),
            F.count_distinct("user_id").alias("sharers"),
            F.min("creation_date").alias("first_seen"),
        )
    )


def extract_video_id_lenient(
    study: Study, mirror_hosts: Sequence[str], short_hosts: Sequence[str]
) -> Column:
    """Extract the video id from ``validated_url``, also allowing mirror, embed and short URLs."""
    resolved_url = F.col("validated_url")
    host = F.lower(url_host(resolved_url))

    def extract_path_segment(prefix: str) -> Column:
        return F.get(
            F.regexp_extract_all(url_path(resolved_url), F.lit(f"^{prefix}([^/]+)$")), 0
        )

    site_video_id = F.coalesce(
        url_parameter(resolved_url, study.video_parameter),
        extract_path_segment("/embed/"),
    )
    site_hosts = [name.lower() for name in (study.host, *mirror_hosts)]
    return F.when(host.isin(site_hosts), site_video_id).when(
        host.isin(list(short_hosts)), extract_path_segment("/")
    )


def compare_strict_and_lenient_audiences(
    sources: Sources, study: Study, lenient_video_id: Column
) -> DataFrame:
    """Count each channel's users under exact host matching and under ``lenient_video_id``."""
    is_strict_match = extract_video_id(study).isNotNull().alias("strict")
    url_videos = sources.resolutions.select(
        "url", prevent_inlining(lenient_video_id).alias("video_id"), is_strict_match
    )
    url_channels = (
        lookup(url_videos, get_video_channels(sources.videos), ["video_id"], "inner")
        .groupBy("url", "channel_id")
        .agg(F.bool_or("strict").alias("strict"))
    )
    shares = filter_known_users(sources.shares).filter(
        is_in_period("creation_date", study.share_period)
    )
    return (
        salted_lookup(shares, url_channels, ["url"], "inner")
        .groupBy("channel_id", "user_id")
        .agg(F.bool_or("strict").alias("strict"))
        .groupBy("channel_id")
        .agg(
            F.count_if("strict").alias("strict_users"),
            F.count("*").alias("wide_users"),
            F.count_if(~F.col("strict")).alias("missed_users"),
        )
    )


def compute_daily_coverage(dataset: DataFrame) -> DataFrame:
    """Compute the daily non-null count and rate of each enriched column in the research table."""
    enriched_columns = [name for name in dataset.columns if name not in EDGE_KEY]
    counts = dataset.groupBy("recommendation_date").agg(
        F.count("*").alias("recommendations"),
        *(F.count(name).alias(name) for name in enriched_columns),
    )
    non_null_counts = counts.unpivot(
        counts.columns[:2], enriched_columns, "column_name", "filled"
    )
    return non_null_counts.select(
        "recommendation_date",
        "column_name",
        "recommendations",
        "filled",
        (F.col("filled") / F.col("recommendations")).alias("coverage"),
    )


def dropped_recommendations(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """List every crawled recommendation that is missing from the research table.

    Returns one row per distinct placement, with the first ``reason`` that applies: missing video
    metadata, an unknown category, or conflicting candidates for its key.
    """
    sources = Sources(spark, data_dir)
    placements = get_placements(sources.related, study.period)
    return find_dropped_placements(placements, sources.videos, sources.categories)


def share_resolution_funnel(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Report the drop-off in shares at each stage of resolving a URL to a channel.

    Returns one row per day, counting distinct shares and those whose URL is resolved, is on the
    site, contains a video id, matches a known video, and maps to a channel.
    """
    sources = Sources(spark, data_dir)
    shares = sources.shares.filter(is_in_period("creation_date", study.share_period))
    return build_resolution_funnel(shares, sources.resolutions, sources.videos, study)


def missing_video_backlog(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """List the videos whose metadata should be fetched next.

    Returns one row per crawled or shared video without metadata, over all dates, with its day
    counts as a seed and as a recommendation, its sharer count and the date it was first seen.
    """
    sources = Sources(spark, data_dir)
    return find_videos_missing_metadata(
        sources.related, build_video_shares(sources, study), sources.videos
    )


def missed_link_audience(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    mirror_hosts: Sequence[str] = ("m.video.example", "video.example"),
    short_hosts: Sequence[str] = ("vid.example",),
) -> DataFrame:
    """Measure how much larger audiences would be if all video URL formats were accepted.

    Returns one row per channel, comparing user counts under exact host matching and under lenient
    matching, which ignores host case and accepts ``mirror_hosts``, embed URLs and ``short_hosts``.
    """
    lenient_video_id = extract_video_id_lenient(study, mirror_hosts, short_hosts)
    return compare_strict_and_lenient_audiences(
        Sources(spark, data_dir), study, lenient_video_id
    )


def enrichment_coverage(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Report which columns of the research table are complete enough to analyse.

    Returns one row per day and non-key column, with the fraction of that day's rows in which the
    column is not null.
    """
    return compute_daily_coverage(build_dataset(Sources(spark, data_dir), study))
