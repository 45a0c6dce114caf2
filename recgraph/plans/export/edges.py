"""Daily recommendations with the publish time, channel and category of both videos."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Period, Study
from recgraph.functions.dates import is_in_period
from recgraph.functions.values import (
    fill_null_key,
    nullify_blank_pair,
    sentinel_to_null,
)
from recgraph.operators.joins import (
    pack_by_quarter,
    daily_lookup,
    lookup,
    salted_lookup,
    sparse_lookup,
)
from recgraph.operators.keys import CONFLICT, deduplicate_by_key
from recgraph.operators.shaping import conform_to_schema, rename_columns
from recgraph.scratch import materialize, resolve_output_folder
from recgraph.session import run_concurrently
from recgraph.sources.readers import Sources
from recgraph.sources.tables import UniqueTable, store

EDGE_SIDES = ("seed", "recommended")
CHANNEL_PAIR_KEY = ["seed_channel_id", "recommended_channel_id"]
PLACEMENT_COLUMNS = [
    "recommendation_date",
    "seed_video_id",
    "recommended_video_id",
    "rank",
]
EDGE_KEY = ["recommendation_date", "seed_video_id", "rank"]
EDGE_SCHEMA = """
    recommendation_date date,
    seed_video_id string, seed_published_at string, seed_channel_id string, category_seed string,
    recommended_video_id string, recommended_published_at string, recommended_channel_id string,
    category_recommended string,
    rank bigint"""

# Sentinel id and title for "no category" in the category lookup table.
NO_CATEGORY_ID = "NULL"
NO_CATEGORY_TITLE = "Null Value"


def get_placements(related: DataFrame, period: Period) -> DataFrame:
    """Return the recommendation list entries crawled during ``period``, including duplicates."""
    return related.filter(is_in_period("recommendation_date", period)).select(
        *PLACEMENT_COLUMNS
    )


def build_video_versions(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the cleaned video metadata versions whose category is in the lookup table."""
    keyed_videos = videos.withColumn(
        "category_id", fill_null_key(F.col("category_id"), NO_CATEGORY_ID)
    )
    return (
        lookup(keyed_videos, categories, ["category_id"], "inner")
        .withColumn("category", sentinel_to_null(F.col("category"), NO_CATEGORY_TITLE))
        .withColumns(nullify_blank_pair("published_at", "channel_id"))
        .select("video_id", "published_at", "channel_id", "category")
    )


def build_edge_candidates(placements: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each placement to every combination of its two videos' metadata versions."""
    candidates = placements
    for side in EDGE_SIDES:
        candidates = _join_video_metadata(candidates, versions, side, placements)
    return candidates


def deduplicate_edges(placements: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per day, seed and rank, with ``conflict`` set where its candidates differ.

    Metadata is deduplicated by video first to avoid join fan-out. Placements are shuffled twice:
    by recommended video, which is salted to handle skew, and by seed video, which is bounded by its
    daily lists. The second shuffle is reused for both deduplication and the seed metadata join.
    """
    seed_col = "seed_video_id"
    seed_conflict_col = f"seed_{CONFLICT}"
    videos = deduplicate_by_key(versions, ["video_id"])
    valid_placements = placements.filter(F.col(seed_col).isNotNull())
    candidates = _join_video_metadata(
        valid_placements, videos, "recommended", placements
    )
    candidates = candidates.withColumnRenamed(f"recommended_{CONFLICT}", CONFLICT)
    return (
        deduplicate_by_key(
            candidates.repartition(seed_col), [seed_col, "rank", "recommendation_date"]
        )
        .join(_rename_for_side(videos, "seed"), seed_col)
        .withColumn(CONFLICT, F.col(CONFLICT) | F.col(seed_conflict_col))
        .drop(seed_conflict_col)
    )


def drop_conflicting_edges(deduped_edges: DataFrame) -> DataFrame:
    """Keep only the recommendations whose key has exactly one distinct candidate."""
    return conform_to_schema(deduped_edges.filter(~F.col(CONFLICT)), EDGE_SCHEMA)


def build_deduplicated_edges(sources: Sources, study: Study) -> DataFrame:
    """Apply ``deduplicate_edges`` to the placements crawled during the study period."""
    placements = get_placements(sources.related, study.period)
    return deduplicate_edges(
        placements, build_video_versions(sources.videos, sources.categories)
    )


def build_edges(sources: Sources, study: Study) -> DataFrame:
    """Build the study's recommendations, unique by day, seed video and rank.

    A recommendation is dropped if either video lacks metadata or a known category, or if the crawl
    or the metadata produces conflicting candidates for its key.
    """
    return drop_conflicting_edges(build_deduplicated_edges(sources, study))


def get_conflicting_candidates(
    sources: Sources, study: Study, deduped_edges: DataFrame
) -> DataFrame:
    """Return the distinct candidates for the keys flagged as conflicts in ``deduped_edges``."""
    conflict_keys = deduped_edges.filter(CONFLICT).select(*EDGE_KEY)
    placements = get_placements(sources.related, study.period)
    conflicting = sparse_lookup(
        placements, conflict_keys, EDGE_KEY, "semi", nulls_match=True
    )
    conflicting = materialize(conflicting.distinct())
    video_ids = F.explode(F.array(*(f"{side}_video_id" for side in EDGE_SIDES))).alias(
        "video_id"
    )
    versions = build_video_versions(sources.videos, sources.categories)
    versions = sparse_lookup(
        versions, conflicting.select(video_ids).distinct(), ["video_id"], "semi"
    )
    versions = materialize(versions.distinct())
    return conform_to_schema(build_edge_candidates(conflicting, versions), EDGE_SCHEMA)


def with_channel_facts(
    edges: DataFrame,
    facts: DataFrame,
    sides: Sequence[str] = EDGE_SIDES,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join daily channel facts to each side of an edge, prefixed ``seed_`` and ``recommended_``.

    ``facts`` must be unique by ``creation_date`` and ``channel_id``. Unmatched rows get nulls;
    values are not forward-filled. Hot channels are salted. They are detected from ``like``, a
    materialized table with a similar key distribution, which defaults to ``edges``.
    """
    return with_packed_facts(edges, pack_channel_facts(facts), sides, like)


def pack_channel_facts(*facts: DataFrame) -> DataFrame:
    """Pack fact tables, each unique by ``creation_date`` and ``channel_id``, into one table."""
    return pack_by_quarter(facts, ["channel_id"], "creation_date")


def with_packed_facts(
    edges: DataFrame,
    packed_facts: DataFrame,
    sides: Sequence[str] = EDGE_SIDES,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join the output of ``pack_channel_facts`` to ``edges``. See ``with_channel_facts``."""
    like = edges if like is None else like
    for side in sides:
        channel_col = f"{side}_channel_id"
        side_facts = packed_facts.withColumnRenamed("channel_id", channel_col)
        edges = daily_lookup(
            edges,
            side_facts,
            [channel_col],
            "recommendation_date",
            f"{side}_{{}}",
            like,
        )
    return edges


def compute_daily_exposure(edges: DataFrame) -> DataFrame:
    """Count the ``recommendations`` each channel received per day."""
    return edges.groupBy(
        F.col("recommendation_date").alias("creation_date"),
        F.col("recommended_channel_id").alias("channel_id"),
    ).agg(F.count("*").alias("recommendations"))


def recommendation_edges(
    spark: SparkSession, data_dir: str, study: Study = STUDY, output: str | None = None
) -> DataFrame:
    """Write the study's recommendations with both videos' publish time, channel and category.

    One row per day, seed video and rank. If the crawl or the metadata produces conflicting
    candidates for a key, none can be trusted, so all are written to the rejects table.
    """
    sources = Sources(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    deduped_edges = materialize(build_deduplicated_edges(sources, study))
    table = UniqueTable(folder / "recommendations", EDGE_SCHEMA, EDGE_KEY)
    rejects_folder = folder / "rejects" / "recommendations"
    stored_edges, _ = run_concurrently(
        spark,
        lambda: table.replace(drop_conflicting_edges(deduped_edges)),
        lambda: store(
            get_conflicting_candidates(sources, study, deduped_edges), rejects_folder
        ),
    )
    return stored_edges


def _join_video_metadata(
    df: DataFrame, videos: DataFrame, side: str, placements: DataFrame
) -> DataFrame:
    return salted_lookup(
        df,
        _rename_for_side(videos, side),
        [f"{side}_video_id"],
        "inner",
        like=placements,
    )


def _rename_for_side(videos: DataFrame, side: str) -> DataFrame:
    return rename_columns(videos, f"{side}_{{}}").withColumnRenamed(
        f"{side}_category", f"category_{side}"
    )
