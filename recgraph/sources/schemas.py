"""Schemas and flattened column mappings for the seven raw source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

ARRIVAL_COLUMN = "retrieved_at"


@dataclass(frozen=True)
class Source:
    """Definition of a raw table produced by one collector.

    Attributes:
        name: the table name.
        schema: the nested schema as a DDL string.
        fields: a mapping from flattened column name to source field path.
        day: the flattened date column used for daily partitioning, if any.
        key: the flattened columns that should identify a row per day. Uniqueness is not enforced.
        needed: the flattened columns required for a row to be valid.
    """

    name: str
    schema: str
    fields: Mapping[str, str]
    day: str | None
    key: tuple[str, ...]
    needed: tuple[str, ...]


RELATED_VIDEOS = Source(
    name="related_videos",
    schema="""creation_date date, relatedtovideoid string, id struct<videoid: string>,
              rank bigint, retrieved_at timestamp_ntz""",
    fields={
        "recommendation_date": "creation_date",
        "seed_video_id": "relatedtovideoid",
        "recommended_video_id": "id.videoid",
        "rank": "rank",
        ARRIVAL_COLUMN: ARRIVAL_COLUMN,
    },
    day="recommendation_date",
    key=("seed_video_id", "rank"),
    needed=("recommendation_date", "seed_video_id", "recommended_video_id"),
)

VIDEO_SNIPPETS = Source(
    name="video_snippets",
    schema="""id string,
              snippet struct<publishedat: string, channelid: string, categoryid: string,
                             title: string, description: string>,
              retrieved_at timestamp_ntz""",
    fields={
        "video_id": "id",
        "published_at": "snippet.publishedat",
        "channel_id": "snippet.channelid",
        "category_id": "snippet.categoryid",
        "title": "snippet.title",
        "description": "snippet.description",
        ARRIVAL_COLUMN: ARRIVAL_COLUMN,
    },
    day=None,
    key=("video_id",),
    needed=("video_id",),
)

VIDEO_CATEGORIES = Source(
    name="video_categories",
    schema="id string, title string",
    fields={"category_id": "id", "category": "title"},
    day=None,
    key=("category_id",),
    needed=("category_id",),
)

URL_SHARES = Source(
    name="url_shares",
    schema="user_id string, url string, creation_date date, retrieved_at timestamp_ntz",
    fields={
        "user_id": "user_id",
        "url": "url",
        "creation_date": "creation_date",
        ARRIVAL_COLUMN: ARRIVAL_COLUMN,
    },
    day="creation_date",
    key=("user_id", "url"),
    needed=("user_id", "url", "creation_date"),
)

RESOLVED_URLS = Source(
    name="resolved_urls",
    schema="url string, validated_url string, retrieved_at timestamp_ntz",
    fields={
        "url": "url",
        "validated_url": "validated_url",
        ARRIVAL_COLUMN: ARRIVAL_COLUMN,
    },
    day=None,
    key=("url",),
    needed=("url", "validated_url"),
)

CHANNEL_CLASSIFICATIONS = Source(
    name="channel_classifications",
    schema="""related_date date, related_channel_id string, graph_channel_id string,
              relationship string""",
    fields={
        "related_date": "related_date",
        "channel_id": "related_channel_id",
        "anchor_id": "graph_channel_id",
        "relationship": "relationship",
    },
    day="related_date",
    key=("channel_id", "anchor_id"),
    needed=("related_date", "channel_id", "anchor_id", "relationship"),
)

CHANNEL_STATS = Source(
    name="channel_stats",
    schema="""creation_date date, id string,
              statistics struct<viewcount: bigint, subscribercount: bigint,
                                videocount: bigint, commentcount: bigint>,
              retrieved_at timestamp_ntz""",
    fields={
        "creation_date": "creation_date",
        "channel_id": "id",
        "views": "statistics.viewcount",
        "subscribers": "statistics.subscribercount",
        "videos": "statistics.videocount",
        "comments": "statistics.commentcount",
        ARRIVAL_COLUMN: ARRIVAL_COLUMN,
    },
    day="creation_date",
    key=("channel_id",),
    needed=("creation_date", "channel_id"),
)

ALL_SOURCES = (
    RELATED_VIDEOS,
    VIDEO_SNIPPETS,
    VIDEO_CATEGORIES,
    URL_SHARES,
    RESOLVED_URLS,
    CHANNEL_CLASSIFICATIONS,
    CHANNEL_STATS,
)
