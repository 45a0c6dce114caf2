"""Streaming jobs that resolve shares to final URLs and channels, and update channel audiences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.folders import Folder
from recgraph.operators.joins import salted_lookup
from recgraph.plans.export.shares import (
    CHANNEL_SHARE_SCHEMA,
    map_urls_to_channels,
    filter_eligible_shares,
    join_shares_to_channels,
)
from recgraph.plans.upkeep.audiences import AudienceStore
from recgraph.scratch import materialize
from recgraph.sources.schemas import ARRIVAL_COLUMN
from recgraph.sources.tables import KeyedTable, create_distinct_table
from recgraph.streaming.running import run
from recgraph.streaming.tracing import ShareTracer


class ResolutionStore:
    """Stores each share with its URL resolution, if one arrived at most ``max_wait_hours`` later.

    Only a URL's earliest valid resolution can match a share, so no others are retained. An
    unmatched share is stored as unresolved immediately and updated if an earlier resolution arrives.
    """

    def __init__(self, folder: Folder, max_wait_hours: int) -> None:
        self.patience_hours = max_wait_hours
        self.links = KeyedTable(
            folder / "earliest_resolutions",
            "url string, resolved_at timestamp_ntz, validated_url string",
            ["url"],
            "url",
        )
        self.outcomes = KeyedTable(
            folder / "share_outcomes",
            """user_id string, url string, shared_at timestamp_ntz, resolved boolean,
               validated_url string, wait_seconds bigint, day date""",
            ["user_id", "url", "shared_at", "day"],
            "day",
        )
        # Index of the days each URL was shared, used to prune partitions when updating its shares.
        self.days = create_distinct_table(
            self.outcomes.folder / "days", "url string, day date", "url"
        )

    def merge(self, shares: DataFrame, resolutions: DataFrame) -> None:
        """Merge a batch of shares (with ``shared_at``) and resolutions (with ``resolved_at``)."""
        shares = shares.withColumn("day", F.to_date("shared_at"))
        existing_df = self.links.read(
            shares.select("url").union(resolutions.select("url"))
        )
        earliest_df = materialize(
            existing_df.withColumn("new", F.lit(False))
            .unionByName(resolutions.withColumn("new", F.lit(True)))
            .groupBy("url")
            .agg(
                F.min(F.struct("resolved_at", "validated_url", "new")).alias("earliest")
            )
            .select("url", "earliest.*")
        )
        key_cols = self.outcomes.key
        affected_days_df = materialize(
            self.days.read(earliest_df.filter("new").select("url"))
        )
        affected_shares_df = (
            shares.select(*key_cols)
            .union(self.outcomes.read(affected_days_df).select(*key_cols))
            .distinct()
        )

        wait = F.col("resolved_at") - F.col("shared_at")
        max_wait = F.make_dt_interval(hours=F.lit(self.patience_hours))
        is_resolved = F.coalesce(wait <= max_wait, F.lit(False))
        outcomes_df = salted_lookup(
            materialize(affected_shares_df), earliest_df, ["url"]
        ).withColumns(
            {
                "resolved": is_resolved,
                "validated_url": F.when(is_resolved, F.col("validated_url")),
                "wait_seconds": F.when(
                    is_resolved, F.greatest(wait.cast("long"), F.lit(0))
                ),
            }
        )
        # Write the links last, so that a retry after a partial failure still treats them as new.
        self.days.upsert(shares.select("url", "day").distinct())
        self.outcomes.upsert(outcomes_df)
        self.links.upsert(earliest_df.filter("new"))


def stream_channel_shares(
    shares: DataFrame,
    resolutions: DataFrame,
    videos: DataFrame,
    folder: Folder,
    trigger_interval: str | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Stream shares into a table deduplicated by user, channel and day.

    ``resolutions`` and ``videos`` must both be static or both be streaming.
    """
    table = create_distinct_table(
        folder / "channel_share_history", CHANNEL_SHARE_SCHEMA, "creation_date"
    )
    dated_shares_df = shares.dropna(subset="creation_date")
    _stream_resolved_shares(
        table.insert,
        dated_shares_df,
        resolutions,
        videos,
        table.folder,
        trigger_interval,
        study,
    )
    return table.read()


def stream_audiences(
    shares: DataFrame,
    resolutions: DataFrame,
    videos: DataFrame,
    folder: Folder,
    trigger_interval: str | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Maintain each channel's exact rolling audience; a late share updates all affected days.

    ``resolutions`` and ``videos`` must both be static or both be streaming.
    """
    audience_store = AudienceStore(folder, study)
    shares = filter_eligible_shares(shares, audience_store.share_period)
    _stream_resolved_shares(
        audience_store.merge,
        shares,
        resolutions,
        videos,
        audience_store.folder,
        trigger_interval,
        study,
    )
    return audience_store.read()


def stream_resolutions(
    shares: DataFrame,
    resolutions: DataFrame,
    folder: Folder,
    trigger_interval: str | None = None,
    max_wait_hours: int = 24,
) -> DataFrame:
    """Join streaming shares to URL resolutions, flagging those unresolved by ``max_wait_hours``."""
    valid_shares_df = shares.select(
        "user_id", "url", F.col(ARRIVAL_COLUMN).alias("shared_at")
    ).dropna()
    resolved_df = resolutions.select(
        "url", F.col(ARRIVAL_COLUMN).alias("resolved_at"), "validated_url"
    )
    valid_resolutions_df = resolved_df.dropna().filter(F.col("validated_url") != "")
    store = ResolutionStore(folder, max_wait_hours)
    run(
        store.merge,
        store.outcomes.folder,
        trigger_interval,
        shares=valid_shares_df,
        resolutions=valid_resolutions_df,
    )
    return store.outcomes.read().drop("day")


def _stream_resolved_shares(
    write_batch: Callable[[DataFrame], object],
    shares: DataFrame,
    resolutions: DataFrame,
    videos: DataFrame,
    folder: Folder,
    trigger_interval: str | None,
    study: Study,
) -> None:
    """Pass each micro-batch of resolved shares to ``write_batch``. It may contain duplicates."""
    if not resolutions.isStreaming:
        url_channels_df = materialize(map_urls_to_channels(resolutions, videos, study))

        def merge_shares(shares: DataFrame) -> None:
            write_batch(materialize(join_shares_to_channels(shares, url_channels_df)))

        run(merge_shares, folder, trigger_interval, shares=shares.drop(ARRIVAL_COLUMN))
        return

    tracer = ShareTracer(folder / "state", study)

    def merge_batch(**batch: DataFrame) -> None:
        with tracer.tracing(**batch) as resolved_df:
            write_batch(resolved_df)

    videos = videos.select("video_id", "channel_id")
    run(
        merge_batch,
        folder,
        trigger_interval,
        shares=shares,
        resolutions=resolutions,
        videos=videos,
    )
