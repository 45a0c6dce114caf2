"""Exact rolling audiences and their overlap.

A channel's audience on a day is the set of known users who shared it in the window that ends on
that day.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import ALIGNMENTS, STUDY, WINDOW_END, Period, Study
from recgraph.folders import Folder
from recgraph.operators.daysets import (
    checksums_by_day,
    count_by_day,
    split_by_block,
    build_day_sets,
    distinct_days,
)
from recgraph.operators.joins import pack_by_quarter, daily_lookup
from recgraph.operators.overlap import (
    add_reverse_pairs,
    count_daily_overlaps,
    count_daily_overlaps_for_pairs,
    count_overlaps,
)
from recgraph.plans.export.edges import (
    CHANNEL_PAIR_KEY,
    EDGE_KEY,
    build_edges,
    pack_channel_facts,
    with_packed_facts,
)
from recgraph.plans.export.shares import (
    get_audience_members,
    filter_known_users,
    filter_eligible_shares,
    build_url_channel_lookup,
    join_shares_to_channels,
)
from recgraph.scratch import materialize, materialize_all, resolve_output_folder
from recgraph.session import run_concurrently
from recgraph.sources.readers import Sources
from recgraph.sources.tables import DailyTable

USER_COUNTS = ["seed_user_count", "recommended_user_count", "common_user_count"]
OVERLAP_SCHEMA = (
    "creation_date date, channel_1 string, channel_2 string, common_users_count bigint"
)

WEEK_OFFSET_STUDY = Study(offset_days=-7)


def compute_audience_days(shares: DataFrame, study: Study) -> DataFrame:
    """Compute the set of days on which each user is in each channel's audience."""
    known_user_shares = filter_known_users(shares)
    keys = ["channel_id", "user_id"]
    day_sets = build_day_sets(
        known_user_shares, keys, "creation_date", study.window_ends, study.window_days
    )
    return day_sets.select("user_id", "channel_id", "block", "days")


def build_audiences(sources: Sources, study: Study) -> DataFrame:
    """Apply ``compute_audience_days`` to all of the study's shares."""
    shares = filter_eligible_shares(sources.shares, study.share_period)
    return compute_audience_days(
        join_shares_to_channels(shares, build_url_channel_lookup(sources, study)), study
    )


def get_last_window_members(sources: Sources, study: Study) -> DataFrame:
    """Materialize the audiences of the study's final window, one row per user and channel."""
    shares = filter_eligible_shares(sources.shares, study.last_window)
    return materialize(
        get_audience_members(
            join_shares_to_channels(shares, build_url_channel_lookup(sources, study))
        )
    )


def compute_audience_sizes(audiences: DataFrame) -> DataFrame:
    """Compute ``user_count`` per channel and day, omitting days with no audience."""
    sizes = count_by_day(audiences, ["channel_id"], user_count=F.col("days"))
    return sizes.withColumnRenamed("day", "creation_date")


def build_overlap_matrix(audiences: DataFrame) -> DataFrame:
    """Count daily common users per overlapping ordered channel pair, including self-pairs."""
    return _to_overlap_schema(
        count_daily_overlaps(audiences, "channel_id", "user_id", mirrored=True)
    )


def get_overlap_table(folder: Folder) -> DailyTable:
    return DailyTable(folder / "channel_overlap", OVERLAP_SCHEMA, "creation_date")


class OverlapWriter:
    """Writes a study's daily overlap matrix, with a checksum of each day's input audiences."""

    def __init__(self, sources: Sources, study: Study, folder: Folder) -> None:
        self.table = get_overlap_table(folder)
        self.period = study.window_ends
        self.audiences = materialize(build_audiences(sources, study))
        self.checksums = checksums_by_day(
            self.audiences, ["user_id", "channel_id"], self.period
        )

    def outdated(self) -> list[Period]:
        """Return the date ranges that are missing or were built from different shares or rules."""
        stored_checksums = self.table.stored_days()
        return self.period.without(
            {day for day, _ in stored_checksums.items() & self.checksums.items()}
        )

    def store(self, days: Period) -> Iterator[Period]:
        """Write ``days`` one block at a time, yielding each date range once it is committed.

        An interrupted run loses at most the block that it was writing.
        """
        for block_period, day_sets in split_by_block(self.audiences, self.period, days):
            self.table.replace_days(
                build_overlap_matrix(day_sets), block_period, self.checksums
            )
            yield block_period


def shift_to_report_dates(audiences: DataFrame, study: Study) -> DataFrame:
    """Shift ``audiences`` from window end dates to the corresponding recommendation dates."""
    return audiences.withColumn("block", F.date_sub("block", study.audience_lead))


def get_recommended_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct directed pairs of non-null channels recommended on each day.

    Each pair's rows are contiguous, so its two ids compress well in downstream shuffles.
    """
    pairs = distinct_days(
        edges.dropna(subset=CHANNEL_PAIR_KEY), CHANNEL_PAIR_KEY, "recommendation_date"
    )
    return pairs.select("recommendation_date", *CHANNEL_PAIR_KEY)


def common_users(edges: DataFrame, audiences: DataFrame, period: Period) -> DataFrame:
    """Count ``common`` users for each channel pair and day in ``edges``, excluding self-pairs."""
    pair_columns = {
        "channel_id_1": F.least(*CHANNEL_PAIR_KEY),
        "channel_id_2": F.greatest(*CHANNEL_PAIR_KEY),
    }
    cross_channel_edges = edges.filter(
        "seed_channel_id != recommended_channel_id"
    ).withColumns(pair_columns)
    pair_days = build_day_sets(
        cross_channel_edges, list(pair_columns), "recommendation_date", period
    )
    overlaps = count_daily_overlaps_for_pairs(
        pair_days, audiences, "channel_id", "user_id"
    )
    return add_reverse_pairs(overlaps, *pair_columns).toDF(
        "recommendation_date", *CHANNEL_PAIR_KEY, "common"
    )


def with_user_counts(
    edges: DataFrame, audiences: DataFrame, study: Study, *facts: DataFrame
) -> DataFrame:
    """Add both channels' audience sizes and their common user count, with null instead of 0.

    Overlap is computed only for the pairs and days in ``edges``. Both inputs are read several times
    and should be materialized. Any additional daily channel ``facts`` are added in the same two
    joins as the audience sizes.
    """
    audiences = shift_to_report_dates(audiences, study)
    date_col = "recommendation_date"

    def pack_overlaps() -> DataFrame:
        overlaps = common_users(edges, audiences, study.audience_period)
        return materialize(pack_by_quarter([overlaps], CHANNEL_PAIR_KEY, date_col))

    pair_facts, channel_facts = run_concurrently(
        edges.sparkSession,
        pack_overlaps,
        lambda: materialize(
            pack_channel_facts(compute_audience_sizes(audiences), *facts)
        ),
    )
    edges_with_overlap = daily_lookup(edges, pair_facts, CHANNEL_PAIR_KEY, date_col)
    is_same_channel = F.col("seed_channel_id") == F.col("recommended_channel_id")
    common_count = F.when(is_same_channel, F.col("seed_user_count")).otherwise(
        F.col("common")
    )
    enriched = with_packed_facts(edges_with_overlap, channel_facts, like=edges)
    return enriched.withColumn("common_user_count", common_count).drop("common")


def rolling_channel_audience(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute each channel's exact audience size for every day of the study.

    ``user_count`` is the number of distinct known users who shared the channel in the window that
    ends on ``creation_date``. Days with no audience are omitted.
    """
    return compute_audience_sizes(build_audiences(Sources(spark, data_dir), study))


def rolling_channel_overlap(
    spark: SparkSession, data_dir: str, study: Study = STUDY, output: str | None = None
) -> DataFrame:
    """Write the daily audience overlap matrix for all channel pairs.

    One row per day and ordered pair with at least one common user; self-pairs hold the channel's
    audience size. Overwrites only the days covered by this run and returns the whole table.
    """
    writer = OverlapWriter(
        Sources(spark, data_dir), study, resolve_output_folder(spark, output)
    )
    list(writer.store(study.window_ends))
    return writer.table.read()


def window_channel_overlap(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the audience overlap matrix for the study's final window only.

    Equivalent to the last day of ``rolling_channel_overlap``, but reads only that window's shares.
    """
    pairs = count_overlaps(
        get_last_window_members(Sources(spark, data_dir), study),
        "channel_id",
        "user_id",
    )
    pairs = add_reverse_pairs(pairs, "channel_id_1", "channel_id_2")
    return _to_overlap_schema(pairs.withColumn("day", F.lit(study.last_window.last)))


def recommended_pair_overlap(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute both audience sizes and their overlap for each recommended channel pair.

    One row per day and directed pair of known channels, with null for a count of 0. This is the
    subset of the overlap matrix that the research table needs, at a fraction of the cost.
    """
    sources = Sources(spark, data_dir)
    pairs, audiences = materialize_all(
        get_recommended_pairs(build_edges(sources, study)),
        build_audiences(sources, study),
    )
    return with_user_counts(pairs, audiences, study).select(
        *pairs.columns, *USER_COUNTS
    )


def offset_user_counts(
    spark: SparkSession, data_dir: str, study: Study = WEEK_OFFSET_STUDY
) -> DataFrame:
    """Compare each recommendation's user counts under both date offset alignments.

    Returns two rows per recommendation. ``window_end`` uses the window ending on the recommendation
    date, with null counts if the offset puts that date out of range. ``report_date`` uses the
    window shifted by the offset, which defaults to a one-week lag.
    """
    sources = Sources(spark, data_dir)
    edges, audiences = materialize_all(
        build_edges(sources, study).select(*EDGE_KEY, *CHANNEL_PAIR_KEY),
        build_audiences(sources, study),
    )
    # Key both alignments by window end date so they share one overlap computation.
    lead_days = F.lit(
        [replace(study, align=align).audience_lead for align in ALIGNMENTS]
    )
    date_col = "recommendation_date"
    align_index = F.col("which")
    aligned = edges.withColumn("which", F.explode(F.lit(list(range(len(ALIGNMENTS))))))
    aligned = aligned.withColumn(date_col, F.date_add(date_col, lead_days[align_index]))
    user_counts = with_user_counts(aligned, audiences, replace(study, align=WINDOW_END))
    return user_counts.withColumn(
        date_col, F.date_sub(date_col, lead_days[align_index])
    ).select(
        F.lit(list(ALIGNMENTS))[align_index].alias("align"), *EDGE_KEY, *USER_COUNTS
    )


def _to_overlap_schema(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("day").alias("creation_date"),
        F.col("channel_id_1").alias("channel_1"),
        F.col("channel_id_2").alias("channel_2"),
        F.col("common").alias("common_users_count"),
    )
