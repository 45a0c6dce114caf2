"""Data collection checks: duplicate keys, outages, late arrivals and anchor-dependent labels."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import STUDY, Period, Study
from recgraph.functions.dates import (
    build_date_spine,
    days_between,
    window_bounds,
    is_in_period,
)
from recgraph.operators.daysets import count_by_day, build_day_sets
from recgraph.operators.joins import tiled_join
from recgraph.operators.keys import repeated_keys
from recgraph.operators.shaping import rename_columns
from recgraph.plans.export.shares import filter_known_users
from recgraph.scratch import materialize
from recgraph.sources import schemas
from recgraph.sources.readers import Sources
from recgraph.sources.schemas import ARRIVAL_COLUMN, Source

# Tables in which a duplicate key can cause fan-out or conflicting rows in the export.
KEYED_SOURCES = (
    schemas.RELATED_VIDEOS,
    schemas.VIDEO_SNIPPETS,
    schemas.RESOLVED_URLS,
    schemas.CHANNEL_CLASSIFICATIONS,
    schemas.CHANNEL_STATS,
)


def find_duplicate_source_keys(df: DataFrame, source: Source) -> DataFrame:
    """Find a raw table's duplicate keys. ``versions`` is 1 for exact duplicates, more for conflicts."""
    date_cols = [source.day] if source.day else []
    key_id, *extra_key_cols = source.key
    return repeated_keys(df.drop(ARRIVAL_COLUMN), [*date_cols, *source.key]).select(
        F.lit(source.name).alias("source"),
        (F.col(*date_cols) if date_cols else F.lit(None))
        .cast("date")
        .alias("key_date"),
        F.col(key_id).alias("key_id"),
        (F.col(*extra_key_cols) if extra_key_cols else F.lit(None))
        .cast("string")
        .alias("key_extra"),
        "row_count",
        "versions",
    )


def build_window_calendar(shares: DataFrame, study: Study) -> DataFrame:
    """Return one row per study day with its audience window and the window's raw share counts."""
    share_period = study.share_period
    scan_period = Period(
        min(study.start, share_period.first), max(study.end, share_period.last)
    )
    daily_counts = (
        shares.filter(is_in_period("creation_date", scan_period))
        .groupBy(F.col("creation_date").alias("day"))
        .agg(F.count("*").alias("day_rows"))
    )
    window_end_dates = F.sequence("day", F.date_add("day", study.window_days - 1))
    window_counts = (
        daily_counts.select("day_rows", F.explode(window_end_dates).alias("window_end"))
        .groupBy("window_end")
        .agg(
            F.sum("day_rows").alias("window_rows"), F.count("*").alias("days_with_rows")
        )
    )
    user_day_sets = build_day_sets(
        filter_known_users(shares),
        ["user_id"],
        "creation_date",
        study.window_ends,
        study.window_days,
    )
    user_counts = count_by_day(user_day_sets, [], window_users=F.col("days"))

    start, end = window_bounds(F.col("day"), study.window_days, study.offset_days)
    return (
        build_date_spine(shares.sparkSession, study.period)
        .withColumns({"window_start": start, "window_end": end})
        .join(daily_counts, "day", "left")
        .join(window_counts, "window_end", "left")
        .join(user_counts.withColumnRenamed("day", "window_end"), "window_end", "left")
        .fillna(0)
        .select(
            "day",
            "window_start",
            "window_end",
            "day_rows",
            "window_rows",
            "window_users",
            (study.window_days - F.col("days_with_rows")).alias("empty_days"),
        )
    )


def compute_delay_distribution(df: DataFrame, source: Source) -> DataFrame:
    """Count a dated table's rows by arrival delay in days, with the cumulative fraction arrived."""
    delay = days_between(source.day, F.to_date(ARRIVAL_COLUMN)).alias("delay_days")
    delay_counts = (
        df.dropna(subset=source.day)
        .groupBy(F.lit(source.name).alias("source"), delay)
        .agg(F.count("*").alias("row_count"))
    )
    # The window partition is small: one row per distinct delay, bounded by the date range.
    source_window = Window.partitionBy("source")
    running_total, total = (
        F.sum("row_count").over(w)
        for w in (source_window.orderBy("delay_days"), source_window)
    )
    return delay_counts.withColumn("arrived_share", running_total / total)


def count_classification_pairs(classifications: DataFrame) -> DataFrame:
    """Count how often each anchor pair gave each label pair to the same channel on the same day."""
    join_keys = ["related_date", "channel_id"]
    labels = materialize(
        classifications.dropna().distinct().withColumnRenamed("anchor_id", "anchor")
    )
    return (
        tiled_join(
            rename_columns(labels, "{}_1", join_keys),
            rename_columns(labels, "{}_2", join_keys),
            join_keys,
        )
        .filter(F.col("anchor_1") < F.col("anchor_2"))
        .groupBy("anchor_1", "anchor_2", "relationship_1", "relationship_2")
        .agg(
            F.count("*").alias("channel_days"),
            F.count_distinct("channel_id").alias("channels"),
        )
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the raw tables.

    Returns one row per table and key, over all dates. If ``versions`` is 1, the rows differ at most
    in arrival time; a higher value means that they conflict.
    """
    sources = Sources(spark, data_dir)
    violations = [
        find_duplicate_source_keys(sources.read(source), source)
        for source in KEYED_SOURCES
    ]
    return functools.reduce(DataFrame.unionByName, violations)


def share_window_calendar(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Count the raw shares in each day's audience window, to detect outages.

    Returns one row per study day, including days without data, with the window's bounds and its
    counts of rows, distinct users and empty days.
    """
    return build_window_calendar(Sources(spark, data_dir).shares, study)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each dated table's rows arrive, to decide how long a release should wait.

    Returns one row per table and delay in days. ``arrived_share`` is the cumulative fraction of the
    table's rows that arrived within that many days.
    """
    sources = Sources(spark, data_dir)
    dated_sources = [
        source
        for source in schemas.ALL_SOURCES
        if source.day and ARRIVAL_COLUMN in source.fields
    ]
    distributions = [
        compute_delay_distribution(sources.read(source), source)
        for source in dated_sources
    ]
    return functools.reduce(DataFrame.unionByName, distributions)


def anchor_agreement(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Check whether a different anchor channel would have produced different labels.

    Returns one row per anchor pair and label pair, with the number of channel-days and distinct
    channels on which those labels co-occurred.
    """
    classifications = Sources(spark, data_dir).classifications
    return count_classification_pairs(
        classifications.filter(is_in_period("related_date", study.period))
    )
