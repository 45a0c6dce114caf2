"""Cumulative view, subscriber, video and comment counts per channel, and their daily gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import STUDY, Period, Study
from recgraph.functions.dates import is_in_period
from recgraph.operators.counters import previous_value, with_gains
from recgraph.operators.joins import sparse_lookup
from recgraph.operators.keys import CONFLICT, max_per_key, deduplicate_by_key
from recgraph.plans.export.edges import EDGE_SIDES
from recgraph.scratch import materialize, resolve_output_folder
from recgraph.session import named_view, run_concurrently
from recgraph.sources.readers import Sources
from recgraph.sources.tables import UniqueTable, store

# Maps each counter to its snapshot column, in order of precedence for deduplicating snapshots.
COUNTERS = {
    "view": "views",
    "subscriber": "subscribers",
    "video": "videos",
    "comment": "comments",
}
TOTAL_COLUMNS = list(COUNTERS.values())
CUMULATIVE_COLUMNS = {
    total_col: f"cumulative_{counter}_count" for counter, total_col in COUNTERS.items()
}
MEASURES = [
    f"{prefix}{counter}_count" for counter in COUNTERS for prefix in ("", "cumulative_")
]
EDGE_STAT_COLUMNS = [f"{side}_{measure}" for measure in MEASURES for side in EDGE_SIDES]

STATS_KEY = ["creation_date", "channel_id"]
STATS_SCHEMA = "creation_date date, channel_id string, " + ", ".join(
    f"{measure} bigint" for measure in MEASURES
)


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the greatest snapshot per channel and day, setting ``conflict`` if duplicates differ."""
    return deduplicate_by_key(
        snapshots.select(*STATS_KEY, *TOTAL_COLUMNS).dropna(subset=STATS_KEY), STATS_KEY
    )


def get_rejected_snapshots(
    snapshots: DataFrame, deduped_snapshots: DataFrame
) -> DataFrame:
    """Return snapshots that have a null key or differ from the retained row, with a ``reason``."""
    totals = F.struct(*TOTAL_COLUMNS)
    retained_totals = deduped_snapshots.filter(CONFLICT).select(
        *STATS_KEY, totals.alias("winner")
    )
    conflicting = sparse_lookup(snapshots, retained_totals, STATS_KEY, "inner")
    superseded = conflicting.filter(totals != F.col("winner"))
    null_key_rows = snapshots.filter(
        F.col("creation_date").isNull() | F.col("channel_id").isNull()
    )
    return null_key_rows.withColumn("reason", F.lit("missing_key")).unionByName(
        superseded.select(*snapshots.columns, F.lit("displaced").alias("reason"))
    )


def with_previous_snapshot(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots and add the previous snapshot's date and totals.

    A channel's first snapshot uses its own totals as the previous values.
    """
    channel_window = Window.partitionBy("channel_id").orderBy("creation_date")
    value_columns = [
        column
        for total_col in TOTAL_COLUMNS
        for column in (
            total_col,
            previous_value(total_col, channel_window).alias(f"previous_{total_col}"),
        )
    ]
    previous_date = F.lag("creation_date").over(channel_window).alias("previous_date")
    return deduplicate_snapshots(snapshots).select(
        *STATS_KEY, previous_date, *value_columns
    )


def compute_gain_history(deduped_snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Return snapshot totals, non-negative gains since the previous one, and ``extra_cols``."""
    gain_columns = {
        f"{counter}_count": total_col for counter, total_col in COUNTERS.items()
    }
    return (
        with_gains(deduped_snapshots, ["channel_id"], "creation_date", gain_columns)
        .withColumnsRenamed(CUMULATIVE_COLUMNS)
        .select(*STATS_KEY, *MEASURES, *extra_cols)
    )


def compute_daily_stats(snapshots: DataFrame, period: Period) -> DataFrame:
    """Apply ``compute_gain_history`` to ``period``, using earlier snapshots as the baseline.

    Only each channel's latest snapshot before the period is needed, so older ones are dropped
    before the shuffle. A single shuffle by channel serves both deduplication and the gain window.
    """
    valid_snapshots = snapshots.select(*STATS_KEY, *TOTAL_COLUMNS).dropna(
        subset=STATS_KEY
    )
    in_period = is_in_period("creation_date", period)
    prior_snapshots = valid_snapshots.filter(F.col("creation_date") < period.first)
    baseline = max_per_key(
        prior_snapshots, ["channel_id"], ["creation_date", *TOTAL_COLUMNS]
    )
    history = (
        valid_snapshots.filter(in_period)
        .unionByName(baseline)
        .repartition("channel_id")
    )
    deduped_snapshots = max_per_key(
        history, ["channel_id", "creation_date"], TOTAL_COLUMNS
    )
    return compute_gain_history(deduped_snapshots).filter(in_period)


def channel_daily_stats(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output: str | None = None,
    view: str = "channel_gains",
) -> DataFrame:
    """Write each channel's daily gains and totals of views, subscribers, videos and comments.

    One row per channel and study day with a snapshot. Superseded and null-key snapshots are written
    to the rejects table. Gains for all dates are registered in the session under the name ``view``.
    """
    folder = resolve_output_folder(spark, output)
    snapshots = Sources(spark, data_dir).snapshots
    deduped_snapshots = materialize(deduplicate_snapshots(snapshots))
    stats = named_view(compute_gain_history(deduped_snapshots), view).filter(
        is_in_period("creation_date", study.period)
    )
    table = UniqueTable(folder / "channel_daily_stats", STATS_SCHEMA, STATS_KEY)
    stored_stats, _ = run_concurrently(
        spark,
        lambda: table.replace(stats),
        lambda: store(
            get_rejected_snapshots(snapshots, deduped_snapshots),
            folder / "rejects" / "snapshots",
        ),
    )
    return stored_stats


def previous_counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot alongside the previous snapshot used to compute its gains.

    One row per channel and day, over all dates. A channel's first snapshot has a null
    ``previous_date`` and is compared with itself.
    """
    return with_previous_snapshot(Sources(spark, data_dir).snapshots)
