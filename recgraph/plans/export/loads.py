"""Loaders for keyed tables: strict all-or-nothing loads, and text loads with blanks as null."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.folders import Folder
from recgraph.functions.dates import is_in_period
from recgraph.functions.values import is_blank
from recgraph.operators.keys import DuplicateKeyError, max_per_key, require_unique
from recgraph.operators.shaping import conform_to_schema, literal_table
from recgraph.plans.export.edges import (
    EDGE_KEY,
    EDGE_SCHEMA,
    build_edges,
    build_edge_candidates,
    get_placements,
    build_video_versions,
)
from recgraph.plans.export.stats import (
    STATS_KEY,
    STATS_SCHEMA,
    TOTAL_COLUMNS,
    compute_daily_stats,
)
from recgraph.scratch import materialize, resolve_output_folder
from recgraph.session import run_concurrently
from recgraph.sources.readers import Sources
from recgraph.sources.tables import Table, UniqueTable, store
from recgraph.sources.text import MALFORMED_COLUMN, read_lines

SNAPSHOT_FIELDS = [*STATS_KEY, *TOTAL_COLUMNS]
SNAPSHOT_SCHEMA = "creation_date date, channel_id string, " + ", ".join(
    f"{total_col} bigint" for total_col in TOTAL_COLUMNS
)
LOAD_REPORT_SCHEMA = """table_name string, stage string, offered_rows bigint, repeated_keys bigint,
                        published boolean, stored_rows bigint"""

COPIES_COLUMN = "copies"


def build_raw_candidates(sources: Sources, study: Study) -> DataFrame:
    """Build recommendations before deduplication, each row representing ``copies`` candidates.

    Each video's metadata versions are counted rather than joined individually, to avoid fan-out.
    """
    versions = build_video_versions(sources.videos, sources.categories)
    videos = max_per_key(
        versions, ["video_id"], versions.columns[1:], F.count("*").alias(COPIES_COLUMN)
    )
    candidates = build_edge_candidates(
        get_placements(sources.related, study.period), videos
    )
    return candidates.withColumn(
        COPIES_COLUMN,
        F.col(f"seed_{COPIES_COLUMN}") * F.col(f"recommended_{COPIES_COLUMN}"),
    )


def attempt_load(
    table: Table, key: list[str], df: DataFrame
) -> tuple[int, int, bool, int]:
    """Load ``df`` if ``key`` is unique. Return (input rows, duplicate keys, loaded, stored rows)."""
    df = materialize(df)
    try:
        require_unique(
            df,
            key,
            table.folder.path,
            COPIES_COLUMN if COPIES_COLUMN in df.columns else None,
        )
    except DuplicateKeyError as error:
        return error.rows, error.repeated_keys, False, table.read().count()
    return df.count(), 0, True, table.replace(df).count()


def strict_keyed_publish(
    spark: SparkSession, data_dir: str, study: Study = STUDY, output: str | None = None
) -> DataFrame:
    """Report which tables load under a unique key constraint, before and after cleaning.

    Attempts a raw and a clean load of both recommendations and channel statistics. Any duplicate
    key fails the whole load and leaves its target unchanged. Returns one row per load with the
    outcome and the target's resulting row count.
    """
    sources = Sources(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    raw_snapshots = sources.snapshots.filter(
        is_in_period("creation_date", study.period)
    )
    stats = compute_daily_stats(sources.snapshots, study.period)
    loads = [
        (
            "recommendation",
            "raw",
            build_raw_candidates(sources, study),
            EDGE_SCHEMA,
            EDGE_KEY,
        ),
        ("recommendation", "clean", build_edges(sources, study), EDGE_SCHEMA, EDGE_KEY),
        ("channel_stats", "raw", raw_snapshots, SNAPSHOT_SCHEMA, STATS_KEY),
        ("channel_stats", "clean", stats, STATS_SCHEMA, STATS_KEY),
    ]

    def run_load(
        name: str, stage: str, df: DataFrame, schema: str, key: list[str]
    ) -> tuple:
        return name, stage, *attempt_load(Table(folder / stage / name, schema), key, df)

    results = run_concurrently(
        spark, *(functools.partial(run_load, *load) for load in loads)
    )
    return store(
        literal_table(spark, results, LOAD_REPORT_SCHEMA), folder / "load_outcomes"
    )


def load_snapshot_lines(lines: DataFrame, folder: Folder) -> DataFrame:
    """Write text snapshots to a typed table with one row per day and channel, and return it.

    Blank counters become null. Deduplication keeps the line with the greatest totals per key, and
    ``line_count`` records how many lines had that key. Invalid lines are written to the rejects
    table with a reason.
    """
    is_unparseable = F.col("creation_date").try_cast("date").isNull()
    for total_col in TOTAL_COLUMNS:
        is_unparseable |= (
            ~is_blank(F.col(total_col)) & F.col(total_col).try_cast("long").isNull()
        )
    reject_reason = (
        F.when(F.col(MALFORMED_COLUMN).isNotNull(), "wrong_field_count")
        .when(
            is_blank(F.col("creation_date")) | is_blank(F.col("channel_id")),
            "missing_key",
        )
        .when(is_unparseable, "unreadable_value")
    )
    validated_lines = materialize(lines.withColumn("reason", reject_reason))
    store(
        validated_lines.filter(F.col("reason").isNotNull()),
        folder / "rejects" / "snapshot_lines",
    )

    snapshots = conform_to_schema(
        validated_lines.filter(F.col("reason").isNull()), SNAPSHOT_SCHEMA
    )
    deduped_snapshots = max_per_key(
        snapshots, STATS_KEY, TOTAL_COLUMNS, F.count("*").alias("line_count")
    )
    schema = f"{SNAPSHOT_SCHEMA}, line_count bigint"
    return UniqueTable(folder / "channel_snapshots", schema, STATS_KEY).replace(
        deduped_snapshots
    )


def load_snapshot_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load channel snapshots from text files into a typed table with one row per channel and day.

    Here ``data_dir`` is the folder containing the files: headerless CSV with a date, a channel id
    and four counters, where blanks are read as null. Each line is parsed independently, so line
    breaks and backslashes within a value must be escaped with a backslash.
    """
    lines = read_lines(spark, data_dir, SNAPSHOT_FIELDS)
    return load_snapshot_lines(lines, resolve_output_folder(spark, output))
