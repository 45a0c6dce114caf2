"""Row-level diff between two releases of the research table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.plans.export.dataset import dataset_releases, export_dataset
from recgraph.plans.export.edges import EDGE_KEY
from recgraph.scratch import resolve_output_folder
from recgraph.session import run_concurrently
from recgraph.sources.readers import Sources
from recgraph.sources.releases import format_release_timestamp
from recgraph.sources.tables import store


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the added, removed and changed keys, with ``changed_columns`` for changed rows.

    Both keys and values are compared with null-safe equality.
    """
    value_columns = sorted(name for name in new_df.columns if name not in key)

    def to_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.struct(*key).alias("key"), F.struct(*value_columns).alias(name)
        )

    before, after = F.col("old"), F.col("new")
    column_diffs = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_columns
    )
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        to_structs(old_df, "old")
        .join(to_structs(new_df, "new"), "key", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "key.*",
            change.alias("change"),
            F.when(change == "changed", F.concat_ws(",", *column_diffs)).alias(
                "changed_columns"
            ),
        )
    )


def release_diff(
    spark: SparkSession, data_dir: str, study: Study = STUDY, output: str | None = None
) -> DataFrame:
    """Publish the research table with and without late-arriving data, and diff the two releases.

    The old release uses only rows that had arrived by the end of the study. Returns one row per
    recommendation added, removed or changed since then; changed rows list the columns that differ.
    Each run publishes two new releases, using the next two available timestamps.
    """
    folder = resolve_output_folder(spark, output)
    releases = dataset_releases(folder)
    offset = timedelta(seconds=1)
    run_at, existing = datetime.now(timezone.utc), set(releases.stamps())
    while existing & {
        format_release_timestamp(run_at),
        format_release_timestamp(run_at + offset),
    }:
        run_at += offset
    on_time_sources = Sources(
        spark, data_dir, retrieved_before=study.end + timedelta(days=1)
    )
    old_df, new_df = run_concurrently(
        spark,
        lambda: export_dataset(on_time_sources, study, folder, releases, run_at),
        lambda: export_dataset(
            Sources(spark, data_dir), study, folder, releases, run_at + offset
        ),
    )
    return store(diff_tables(old_df, new_df, EDGE_KEY), folder / "release_diff")
