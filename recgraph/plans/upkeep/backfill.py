"""Backfill missing statistics in stored recommendations from late-arriving snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.folders import Folder
from recgraph.operators.shaping import fill_missing, rename_columns
from recgraph.plans.export.edges import (
    EDGE_KEY,
    EDGE_SCHEMA,
    EDGE_SIDES,
    build_edges,
    with_channel_facts,
)
from recgraph.plans.export.stats import (
    MEASURES,
    EDGE_STAT_COLUMNS,
    STATS_KEY,
    compute_daily_stats,
)
from recgraph.scratch import materialize_all, resolve_output_folder
from recgraph.sources.readers import Sources
from recgraph.sources.schemas import ARRIVAL_COLUMN
from recgraph.sources.tables import KeyedTable


def get_recommendation_stats_table(folder: Folder) -> KeyedTable:
    """Return the table of recommendations with channel statistics and backfilled cell counts."""
    count_fields = ", ".join(
        f"{name} bigint" for name in (*EDGE_STAT_COLUMNS, "filled_cells")
    )
    schema = f"{EDGE_SCHEMA}, {count_fields}"
    return KeyedTable(folder / "recommendation_stats", schema, EDGE_KEY, EDGE_KEY[0])


def get_backfilled_rows(df: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    """Fill nulls from ``fill_values`` and return the changed rows with ``filled_cells`` updated."""
    filled_count = sum(
        (F.isnull(name) & value.isNotNull()).cast("long")
        for name, value in fill_values.items()
    )
    rows_to_update = df.filter(filled_count > 0).withColumn(
        "filled_cells", F.col("filled_cells") + filled_count
    )
    return fill_missing(rows_to_update, fill_values)


def fill_null_stats(table: KeyedTable, stats: DataFrame) -> None:
    """Backfill null statistics from ``stats``, upserting only the rows that change."""
    fill_values = {
        f"{side}_{name}": F.col(f"{side}_new_{name}")
        for name in MEASURES
        for side in EDGE_SIDES
    }
    incomplete = table.read().filter(F.greatest(*map(F.isnull, EDGE_STAT_COLUMNS)))
    candidates = with_channel_facts(
        incomplete, rename_columns(stats, "new_{}", STATS_KEY)
    )
    table.upsert(get_backfilled_rows(candidates, fill_values))


def fill_missing_stats(
    spark: SparkSession, data_dir: str, study: Study = STUDY, output: str | None = None
) -> DataFrame:
    """Write recommendations with on-time statistics, then backfill nulls from late snapshots.

    The backfill never overwrites non-null values, so earlier analyses stay reproducible. Returns
    one row per recommendation, with ``filled_cells`` counting the backfilled values.
    """
    sources = Sources(spark, data_dir)
    on_time_snapshots = sources.snapshots.filter(
        F.to_date(ARRIVAL_COLUMN) <= F.col("creation_date")
    )
    edges, all_stats = materialize_all(
        build_edges(sources, study),
        compute_daily_stats(sources.snapshots, study.period),
    )
    initial_load = with_channel_facts(
        edges, compute_daily_stats(on_time_snapshots, study.period)
    )
    table = get_recommendation_stats_table(resolve_output_folder(spark, output))
    table.replace(initial_load.withColumn("filled_cells", F.lit(0)))
    fill_null_stats(table, all_stats)
    return table.read().select(*EDGE_KEY, *EDGE_STAT_COLUMNS, "filled_cells")
