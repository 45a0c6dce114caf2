"""Backfill null lookup values in an existing research table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.folders import Folder
from recgraph.operators.shaping import conform_to_schema, literal_table
from recgraph.plans.export.audiences import build_audiences
from recgraph.plans.export.dataset import DATASET_SCHEMA, LOOKUP_CELLS, with_lookups
from recgraph.plans.export.edges import EDGE_KEY
from recgraph.plans.export.leanings import compute_daily_leanings
from recgraph.plans.export.stats import compute_daily_stats
from recgraph.plans.upkeep.backfill import get_backfilled_rows
from recgraph.scratch import materialize_all
from recgraph.sources.readers import Sources
from recgraph.sources.tables import KeyedTable, open_table

REPAIRED_SCHEMA = f"{DATASET_SCHEMA}, filled_cells bigint"


def repair_dataset(folder: Folder, sources: Sources, study: Study) -> DataFrame:
    """Backfill null lookup values in the table at ``folder`` and return the updated table.

    The table is migrated first if it is missing lookup columns or does not yet support upserts.
    After that, only rows with a backfilled value are written.
    """
    table = _ensure_keyed_table(folder)
    incomplete_df = table.read().filter(F.greatest(*map(F.isnull, LOOKUP_CELLS)))
    incomplete_df, audiences_df = materialize_all(
        incomplete_df.withColumn("_stored", F.struct(*LOOKUP_CELLS)).drop(
            *LOOKUP_CELLS
        ),
        build_audiences(sources, study),
    )
    leanings_df = compute_daily_leanings(sources.classifications, study)
    stats_df = compute_daily_stats(sources.snapshots, study.period)
    enriched_df = (
        with_lookups(incomplete_df, audiences_df, leanings_df, stats_df, study)
        .withColumn("_found", F.struct(*LOOKUP_CELLS))
        .withColumns({column: F.col("_stored")[column] for column in LOOKUP_CELLS})
    )
    table.upsert(
        get_backfilled_rows(enriched_df, {c: F.col("_found")[c] for c in LOOKUP_CELLS})
    )
    return table.read()


def repair_research_table(
    spark: SparkSession, data_dir: str, output: str, study: Study = STUDY
) -> DataFrame:
    """Backfill the null user counts, labels and statistics of a stored research table in place.

    Here ``output`` is the path of the table itself, as written by ``recommendation_dataset``.
    Recommendations are not rebuilt, and non-null values are never overwritten, even if stale.
    ``filled_cells`` counts the values backfilled in each row across all repairs.
    """
    return repair_dataset(Folder(spark, output), Sources(spark, data_dir), study)


def _ensure_keyed_table(folder: Folder) -> KeyedTable:
    existing = open_table(folder.spark, folder.path)
    template_df = literal_table(folder.spark, [], REPAIRED_SCHEMA)
    if isinstance(existing, KeyedTable) and set(template_df.columns) <= set(
        existing.schema.names
    ):
        return existing
    migrated_df = template_df.unionByName(existing.read(), allowMissingColumns=True)
    table = KeyedTable(folder, migrated_df.schema, EDGE_KEY, EDGE_KEY[0])
    table.replace(
        conform_to_schema(migrated_df.fillna(0, ["filled_cells"]), migrated_df.schema)
    )
    return table
