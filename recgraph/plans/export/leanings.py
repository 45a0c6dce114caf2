"""Political leaning labels, defined only relative to the study's anchor channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.functions.dates import is_in_period
from recgraph.functions.values import map_label
from recgraph.plans.export.edges import with_channel_facts
from recgraph.scratch import resolve_output_folder
from recgraph.sources.readers import Sources
from recgraph.sources.tables import Table

NO_LEANING = "NONE"
LEANING_PAIR_COLUMNS = ["seed_leaning", "recommended_leaning"]
LEANING_SCHEMA = "related_date date, channel_id string, political_leaning string"


def get_anchor_classifications(classifications: DataFrame, study: Study) -> DataFrame:
    """Return the study period's anchor classifications that map to a label, with ``leaning``."""
    leaning_map = dict(study.leanings)
    return classifications.filter(
        is_in_period("related_date", study.period)
        & (F.col("anchor_id") == study.anchor)
        & F.col("relationship").isin(*leaning_map)
        & F.col("channel_id").isNotNull()
    ).withColumn("leaning", map_label(F.col("relationship"), leaning_map))


def compute_daily_leanings(classifications: DataFrame, study: Study) -> DataFrame:
    """Return one ``leaning`` per channel and classification date. Conflicts resolve to LEFT."""
    return (
        get_anchor_classifications(classifications, study)
        .groupBy(F.col("related_date").alias("creation_date"), "channel_id")
        .agg(F.min("leaning").alias("leaning"))
    )


def latest_leanings(classifications: DataFrame, study: Study) -> DataFrame:
    """Return the latest ``leaning`` for each labelled channel."""
    daily_leanings = compute_daily_leanings(classifications, study)
    return daily_leanings.groupBy("channel_id").agg(
        F.max_by("leaning", "creation_date").alias("leaning")
    )


def with_leanings(edges: DataFrame, leanings: DataFrame) -> DataFrame:
    """Add both channels' daily labels to materialized ``edges``, defaulting to ``NONE``."""
    return with_channel_facts(edges, leanings).fillna(NO_LEANING, LEANING_PAIR_COLUMNS)


def channel_leaning(
    spark: SparkSession, data_dir: str, study: Study = STUDY, output: str | None = None
) -> DataFrame:
    """Write each channel's daily LEFT or RIGHT label, derived from its relationship to the anchor.

    One row per channel and day with a valid classification. The anchor and channels aligned with it
    are RIGHT, and opposing channels are LEFT. Conflicts within a day resolve to LEFT.
    """
    labels = compute_daily_leanings(
        Sources(spark, data_dir).classifications, study
    ).withColumnsRenamed(
        {"creation_date": "related_date", "leaning": "political_leaning"}
    )
    return Table(
        resolve_output_folder(spark, output) / "channel_leaning", LEANING_SCHEMA
    ).replace(labels)
