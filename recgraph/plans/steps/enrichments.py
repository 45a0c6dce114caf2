"""Jobs that enrich recommendation keys with a single group of research table columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recgraph.config import STUDY, Study
from recgraph.plans.export.audiences import (
    USER_COUNTS,
    shift_to_report_dates,
    compute_audience_sizes,
    build_audiences,
    with_user_counts,
)
from recgraph.plans.export.edges import (
    CHANNEL_PAIR_KEY,
    EDGE_KEY,
    EDGE_SIDES,
    build_edges,
    with_channel_facts,
)
from recgraph.plans.export.leanings import compute_daily_leanings
from recgraph.plans.export.stats import STATS_KEY, compute_daily_stats
from recgraph.scratch import materialize, materialize_all
from recgraph.sources.readers import Sources


def attach_audience(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Enrich each recommendation with both channels' audience sizes."""
    sources = Sources(spark, data_dir)
    sizes = compute_audience_sizes(
        shift_to_report_dates(build_audiences(sources, study), study)
    )
    return _enrich_edge_keys(build_edges(sources, study), sizes)


def attach_overlap(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Enrich each recommendation with both channels' audience sizes and their common user count."""
    sources = Sources(spark, data_dir)
    edges, audiences = materialize_all(
        build_edges(sources, study).select(*EDGE_KEY, *CHANNEL_PAIR_KEY),
        build_audiences(sources, study),
    )
    return with_user_counts(edges, audiences, study).select(*EDGE_KEY, *USER_COUNTS)


def attach_leaning(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Enrich each recommendation with both channels' political leanings for that day."""
    sources = Sources(spark, data_dir)
    leanings = compute_daily_leanings(sources.classifications, study)
    labels = leanings.withColumnRenamed("leaning", "political_leaning")
    return _enrich_edge_keys(build_edges(sources, study), labels)


def attach_stats(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Enrich each recommendation with both channels' gains and cumulative totals for that day."""
    sources = Sources(spark, data_dir)
    return _enrich_edge_keys(
        build_edges(sources, study),
        compute_daily_stats(sources.snapshots, study.period),
    )


def _enrich_edge_keys(edges: DataFrame, facts: DataFrame) -> DataFrame:
    fact_columns = [
        f"{side}_{name}"
        for name in facts.columns
        if name not in STATS_KEY
        for side in EDGE_SIDES
    ]
    edge_keys = materialize(edges.select(*EDGE_KEY, *CHANNEL_PAIR_KEY))
    return with_channel_facts(edge_keys, facts).select(*EDGE_KEY, *fact_columns)
