"""Ingest raw tables into flat landing tables partitioned by day, quarantining invalid rows."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.folders import Folder
from recgraph.functions.values import is_blank
from recgraph.scratch import resolve_output_folder
from recgraph.session import run_concurrently
from recgraph.sources.readers import Sources
from recgraph.sources.schemas import ALL_SOURCES, Source
from recgraph.sources.tables import Table, store


def ingest_source(
    df: DataFrame, source: Source, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Overwrite a source's landing and rejects tables, and return both as stored.

    A row is rejected if a required field is null or empty; ``reason`` names the first such field.
    """
    reason = F.coalesce(
        *(F.when(is_blank(F.col(c)), f"missing_{c}") for c in source.needed)
    )
    valid_df = df.filter(reason.isNull())
    if source.day:
        # Rebalance to write few files per day while splitting days too large for one task.
        valid_df = valid_df.hint("rebalance", source.day)
    landed_df = Table(folder / "landed" / source.name, df.schema, source.day).replace(
        valid_df
    )
    rejected_df = df.withColumn("reason", reason).dropna(subset="reason")
    return landed_df, store(rejected_df, folder / "rejects" / source.name)


def landing_counts(
    landed_df: DataFrame, rejected_df: DataFrame, source: Source
) -> DataFrame:
    """Count a source's landed and rejected rows per day. ``day`` is null for undated rows."""
    day = F.col(source.day) if source.day else F.lit(None).cast("date")
    return (
        landed_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(F.lit(source.name).alias("source"), day.alias("day"))
        .agg(
            F.count_if(F.col("reason").isNull()).alias("landed_rows"),
            F.count("reason").alias("rejected_rows"),
        )
    )


def source_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the raw tables into landing tables partitioned by day, quarantining incomplete rows.

    Rows missing a required field go to a rejects table with a reason; duplicates are kept. Returns
    landed and rejected row counts per table and day for reconciliation. Other jobs can read the
    data, including rejects, as ``landed:<output>/landed`` to benefit from partition pruning.
    """
    sources = Sources(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    sources.require_columns()

    def ingest(source: Source) -> DataFrame:
        return landing_counts(
            *ingest_source(sources.read(source), source, folder), source
        )

    counts = run_concurrently(
        spark, *(functools.partial(ingest, source) for source in ALL_SOURCES)
    )
    return store(
        functools.reduce(DataFrame.unionByName, counts), folder / "landing_counts"
    )
