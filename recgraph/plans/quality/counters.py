"""Data quality checks for daily gains: counter decreases, null totals and snapshot gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.functions.dates import days_between
from recgraph.functions.values import positive_difference
from recgraph.plans.export.stats import COUNTERS, with_previous_snapshot
from recgraph.sources.readers import Sources


def reconcile_counters(snapshot_pairs: DataFrame) -> DataFrame:
    """Split the net change per channel and counter into gains, losses and change across nulls."""
    summaries = []
    for counter, total_column in COUNTERS.items():
        current = F.col(total_column)
        previous = F.col(f"previous_{total_column}")
        observed_date = F.when(current.isNotNull(), F.col("creation_date"))
        summaries.append(
            F.struct(
                F.lit(counter).alias("counter"),
                F.count("*").alias("snapshots"),
                F.count_if(current.isNull()).alias("null_values"),
                F.sum(positive_difference(current, previous)).alias("gain_sum"),
                F.count_if(current < previous).alias("decreases"),
                F.sum(positive_difference(previous, current)).alias("loss_sum"),
                (
                    F.max_by(current, observed_date) - F.min_by(current, observed_date)
                ).alias("net_change"),
            )
        )
    return (
        snapshot_pairs.groupBy("channel_id")
        .agg(F.array(*summaries).alias("counters"))
        .select("channel_id", F.inline("counters"))
        .withColumn(
            "hidden_change", F.col("net_change") - F.col("gain_sum") + F.col("loss_sum")
        )
    )


def find_snapshot_gaps(snapshot_pairs: DataFrame) -> DataFrame:
    """Find date gaps between snapshots, with the views attributed to the day after each gap."""
    elapsed_days = days_between("previous_date", "creation_date")
    view_gain = positive_difference(F.col("views"), F.col("previous_views"))
    return snapshot_pairs.filter(elapsed_days > 1).select(
        "channel_id",
        F.date_add("previous_date", 1).alias("gap_start"),
        F.date_sub("creation_date", 1).alias("gap_end"),
        (elapsed_days - 1).alias("missing_days"),
        view_gain.alias("booked_views"),
        (view_gain / elapsed_days).alias("views_per_day"),
    )


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each channel's summed gains with its net change.

    Returns one row per channel and counter, over all dates. The net change equals ``gain_sum``
    minus ``loss_sum`` plus ``hidden_change``, the change that occurred while the total was null.
    """
    return reconcile_counters(
        with_previous_snapshot(Sources(spark, data_dir).snapshots)
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in channel snapshots, which inflate the following day's gain.

    Returns one row per range of missing days between two snapshots, over all dates, with the views
    attributed to the day after the gap and their mean per elapsed day.
    """
    return find_snapshot_gaps(
        with_previous_snapshot(Sources(spark, data_dir).snapshots)
    )
