"""Event study of channel views around the onset of recommendation exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import STUDY, Period, Study
from recgraph.functions.dates import days_between, is_in_period
from recgraph.plans.channels.growth import clean_view_gains
from recgraph.plans.export.edges import build_edges, compute_daily_exposure
from recgraph.plans.export.stats import STATS_KEY
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources


def find_exposure_onsets(
    exposure: DataFrame, period: Period, quiet_days: int
) -> DataFrame:
    """Find each ``onset``: exposure after at least ``quiet_days`` days of ``period`` with none."""
    channel_window = Window.partitionBy("channel_id").orderBy("creation_date")
    gap_start = F.coalesce(
        F.date_add(F.lag("creation_date").over(channel_window), 1), F.lit(period.first)
    )
    return (
        exposure.withColumn("quiet", days_between(gap_start, "creation_date"))
        .filter(F.col("quiet") >= quiet_days)
        .select("channel_id", F.col("creation_date").alias("onset"))
    )


def compute_lift_around_onsets(
    onsets: DataFrame, gains: DataFrame, span_days: int
) -> DataFrame:
    """Compute the mean lift in views for each day offset within ``span_days`` of an onset.

    Uses difference-in-differences: from each log gain, subtract that day's mean across all
    channels, then the channel's own mean excess over the days before the onset.
    """
    log_gains = materialize(
        gains.select(*STATS_KEY, F.log1p("view_count").alias("log_gain"))
    )
    # Small enough to broadcast: one row per day.
    daily_means = F.broadcast(
        log_gains.groupBy("creation_date").agg(F.avg("log_gain").alias("typical"))
    )
    day_offset = F.col("elapsed")
    excess = F.col("log_gain") - F.col("typical")
    baseline = F.avg(F.when(day_offset < 0, excess)).over(
        Window.partitionBy("channel_id", "onset")
    )
    return (
        onsets.withColumn(
            "elapsed", F.explode(F.sequence(F.lit(-span_days), F.lit(span_days)))
        )
        .withColumn("creation_date", F.date_add("onset", day_offset))
        .join(log_gains, STATS_KEY)
        .join(daily_means, "creation_date")
        .withColumn("lift", excess - baseline)
        .dropna(subset="lift")
        .groupBy(day_offset.cast("long").alias("days_since_onset"))
        .agg(
            F.count("*").alias("onsets"),
            F.avg("lift").alias("mean_log_lift"),
            (F.stddev_samp("lift") / F.sqrt(F.count("*"))).alias("standard_error"),
        )
    )


def exposure_event_study(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    quiet_days: int = 7,
    span_days: int = 7,
) -> DataFrame:
    """Measure whether views rise before or after a channel starts being recommended.

    An onset is a day with recommendations after at least ``quiet_days`` days with none. Returns one
    row per day offset within ``span_days`` of the onsets, with the mean change in log view gain from
    the pre-onset baseline, net of the trend across all channels. A rise before day 0 means that
    recommendations follow growth.
    """
    if span_days < 1:
        raise ValueError(f"span_days must be at least 1, not {span_days}")
    sources = Sources(spark, data_dir)
    onsets = find_exposure_onsets(
        compute_daily_exposure(build_edges(sources, study)), study.period, quiet_days
    )
    input_period = study.period.shift(span_days).extend_back(2 * span_days + 1)
    gains = clean_view_gains(
        sources.snapshots.filter(is_in_period("creation_date", input_period))
    )
    return compute_lift_around_onsets(onsets, gains, span_days)
