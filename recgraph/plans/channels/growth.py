"""Channel growth metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import STUDY, Period, Study
from recgraph.functions.dates import days_between, is_in_period
from recgraph.functions.values import positive_difference
from recgraph.operators.joins import as_of_lookup, salted_lookup
from recgraph.operators.ranking import with_preceding_sum
from recgraph.plans.export.edges import EDGE_KEY, build_edges, compute_daily_exposure
from recgraph.plans.export.stats import (
    COUNTERS,
    STATS_KEY,
    compute_daily_stats,
    deduplicate_snapshots,
)
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources


def with_latest_totals(
    edges: DataFrame, snapshots: DataFrame, period: Period
) -> DataFrame:
    """Join each recommendation to the recommended channel's latest snapshot as of that date."""
    history = deduplicate_snapshots(snapshots).select(
        F.col("channel_id").alias("recommended_channel_id"),
        F.col("creation_date").alias("snapshot_date"),
        F.col("views").alias("cumulative_view_count"),
        F.col("subscribers").alias("cumulative_subscriber_count"),
    )
    edge_keys = materialize(edges.select(*EDGE_KEY, "recommended_channel_id"))
    joined = as_of_lookup(
        edge_keys,
        history,
        ["recommended_channel_id"],
        "recommendation_date",
        "snapshot_date",
        period,
    )
    return joined.select(
        *EDGE_KEY,
        "recommended_channel_id",
        "snapshot_date",
        days_between("snapshot_date", "recommendation_date").alias("age_days"),
        "cumulative_view_count",
        "cumulative_subscriber_count",
    )


def monthly_gains(stats: DataFrame) -> DataFrame:
    """Sum each channel's gains per month and rank channels by views gained."""
    subscribers = F.col("cumulative_subscriber_count")
    closing_subscribers = F.max_by(
        subscribers, F.when(subscribers.isNotNull(), F.col("creation_date"))
    )
    monthly = materialize(
        stats.groupBy(
            F.trunc("creation_date", "month").alias("month"), "channel_id"
        ).agg(
            F.count("*").alias("snapshots"),
            *(
                F.sum(f"{counter}_count").alias(f"{counter}_gain")
                for counter in COUNTERS
            ),
            closing_subscribers.alias("closing_subscribers"),
        )
    )
    tie_counts = monthly.groupBy("month", "view_gain").count()
    ranks = with_preceding_sum(
        tie_counts, ["month"], [F.desc("view_gain")], F.col("count")
    )
    ranked = salted_lookup(monthly, ranks, ["month", "view_gain"])
    return ranked.select(*monthly.columns, (F.col("preceding") + 1).alias("view_rank"))


def clean_view_gains(snapshots: DataFrame) -> DataFrame:
    """Return view gains between snapshots exactly one day apart where both totals are positive."""
    channel_window = Window.partitionBy("channel_id").orderBy("creation_date")
    views = F.col("views")
    prev_views = F.lag("views").over(channel_window)
    is_consecutive = (
        days_between(F.lag("creation_date").over(channel_window), "creation_date") == 1
    )
    gain = F.when(
        is_consecutive & (views > 0) & (prev_views > 0),
        positive_difference(views, prev_views),
    )
    return (
        deduplicate_snapshots(snapshots)
        .select(*STATS_KEY, gain.alias("view_count"))
        .dropna()
    )


def detect_spikes(
    gains: DataFrame, baseline_window: int, min_days: int, min_ratio: float
) -> DataFrame:
    """Return gains that exceed ``min_ratio`` times the channel's median over the preceding days."""
    trailing_window = (
        Window.partitionBy("channel_id")
        .orderBy(F.unix_date("creation_date"))
        .rangeBetween(-baseline_window, -1)
    )
    view_count = F.col("view_count")
    baseline = F.col("baseline")
    return (
        gains.withColumn(
            "usual", F.sort_array(F.collect_list(view_count).over(trailing_window))
        )
        .withColumn("baseline_days", F.size("usual").cast("long"))
        .withColumn("baseline", _median_of_sorted(F.col("usual")))
        .filter((F.col("baseline_days") >= min_days) & (baseline > 0))
        .filter(view_count > baseline * min_ratio)
        .withColumn("ratio", view_count / baseline)
        .drop("usual")
    )


def lagged_correlations(
    stats: DataFrame,
    edges: DataFrame,
    period: Period,
    lags: Sequence[int],
    min_observations: int,
) -> DataFrame:
    """Correlate view gains with lagged recommendation counts, per channel and lag."""
    x = F.zeroifnull("recommendations")
    y = F.col("view_count")
    observations = (
        stats.select(*STATS_KEY, y, F.explode(F.lit(list(lags))).alias("lag_days"))
        .withColumn("creation_date", F.date_sub("creation_date", F.col("lag_days")))
        .filter(is_in_period("creation_date", period))
        .join(compute_daily_exposure(edges), STATS_KEY, "left")
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        observations.groupBy(
            "channel_id", F.col("lag_days").cast("long").alias("lag_days")
        )
        .agg(
            F.count("*").alias("observations"),
            F.sum(x).alias("recommendations"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("observations") >= min_observations)
    )


def stats_as_of_recommendation(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Enrich each recommendation with its channel's latest known totals, regardless of age.

    The research table leaves days without a snapshot null; this job forward-fills the last snapshot
    instead and reports its staleness in ``age_days``. Later snapshots are never used.
    """
    sources = Sources(spark, data_dir)
    return with_latest_totals(
        build_edges(sources, study), sources.snapshots, study.period
    )


def monthly_channel_growth(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute each channel's gains per calendar month and its rank by views gained.

    Returns one row per month and channel, using only days in the study period. Tied view gains
    share a rank, and ``closing_subscribers`` is the month's last non-null total.
    """
    return monthly_gains(
        compute_daily_stats(Sources(spark, data_dir).snapshots, study.period)
    )


def view_spikes(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    baseline_window: int = 28,
    min_days: int = 14,
    min_ratio: float = 3.0,
) -> DataFrame:
    """List the days on which a channel gained far more views than it had been gaining.

    A spike exceeds ``min_ratio`` times the median gain of the ``baseline_window`` days before, of
    which ``min_days`` must be known. Gains across a gap or from a total of 0 are artefacts and are
    left out.
    """
    input_period = study.period.extend_back(baseline_window + 1)
    snapshots = Sources(spark, data_dir).snapshots.filter(
        is_in_period("creation_date", input_period)
    )
    spikes = detect_spikes(
        clean_view_gains(snapshots), baseline_window, min_days, min_ratio
    )
    return spikes.filter(is_in_period("creation_date", study.period))


def exposure_growth_correlation(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    lags: Sequence[int] = (0, 1, 7),
    min_observations: int = 10,
) -> DataFrame:
    """Measure how each channel's view gains correlate with its recommendation exposure.

    Returns one row per channel and lag with at least ``min_observations`` days, giving the Pearson
    correlation between daily view gains and lagged recommendation counts. The correlation is null
    if either series is constant.
    """
    sources = Sources(spark, data_dir)
    stats = compute_daily_stats(sources.snapshots, study.period)
    edges = build_edges(sources, study)
    return lagged_correlations(stats, edges, study.period, lags, min_observations)


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    low, high = (F.get(values, F.shiftright(index, 1)) for index in (size - 1, size))
    return low / 2 + high / 2
