"""Month-over-month user transitions between political camps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import LEFT, RIGHT, STUDY, Period, Study
from recgraph.operators.joins import salted_lookup
from recgraph.plans.export.leanings import NO_LEANING, latest_leanings
from recgraph.plans.export.shares import filter_known_users, channel_shares
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources

BOTH_CAMPS = "BOTH"
ABSENT = "ABSENT"


def count_monthly_transitions(
    shares: DataFrame, leanings: DataFrame, period: Period
) -> DataFrame:
    """Count users by previous and current camp for each month of ``period`` after the first.

    Each share is exploded into its own month and the next, so a single aggregation with fixed-size
    state covers both months, regardless of how much a user posts.
    """
    month = F.col("month")
    is_prev_month = F.col("months_ago") == 1
    monthly = filter_known_users(shares).withColumn(
        "month", F.trunc("creation_date", "month")
    )
    monthly = materialize(monthly.select("user_id", "channel_id", "month").distinct())
    transitions = (
        salted_lookup(monthly, leanings, ["channel_id"])
        .withColumn("months_ago", F.explode(F.lit([0, 1])))
        .withColumn("month", F.add_months("month", "months_ago"))
        .filter((month > period.first) & (month <= period.last))
        .groupBy("user_id", "month")
        .agg(
            _classify_camp(is_prev_month).alias("from_camp"),
            _classify_camp(~is_prev_month).alias("to_camp"),
        )
        .groupBy("month", "from_camp", "to_camp")
        .agg(F.count("*").alias("users"))
    )
    origin_window = Window.partitionBy("month", "from_camp")
    return transitions.withColumn(
        "share", F.col("users") / F.sum("users").over(origin_window)
    )


def audience_migration(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Measure how users move between political camps from month to month.

    Each user-month is LEFT, RIGHT, BOTH, NONE (only unlabelled channels) or ABSENT (no shares).
    Returns one row per month and transition, with its ``share`` of the users in the origin camp.
    Each channel's latest label is used throughout, so relabelling a channel causes no transitions.
    Every month that overlaps the audience windows is read in full.
    """
    sources = Sources(spark, data_dir)
    leanings = latest_leanings(sources.classifications, study)
    months = study.share_period.whole_months()
    return count_monthly_transitions(
        channel_shares(sources, study, months), leanings, months
    )


def _classify_camp(condition: Column) -> Column:
    has_left, has_right = (
        F.bool_or(condition & (F.col("leaning") == camp)) for camp in (LEFT, RIGHT)
    )
    return (
        F.when(has_left & has_right, BOTH_CAMPS)
        .when(has_left, LEFT)
        .when(has_right, RIGHT)
        .when(F.bool_or(condition), NO_LEANING)
        .otherwise(ABSENT)
    )
