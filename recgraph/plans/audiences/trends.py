"""Daily trends in audience size, turnover and political leaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import LEFT, RIGHT, STUDY, Period, Study
from recgraph.functions.dates import build_date_spine
from recgraph.operators.daysets import (
    count_by_day,
    build_day_sets,
    day_range_mask,
    intersect_days,
    except_days,
    with_blocks,
)
from recgraph.operators.joins import salted_lookup
from recgraph.plans.export.audiences import shift_to_report_dates, build_audiences
from recgraph.plans.export.leanings import compute_daily_leanings
from recgraph.plans.export.shares import filter_known_users, channel_shares
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources


def audiences_by_window(
    shares: DataFrame, period: Period, windows: Sequence[int]
) -> DataFrame:
    """Count each channel's daily audience as ``users_<W>`` per window length W, in one pass."""
    share_date = F.col("creation_date")
    col_names = {window: f"users_{window}" for window in sorted(set(windows))}
    day_sets = (
        with_blocks(filter_known_users(shares), "creation_date", period, max(windows))
        .groupBy("user_id", "channel_id", "block")
        .agg(
            *(
                F.bit_or(day_range_mask(share_date, w, period)).alias(name)
                for w, name in col_names.items()
            )
        )
    )
    counts = count_by_day(
        day_sets, ["channel_id"], **{name: F.col(name) for name in col_names.values()}
    )
    return counts.withColumnRenamed("day", "creation_date")


def compute_turnover(shares: DataFrame, period: Period, window_days: int) -> DataFrame:
    """Count retained, expired, first-time and returning users per channel and day."""
    share_date = F.col("creation_date")
    day_sets = (
        with_blocks(
            filter_known_users(shares), "creation_date", period, window_days + 1
        )
        .groupBy("user_id", "channel_id", "block")
        .agg(
            F.bit_or(day_range_mask(share_date, window_days, period)).alias("today"),
            F.bit_or(
                day_range_mask(F.date_add(share_date, 1), window_days, period)
            ).alias("yesterday"),
            F.min(share_date).alias("first_share"),
        )
        .withColumn(
            "first_share",
            F.min("first_share").over(Window.partitionBy("user_id", "channel_id")),
        )
    )
    today = F.col("today")
    yesterday = F.col("yesterday")
    first_day = day_range_mask(F.col("first_share"), 1, period)
    return count_by_day(
        day_sets,
        ["channel_id"],
        retained=intersect_days(today, yesterday),
        expired=except_days(yesterday, today),
        first_time=first_day,
        returning_users=except_days(except_days(today, yesterday), first_day),
    ).filter(F.col("day") > period.first)


def count_users_by_camp(
    audiences: DataFrame, leanings: DataFrame, period: Period
) -> DataFrame:
    """Count daily active users by the camps their channels belong to on that day."""
    label_days = build_day_sets(
        leanings, ["channel_id", "leaning"], "creation_date", period
    )
    label_days = label_days.withColumnRenamed("days", "labelled")
    members = salted_lookup(materialize(audiences), label_days, ["channel_id", "block"])
    active_label_days = intersect_days(F.col("days"), F.col("labelled"))
    users = members.groupBy("user_id", "block").agg(
        F.bit_or("days").alias("active"),
        *(
            F.bit_or(
                F.when(F.col("leaning") == camp, active_label_days).otherwise(0)
            ).alias(camp)
            for camp in (LEFT, RIGHT)
        ),
    )
    left, right = F.col(LEFT), F.col(RIGHT)
    counts = count_by_day(
        users,
        [],
        left_only=except_days(left, right),
        right_only=except_days(right, left),
        both_sides=intersect_days(left, right),
        unlabelled=except_days(except_days(F.col("active"), left), right),
    )
    return (
        build_date_spine(audiences.sparkSession, period)
        .join(counts, "day", "left")
        .fillna(0)
    )


def audience_window_sweep(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    other_windows: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Measure the sensitivity of audience size to window length.

    Returns one row per day and channel, with a ``users_<W>`` column for the study's window and for
    each of ``other_windows``.
    """
    windows = [*other_windows, study.window_days]
    period = study.window_ends
    shares = channel_shares(
        Sources(spark, data_dir), study, period.extend_back(max(windows) - 1)
    )
    return audiences_by_window(shares, period, windows)


def audience_turnover(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Measure audience retention and churn for each channel.

    Returns one row per channel and day, comparing the audience with the previous day's. Users are
    ``retained``, ``expired``, ``first_time`` sharers of the channel, or ``returning_users``.
    """
    shares = channel_shares(Sources(spark, data_dir), study)
    return compute_turnover(shares, study.window_ends, study.window_days)


def rolling_leaning_audience(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Track polarisation by counting users who recently shared from one camp, both or neither.

    Returns one row per day. Each user with a share in the trailing window is counted in one of four
    categories, based on their channels' labels on that day.
    """
    sources = Sources(spark, data_dir)
    audiences = shift_to_report_dates(build_audiences(sources, study), study)
    leanings = compute_daily_leanings(sources.classifications, study)
    return count_users_by_camp(audiences, leanings, study.audience_period)
