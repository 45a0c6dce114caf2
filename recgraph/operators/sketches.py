"""Spark theta sketches: bounded-size set summaries that support union and intersection.

A sketch retains the 4,096 smallest hashes of a set. It is exact up to that cardinality; above it,
the estimate has a standard error of 1.6%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recgraph.config import Period
from recgraph.functions.dates import is_in_period
from recgraph.session import get_shuffle_partitions


def sketch_by(
    df: DataFrame, keys: Sequence[str], member: str, *aggregates: Column
) -> DataFrame:
    """Build a ``sketch`` of the distinct members per key, along with any extra aggregates."""
    # Hash first, because theta sketches ignore empty strings.
    hashed = F.when(F.col(member).isNotNull(), F.xxhash64(member))
    return df.groupBy(*keys).agg(
        F.theta_sketch_agg(hashed).alias("sketch"), *aggregates
    )


def estimated_size(sketch: Column | str) -> Column:
    """Return the estimated cardinality of a sketch, or 0 if the sketch is null."""
    return F.zeroifnull(F.theta_sketch_estimate(sketch))


def rolling_sketches(
    daily_sketches: DataFrame, key: str, date_col: str, period: Period, window_days: int
) -> DataFrame:
    """Return the ``sketch`` of each non-empty trailing window, per key and day of ``period``.

    Dates are split into blocks of one window length. Every window is then a suffix of one block
    plus a prefix of the next, so it takes three unions rather than one per day.
    """
    input_period = period.extend_back(window_days - 1)
    # A key has at most one sketch per day, so the date range bounds the map and window sizes.
    # Set the partition count explicitly: the work is far greater than the shuffle size suggests.
    densified = (
        daily_sketches.filter(is_in_period(date_col, input_period))
        .repartition(get_shuffle_partitions(daily_sketches.sparkSession), key)
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(date_col, "sketch"))).alias(
                "by_day"
            )
        )
        .withColumn(
            date_col,
            F.explode(F.sequence(F.lit(input_period.first), F.lit(input_period.last))),
        )
        .select(key, date_col, F.try_element_at("by_day", date_col).alias("sketch"))
        .withColumn(
            "stretch",
            F.floor(F.datediff(date_col, F.lit(input_period.first)) / window_days),
        )
    )
    block_window = Window.partitionBy(key, "stretch")
    sketch_union = F.theta_union_agg("sketch")
    lagged_suffix = F.lag("tail", window_days - 1).over(
        Window.partitionBy(key).orderBy(date_col)
    )
    return (
        densified.withColumn(
            "tail", sketch_union.over(block_window.orderBy(F.desc(date_col)))
        )
        .withColumn("head", sketch_union.over(block_window.orderBy(date_col)))
        .withColumn("tail", lagged_suffix)
        .filter(
            is_in_period(date_col, period)
            & (estimated_size("tail") + estimated_size("head") > 0)
        )
        .select(date_col, key, F.theta_union("tail", "head").alias("sketch"))
    )
