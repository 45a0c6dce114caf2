"""Exact rolling distinct counts using bitmasks instead of one row per member and day.

A day set stores a key's active days as a bitmask. Each row has a ``block``, the first of 64
consecutive days, and a 64-bit mask ``days`` whose bit *i* represents ``block + i``. Unions are
``bit_or`` aggregates, which combine map-side, and intersections are a bitwise AND. Blocks are
aligned to the first day of a period, so only day sets built over the same period can be combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recgraph.config import Period
from recgraph.functions.dates import is_in_period

BLOCK_DAYS = 64


def build_day_sets(
    df: DataFrame,
    keys: Sequence[str],
    day_column: str,
    period: Period,
    window_days: int = 1,
) -> DataFrame:
    """Build per-key bitmasks of the days in ``period`` with a row in the trailing ``window_days``.

    Each key is shuffled once with its distinct days, which are bounded by the date range, and only
    then exploded into blocks. For the best compression, list the most repetitive key column first.
    """
    in_range = df.filter(is_in_period(day_column, period.extend_back(window_days - 1)))
    blocks = with_blocks(
        distinct_days(in_range, keys, day_column), day_column, period, window_days
    )
    return blocks.groupBy(*keys, "block").agg(
        F.bit_or(day_range_mask(F.col(day_column), window_days, period)).alias("days")
    )


def distinct_days(df: DataFrame, keys: Sequence[str], day_column: str) -> DataFrame:
    """Return one row per key and non-null day. A key's days shuffle together and stay adjacent."""
    days_per_key = df.groupBy(*keys).agg(
        F.sort_array(F.collect_set(day_column)).alias(day_column)
    )
    return days_per_key.withColumn(day_column, F.explode(day_column))


def with_blocks(
    df: DataFrame, day_column: str, period: Period, num_days: int
) -> DataFrame:
    """Explode each row into every ``block`` overlapping the ``num_days`` starting at its day."""
    offset = F.datediff(day_column, F.lit(period.first))
    first_offset = F.greatest(offset, F.lit(0))
    last_offset = F.least(offset + (num_days - 1), F.lit(period.length - 1))
    block_offsets = F.sequence(
        first_offset - first_offset % BLOCK_DAYS, last_offset, F.lit(BLOCK_DAYS)
    )
    in_range = df.filter(is_in_period(day_column, period.extend_back(num_days - 1)))
    return in_range.withColumn("block", F.explode(block_offsets)).withColumn(
        "block", F.date_add(F.lit(period.first), F.col("block"))
    )


def day_range_mask(start_day: Column, num_days: int, period: Period) -> Column:
    """Return the ``block``'s bitmask for ``num_days`` from ``start_day``, clipped to ``period``."""
    offset = F.datediff(start_day, "block")
    low_bit = F.greatest(offset, F.lit(0))
    high_bit = F.least(
        offset + (num_days - 1),
        F.datediff(F.lit(period.last), "block"),
        F.lit(BLOCK_DAYS - 1),
    )
    all_bits = F.lit(-1).cast("long")
    start_mask = F.call_function("shiftleft", all_bits, low_bit)
    end_mask = F.call_function(
        "shiftrightunsigned", all_bits, BLOCK_DAYS - 1 - high_bit
    )
    return F.when(low_bit <= high_bit, start_mask.bitwiseAND(end_mask)).otherwise(0)


def split_by_block(
    day_sets: DataFrame, period: Period, subperiod: Period
) -> list[tuple[Period, DataFrame]]:
    """Return each block's overlap with ``subperiod`` and the day sets clipped to that overlap."""
    if subperiod.first < period.first or subperiod.last > period.last:
        raise ValueError(f"{subperiod} reaches beyond {period}")
    splits = []
    for block in period.split(BLOCK_DAYS):
        if block.first <= subperiod.last and subperiod.first <= block.last:
            overlap = Period(
                max(block.first, subperiod.first), min(block.last, subperiod.last)
            )
            days = intersect_days(
                F.col("days"),
                day_range_mask(F.lit(overlap.first), overlap.length, period),
            )
            block_sets = day_sets.filter(F.col("block") == block.first).withColumn(
                "days", days
            )
            splits.append((overlap, block_sets.filter("days != 0")))
    return splits


def checksums_by_day(
    day_sets: DataFrame, keys: Sequence[str], period: Period
) -> dict[date, int]:
    """Return a checksum of the keys active on each day of ``period``."""
    mask_checksums = day_sets.groupBy("block", "days").agg(
        F.bit_xor(F.xxhash64(*keys)).alias("checksum")
    )
    bits = mask_checksums.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
    )
    daily = bits.filter("getbit(days, bit) = 1").groupBy(
        F.date_add("block", F.col("bit"))
    )
    return dict.fromkeys(period.days(), 0) | dict(
        daily.agg(F.bit_xor("checksum")).collect()
    )


def intersect_days(days: Column, other: Column) -> Column:
    return days.bitwiseAND(other)


def except_days(days: Column, other: Column) -> Column:
    """Return the days that are in ``days`` but not in ``other``."""
    return days.bitwiseAND(F.bitwise_not(other))


def count_by_day(
    day_sets: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Count the active rows per key and ``day`` for each named day set in ``measures``.

    Days on which every count is 0 are omitted. Each input row updates 64 counters in one step, and
    the counters are exploded into daily rows only after the shuffle.
    """
    if len(measures) == 1:
        ((name, days),) = measures.items()
        return explode_day_counts(count_by_block(day_sets, keys, days), keys, name)

    day = F.date_add("block", F.col("_bit")).alias("day")
    unpivoted = F.posexplode(F.array(*measures.values())).alias("_measure", "_set")
    pivot_aggs = [
        F.max(F.when(F.col("_measure") == index, F.col("_counts"))).alias(name)
        for index, name in enumerate(measures)
    ]
    return (
        _count_by_bit(day_sets.select(*keys, "block", unpivoted))
        .groupBy(*keys, "block")
        .agg(*pivot_aggs)
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1))))
        .select(
            day,
            *keys,
            *(F.zeroifnull(F.get(name, "_bit")).alias(name) for name in measures),
        )
        .filter(F.greatest(*measures) > 0)
    )


def count_by_block(day_sets: DataFrame, keys: Sequence[str], days: Column) -> DataFrame:
    """Return an array of daily counts per key and ``block``, for ``explode_day_counts``."""
    return _count_by_bit(day_sets.select(*keys, "block", days.alias("_set")))


def count_sparse_by_block(
    day_sets: DataFrame, keys: Sequence[str], days: Column
) -> DataFrame:
    """Compute ``count_by_block`` for high-cardinality keys with few rows each.

    Map-side aggregation barely reduces such rows, so they are shuffled and buffered as 8-byte masks
    instead of 64 counters. They are partitioned by the first key only, so it compresses well.
    """
    partitioned = (
        day_sets.select(*keys, "block", days.alias("_set"))
        .filter("_set != 0")
        .repartition(keys[0])
    )
    mask_lists = partitioned.groupBy(*keys, "block").agg(
        F.collect_list("_set").alias("_sets")
    )

    def count_masks_with_bit(bit: Column) -> Column:
        return F.aggregate(
            "_sets", F.lit(0).cast("long"), lambda acc, mask: acc + F.getbit(mask, bit)
        )

    counts = F.transform(F.lit(list(range(BLOCK_DAYS))), count_masks_with_bit)
    return mask_lists.select(*keys, "block", counts.alias("_counts"))


def explode_day_counts(
    block_counts: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Explode ``_counts`` into one row per day with a positive count. Index 0 is day ``block``."""
    daily = block_counts.select(
        *keys, "block", F.posexplode("_counts").alias("_bit", count_column)
    )
    day = F.date_add("block", F.col("_bit")).alias("day")
    return daily.filter(F.col(count_column) > 0).select(day, *keys, count_column)


def _count_by_bit(day_sets: DataFrame) -> DataFrame:
    """Count how often each bit of ``_set`` is set, grouping by all other columns."""
    counters_sql = ", ".join(f"sum(getbit(_set, {bit}))" for bit in range(BLOCK_DAYS))
    group_columns = [name for name in day_sets.columns if name != "_set"]
    return (
        day_sets.filter("_set != 0")
        .groupBy(*group_columns)
        .agg(F.expr(f"array({counters_sql}) AS _counts"))
    )
