"""Exact intersections between sets stored as one row per set id (owner) and member.

A pair of sets is identified by the columns ``<owner_col>_1`` and ``<owner_col>_2``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recgraph.operators.daysets import (
    count_by_block,
    count_by_day,
    count_sparse_by_block,
    intersect_days,
    explode_day_counts,
)
from recgraph.operators.joins import (
    grouped_lookup,
    lookup,
    flag_hot_keys,
    salted_lookup,
    tiled_join,
    tiled_pairs,
)
from recgraph.operators.shaping import rename_columns
from recgraph.scratch import materialize

# Number of 64-bit words in the single-hash Bloom filter of each set's members.
MARK_WORDS = 4

# All overlaps of a set with at most this many rows are counted by one task.
SMALL_SET_ROWS = 2048


def pair_columns(owner_col: str) -> list[str]:
    return [f"{owner_col}_1", f"{owner_col}_2"]


def swap_columns(first: str, second: str, condition: Column) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that swaps two columns where ``condition`` is true."""
    return {
        first: F.when(condition, F.col(second)).otherwise(F.col(first)),
        second: F.when(condition, F.col(first)).otherwise(F.col(second)),
    }


def count_overlaps(members: DataFrame, owner_col: str, member_col: str) -> DataFrame:
    """Count the ``common`` members of each pair of intersecting sets, including self-pairs.

    Each pair appears once, smaller id first. A member of k sets contributes about k^2/2 output
    rows. This work is unavoidable, so it is tiled to distribute it across the cluster.
    """
    matches = tiled_pairs(members.select(owner_col, member_col), [member_col])
    return matches.groupBy(*pair_columns(owner_col)).agg(F.count("*").alias("common"))


def count_daily_overlaps(
    sets: DataFrame, owner_col: str, member_col: str, mirrored: bool = False
) -> DataFrame:
    """Compute ``count_overlaps`` per ``day``, given the day set of each membership.

    ``mirrored`` returns both directions. A directed pair's days within a block are contiguous, so
    files can run-length encode its ids instead of repeating them for each day.

    Only two large sets can have many common members, so only those pairs are pre-aggregated before
    the shuffle. Any other pair is counted in the task that processes its small set.
    """
    first, second = pair_cols = pair_columns(owner_col)
    sets = sets.select(owner_col, member_col, "block", "days")
    flagged = flag_hot_keys(sets, [owner_col], SMALL_SET_ROWS, "_large")
    common_days = intersect_days(F.col("days_1"), F.col("days_2"))
    matches = tiled_pairs(flagged, [member_col, "block"])
    both_large = F.col("_large_1") & F.col("_large_2")
    small_set_matches = matches.filter(~both_large).withColumns(
        swap_columns(first, second, F.col("_large_1"))
    )
    counts = (
        count_sparse_by_block(small_set_matches, pair_cols, common_days)
        .withColumns(swap_columns(first, second, F.struct(first) > F.struct(second)))
        .union(count_by_block(matches.filter(both_large), pair_cols, common_days))
    )
    return explode_day_counts(
        add_reverse_pairs(counts, *pair_cols) if mirrored else counts,
        pair_cols,
        "common",
    )


def count_daily_overlaps_for_pairs(
    pairs: DataFrame, sets: DataFrame, owner_col: str, member_col: str
) -> DataFrame:
    """Compute ``count_daily_overlaps`` for only the given ``pairs``, with one day set per pair."""
    sets = sets.select(owner_col, member_col, "block", "days")
    candidate_days = intersect_days(F.col("days"), F.col("days_1"))
    matches = common_members(
        pairs,
        sets,
        owner_col,
        [member_col],
        ["block"],
        probe_if=candidate_days != 0,
        by_member=True,
    )
    return count_by_day(
        matches,
        pair_columns(owner_col),
        common=intersect_days(candidate_days, F.col("days_2")),
    )


def common_members(
    pairs: DataFrame,
    members: DataFrame,
    owner_col: str,
    member_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    probe_if: Column | None = None,
    by_member: bool = False,
) -> DataFrame:
    """Return one row per input pair and common member, smaller id first.

    ``members`` must be a materialized table. Each pair scans its smaller set and probes the larger,
    so neither a huge set nor a high-degree member makes the work quadratic. Other columns of
    ``members`` are suffixed ``_1`` for the scanned set and ``_2`` for the probed set. Scanned
    members are pruned before the shuffle by ``probe_if`` and by a Bloom filter of the probed set.
    ``by_member`` co-locates each member's probes, which helps if most members are in few sets.
    """
    first, second = pair_columns(owner_col)
    bit_index = F.pmod(F.xxhash64(*member_cols), F.lit(64 * MARK_WORDS)).cast("int")
    word = F.shiftright(bit_index, 6)
    bit = bit_index % 64
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bloom = F.array(
        *(F.bit_or(F.when(word == n, mask).otherwise(0)) for n in range(MARK_WORDS))
    )
    set_stats = members.groupBy(owner_col, *group_cols).agg(
        F.count("*").alias("_size"), bloom.alias("_marks")
    )
    first_is_larger = F.col("_size_1") > F.col("_size_2")
    smaller_first = materialize(
        with_pair_attributes(pairs, set_stats, owner_col, group_cols)
        .withColumns(swap_columns(first, second, first_is_larger))
        .withColumns(swap_columns("_marks_1", "_marks_2", first_is_larger))
        .drop("_size_1", "_size_2", "_marks_1")
    )
    join_keys = [*member_cols, *group_cols]
    probes = tiled_join(
        smaller_first, rename_columns(members, "{}_1", join_keys), [first, *group_cols]
    )
    probes = probes.filter(F.getbit(F.get("_marks_2", word), bit) == 1).drop("_marks_2")
    if probe_if is not None:
        probes = probes.filter(probe_if)
    probed_members = rename_columns(members, "{}_2", join_keys)
    if by_member:
        matches = grouped_lookup(
            probes, probed_members, member_cols, [second, *group_cols]
        )
    else:
        matches = lookup(probes, probed_members, [second, *join_keys], "inner")
    return matches.withColumns(
        {first: F.least(first, second), second: F.greatest(first, second)}
    )


def flag_hot_members(members: DataFrame, member_col: str, threshold: int) -> DataFrame:
    """Materialize ``members`` with a ``busy`` flag for members of more than ``threshold`` sets."""
    hot_members = (
        members.groupBy(member_col)
        .agg((F.count("*") > threshold).alias("busy"))
        .filter("busy")
    )
    return materialize(
        salted_lookup(members, hot_members, [member_col]).fillna(False, ["busy"])
    )


def with_pair_attributes(
    pairs: DataFrame, facts: DataFrame, owner_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join ``facts`` to both sets of each pair, suffixing its columns ``_1`` and ``_2``."""
    for pattern in ("{}_1", "{}_2"):
        join_keys = [pattern.format(owner_col), *group_cols]
        pairs = lookup(
            pairs, rename_columns(facts, pattern, group_cols), join_keys, "inner"
        )
    return pairs


def add_reverse_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Add the reverse of every pair except self-pairs, in a single pass over ``pairs``."""
    is_reversed = F.col("_mirrored")
    exploded = pairs.withColumn(
        "_mirrored", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    return (
        exploded.filter(~is_reversed | (F.col(first) != F.col(second)))
        .withColumns(swap_columns(first, second, is_reversed))
        .drop("_mirrored")
    )
