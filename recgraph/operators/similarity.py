"""Set similarity joins that avoid comparing every pair of overlapping sets.

``members`` is always a materialized DataFrame with one row per ``owner`` and member. Pair columns
follow the naming convention in ``recgraph.operators.overlap``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recgraph.functions.values import jaccard
from recgraph.operators.graphs.components import connected_components
from recgraph.operators.joins import lookup, salted_lookup, tiled_join
from recgraph.operators.overlap import (
    add_reverse_pairs,
    common_members,
    flag_hot_members,
    count_overlaps,
    pair_columns,
    with_pair_attributes,
)
from recgraph.operators.ranking import top_per_group, with_preceding_sum
from recgraph.operators.shaping import rename_columns
from recgraph.scratch import materialize, materialize_all

# Hot-member threshold for ``nearest_sets``. Affects the counting strategy, not the results.
BUSY_MEMBER_SETS = 128

# LSH settings: 99.8% of pairs with similarity 0.3 become candidates, and 2.5% of those with 0.02.
MINHASH_BANDS = 64
HASHES_PER_BAND = 2

# A bucket or member with more sets than this is treated as a hot key and is not self-joined
# directly. Does not affect results.
CROWDED_BUCKET_SETS = 256


class PrefixIndex:
    """Inverted index of sets by their rarest members, for exact similarity joins.

    Two sets of at least ``min_size`` are similar if they share at least ``min_common`` members and
    have a Jaccard similarity of at least ``min_jaccard``. Uses positional prefix filtering (Xiao,
    Wang, Lin and Yu, 2008): with members sorted by ascending frequency, two similar sets must share
    a member at which both have enough members remaining to reach the threshold. Frequent members
    sort last, so they count towards the similarity but rarely generate candidate pairs.
    """

    def __init__(
        self,
        members: DataFrame,
        owner: str,
        member: Sequence[str],
        min_jaccard: float,
        min_size: int = 1,
        min_common: int = 1,
    ) -> None:
        if not 0 < min_jaccard <= 1:
            raise ValueError(
                f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
            )
        self.owner = owner
        self.member = list(member)
        self.pair = pair_columns(owner)
        self.min_jaccard = min_jaccard
        self.min_common = min_common

        size, remaining = F.col("size"), F.col("left")
        self.sizes = (
            members.groupBy(owner)
            .agg(F.count("*").alias("size"))
            .filter(size >= min_size)
        )
        frequencies = (
            members.groupBy(*member)
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        with_sizes = salted_lookup(members, self.sizes, [owner], "inner")
        shared = salted_lookup(with_sizes, frequencies, member, "inner", like=members)
        ranked = with_preceding_sum(
            shared, [owner], [F.desc("holders"), *member], F.lit(1)
        )
        ranked = ranked.select(
            owner, *member, size, (F.col("preceding") + 1).alias("left")
        )
        self.shared = ranked.select(owner, *member)
        self.prefixes = materialize(
            ranked.filter(self._suffices(remaining, size, remaining))
        )

    def similar_pairs(self) -> DataFrame:
        """Return similar pairs, smaller id first, with ``size_1``, ``size_2`` and ``common``."""
        return self._verified(self._meetings(self.prefixes, self.prefixes))

    def similar_groups(self) -> DataFrame:
        """Return each set with a similar set (``node``) and its connected component (``group``).

        Avoids enumerating all pairs in large clusters of duplicates or near-duplicates. Sets
        indexed under a hot member are first compared with two samples from its posting list. The
        largest resulting component needs no more internal edges, so only pairs with at least one
        set outside it are searched.
        """
        samples = materialize(self._crowd_samples())
        if samples.isEmpty():
            return connected_components(self._as_links(self.similar_pairs()))

        id_cols = [self.owner, "sample"]
        sample_pairs = salted_lookup(self.prefixes, samples, self.member, "inner")
        sample_pairs = sample_pairs.select(
            F.least(*id_cols), F.greatest(*id_cols)
        ).toDF(*self.pair)
        seed_groups = connected_components(self._as_links(self._verified(sample_pairs)))

        flagged = self._mark_largest(seed_groups)
        inside = flagged.filter("inside")
        outside = flagged.filter("NOT inside")
        candidates = self._meetings(outside, flagged).union(
            self._meetings(inside, outside)
        )
        return connected_components(
            self._as_links(self._verified(candidates)).union(seed_groups)
        )

    def _crowd_samples(self) -> DataFrame:
        """Sample the smallest set and one pseudorandom set for each hot member."""
        sample_hash = F.xxhash64(self.owner, *self.member)
        sample_aggs = (
            F.min_by(self.owner, F.struct(key, self.owner))
            for key in (F.col("size"), sample_hash)
        )
        return (
            self.prefixes.groupBy(*self.member)
            .agg(F.count("*").alias("sets"), F.array(*sample_aggs).alias("samples"))
            .filter(F.col("sets") > CROWDED_BUCKET_SETS)
            .select(*self.member, F.explode("samples").alias("sample"))
        )

    def _mark_largest(self, groups: DataFrame) -> DataFrame:
        """Return the prefixes with an ``inside`` flag for sets in the member's largest group."""
        with_groups = salted_lookup(
            self.prefixes, groups.toDF(self.owner, "group"), [self.owner]
        )
        largest_groups = (
            with_groups.groupBy(*self.member, "group")
            .agg(F.count("group").alias("sets"))
            .groupBy(*self.member)
            .agg(F.max_by("group", F.struct("sets", "group")).alias("largest"))
        )
        in_largest = F.coalesce(F.col("group") == F.col("largest"), F.lit(False)).alias(
            "inside"
        )
        joined = salted_lookup(
            with_groups, largest_groups, self.member, like=self.prefixes
        )
        return materialize(joined.select(*self.prefixes.columns, in_largest))

    def _meetings(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Return (``smaller``, ``larger``) candidates passing the prefix and positional filters."""
        smaller = smaller.filter(
            self._suffices(F.col("left"), F.col("size"), F.col("size"))
        )
        sides = rename_columns(smaller, "{}_1", self.member), rename_columns(
            larger, "{}_2", self.member
        )
        first, second = self.pair
        return (
            tiled_join(*sides, self.member)
            .filter(F.struct("size_1", first) < F.struct("size_2", second))
            .filter(
                self._suffices(
                    F.least("left_1", "left_2"), F.col("size_1"), F.col("size_2")
                )
            )
            .select(first, second)
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        matches = common_members(
            candidates.distinct(), self.shared, self.owner, self.member
        )
        overlaps = matches.groupBy(*self.pair).agg(F.count("*").alias("common"))
        return (
            with_pair_attributes(overlaps, self.sizes, self.owner)
            .filter(self._suffices(F.col("common"), F.col("size_1"), F.col("size_2")))
            .select(*self.pair, "size_1", "size_2", "common")
        )

    def _suffices(self, common: Column, size_1: Column, size_2: Column) -> Column:
        return _meets_jaccard_threshold(self.min_jaccard, common, size_1, size_2) & (
            common >= self.min_common
        )

    def _as_links(self, pairs: DataFrame) -> DataFrame:
        return pairs.select(*self.pair).toDF("src", "dst")


def nearest_sets(members: DataFrame, owner: str, member: str, count: int) -> DataFrame:
    """Return the exact ``count`` nearest neighbours of each set, with their ``position``.

    Neighbours are ranked by ``jaccard``, then ``common`` members, then id. Hot members (those in
    very many sets) are not fully self-joined. Among sets with the same hot members, a smaller set
    is always at least as similar to the query set as one that shares nothing else with it. So only
    the smallest few sets of each such class are joined on hot members; for all other pairs, the
    hot-member overlap is counted afterwards.
    """
    first, second = pair_cols = pair_columns(owner)
    flagged = flag_hot_members(members, member, BUSY_MEMBER_SETS)
    is_hot = F.col("busy")
    hot_members = flagged.filter(is_hot).select(owner, member)
    set_stats, cold_pairs = materialize_all(
        flagged.groupBy(owner).agg(
            F.count("*").alias("size"),
            F.bit_xor(F.when(is_hot, F.xxhash64(member))).alias("class"),
        ),
        count_overlaps(flagged.filter(~is_hot), owner, member).filter(
            F.col(first) != F.col(second)
        ),
    )

    smallest_sets = top_per_group(set_stats, ["class"], ["size", owner], count + 1)
    candidate_members = materialize(
        lookup(hot_members, smallest_sets, [owner], "semi").toDF(second, member)
    )
    hot_matches = tiled_join(
        hot_members.toDF(first, member), candidate_members, [member]
    )
    hot_pairs = hot_matches.groupBy(*pair_cols).count()
    hot_overlaps = (
        common_members(cold_pairs, hot_members, owner, [member])
        .groupBy(*pair_cols)
        .count()
    )
    overlaps = (
        add_reverse_pairs(
            cold_pairs.unionByName(hot_overlaps, allowMissingColumns=True), *pair_cols
        )
        .unionByName(hot_pairs, allowMissingColumns=True)
        .filter(F.col(first) != F.col(second))
        .groupBy(*pair_cols)
        .agg(
            (F.zeroifnull(F.max("common")) + F.zeroifnull(F.max("count"))).alias(
                "common"
            )
        )
    )
    scored = with_pair_attributes(overlaps, set_stats, owner).select(
        *pair_cols, "common", jaccard("common", "size_1", "size_2").alias("jaccard")
    )
    return top_per_group(
        scored, [first], [F.desc("jaccard"), F.desc("common"), second], count
    )


def minhash_pairs(
    members: DataFrame, owner: str, member: str, min_jaccard: float
) -> DataFrame:
    """Return pairs that share a MinHash bucket and meet ``min_jaccard``, smaller id first.

    Each set, regardless of size, is hashed into ``MINHASH_BANDS`` buckets and compared with the
    other sets in them. A very frequent member can create a hot bucket. Hot buckets skip the
    self-join and apply the same two conditions in reverse order, starting with a ``PrefixIndex``.
    """
    first, second = pair_columns(owner)
    banded = members.select(
        owner,
        F.xxhash64(member).alias("member"),
        F.explode(F.sequence(F.lit(1), F.lit(MINHASH_BANDS))).alias("band"),
    )
    min_hashes = [
        F.min(F.xxhash64("member", "band", F.lit(seed)))
        for seed in range(HASHES_PER_BAND)
    ]
    signatures = banded.groupBy(owner, "band").agg(
        F.xxhash64(*min_hashes).alias("bucket")
    )
    buckets = flag_hot_members(
        materialize(signatures.drop("band")), "bucket", CROWDED_BUCKET_SETS
    )
    pair_cols = [first, second]
    common_count = F.count("*").alias("common")
    candidates = count_overlaps(buckets.filter("NOT busy"), owner, "bucket").filter(
        F.col(first) != F.col(second)
    )
    overlaps = (
        common_members(candidates.select(*pair_cols), members, owner, [member])
        .groupBy(*pair_cols)
        .agg(common_count)
    )
    with_sizes = with_pair_attributes(overlaps, members.groupBy(owner).count(), owner)
    is_similar = _meets_jaccard_threshold(
        min_jaccard, F.col("common"), F.col("count_1"), F.col("count_2")
    )
    pairs = with_sizes.filter(is_similar).select(*pair_cols)

    hot_buckets = buckets.filter("busy").select(owner, "bucket")
    if hot_buckets.isEmpty():
        return pairs
    hot_bucket_members = materialize(
        lookup(members, hot_buckets.select(owner).distinct(), [owner], "semi")
    )
    similar = (
        PrefixIndex(hot_bucket_members, owner, [member], min_jaccard)
        .similar_pairs()
        .select(*pair_cols)
    )
    return pairs.union(
        common_members(similar, hot_buckets, owner, ["bucket"]).select(*pair_cols)
    ).distinct()


def _meets_jaccard_threshold(
    min_jaccard: float, common: Column, size_1: Column, size_2: Column
) -> Column:
    threshold = Fraction(min_jaccard).limit_denominator(1_000_000)
    return (
        common * threshold.denominator
        >= (size_1 + size_2 - common) * threshold.numerator
    )
