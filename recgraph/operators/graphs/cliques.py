"""Operators for large cliques, represented by node membership instead of pairwise edges.

``cliques`` is a materialized table of distinct ``clique`` and ``node`` rows. Each clique implies an
edge of weight 1 between every pair of its nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recgraph.operators.joins import lookup, salted_lookup, tiled_join
from recgraph.operators.overlap import common_members
from recgraph.operators.ranking import top_per_group
from recgraph.scratch import materialize


def clique_weights(cliques: DataFrame) -> DataFrame:
    """Return each ``node``'s total edge ``weight`` within each of its cliques."""
    weights = cliques.groupBy("clique").agg((F.count("*") - 1).alias("weight"))
    return salted_lookup(cliques, weights, ["clique"], "inner").select("node", "weight")


def find_spanning_links(cliques: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the edges of a spanning star over each set of nodes sharing a clique and a group."""
    memberships = lookup(cliques, groups, ["node"], "inner")
    centres = memberships.groupBy("clique", "group").agg(F.min("node").alias("dst"))
    star_links = lookup(memberships, centres, ["clique", "group"], "inner")
    return star_links.select(F.col("node").alias("src"), "dst")


def clique_ties(
    cliques: DataFrame, groups: DataFrame, requested_pairs: DataFrame
) -> DataFrame:
    """Compute ``clique_ties``, the clique edge weight from a ``node`` to the rest of a ``group``.

    ``groups`` holds each node's group and its ``volume``. ``requested_pairs`` holds node-group
    pairs, including each node's ``own`` group. Both must be materialized. The result covers the
    requested pairs and any others that can matter to modularity, omitting pairs that share no
    clique. Groups with the same node count in every clique have equal edge weights, so the best one
    to join is the one with the lowest volume, or the second lowest if the node is in the first.
    """
    member_counts = materialize(
        lookup(cliques, groups, ["node"], "inner")
        .groupBy("clique", "group", "volume")
        .count()
    )
    equivalence_classes = member_counts.groupBy("group", "volume").agg(
        F.bit_xor(F.xxhash64("clique", "count")).alias("class")
    )
    candidate_groups = top_per_group(
        equivalence_classes, ["class"], ["volume", F.desc("group")], 2
    )
    candidate_weights = (
        tiled_join(
            cliques,
            materialize(lookup(member_counts, candidate_groups, ["group"], "semi")),
            ["clique"],
        )
        .groupBy("node", "group")
        .agg(F.sum("count").alias("clique_ties"))
        .join(requested_pairs, ["node", "group"], "anti")
    )

    # For the requested pairs, treat the node and the group as sets of cliques and intersect them.
    node_key, group_key = (
        F.struct(F.lit(side).alias("side"), F.col(name).alias("id"))
        for side, name in enumerate(("node", "group"))
    )
    clique_sets = cliques.select(
        node_key.alias("set"), "clique", F.lit(1).alias("count")
    )
    clique_sets = clique_sets.union(member_counts.select(group_key, "clique", "count"))
    set_pairs = requested_pairs.select(
        node_key.alias("set_1"), group_key.alias("set_2"), "own"
    )
    neighbour_count = F.col("count_1") * F.col("count_2") - F.col("own").cast("int")
    requested_weights = (
        common_members(set_pairs, clique_sets, "set", ["clique"])
        .groupBy(F.col("set_1.id").alias("node"), F.col("set_2.id").alias("group"))
        .agg(F.sum(neighbour_count).alias("clique_ties"))
    )
    return requested_weights.unionByName(candidate_weights)
