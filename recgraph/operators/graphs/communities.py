"""Community detection by modularity optimisation, moving many nodes per iteration.

This is a parallel version of the local-moving phase of the Louvain method (Blondel et al., 2008).
Weights are integers and modularity is compared as an exact fraction, so the result doesn't depend
on partitioning or summation order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recgraph.operators.graphs.cliques import (
    clique_ties,
    clique_weights,
    find_spanning_links,
)
from recgraph.operators.graphs.components import (
    connected_components,
    with_endpoint_attributes,
)
from recgraph.operators.joins import lookup
from recgraph.operators.overlap import add_reverse_pairs
from recgraph.scratch import discard, materialize, materialize_and_measure

# Move only a sample of the candidates; otherwise two neighbours could swap groups forever.
MOVE_FRACTION = 0.9
_HASH_BUCKETS = 1 << 40


@dataclass(frozen=True)
class CommunityAssignment:
    """Each node's current ``group`` and the ``better`` group it would move to, if any.

    ``ties`` holds the total edge weight from each node to each group. It always includes the node's
    ``own`` group, even when that weight is 0.
    """

    nodes: DataFrame
    ties: DataFrame
    modularity: Fraction
    movers: int

    @property
    def groups(self) -> DataFrame:
        return self.nodes.select("node", "group")


class WeightedGraph:
    """An undirected weighted graph.

    Built from a materialized edge table without self-loops, plus any ``cliques`` that are too large
    to expand into edges.
    """

    def __init__(self, links: DataFrame, cliques: DataFrame | None = None) -> None:
        self.links = links.select("src", "dst", "weight")
        self.cliques = None if cliques is None or cliques.isEmpty() else cliques
        arcs = add_reverse_pairs(self.links, "src", "dst")
        weights = arcs.select(F.col("dst").alias("node"), "weight")
        if self.cliques is not None:
            weights = weights.union(clique_weights(self.cliques))
        self.nodes, metrics = materialize_and_measure(
            weights.groupBy("node").agg(F.sum("weight").alias("strength")),
            size=F.count("*"),
            strength=F.sum("strength"),
        )
        self.size = metrics["size"]
        self.strength = metrics["strength"] or 1
        # Zero-weight self-loops ensure that each node's own group is also a candidate.
        self_loops = self.nodes.select("node", "node", F.lit(0)).toDF(*arcs.columns)
        dst_nodes = self.nodes.withColumnRenamed("node", "dst")
        self.arcs = materialize(lookup(arcs.union(self_loops), dst_nodes, ["dst"]))

    def divide(self, groups: DataFrame | None = None) -> CommunityAssignment:
        """Evaluate a grouping. Nodes missing from ``groups`` (all by default) become singletons."""
        nodes = self.nodes.withColumn("group", F.col("node"))
        if groups is not None:
            nodes = self.nodes.join(groups, "node", "left").withColumn(
                "group", F.coalesce("group", "node")
            )
        return self._assess(nodes, self._ties_of(nodes.withColumn("sign", F.lit(1))))

    def improve(
        self,
        assignment: CommunityAssignment,
        tolerance: float,
        node_names: DataFrame | None = None,
    ) -> CommunityAssignment:
        """Move nodes until at most a ``tolerance`` fraction could raise modularity by moving alone.

        A batch of moves that fails to increase modularity is rolled back and retried with fewer
        nodes, so modularity only increases and the search terminates. Nodes with surrogate keys are
        sampled by their ``name`` in ``node_names``, so the result doesn't depend on those keys.
        """
        move_fraction, attempt = MOVE_FRACTION, 0
        while assignment.movers > tolerance * self.size:
            attempt += 1
            sample_hash = F.xxhash64(
                "node" if node_names is None else "name", F.lit(attempt)
            )
            target_group = F.when(
                F.pmod(sample_hash, F.lit(_HASH_BUCKETS))
                < move_fraction * _HASH_BUCKETS,
                F.col("better"),
            )
            if node_names is None:
                candidate = self._move(assignment, target_group)
            else:
                named_nodes = assignment.nodes.join(node_names, "node")
                proposed_moves = materialize(
                    named_nodes.select(
                        "node", "strength", "group", target_group.alias("to")
                    )
                )
                candidate = self._move(
                    replace(assignment, nodes=proposed_moves), F.col("to")
                )
                discard(proposed_moves)
            if candidate.modularity > assignment.modularity:
                assignment, to_discard, move_fraction = (
                    candidate,
                    assignment,
                    2 * move_fraction,
                )
            else:
                to_discard = candidate
                move_fraction = max(move_fraction / 2, 1 / assignment.movers)
            discard(to_discard.nodes, to_discard.ties)
            move_fraction = min(move_fraction, MOVE_FRACTION)
        return assignment

    def communities(
        self, initial_groups: DataFrame, tolerance: float = 0.05
    ) -> CommunityAssignment:
        """Find connected communities with modularity no lower than 0 or the initial grouping's."""
        assignment = self.divide(initial_groups)
        while True:
            assignment = self._split(self.improve(assignment, tolerance).groups)
            if assignment.movers <= tolerance * self.size:
                break
        if assignment.modularity < 0:
            return self._split(self.nodes.select("node", F.lit(0).alias("group")))
        return assignment

    def _split(self, groups: DataFrame) -> CommunityAssignment:
        """Split each group into its connected components, which never lowers modularity."""
        internal_links = with_endpoint_attributes(self.links, groups).filter(
            "src_group = dst_group"
        )
        internal_links = internal_links.select("src", "dst")
        if self.cliques is not None:
            internal_links = internal_links.union(
                find_spanning_links(self.cliques, groups)
            )
        return self.divide(connected_components(internal_links))

    def _move(
        self, assignment: CommunityAssignment, target_group: Column
    ) -> CommunityAssignment:
        """Move the nodes with a non-null ``target_group``, traversing only their edges."""
        removal = F.struct("group", F.lit(-1).alias("sign"))
        addition = F.struct(target_group.alias("group"), F.lit(1).alias("sign"))
        moves = assignment.nodes.filter(target_group.isNotNull())
        weight_deltas = self._ties_of(
            moves.select("node", F.inline(F.array(removal, addition)))
        )
        nodes = assignment.nodes.select(
            "node", "strength", F.coalesce(target_group, "group").alias("group")
        )
        return self._assess(nodes, assignment.ties.unionByName(weight_deltas))

    def _ties_of(self, membership_changes: DataFrame) -> DataFrame:
        """Compute neighbours' weight deltas as nodes join (``sign`` 1) or leave (-1) a ``group``."""
        src_nodes = membership_changes.selectExpr("node AS src", "group", "sign")
        return lookup(self.arcs, src_nodes, ["src"], "inner").selectExpr(
            "dst AS node",
            "strength",
            "group",
            "sign * weight AS ties",
            "if(src = dst, sign, 0) AS own",
        )

    def _offers(self, nodes: DataFrame, group_weights: DataFrame) -> DataFrame:
        """Return each node's edge weight (``ties``) to its ``own`` group and all candidate groups."""
        volumes = nodes.groupBy("group").agg(F.sum("strength").alias("volume"))
        candidates = group_weights.withColumn("own", F.col("own") > 0)
        if self.cliques is None:
            return lookup(candidates, volumes, ["group"], "inner")
        groups = lookup(nodes, volumes, ["group"], "inner").select(
            "node", "group", "volume"
        )
        groups = materialize(groups)
        candidates = candidates.drop("strength")
        combined = (
            candidates.join(
                clique_ties(self.cliques, groups, candidates), ["node", "group"], "full"
            )
            .fillna({"ties": 0, "clique_ties": 0, "own": False})
            .withColumn("ties", F.col("ties") + F.col("clique_ties"))
        )
        return lookup(lookup(combined, volumes, ["group"]), self.nodes, ["node"])

    def _assess(
        self, nodes: DataFrame, contributions: DataFrame
    ) -> CommunityAssignment:
        sums = (F.sum(name).alias(name) for name in ("ties", "own"))
        group_weights = contributions.groupBy("node", "strength", "group").agg(*sums)
        group_weights = materialize(group_weights.filter("ties != 0 OR own != 0"))
        strength = F.col("strength").cast("decimal(19)")
        is_own_group = F.col("own")
        volume_without_node = F.when(
            is_own_group, F.col("volume") - F.col("strength")
        ).otherwise(F.col("volume"))
        # Modularity gain from adding the node to a group, scaled by half the squared total strength.
        gain = (
            F.col("ties").cast("decimal(19)") * self.strength
            - strength * volume_without_node
        )
        candidate = F.struct(gain.alias("worth"), is_own_group, "group")
        best_candidates = (
            self._offers(nodes, group_weights)
            .groupBy("node", "strength")
            .agg(
                F.max(candidate).alias("best"),
                F.max(F.when(is_own_group, candidate)).alias("current"),
            )
        )
        scored_nodes, metrics = materialize_and_measure(
            best_candidates.select(
                "node",
                "strength",
                "current.group",
                F.when(~F.col("best.own"), F.col("best.group")).alias("better"),
                (F.col("current.worth") - strength * strength).alias("part"),
            ),
            total=F.sum("part"),
            movers=F.count("better"),
        )
        modularity = Fraction(int(metrics["total"] or 0), self.strength**2)
        return CommunityAssignment(
            scored_nodes, group_weights, modularity, metrics["movers"]
        )
