"""Connected and strongly connected components, with no limit on path length.

Both algorithms assign nodes a ``group`` but may omit singletons; ``label_groups`` fills those in.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recgraph.operators.joins import lookup
from recgraph.operators.overlap import add_reverse_pairs, swap_columns
from recgraph.operators.shaping import rename_columns
from recgraph.scratch import discard, materialize, materialize_and_measure

PROPAGATION_STEPS_PER_QUERY = 4


def label_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each node with its ``group``, labelled by its smallest node, and the group's ``size``.

    Nodes missing from ``groups`` become singleton groups.
    """
    labels = groups.groupBy("group").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return nodes.join(
        lookup(groups, labels, ["group"], "inner"), "node", "left"
    ).select(
        "node",
        F.coalesce("name", "node").alias("group"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def with_endpoint_attributes(links: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Inner join ``node_attributes`` to both edge endpoints, prefixed ``src_`` and ``dst_``."""
    for endpoint in ("src", "dst"):
        endpoint_attributes = rename_columns(
            node_attributes, f"{endpoint}_{{}}"
        ).withColumnRenamed(f"{endpoint}_node", endpoint)
        links = lookup(links, endpoint_attributes, [endpoint], "inner")
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """Return the component (``group``) of every node linked to another, ignoring edge direction.

    Each iteration contracts every node into its minimum-hash neighbour and keeps only edges between
    the merged nodes (Bögeholz, Brand and Todor, 2020). The graph shrinks geometrically, so the
    iteration count is logarithmic even for a chain, and all but the first few iterations are cheap.
    """
    contractions, to_discard = [], []
    remaining = links.select("src", "dst").filter("src != dst")
    while True:
        remaining, metrics = materialize_and_measure(remaining, links=F.count("*"))
        discard(*to_discard)
        to_discard = [remaining]
        if not metrics["links"]:
            break
        src, dst = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(contractions))).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("src", "dst")
        )
        contraction = materialize(
            add_reverse_pairs(remaining, "src", "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min(F.least(src, dst))["node"].alias("group"))
        )
        contractions.append(contraction)
        group_columns = ["src_group", "dst_group"]
        contracted_links = with_endpoint_attributes(remaining, contraction).select(
            F.least(*group_columns), F.greatest(*group_columns)
        )
        remaining = contracted_links.toDF("src", "dst").filter("src != dst").distinct()

    groups = contractions[-1] if contractions else remaining.toDF("node", "group")
    for contraction in reversed(contractions[:-1]):
        resolved = lookup(contraction, groups.toDF("group", "final"), ["group"])
        groups = resolved.select("node", F.coalesce("final", "group").alias("group"))
    groups = materialize(groups)
    discard(*contractions, *to_discard)
    return groups


def strong_components(links: DataFrame) -> DataFrame:
    """Return the component (``group``) of every node on a directed cycle, plus some singletons.

    Each iteration labels every node with its minimum-hash ancestor and descendant. A node whose two
    labels match belongs to that label's component. Nodes that differ in either label cannot share
    a component, so the edges between them are dropped before the next iteration.
    """
    remaining = links.select("src", "dst").filter("src != dst")
    components = [remaining.toDF("node", "group").limit(0)]
    while True:
        remaining, metrics = materialize_and_measure(remaining, links=F.count("*"))
        if not metrics["links"]:
            return functools.reduce(DataFrame.unionByName, components)
        labels = _find_min_reachable_nodes(remaining)
        is_resolved = F.col("ancestor") == F.col("descendant")
        components.append(
            labels.filter(is_resolved).select("node", F.col("ancestor").alias("group"))
        )
        remaining = (
            with_endpoint_attributes(remaining, labels.filter(~is_resolved))
            .filter("src_ancestor = dst_ancestor AND src_descendant = dst_descendant")
            .select("src", "dst")
        )


def _find_min_reachable_nodes(links: DataFrame) -> DataFrame:
    """Find each node's minimum-hash ``ancestor`` and ``descendant``.

    Only nodes with both incoming and outgoing edges are included, since no others can be on a
    cycle. Labels propagate forward and backward at the same time. Each node also keeps a ``jump``
    pointer to an ancestor or descendant, whose distance doubles with every query (pointer jumping),
    so labels traverse long chains in logarithmic time.
    """
    internal_nodes = links.select(F.col("src").alias("node")).intersect(
        links.select("dst")
    )
    arcs = materialize(
        with_endpoint_attributes(links, internal_nodes)
        .select("src", "dst")
        .union(internal_nodes.select("node", "node"))
        .withColumn("backward", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumns(swap_columns("src", "dst", F.col("backward")))
    )
    is_self_loop = F.col("src") == F.col("dst")
    dst_keys = ["backward", F.col("dst").alias("node")]
    labels = (
        arcs.groupBy(*dst_keys)
        .agg(F.min_by("src", F.struct(is_self_loop, "src")).alias("jump"))
        .withColumn("mark", F.struct(F.xxhash64("node").alias("hash"), "node"))
    )
    to_discard = []
    while True:
        for _ in range(PROPAGATION_STEPS_PER_QUERY):
            src_labels = labels.withColumnRenamed("node", "src")
            messages = lookup(arcs, src_labels, ["backward", "src"], "inner")
            labels = messages.groupBy(*dst_keys).agg(
                F.min("mark").alias("mark"),
                F.min(F.when(is_self_loop, F.col("mark"))).alias("earlier"),
                F.min(F.when(is_self_loop, F.col("jump"))).alias("jump"),
            )
        labels, metrics = materialize_and_measure(
            labels, changed=F.count_if(F.col("mark") != F.col("earlier"))
        )
        discard(*to_discard)
        to_discard = [labels]
        if not metrics["changed"]:
            return labels.groupBy("node").agg(
                F.min(F.when(~F.col("backward"), F.col("mark.node"))).alias("ancestor"),
                F.min(F.when(F.col("backward"), F.col("mark.node"))).alias(
                    "descendant"
                ),
            )
        jump_targets = rename_columns(labels, "far_{}", ["backward"]).withColumnRenamed(
            "far_node", "jump"
        )
        labels = lookup(labels, jump_targets, ["backward", "jump"], "inner").select(
            "backward",
            "node",
            F.least("mark", "far_mark").alias("mark"),
            F.col("far_jump").alias("jump"),
        )
