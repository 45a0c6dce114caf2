"""Unweighted shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recgraph.operators.joins import lookup
from recgraph.scratch import discard, materialize, materialize_and_measure

# How often to compact the levels and prune edges into visited nodes, keeping later iterations small.
LEVELS_PER_MERGE = 4


def breadth_first_search(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable node with its distance (``hops``) and smallest predecessor (``via``).

    ``links`` must be materialized. Each level joins only its frontier and writes only its new
    nodes. Edges into visited nodes are no longer needed and are pruned periodically.
    """
    null_node = F.lit(None).cast(start_nodes.schema["node"].dataType)
    frontier = visited = materialize(
        start_nodes.distinct().select(
            "node", F.lit(0).cast("long").alias("hops"), null_node.alias("via")
        )
    )
    hops = 0
    levels = [visited]
    remaining = links.select("src", "dst")
    while True:
        hops += 1
        frontier_links = lookup(
            remaining, frontier.select(F.col("node").alias("src")), ["src"], "semi"
        )
        neighbours = frontier_links.groupBy(F.col("dst").alias("node")).agg(
            F.min("src").alias("via")
        )
        frontier, metrics = materialize_and_measure(
            neighbours.join(visited, "node", "anti"), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            return visited
        visited = visited.unionByName(frontier.withColumn("hops", F.lit(hops)))
        if hops % LEVELS_PER_MERGE == 0:
            visited = materialize(visited)
            to_discard = [*levels, remaining]
            visited_dst = visited.select(F.col("node").alias("dst"))
            remaining = materialize(lookup(remaining, visited_dst, ["dst"], "anti"))
            levels = [visited]
            discard(*to_discard)
        levels.append(frontier)
