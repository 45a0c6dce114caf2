"""Random walks, PageRank and label propagation as iterative sparse matrix-vector products."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recgraph.operators.joins import lookup
from recgraph.scratch import (
    discard,
    materialize,
    materialize_all,
    materialize_and_measure,
)

# Steps batched into one query plan. They reuse the edge shuffle and write a single scratch table.
STEPS_PER_QUERY = 6


def step(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Compute the weighted sum over each node's in-neighbours for every column of ``values``."""
    sums = [
        F.sum(F.col("weight") * F.col(c)).alias(c)
        for c in values.columns
        if c != "node"
    ]
    messages = lookup(edges, values.withColumnRenamed("node", "src"), ["src"], "inner")
    return messages.groupBy(F.col("dst").alias("node")).agg(*sums)


def take_steps(edge_tables: Sequence[DataFrame], values: DataFrame) -> DataFrame:
    """Apply one ``step`` per table in ``edge_tables`` and materialize the result."""
    checkpoints = []
    for step_number, edges in enumerate(edge_tables, start=1):
        values = step(edges, values)
        if step_number % STEPS_PER_QUERY == 0 or step_number == len(edge_tables):
            values = materialize(values)
            discard(*checkpoints)
            checkpoints = [values]
    return values


def normalize_weights(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Normalize edge weights to sum to 1 per ``endpoint_col`` (``src`` or ``dst``)."""
    totals = edges.groupBy(endpoint_col).agg(F.sum("weight").alias("total"))
    normalized = (F.col("weight") / F.col("total")).alias("weight")
    return lookup(edges, totals, [endpoint_col], "inner").select(
        "src", "dst", normalized
    )


def self_loops(nodes: DataFrame, weight: float) -> DataFrame:
    """Return an edge from each node to itself with the given weight."""
    return nodes.select("node", "node", F.lit(weight)).toDF("src", "dst", "weight")


def walk(transitions: DataFrame, initial: DataFrame, num_steps: int) -> DataFrame:
    """Return the distributions at each ``step`` from 0 (``initial``) to ``num_steps``."""
    transitions, current = materialize_all(transitions, initial)
    history = [current]
    for _ in range(num_steps):
        history.append(materialize(step(transitions, history[-1])))
    numbered = [
        df.withColumn("step", F.lit(n).cast("long")) for n, df in enumerate(history)
    ]
    return functools.reduce(DataFrame.unionByName, numbered)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute each node's weighted PageRank ``score`` to within ``relative_error``.

    Scores are proportional to the solution of ``visits = 1 + damping * P' visits``, where walks
    terminate at dangling nodes. If an iteration changes no node's visits by more than e, every
    node's relative error is at most e, so the loop stops on this bound rather than after a fixed
    number of iterations. Between queries, visits are rescaled so that as many walks terminate as
    start, which removes the slowest-converging error component.
    """
    if not 0 <= damping < 1 or relative_error <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and relative_error above 0"
        )
    # Zero-weight self-loops keep every node in the result and expose its previous value.
    transitions = materialize(
        normalize_weights(edges, "src").unionByName(self_loops(nodes, 0.0))
    )
    inflow = F.sum(F.col("weight") * F.col("visits")) * damping
    previous_visits = F.max(F.when(F.col("src") == F.col("dst"), F.col("visits")))

    ranks = nodes.select("node", F.lit(1.0).alias("visits"))
    checkpoints = []
    while True:
        for _ in range(STEPS_PER_QUERY):
            messages = lookup(
                transitions, ranks.withColumnRenamed("node", "src"), ["src"], "inner"
            )
            ranks = messages.groupBy(F.col("dst").alias("node")).agg(
                (inflow + 1).alias("visits"), previous_visits.alias("earlier")
            )
        ranks, metrics = materialize_and_measure(
            ranks,
            total=F.sum("visits"),
            mean_change=F.avg(F.col("visits") - F.col("earlier")),
            largest_change=F.max(F.abs(F.col("visits") - F.col("earlier"))),
        )
        discard(*checkpoints)
        checkpoints = [ranks]
        if (metrics["largest_change"] or 0) <= relative_error / (2 + relative_error):
            return ranks.select(
                "node", (F.col("visits") / metrics["total"]).alias("score")
            )
        rescaled = 1 + (F.col("visits") - 1) / (1 - metrics["mean_change"])
        ranks = ranks.select("node", rescaled.alias("visits"))


def propagate_through_members(
    members: DataFrame, seeds: DataFrame, iterations: int
) -> DataFrame:
    """Propagate the fixed values in ``seeds`` across nodes that share members.

    ``members`` is a materialized table of distinct ``node`` and ``member`` rows. Non-seed nodes
    start at 0 and take their neighbours' mean in each iteration, weighted by common members. To
    avoid generating node pairs, values are summed from nodes to members and back to nodes. A
    synthetic private member per node subtracts the node's own contribution.
    """
    degrees = (
        members.groupBy("member")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    shared_members = materialize(lookup(members, degrees, ["member"], "inner"))
    node_degrees = shared_members.groupBy("node").agg(
        F.count("*").alias("ties"), F.sum("others").alias("total")
    )
    value_cols = [name for name in seeds.columns if name != "node"]
    nodes = materialize(
        members.select("node")
        .distinct()
        .join(node_degrees, "node", "left")
        .join(seeds.withColumn("fixed", F.lit(True)), "node", "left")
        .withColumn("moves", F.col("fixed").isNull() & F.col("total").isNotNull())
        .fillna(0.0, value_cols)
    )

    shared_id = F.concat(F.lit("shared:"), "member")
    private_id = F.concat(F.lit("private:"), "node")
    self_weight = F.when(F.col("moves"), -F.col("ties") / F.col("total")).otherwise(1.0)
    updatable = lookup(shared_members, nodes.filter("moves"), ["node"], "inner")
    gather = shared_members.select("node", shared_id).union(
        nodes.select("node", private_id)
    )
    scatter = updatable.select(shared_id, "node", 1 / F.col("total")).union(
        nodes.select(private_id, "node", self_weight)
    )
    edge_tables = materialize_all(
        gather.toDF("src", "dst").withColumn("weight", F.lit(1.0)),
        scatter.toDF("src", "dst", "weight"),
    )
    return take_steps(edge_tables * iterations, nodes.select("node", *value_cols))
