"""Principal axes of a connected bipartite graph, using regularised correspondence analysis."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recgraph.operators.joins import lookup
from recgraph.scratch import (
    discard,
    materialize,
    materialize_all,
    materialize_and_measure,
)

# Fraction of the mean degree added to every node's degree, so that a few weakly connected nodes
# cannot dominate an axis (Qin and Rohe, 2013).
REGULARISATION = 0.25

# Eigenvalues and residual norms below this threshold are treated as rounding error.
EPSILON = 1e-6

# Approximate length of an adjacency list chunk. Each chunk stores its source node only once.
FAN_SIZE = 1024


def correspondence_axes(
    memberships: DataFrame, count: int, tolerance: float
) -> tuple[DataFrame, int]:
    """Return each ``node``'s coordinates on up to ``count`` leading ``axes``, and the number found.

    ``memberships`` is a materialized table of distinct ``node`` and ``member`` rows. An axis is an
    eigenvector of reciprocal averaging: each member takes the mean of its nodes, and each node the
    mean of its members (Hill, 1973). The Lanczos method combines all averaging iterations so far,
    and stops when another iteration would change no axis by more than ``tolerance``.
    """
    # Every iteration shuffles the edges twice, so replace the ids with numeric surrogate keys.
    surrogate_key = F.monotonically_increasing_id()
    degrees, metrics = materialize_and_measure(
        memberships.groupBy(F.col("node").alias("name"))
        .count()
        .withColumn("node", surrogate_key),
        mean=F.avg("count"),
    )
    scale = F.pow(F.col("count") + REGULARISATION * (metrics["mean"] or 0), -0.5).alias(
        "scale"
    )
    scales = degrees.select("name", "node", scale).toDF("node", "src", "scale")
    member_degrees = materialize(
        memberships.groupBy("member").count().withColumn("dst", surrogate_key)
    )
    weighted = lookup(lookup(memberships, scales, ["node"]), member_degrees, ["member"])
    links = materialize(
        weighted.selectExpr("src", "dst", "scale", "1 / count AS share")
    )
    forward_adjacency, reverse_adjacency = materialize_all(
        _build_adjacency_lists(links.select("src", "dst", "scale")),
        _build_adjacency_lists(links.select("dst", "src", "share")),
    )
    discard(member_degrees, links)

    initial_vector = F.xxhash64("name") / 2.0**63
    empty_basis = F.array().cast("array<double>").alias("basis")
    state, metrics = materialize_and_measure(
        degrees.select("node", scale, empty_basis, initial_vector.alias("next")),
        square=F.sum(F.col("next") * F.col("next")),
    )
    coefficients, residual_norm = [], (metrics["square"] or 0) ** 0.5
    projected_matrix, axis_weights = np.zeros((0, 0)), np.zeros((0, 0))
    while residual_norm > EPSILON:
        basis_vector = (
            F.col("next") - _linear_combination(coefficients)
        ) / residual_norm
        extended_basis = state.select(
            "node", "scale", F.array_append("basis", basis_vector).alias("basis")
        )
        averaged = _propagate_values(
            reverse_adjacency,
            _propagate_values(
                forward_adjacency, state.select("node", basis_vector.alias("next"))
            ),
        )
        dot_products = (
            F.sum(F.col("next") * F.col("basis")[i])
            for i in range(len(coefficients) + 1)
        )
        previous_state = state
        state, metrics = materialize_and_measure(
            extended_basis.join(averaged, "node").withColumn(
                "next", F.col("next") * F.col("scale")
            ),
            square=F.sum(F.col("next") * F.col("next")),
            **{
                f"overlap_{i}": dot_product
                for i, dot_product in enumerate(dot_products)
            },
        )
        discard(previous_state)
        coefficients = [metrics[f"overlap_{i}"] for i in range(len(coefficients) + 1)]
        residual_norm = (
            max(metrics["square"] - np.dot(coefficients, coefficients), 0) ** 0.5
        )
        projected_matrix = np.pad(projected_matrix, (0, 1))
        projected_matrix[-1] = coefficients
        eigenvalues, eigenvectors = np.linalg.eigh(projected_matrix)
        # Skip the leading eigenvector, which only reflects node degrees.
        axis_weights = eigenvectors[:, eigenvalues > EPSILON].T[::-1][1 : count + 1]
        if (
            len(axis_weights) == count
            and residual_norm * np.abs(axis_weights[:, -1]).max() <= tolerance
        ):
            break
    # Undoing the scaling puts each node at the unweighted mean of its members.
    axes = F.array(
        *(
            _linear_combination(weights) / scale / F.col("count")
            for weights in axis_weights
        )
    )
    coordinates = state.join(degrees, "node").select("name", axes.cast("array<double>"))
    return materialize(coordinates.toDF("node", "axes")), len(axis_weights)


def _build_adjacency_lists(links: DataFrame) -> DataFrame:
    """Group (source, target, source weight) rows into lists of about ``FAN_SIZE`` targets."""
    links = links.toDF("node", "target", "weight")
    chunk_counts = links.groupBy("node").agg(
        F.ceil(F.count("*") / FAN_SIZE).alias("lists")
    )
    return (
        lookup(links, chunk_counts, ["node"], "inner")
        .groupBy("node", "weight", F.pmod(F.xxhash64("target"), F.col("lists")))
        .agg(F.sort_array(F.collect_list("target")).alias("targets"))
        .select("node", "weight", "targets")
    )


def _propagate_values(adjacency_lists: DataFrame, values: DataFrame) -> DataFrame:
    """Compute the weighted sum of the source nodes' ``next`` values for each target."""
    messages = lookup(adjacency_lists, values, ["node"]).select(
        F.explode("targets").alias("node"),
        (F.col("weight") * F.col("next")).alias("next"),
    )
    return messages.groupBy("node").agg(F.sum("next").alias("next"))


def _linear_combination(weights: Sequence[float]) -> Column:
    terms = F.zip_with(
        "basis", F.lit(list(map(float, weights))), lambda value, weight: value * weight
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
