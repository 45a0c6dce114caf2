"""Ideal point estimation: continuous political positions of channels and users from share data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import LEFT, RIGHT, STUDY, Study
from recgraph.operators.graphs.axes import correspondence_axes
from recgraph.operators.graphs.components import connected_components
from recgraph.operators.joins import lookup, salted_lookup
from recgraph.plans.export.leanings import latest_leanings
from recgraph.plans.export.shares import get_audience_members, channel_shares
from recgraph.plans.models.evaluation import (
    compute_label_accuracy,
    get_score_table,
    split_labels,
    get_training_labels,
)
from recgraph.scratch import materialize, materialize_all, resolve_output_folder
from recgraph.sources.readers import Sources
from recgraph.sources.tables import store

# Number of leading correspondence analysis axes considered when selecting the political axis.
CANDIDATE_AXES = 2
TOLERANCE = 1e-3


def get_largest_component(members: DataFrame) -> DataFrame:
    """Return the edges of multi-channel users within the largest connected component."""
    user_stats = members.groupBy("user_id").agg(
        F.min("channel_id").alias("first"), F.count("*").alias("n")
    )
    edges = materialize(
        lookup(members, user_stats.filter("n > 1"), ["user_id"], "inner")
    )
    components = connected_components(
        edges.selectExpr("channel_id AS src", "first AS dst").distinct()
    )
    sizes = components.groupBy("group").agg(
        F.count("*").alias("size"), F.min("node").alias("name")
    )
    largest = sizes.orderBy(F.desc("size"), "name").limit(1).select("group")
    component_channels = components.join(F.broadcast(largest), "group").selectExpr(
        "node AS channel_id"
    )
    return salted_lookup(edges, component_channels, ["channel_id"], "semi").select(
        "channel_id", "user_id"
    )


def compute_channel_positions(
    members: DataFrame, leanings: DataFrame, tolerance: float
) -> DataFrame:
    """Compute a ``position`` (mean 0, stddev 1) for each channel in the largest component.

    The axes are derived from share data only. Labels are used just to select the axis that agrees
    best with them and to orient it so that right is positive; without labels, the leading axis is
    used. Channels outside the component cannot be related to this scale, so they get no position
    and do not affect the others.
    """
    edges = materialize(get_largest_component(members).toDF("node", "member"))
    coordinates, num_axes = correspondence_axes(edges, CANDIDATE_AXES, tolerance)
    coordinates = coordinates.withColumnRenamed("node", "channel_id")
    if not num_axes:
        return coordinates.select("channel_id", F.lit(0.0).alias("position"))

    label_sign = F.when(F.col("leaning") == RIGHT, 1.0).when(
        F.col("leaning") == LEFT, -1.0
    )
    axes = [F.col("axes")[i] for i in range(num_axes)]
    stat_exprs = (
        F.array(
            F.avg(a),
            F.stddev_pop(a),
            F.covar_pop(a, label_sign),
            F.min_by(a, "channel_id"),
        )
        for a in axes
    )
    candidates = []
    axis_stats = (
        coordinates.join(leanings, "channel_id", "left").agg(*stat_exprs).first()
    )
    for axis, (mean, stddev, covariance, first_value) in zip(axes, axis_stats):
        signed_stddev = math.copysign(stddev, covariance or mean - first_value)
        candidates.append(
            (abs(covariance or 0) / stddev, (axis - mean) / signed_stddev)
        )
    _, position = max(candidates, key=lambda candidate: candidate[0])
    return coordinates.select("channel_id", position.alias("position"))


def ideal_points(members: DataFrame, labels: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per shared channel and per user, with its position and degree (``ties``).

    The position is null for nodes outside the largest connected component. Only training labels
    are used to select the axis, so that the test labels can evaluate it.
    """
    positions = compute_channel_positions(
        members, get_training_labels(labels), tolerance
    )
    channels = (
        members.groupBy("channel_id")
        .agg(F.count("*").alias("ties"))
        .join(positions, "channel_id", "left")
        .join(labels, "channel_id", "left")
        .select(
            F.lit("channel").alias("kind"),
            F.col("channel_id").alias("id"),
            "position",
            "ties",
            "known_leaning",
            "split",
        )
    )
    users = (
        salted_lookup(members, positions, ["channel_id"])
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.avg("position").alias("position"), F.count("*").alias("ties"))
        .withColumn("kind", F.lit("user"))
    )
    return channels.unionByName(users, allowMissingColumns=True)


def channel_ideal_points(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Estimate channel and user positions on a common left-right scale from share data.

    Returns one row per channel and per user, distinguished by ``kind``. Positions are in standard
    deviations of the channel positions, with right positive. The accuracy of the sign on held-out
    labels is stored alongside a baseline.
    """
    sources = Sources(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    members, labels = materialize_all(
        get_audience_members(channel_shares(sources, study)),
        split_labels(latest_leanings(sources.classifications, study)),
    )
    points = store(ideal_points(members, labels, tolerance), folder / "ideal_points")
    predicted_leaning = F.when(F.col("position") < 0, LEFT).otherwise(RIGHT)
    get_score_table(folder, "ideal_points").replace(
        compute_label_accuracy(points, predicted_leaning)
    )
    return points
