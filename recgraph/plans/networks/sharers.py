"""The network of channels that were shared by the same users in the study's final window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import LEFT, RIGHT, STUDY, Study
from recgraph.operators.graphs.communities import WeightedGraph
from recgraph.operators.graphs.components import label_groups
from recgraph.operators.graphs.walks import propagate_through_members
from recgraph.operators.overlap import flag_hot_members, count_overlaps
from recgraph.operators.similarity import PrefixIndex
from recgraph.plans.export.audiences import get_last_window_members
from recgraph.plans.export.leanings import latest_leanings
from recgraph.scratch import materialize
from recgraph.session import run_concurrently
from recgraph.sources.readers import Sources

# Minimum common users and Jaccard similarity for two audiences to overlap strongly.
MIN_COMMON_USERS = 3
MIN_JACCARD = 0.1

# Users with more channels than this are represented as cliques instead of being expanded into
# channel pairs. This affects performance only, not the result.
CLIQUE_CHANNELS = 1000

_LINK_COLUMN_MAPPING = {
    "channel_id_1": "src",
    "channel_id_2": "dst",
    "common": "weight",
}


def find_strong_overlap_components(
    members: DataFrame, min_common: int, min_jaccard: float
) -> DataFrame:
    """Return each channel's connected component in the graph of strong audience overlaps."""
    components = label_groups(
        _get_channel_nodes(members),
        _find_strong_overlap_groups(members, min_common, min_jaccard),
    )
    return components.toDF("channel_id", "component_id", "component_size")


def build_audience_graph(members: DataFrame) -> WeightedGraph:
    """Build the channel graph, with edges weighted by the number of common users."""
    flagged = flag_hot_members(members, "user_id", CLIQUE_CHANNELS)
    pairs = count_overlaps(
        flagged.filter("NOT busy"), "channel_id", "user_id"
    ).withColumnsRenamed(_LINK_COLUMN_MAPPING)
    cliques = (
        flagged.filter("busy").select("user_id", "channel_id").toDF("clique", "node")
    )
    return WeightedGraph(materialize(pairs.filter("src != dst")), cliques)


def detect_modularity_communities(members: DataFrame) -> DataFrame:
    """Return each channel's community in the audience graph, along with the final modularity.

    The search is initialized with the strong-overlap components, so it can only improve on them.
    """
    graph, initial_groups = run_concurrently(
        members.sparkSession,
        lambda: build_audience_graph(members),
        lambda: _find_strong_overlap_groups(members, MIN_COMMON_USERS, MIN_JACCARD),
    )
    clustering = graph.communities(initial_groups)
    return (
        label_groups(_get_channel_nodes(members), clustering.groups)
        .toDF("channel_id", "community_id", "community_size")
        .withColumn("modularity", F.lit(float(clustering.modularity)))
    )


def propagate_leanings(
    members: DataFrame, leanings: DataFrame, iterations: int
) -> DataFrame:
    """Compute each channel's left and right scores by iteratively averaging over its neighbours."""
    labels = leanings.toDF("node", "known_leaning")
    fixed_scores = labels.select(
        "node",
        *(
            (F.col("known_leaning") == label).cast("double").alias(label)
            for label in (LEFT, RIGHT)
        ),
    )
    memberships = members.select(
        F.col("channel_id").alias("node"), F.col("user_id").alias("member")
    )
    scores = propagate_through_members(memberships, fixed_scores, iterations)
    # Clamping only corrects floating-point error.
    left_score = F.least(F.greatest(LEFT, F.lit(0.0)), F.lit(1.0))
    right_score = F.least(F.greatest(RIGHT, F.lit(0.0)), 1 - left_score)
    return scores.join(labels, "node", "left").select(
        F.col("node").alias("channel_id"),
        "known_leaning",
        left_score.alias("left_score"),
        right_score.alias("right_score"),
    )


def audience_components(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    min_common: int = MIN_COMMON_USERS,
    min_jaccard: float = MIN_JACCARD,
) -> DataFrame:
    """Cluster the channels whose final audiences overlap strongly, directly or transitively.

    A link requires at least ``min_common`` users and a Jaccard similarity of ``min_jaccard``.
    Returns one row per channel, with each cluster identified by its smallest channel id.
    """
    members = get_last_window_members(Sources(spark, data_dir), study)
    return find_strong_overlap_components(members, min_common, min_jaccard)


def audience_communities(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Detect channel communities from share data alone, without using labels.

    Returns one row per channel, with each community identified by its smallest channel id. Every
    community is connected, and at most 5% of the channels could raise the ``modularity`` by moving.
    """
    return detect_modularity_communities(
        get_last_window_members(Sources(spark, data_dir), study)
    )


def leaning_propagation(
    spark: SparkSession, data_dir: str, study: Study = STUDY, iterations: int = 10
) -> DataFrame:
    """Score unlabelled channels by label propagation through common users.

    Labelled channels keep their label. In each iteration the others take their neighbours' mean
    scores, weighted by common users. If both scores are low, little label information has reached
    the channel.
    """
    sources = Sources(spark, data_dir)
    leanings = latest_leanings(sources.classifications, study)
    return propagate_leanings(
        get_last_window_members(sources, study), leanings, iterations
    )


def _get_channel_nodes(members: DataFrame) -> DataFrame:
    return members.select(F.col("channel_id").alias("node")).distinct()


def _find_strong_overlap_groups(
    members: DataFrame, min_common: int, min_jaccard: float
) -> DataFrame:
    audience_index = PrefixIndex(
        members, "channel_id", ["user_id"], min_jaccard, min_common=min_common
    )
    return audience_index.similar_groups()
