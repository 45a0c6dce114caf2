"""Random walk and reachability analyses of the recommendation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import LEFT, RIGHT, STUDY, Study
from recgraph.operators.graphs.components import (
    label_groups,
    strong_components,
    with_endpoint_attributes,
)
from recgraph.operators.graphs.paths import breadth_first_search
from recgraph.operators.graphs.walks import (
    self_loops,
    normalize_weights,
    pagerank,
    walk,
)
from recgraph.operators.joins import lookup
from recgraph.plans.export.edges import EDGE_SIDES, build_edges
from recgraph.plans.export.leanings import latest_leanings
from recgraph.plans.recommendations.flows import aggregate_channel_pairs
from recgraph.scratch import materialize
from recgraph.sources.readers import Sources


def build_channel_links(edges: DataFrame) -> DataFrame:
    """Materialize the channel graph, weighted by recommendation count and including self-loops."""
    return materialize(aggregate_channel_pairs(edges).toDF("src", "dst", "weight"))


def compute_node_degrees(links: DataFrame) -> DataFrame:
    """Compute the in-degree and out-degree of every node in ``links``, not counting self-loops."""
    is_not_self_loop = F.col("src") != F.col("dst")
    endpoints = links.select(
        is_not_self_loop.alias("to_other"), F.posexplode(F.array("src", "dst"))
    )
    return endpoints.groupBy(F.col("col").alias("node")).agg(
        F.count_if(F.col("to_other") & (F.col("pos") == 1)).alias("in_links"),
        F.count_if(F.col("to_other") & (F.col("pos") == 0)).alias("out_links"),
    )


def compute_channel_pagerank(links: DataFrame, damping: float) -> DataFrame:
    """Compute each channel's PageRank, in-degree and out-degree, ignoring self-loops."""
    nodes = materialize(compute_node_degrees(links))
    scores = pagerank(nodes, links.filter("src != dst"), damping)
    return scores.join(nodes, "node").withColumnRenamed("node", "channel_id")


def compute_video_distances(edges: DataFrame, channel_id: str) -> DataFrame:
    """Compute each video's minimum hop count from any video of a channel; null if unreachable."""
    links = materialize(
        edges.groupBy(
            F.col("seed_video_id").alias("src"),
            F.col("recommended_video_id").alias("dst"),
        ).agg(
            *(
                F.bool_or(F.col(f"{side}_channel_id") == channel_id).alias(side)
                for side in EDGE_SIDES
            )
        )
    )
    endpoints = links.select("src", "seed").union(links.select("dst", "recommended"))
    endpoints = endpoints.toDF("node", "of_channel")
    reachable = breadth_first_search(
        links, endpoints.filter("of_channel").select("node")
    )
    distances = endpoints.select("node").distinct().join(reachable, "node", "left")
    return distances.withColumnsRenamed({"node": "video_id", "via": "via_video_id"})


def compute_leaning_drift(
    links: DataFrame, leanings: DataFrame, steps: int
) -> DataFrame:
    """Compute per-step leaning shares of random walks started uniformly on each leaning's seeds."""
    labels = materialize(leanings.withColumnRenamed("channel_id", "node"))
    seeds = links.select(F.col("src").alias("node")).distinct()
    dangling_nodes = (
        links.select(F.col("dst").alias("node")).distinct().join(seeds, "node", "anti")
    )
    transitions = normalize_weights(links, "src").unionByName(
        self_loops(dangling_nodes, 1.0)
    )

    # Start one viewer on every labelled seed. Mass is conserved, so shares are fractions of the sum.
    leaning = F.col("leaning")
    leaning_labels = [LEFT, RIGHT]
    initial_mass = seeds.join(labels, "node").select(
        "node",
        *((leaning == label).cast("double").alias(label) for label in leaning_labels),
    )
    conditions = {
        "left": leaning == LEFT,
        "right": leaning == RIGHT,
        "unlabelled": leaning.isNull(),
    }
    return (
        walk(transitions, initial_mass, steps)
        .join(labels, "node", "left")
        .unpivot(["step", "leaning"], leaning_labels, "start_leaning", "viewers")
        .filter("viewers > 0")
        .groupBy("start_leaning", "step")
        .agg(
            *(
                (
                    F.sum(F.when(condition, F.col("viewers")).otherwise(0.0))
                    / F.sum("viewers")
                ).alias(f"{category}_share")
                for category, condition in conditions.items()
            )
        )
    )


def find_filter_bubbles(links: DataFrame, min_share: float) -> DataFrame:
    """Find strongly connected components over links with at least ``min_share`` of their seed's weight."""
    normalized_links = normalize_weights(links.filter("src != dst"), "src")
    main_links = materialize(
        normalized_links.filter(F.col("weight") >= min_share).select("src", "dst")
    )
    components = materialize(
        label_groups(compute_node_degrees(links), strong_components(main_links))
    )
    open_components = (
        with_endpoint_attributes(main_links, components)
        .filter("src_group != dst_group")
        .select(F.col("src_group").alias("group"), F.lit(True).alias("has_exit"))
    )
    return lookup(components, open_components.distinct(), ["group"]).select(
        F.col("node").alias("channel_id"),
        F.col("group").alias("bubble_id"),
        F.col("size").alias("bubble_size"),
        F.col("has_exit").isNull().alias("closed"),
    )


def channel_pagerank(
    spark: SparkSession, data_dir: str, study: Study = STUDY, damping: float = 0.85
) -> DataFrame:
    """Rank channels by PageRank: the share of time a viewer following recommendations spends on each.

    With probability ``damping`` the viewer follows a link to another channel, weighted by
    recommendation count, and otherwise teleports. Scores sum to 1 and are accurate to 0.1%.
    """
    return compute_channel_pagerank(
        build_channel_links(build_edges(Sources(spark, data_dir), study)), damping
    )


def hops_from_anchor(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the number of recommendation hops from the anchor channel to each video.

    Returns one row per video, with null ``hops`` if it is unreachable. Following ``via_video_id``
    backwards gives a shortest path.
    """
    return compute_video_distances(
        build_edges(Sources(spark, data_dir), study), study.anchor
    )


def leaning_walk_drift(
    spark: SparkSession, data_dir: str, study: Study = STUDY, steps: int = 10
) -> DataFrame:
    """Measure whether following recommendations keeps viewers on channels of the same leaning.

    Viewers start uniformly on one leaning's seed channels, and dangling nodes are absorbing.
    Returns one row per starting leaning and step, with the exact probabilities of being on a left,
    right or unlabelled channel.
    """
    sources = Sources(spark, data_dir)
    leanings = latest_leanings(sources.classifications, study)
    return compute_leaning_drift(
        build_channel_links(build_edges(sources, study)), leanings, steps
    )


def recommendation_bubbles(
    spark: SparkSession, data_dir: str, study: Study = STUDY, min_share: float = 0.1
) -> DataFrame:
    """Find filter bubbles: strongly connected components of the main recommendation links.

    A main link accounts for at least ``min_share`` of a channel's recommendations to other
    channels. Returns one row per channel, with each bubble identified by its smallest channel id.
    A bubble is ``closed`` if no main link leaves it.
    """
    return find_filter_bubbles(
        build_channel_links(build_edges(Sources(spark, data_dir), study)), min_share
    )
