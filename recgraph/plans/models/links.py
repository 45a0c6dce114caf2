"""Link prediction: which channels a channel will start to recommend.

The model is a degree-corrected block model. Channel communities are detected from recommendations
and sharers. A seed's new link is drawn from its own community at roughly the historical
intra-community rate, and otherwise from all channels. In both cases the target is chosen in
proportion to its popularity.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Period, Study
from recgraph.operators.graphs.communities import WeightedGraph
from recgraph.operators.graphs.components import with_endpoint_attributes
from recgraph.operators.joins import lookup
from recgraph.operators.ranking import top_per_group, with_preceding_sum
from recgraph.plans.export.edges import build_edges
from recgraph.plans.export.shares import get_audience_members, channel_shares
from recgraph.plans.models.evaluation import score, get_score_table
from recgraph.plans.recommendations.flows import aggregate_channel_pairs
from recgraph.scratch import (
    materialize,
    materialize_all,
    materialize_and_measure,
    resolve_output_folder,
)
from recgraph.session import run_concurrently
from recgraph.sources.readers import Sources
from recgraph.sources.tables import store

# Weight of a recommendation edge between two channels, relative to a user-channel share edge.
LINK_WEIGHT = 10

# Community detection converges when at most this fraction of the nodes would still move.
CONVERGENCE_NODE_FRACTION = 0.05

# Rank positions are exploded in chunks of this size, to spread high-degree nodes across tasks.
POSITIONS_PER_ROW = 10_000


def detect_channel_communities(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return each channel's community (``group``) in the joint graph of channels and sharers."""

    def to_channel_node(col_name: str) -> Column:
        return F.concat(F.lit("c"), col_name)

    multi_channel_users = members.groupBy("user_id").count().filter("count > 1")
    share_edges = lookup(members, multi_channel_users, ["user_id"], "semi")
    edges = (
        links.filter("src != dst")
        .select(to_channel_node("src"), to_channel_node("dst"), F.lit(LINK_WEIGHT))
        .union(
            share_edges.select(
                F.concat(F.lit("u"), "user_id"), to_channel_node("channel_id"), F.lit(1)
            )
        )
    )
    edges = materialize(edges.toDF("src", "dst", "weight"))
    # Use numeric node ids because every pass shuffles the edges. The ids preserve name order,
    # which breaks ties between equally good communities.
    node_ids = (
        edges.select(F.explode(F.array("src", "dst")).alias("name"))
        .distinct()
        .orderBy("name")
    )
    node_ids = materialize(node_ids.withColumn("node", F.monotonically_increasing_id()))
    indexed_edges = with_endpoint_attributes(edges, node_ids.toDF("node", "number"))
    graph = WeightedGraph(
        materialize(
            indexed_edges.selectExpr("src_number AS src", "dst_number AS dst", "weight")
        )
    )
    communities = graph.improve(
        graph.divide(), CONVERGENCE_NODE_FRACTION, node_ids
    ).groups
    channel_communities = communities.join(
        node_ids.filter(F.col("name").startswith("c")), "node"
    )
    return lookup(
        channel_communities, node_ids.toDF("group_name", "group"), ["group"]
    ).select(
        F.substr("name", F.lit(2)).alias("node"), F.col("group_name").alias("group")
    )


def compute_channel_degrees(links: DataFrame) -> DataFrame:
    """Compute weighted in-degree (``recommended``), in-degree (``sources``) and out-degree (``targets``)."""
    endpoints = links.select(
        "weight", F.posexplode(F.array("src", "dst")).alias("end", "node")
    )
    is_dst = F.col("end") == 1
    return endpoints.groupBy("node").agg(
        F.sum(F.when(is_dst, F.col("weight")).otherwise(0)).alias("recommended"),
        F.count_if(is_dst).alias("sources"),
        F.count_if(~is_dst).alias("targets"),
    )


def select_top_candidates(
    channels: DataFrame,
    links: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    top_k: int,
) -> DataFrame:
    """Select at least the ``top_k`` best new targets for each seed, ranked by ``order_col``.

    A candidate must match the seed on ``partition_cols``. Only the seed and its existing targets
    are excluded, so reading that many extra ranks is guaranteed to be enough. The cost scales with
    the number of links, not the number of channel pairs.
    """
    ranking = with_preceding_sum(
        channels, partition_cols, [F.desc(order_col), "node"], F.lit(1)
    )
    max_rank = F.col("targets") + top_k
    chunk_ranks = F.sequence(
        "first", F.least(F.col("first") + (POSITIONS_PER_ROW - 1), max_rank)
    )
    required_ranks = (
        channels.filter("targets > 0")
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(POSITIONS_PER_ROW)))
        )
        .repartition("node", "first")
        .select(
            F.col("node").alias("src"),
            *partition_cols,
            F.explode(chunk_ranks).alias("preceding"),
        )
    )
    ranked_targets = ranking.withColumnRenamed("node", "dst")
    candidates = lookup(
        required_ranks, ranked_targets, [*partition_cols, "preceding"], "inner"
    )
    return (
        candidates.select("src", "dst")
        .filter("src != dst")
        .join(links, ["src", "dst"], "anti")
    )


def predict_top_links(links: DataFrame, members: DataFrame, top_k: int) -> DataFrame:
    """Predict each seed's ``top_k`` most likely new targets, with the probability as ``score``."""
    communities = detect_channel_communities(links, members)
    channels, metrics = materialize_and_measure(
        compute_channel_degrees(links)
        .join(communities, "node", "left")
        .withColumn("group", F.coalesce("group", F.concat(F.lit("c"), "node")))
        .withColumn("popularity", F.col("sources") + 1),
        popularity=F.sum("popularity"),
    )
    is_intra_community = F.col("src_group") == F.col("dst_group")
    intra_rate_expr = F.count_if(is_intra_community) / (F.count("*") + 1)
    (intra_rate,), community_candidates, global_candidates = run_concurrently(
        links.sparkSession,
        with_endpoint_attributes(links.filter("src != dst"), channels)
        .agg(intra_rate_expr)
        .first,
        lambda: select_top_candidates(channels, links, ["group"], "popularity", top_k),
        lambda: select_top_candidates(channels, links, [], "popularity", top_k),
    )

    volumes = channels.groupBy("group").agg(F.sum("popularity").alias("volume"))
    channel_attrs = lookup(channels, volumes, ["group"], "inner")
    base_probability = F.when(
        is_intra_community, intra_rate / F.col("dst_volume")
    ).otherwise(0.0)
    base_probability += (1 - intra_rate) / (metrics["popularity"] or 1)
    scored = with_endpoint_attributes(
        community_candidates.union(global_candidates).distinct(), channel_attrs
    ).select("src", "dst", (base_probability * F.col("dst_popularity")).alias("score"))
    return top_per_group(scored, ["src"], [F.desc("score"), "dst"], top_k)


def predict_popularity_baseline(links: DataFrame, top_k: int) -> DataFrame:
    """Predict each seed's ``top_k`` most frequently recommended new targets, as a baseline."""
    channels = materialize(compute_channel_degrees(links))
    candidates = select_top_candidates(channels, links, [], "recommended", top_k)
    scored = lookup(
        candidates, channels.withColumnRenamed("node", "dst"), ["dst"], "inner"
    )
    return top_per_group(scored, ["src"], [F.desc("recommended"), "dst"], top_k)


def predict_recommendation_links(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output: str | None = None,
    test_days: int = 31,
    count: int = 10,
) -> DataFrame:
    """Predict the ``count`` channels that each channel will newly recommend.

    The study's last ``test_days`` are held out, and ``appeared`` flags the predicted links that
    occurred in that period. The hit count is stored alongside that of a baseline that predicts the
    most recommended channels.
    """
    sources = Sources(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    cutoff_date = study.end - timedelta(days=test_days)
    training_weight = F.count_if(F.col("recommendation_date") <= cutoff_date).alias(
        "weight"
    )
    pairs, members = materialize_all(
        aggregate_channel_pairs(build_edges(sources, study), training_weight).toDF(
            "src", "dst", "all", "weight"
        ),
        get_audience_members(
            channel_shares(
                sources, study, Period(study.share_period.first, cutoff_date)
            )
        ),
    )
    links = pairs.filter("weight > 0").drop("all")
    new_links = pairs.filter("weight = 0").select(
        "src", "dst", F.lit(True).alias("appeared")
    )

    def flag_hits(candidates: DataFrame) -> DataFrame:
        return candidates.join(new_links, ["src", "dst"], "left").fillna(False)

    predicted_links, baseline_hits = run_concurrently(
        spark,
        lambda: flag_hits(predict_top_links(links, members, count)),
        lambda: flag_hits(predict_popularity_baseline(links, count))
        .filter("appeared")
        .count(),
    )
    predictions = predicted_links.select(
        F.col("src").alias("seed_channel_id"),
        "position",
        F.col("dst").alias("candidate_id"),
        "score",
        "appeared",
    )
    stored_predictions = store(predictions, folder / "predicted_links")
    get_score_table(folder, "recommendation_links").replace(
        score(
            stored_predictions,
            "hits",
            F.count_if("appeared"),
            F.lit(baseline_hits),
            F.count("*"),
        )
    )
    return stored_predictions
