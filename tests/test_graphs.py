"""Test graph operators on edge cases and network jobs against dense-matrix brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from recgraph.operators.graphs.communities import WeightedGraph
from recgraph.operators.graphs.components import (
    connected_components,
    label_groups,
    strong_components,
)
from recgraph.plans.networks import sharers
from recgraph.plans.networks.sharers import audience_communities, leaning_propagation
from recgraph.plans.networks.viewers import (
    compute_leaning_drift,
)
from tests.support import (
    collect_values_by_key,
    run_reference_sql,
    make_df,
    collect_rows,
)

BOTH = pytest.mark.parametrize("collection", ["sample", "messy"])


def build_adjacency_matrix(edges: list[tuple]) -> pd.DataFrame:
    """Build a weighted adjacency matrix from ``(src, dst, weight)`` edges."""
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    weights = pd.DataFrame(0.0, nodes, nodes)
    for src, dst, weight in edges:
        weights.loc[src, dst] = weight
    return weights


def build_reference_matrix(
    query_name: str, data_dir: str, *columns: str
) -> pd.DataFrame:
    return build_adjacency_matrix(
        [
            tuple(row.values())
            for row in run_reference_sql(query_name, data_dir)
            .select(columns)
            .to_pylist()
        ]
    )


def recommendations(data_dir: str) -> pd.DataFrame:
    columns = "seed_channel_id", "recommended_channel_id", "recommendations"
    return build_reference_matrix("channel_recommendation_graph", data_dir, *columns)


def remove_self_loops(weights: pd.DataFrame) -> pd.DataFrame:
    return weights * (1 - np.eye(len(weights)))


def common_users(data_dir: str) -> pd.DataFrame:
    columns = "channel_1", "channel_2", "common_users_count"
    return remove_self_loops(
        build_reference_matrix("window_channel_overlap", data_dir, *columns)
    )


def labels(data_dir: str, nodes: pd.Index) -> pd.Series:
    latest = run_reference_sql("latest_leanings", data_dir).to_pandas()
    return latest.set_index("channel_id").leaning.reindex(nodes)


def compute_reachability(weights: np.ndarray) -> np.ndarray:
    reachable = (weights > 0) | np.eye(len(weights), dtype=bool)
    for _ in range(len(weights).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    return reachable


def modularity(weights: np.ndarray, groups: np.ndarray) -> float:
    modularity_matrix = (
        weights - np.outer(weights.sum(0), weights.sum(0)) / weights.sum()
    )
    return modularity_matrix[groups[:, None] == groups].sum() / weights.sum()


def test_components_on_long_paths_and_random_subgraph(spark):
    rng = random.Random(3)
    ids = rng.sample(range(400), 400)
    cycle = ids[:150]
    chain = ids[150:300]
    pairs = ids[300:330]
    random_nodes = ids[330:390]
    edges = [
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(chain, chain[1:]),
        (chain[-1], cycle[0]),
    ]
    edges += [*zip(pairs, pairs[1:]), *zip(pairs[1::2], pairs[::2]), (ids[-1], ids[-1])]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(90)]
    weights = np.zeros((400, 400))
    weights[tuple(zip(*edges))] = 1
    reachable = compute_reachability(weights)

    graph = make_df(spark, "src int, dst int", edges)
    nodes = make_df(spark, "node int", zip(ids))
    for find_components, same_component in [
        (connected_components, compute_reachability(weights + weights.T)),
        (strong_components, reachable & reachable.T),
    ]:
        expected = zip(
            range(400),
            same_component.argmax(1).tolist(),
            same_component.sum(1).tolist(),
        )
        assert collect_rows(label_groups(nodes, find_components(graph))) == Counter(
            expected
        )


def test_communities_recover_ring_of_cliques_from_disconnected_initial_group(spark):
    cliques = [range(start, start + 5) for start in range(0, 20, 5)]
    edges = [(a, b, 2) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(4, 5, 1), (9, 10, 1), (14, 15, 1), (0, 19, 1), (20, 21, 1)]
    initial_groups = make_df(
        spark, "node int, group int", [(node, 0) for node in (*cliques[0], *cliques[2])]
    )
    graph = WeightedGraph(make_df(spark, "src int, dst int, weight bigint", edges))
    clustering = graph.communities(initial_groups)
    labeled = label_groups(clustering.groups.select("node"), clustering.groups)
    assert collect_values_by_key(labeled, "node", "group") == {
        node: node - node % 5 for node in range(22)
    }


@BOTH
def test_audience_communities_are_connected_converged_and_meet_baseline(
    spark, collections, collection
):
    data_dir = collections[collection]
    weights = common_users(data_dir)
    actual = audience_communities(spark, data_dir).toPandas().set_index("channel_id")
    assert sorted(actual.index) == list(weights.index)
    actual = actual.loc[weights.index]
    groups, nodes, weights = (
        actual.community_id.to_numpy(),
        weights.index,
        weights.to_numpy(),
    )

    same_community = groups[:, None] == groups
    assert (compute_reachability(weights * same_community) == same_community).all()
    assert list(groups) == list(nodes[same_community.argmax(1)])
    assert list(actual.community_size) == list(same_community.sum(1))

    final_modularity = modularity(weights, groups)
    np.testing.assert_allclose(actual.modularity, final_modularity, atol=1e-9)
    components = (
        run_reference_sql("audience_components", data_dir)
        .to_pandas()
        .set_index("channel_id")
        .loc[nodes]
    )
    assert (
        final_modularity
        >= max(0, modularity(weights, components.component_id.to_numpy())) - 1e-12
    )

    def has_improving_move(node: int) -> bool:
        candidates = (
            np.where(np.arange(len(groups)) == node, group, groups)
            for group in set(groups)
        )
        return any(
            modularity(weights, candidate) > final_modularity + 1e-12
            for candidate in candidates
        )

    assert np.mean([has_improving_move(node) for node in range(len(groups))]) <= 0.05


def test_communities_are_unchanged_when_high_degree_users_are_stored_as_cliques(
    spark, monkeypatch
):
    rng = random.Random(4)
    edges = [
        (f"u{n}", f"c{n % 6}{rng.randrange(10)}") for n in range(150) for _ in range(2)
    ]
    channels = sorted(
        {channel for _, channel in edges} | {f"only{n}" for n in range(15)}
    )
    edges += [
        (bot, channel)
        for bot in ("r1", "r2", "")
        for channel in rng.sample(channels, 20)
    ]
    members = make_df(spark, "user_id string, channel_id string", set(edges))
    pairwise_result = collect_rows(sharers.detect_modularity_communities(members))
    assert len({community for _, community, *_ in pairwise_result}) > 2
    monkeypatch.setattr(sharers, "CLIQUE_CHANNELS", 10)
    assert (
        collect_rows(sharers.detect_modularity_communities(members)) == pairwise_result
    )


def test_drift_skips_unseeded_leanings_and_treats_dangling_nodes_as_absorbing(spark):
    edges = make_df(
        spark, "src string, dst string, weight bigint", [("l", "l", 1), ("l", "r", 3)]
    )
    leanings = make_df(
        spark, "channel_id string, leaning string", [("l", "LEFT"), ("r", "RIGHT")]
    )
    assert collect_rows(compute_leaning_drift(edges, leanings, steps=2)) == Counter(
        [
            ("LEFT", 0, 1, 0, 0),
            ("LEFT", 1, 1 / 4, 3 / 4, 0),
            ("LEFT", 2, 1 / 16, 15 / 16, 0),
        ]
    )


@BOTH
def test_label_propagation_matches_pairwise_weighted_average(
    spark, collections, collection
):
    data_dir = collections[collection]
    weights = common_users(data_dir)
    leaning = labels(data_dir, weights.index)
    update_mask = (leaning.isna() & (weights.sum(axis=1) > 0)).to_numpy()
    scores = np.column_stack([leaning == "LEFT", leaning == "RIGHT"]).astype(float)
    for _ in range(10):
        scores[update_mask] = (
            weights.div(weights.sum(axis=1), axis=0).to_numpy()[update_mask] @ scores
        )

    actual = leaning_propagation(spark, data_dir).toPandas().set_index("channel_id")
    assert len(actual) == len(weights)
    actual = actual.loc[weights.index]
    np.testing.assert_allclose(
        actual[["left_score", "right_score"]], scores, atol=1e-12
    )
    assert list(actual.known_leaning.fillna("")) == list(leaning.fillna(""))
    assert (actual.left_score + actual.right_score <= 1).all()


def test_negative_modularity_falls_back_to_connected_components(spark):
    graph = WeightedGraph(
        make_df(spark, "src int, dst int, weight bigint", [(1, 2, 1), (3, 4, 1)])
    )
    clustering = graph.communities(
        make_df(spark, "node int, group int", []), tolerance=1
    )
    assert (clustering.modularity, clustering.movers) == (0.5, 0)
