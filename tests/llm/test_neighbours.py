from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest

from recgraph.llm import neighbours
from recgraph.llm.neighbours import (
    EXACT_NEIGHBOURS_SQL,
    build_index,
    exact_search,
    nearest_embeddings,
    recall,
    search,
    select_valid_vectors,
)
from recgraph.llm.proximity_graph import GraphConfig, robust_prune
from recgraph.scratch import materialize
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_same_rows, make_df, collect_rows, get_sample_data_dir


def make_vectors_df(spark, rows):
    return select_valid_vectors(
        with_colliding_columns(
            make_df(spark, "vec_id long, embedding array<float>", rows)
        )
    )


def test_sample_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    expected = connection.sql(EXACT_NEIGHBOURS_SQL).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("spread", [0.05, 100], ids=["tight clusters", "no structure"])
def test_recall_across_multiple_shards_and_query_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 200)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 48))[rng.integers(0, 40, 9000)]
    points += spread * rng.normal(size=points.shape)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index_df = materialize(build_index(vectors_df, shard_rows=4500))
    queries_df = vectors_df.filter("id % 20 = 0")
    assert collect_rows(index_df.selectExpr("explode(ids)")) == Counter(
        zip(range(9000))
    )
    exact_df = materialize(exact_search(index_df, queries_df, 5))
    assert exact_df.count() == 5 * 450
    assert recall(search(index_df, queries_df, 5), exact_df) > 0.97


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (7, [1, 0]),
        (5, [2, 0]),
        (3, [0, 1]),
        (2, [-3, 0]),
    ]
    rows += [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [1, float("nan")]),
    ]
    rows += [(15, [1, float("inf")]), (16, [1, 0, 0]), (None, [1, 0])]
    vectors_df = make_vectors_df(spark, rows)
    result_df = search(
        materialize(build_index(vectors_df)), vectors_df.filter("id = 0 OR id > 9"), 5
    )
    assert collect_rows(result_df) == Counter(
        [(0, 1, 5, 1.0), (0, 2, 7, 1.0), (0, 3, 3, 0.0), (0, 4, 2, -1.0)]
    )


def test_empty_table(spark):
    vectors_df = make_vectors_df(spark, [])
    assert search(build_index(vectors_df), vectors_df, 5).isEmpty()


@pytest.mark.parametrize(("relaxation", "edges"), [(1.0, [1, 3, 4]), (5.0, [1, 3, 2])])
def test_pruning_prefers_diverse_directions_over_closer_occluded_candidates(
    relaxation, edges
):
    angles = np.radians([0, 10, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    candidates = np.array([[2, 0, 1, 3, 1]])
    config = GraphConfig(degree=3, relaxation=relaxation)
    assert robust_prune(points, np.array([0]), candidates, config).tolist() == [edges]
