"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Rows are hash-partitioned into shards by id, so even a vector shared by a third of the rows causes
no skew. Each block of queries searches every shard, and the per-shard top results are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.llm.batches import lists, counts_to_offsets, concat_ranges
from recgraph.llm.frames import (
    explode_range,
    read_table,
    materialize_and_release_shuffle,
)
from recgraph.llm.proximity_graph import (
    SEARCH_BATCH_SIZE,
    GraphConfig,
    beam_search,
    build_graph,
)
from recgraph.operators.ranking import top_per_group
from recgraph.session import get_shuffle_partitions

SHARD_ROWS = 8192
BLOCK_QUERIES = 16_384
SEARCH_BEAM = 128

EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0)))
SELECT q.vec_id AS query_id,
       (row_number() OVER (PARTITION BY q.vec_id
                           ORDER BY list_cosine_similarity(q.vector, c.vector) DESC, c.vec_id))::INT
           AS rank,
       c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""

# Takes a shard and its points, and returns a function that maps queries to their candidate points.
SearcherFactory = Callable[[pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]]


def select_valid_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a valid vector.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component.
    """
    vectors = rows.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def build_index(
    vectors: DataFrame, shape: GraphConfig = GraphConfig(), shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Index the output of ``select_valid_vectors`` as a table that can be stored and reused.

    The index has one row per ``shard``, ``dimensions`` and ``node``, holding a distinct ``vector``,
    the ``ids`` that share it, its ``edges``, and whether it is a search entry point (``entry``).
    """
    num_shards = max(1, -(-vectors.count() // shard_rows))

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        matrix = _to_matrix(rows)
        ids = rows["id"].to_numpy()
        _, unique_idx, node_idx = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        edges, entry_points = build_graph(_l2_normalise(matrix[unique_idx]), shape)
        members = np.unique(np.column_stack([node_idx.ravel(), ids]), axis=0)
        nodes = np.arange(len(unique_idx), dtype=np.int32)
        return pa.table(
            {
                **{
                    name: rows[name].take(unique_idx)
                    for name in ("shard", "dimensions", "vector")
                },
                "node": nodes,
                "ids": lists(members[:, 1], np.bincount(members[:, 0])),
                "edges": lists(
                    edges.ravel().astype(np.int32),
                    np.full(len(unique_idx), shape.degree),
                ),
                "entry": np.isin(nodes, entry_points),
            }
        )

    schema = (
        f"shard long, dimensions int, vector {dict(vectors.dtypes)['vector']}, node int, "
        "ids array<long>, edges array<int>, entry boolean"
    )
    sharded = vectors.withColumns(
        {
            "shard": F.pmod(F.xxhash64("id"), F.lit(num_shards)),
            "dimensions": F.size("vector"),
        }
    )
    return _repartition_and_group(
        sharded, num_shards, "shard", "dimensions"
    ).applyInArrow(build_shard, schema)


def search(
    index: DataFrame, queries: DataFrame, count: int, beam_width: int = SEARCH_BEAM
) -> DataFrame:
    """Find each query's ``count`` approximate nearest neighbours in a stored ``index``.

    ``queries`` must come from ``select_valid_vectors``. Returns ``query_id``, ``rank``, ``id`` and
    ``score`` (cosine similarity in double precision). Self-matches and vectors of a different
    dimension are excluded. Ties go to the smaller id, and duplicate rows count once. If fewer than
    ``count`` rows are available, a query returns all of them, possibly none.
    """

    def make_graph_searcher(
        shard: pa.Table, points: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        edges = (
            shard["edges"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
        )
        entry_points = np.flatnonzero(shard["entry"].to_numpy())
        return lambda query_vectors: beam_search(
            points, edges, entry_points, query_vectors, max(beam_width, count + 1)
        )

    return _search_top_k(index, queries, count, make_graph_searcher)


def exact_search(index: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Compute the exact result that ``search`` approximates, using a brute-force index scan."""

    def make_exact_searcher(
        _: pa.Table, points: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        def find_candidates(query_vectors: np.ndarray) -> np.ndarray:
            similarities = query_vectors @ points.T
            threshold = np.sort(similarities)[:, -count - 1 :][:, :1]
            # The tolerance allows for single-precision rounding error.
            return np.where(
                similarities >= threshold - 1e-4, np.arange(len(points)), len(points)
            )

        return find_candidates

    return _search_top_k(index, queries, count, make_exact_searcher)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "id", F.lit(1).alias("hit"))
    hit_rate = exact.join(hits, ["query_id", "id"], "left").agg(
        F.avg(F.coalesce("hit", F.lit(0)))
    )
    return hit_rate.fillna(1.0).first()[0]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours for each id divisible by 50."""
    vectors = select_valid_vectors(read_table(spark, data_dir, "embeddings"))
    neighbours = search(
        materialize_and_release_shuffle(build_index(vectors)),
        vectors.filter("id % 50 = 0"),
        5,
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def _search_top_k(
    index: DataFrame, queries: DataFrame, count: int, searcher_factory: SearcherFactory
) -> DataFrame:
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    queries = materialize_and_release_shuffle(queries.dropDuplicates(["id"]))
    num_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    schema = pa.schema(
        {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return schema.empty_table()
        shard = shard.sort_by("node")
        matrix = _to_matrix(shard)
        ids_by_node = shard["ids"].combine_chunks()
        searcher = searcher_factory(shard, _l2_normalise(matrix))
        results = []
        for start in range(0, len(block), SEARCH_BATCH_SIZE):
            batch = block.slice(start, SEARCH_BATCH_SIZE)
            candidates = searcher(_l2_normalise(_to_matrix(batch)))
            results.append(
                pa.table(
                    _best(batch, candidates, matrix, ids_by_node, count), schema=schema
                )
            )
        return pa.concat_tables(results)

    query_side = queries.select(
        "*",
        explode_range(F.lit(num_shards)).alias("shard"),
        F.size("vector").alias("dimensions"),
        F.pmod(F.xxhash64("id"), F.lit(num_blocks)).alias("block"),
    )
    sides = (index.withColumn("block", explode_range(F.lit(num_blocks))), query_side)
    index_side, query_side = (
        _repartition_and_group(
            df, num_shards * num_blocks, "shard", "dimensions", "block"
        )
        for df in sides
    )
    results = index_side.cogroup(query_side).applyInArrow(
        search_shard, "query_id long, id long, score double"
    )
    top_k = top_per_group(results, ["query_id"], [F.desc("score"), "id"], count)
    return top_k.select(
        "query_id", F.col("position").cast("int").alias("rank"), "id", "score"
    )


def _best(
    queries: pa.Table,
    candidates: np.ndarray,
    matrix: np.ndarray,
    ids_by_node: pa.Array,
    count: int,
) -> list[np.ndarray]:
    """Rerank candidates by exact cosine similarity and return each query's top ``count`` rows."""
    query_idx, candidate_idx = np.nonzero(candidates < len(matrix))
    node_idx = candidates[query_idx, candidate_idx]
    query_vectors = _to_matrix(queries)[query_idx]
    node_vectors = matrix[node_idx]
    score = (query_vectors * node_vectors).sum(axis=1) / np.sqrt(
        (query_vectors * query_vectors).sum(axis=1)
        * (node_vectors * node_vectors).sum(axis=1)
    )
    # A node's ids are ascending and ties go to the smaller id, so the first count + 1 are enough,
    # even if one is a self-match.
    id_counts = np.minimum(ids_by_node.value_lengths().to_numpy()[node_idx], count + 1)
    ids = ids_by_node.values.to_numpy()[
        concat_ranges(ids_by_node.offsets.to_numpy()[node_idx], id_counts)
    ]
    query_idx, score = np.repeat(query_idx, id_counts), np.repeat(score, id_counts)
    query_ids = queries["id"].to_numpy()
    order = np.lexsort((ids, -score, query_idx))
    order = order[ids[order] != query_ids[query_idx[order]]]
    rank = (
        np.arange(len(order))
        - counts_to_offsets(np.bincount(query_idx[order]))[query_idx[order]]
    )
    return [
        column[order[rank < count]] for column in (query_ids[query_idx], ids, score)
    ]


def _repartition_and_group(rows: DataFrame, num_groups: int, *key: str):
    # Use a fixed partition count, because AQE would coalesce partitions based on their small size.
    num_partitions = min(4 * num_groups, get_shuffle_partitions(rows.sparkSession))
    return rows.repartition(num_partitions, *key).groupBy(*key)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
