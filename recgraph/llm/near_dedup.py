"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are deduplicated first. The rest are hashed into buckets, one
per signature band. Buckets are never expanded into pairs: their members are partitioned into tiles
of bounded size, where union-find compares full sets, skips already connected pairs and emits a
spanning forest. The first pass assigns each document to a single tile, which resolves most groups
of any size at linear cost. The second pass covers every pair that shares a bucket but is not yet in
the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from recgraph.llm.batches import (
    rebatch_by_size,
    lists,
    split_lowercase_words,
    map_batches,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_starts,
    splitmix64,
    rebatch_by_key,
)
from recgraph.llm.frames import (
    explode_range,
    fetch_texts_by_id,
    select_texts_with_id,
    salted_group_join,
    select_kept_documents,
    read_table,
    materialize_and_release_shuffle,
    with_group_stats,
)
from recgraph.operators.graphs.components import connected_components
from recgraph.operators.joins import lookup
from recgraph.scratch import materialize_and_measure
from recgraph.session import get_shuffle_partitions

BATCH_BYTES = 1 << 20

# Approximate number of shingles per block of documents; a tile consists of two blocks. Each
# document adds a fixed overhead to its shingle count, which also bounds the documents per block.
BLOCK_SHINGLES = 1_000_000
SHINGLES_PER_DOCUMENT = 500

# Above this many tile rows, prefiltering a group by shingle counts is cheaper than tiling it all.
PREFILTER_THRESHOLD_BLOCKS = 4

# Approximate number of tiles to which one task replicates a document's shingle set.
TILES_PER_SALT = 64

GOLDEN_RATIO = 0x9E3779B97F4A7C15
EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. A shorter document yields a single shingle.
        percent: minimum Jaccard similarity, as a percentage, for two shingle sets to be linked.
        bands, band_rows: number of LSH bands and rows per band. With the defaults, the false
            negative rate is below 0.0001 at similarity 0.8 and below 0.000001 at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 6


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to its connected component of near duplicates.

    Returns the id, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``.

    A null, empty or blank text has no shingles and forms its own component. Texts are never
    truncated, and the similarity threshold is inclusive. Each id must identify one text: duplicate
    rows get the same result, and rows with a null id are dropped. Other columns are ignored. Empty
    input returns no rows.
    """
    texts = select_texts_with_id(documents, id_column, text_column)
    signatures = materialize_and_release_shuffle(_compute_signatures(texts, config))
    non_empty = signatures.filter("n_shingles > 0")
    duplicates = with_group_stats(
        non_empty.select("id", "fingerprint"), ["fingerprint"]
    )
    duplicates = materialize_and_release_shuffle(
        duplicates.filter("id != first_id").select("id", "first_id").distinct()
    )
    bands = non_empty.join(duplicates, "id", "left_anti").select(
        "id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    members = materialize_and_release_shuffle(
        with_group_stats(bands, ["bucket"]).filter("group_size > 1")
    )
    sets = materialize_and_release_shuffle(
        _sets(fetch_texts_by_id(texts, members.select("id").distinct()), config)
    )

    def find_links(groups: DataFrame) -> DataFrame:
        tiles = _assign_tiles(groups, sets, config.percent, block_shingles)
        return materialize_and_release_shuffle(
            _verified_links(tiles, sets, config.percent)
        )

    first_pass = connected_components(find_links(_group_by_min_neighbour(members)))
    second_pass = connected_components(
        find_links(_find_unresolved_buckets(members, first_pass))
    )

    labelled = signatures.join(duplicates, "id", "left").select(
        "id", "n_shingles", F.coalesce("first_id", "id").alias("label")
    )
    return with_group_stats(
        _relabel(_relabel(labelled, first_pass), second_pass), ["label"]
    ).select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.col("first_id").alias("component_id"),
        (F.col("id") == F.col("first_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Duplicate rows are kept once, and all rows with a null id are kept. See
    ``find_near_duplicates`` for details.
    """
    groups = find_near_duplicates(documents, config, id_column, text_column)
    return select_kept_documents(documents, groups, id_column, text_column)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and their counts."""
    words, word_counts = split_lowercase_words(texts)
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that a short one still yields one complete shingle.
    starts = counts_to_offsets(word_counts + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * np.uint64(GOLDEN_RATIO)
            + padded[offset : offset + len(rolling_hashes)]
        )
    counts = np.maximum(word_counts - shingle_words + 1, np.minimum(word_counts, 1))
    shingles = splitmix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    text_idx = counts_to_run_ids(counts)
    is_distinct = run_starts(text_idx, shingles)
    return shingles[is_distinct], np.bincount(
        text_idx[is_distinct], minlength=len(counts)
    )


def super_min_hash(
    elements: np.ndarray, counts: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute the SuperMinHash signature (Ertl, 2017) of each set concatenated in ``elements``.

    Each element draws its own permutation of the slots and generates a value between j and j + 1
    for its j-th slot, so it rarely supplies the minimum for two slots. Step j is vectorised across
    all elements. A set stops early once all its slots are filled, as later values are larger.
    """
    signatures = np.full((len(counts), num_slots), EMPTY_SLOT)
    set_idx = counts_to_run_ids(counts)
    for step in range(num_slots):
        random_bits = splitmix64(elements + np.uint64(step * GOLDEN_RATIO % 2**64))
        swap_idx = step + (
            (random_bits >> 40) * np.uint64(num_slots - step) >> 24
        ).astype(np.int64)
        slot = swap_idx
        if step:
            slot = permutations[offsets + swap_idx]
            permutations[offsets + swap_idx] = permutations[offsets + step]
        hash_values = np.uint64(step << 40) | (random_bits & np.uint64(2**40 - 1))
        np.minimum.at(signatures.reshape(-1), set_idx * num_slots + slot, hash_values)

        is_active = (signatures == EMPTY_SLOT).any(axis=1)[set_idx]
        elements = elements[is_active]
        set_idx = set_idx[is_active]
        if not len(elements):
            break
        if step:
            offsets = offsets[is_active]
        else:
            # Large sets finish in the first step, so only elements of small sets need permutations.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
            )
            offsets = np.arange(len(elements)) * num_slots
            permutations[offsets + swap_idx[is_active]] = 0
    return signatures


def find_spanning_links(
    labels: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on one tile and return links between ``labels`` that connect all similar sets.

    Sets with the same label start in the same component. Paths stay fully compressed, so find is a
    single vectorised lookup for all sets.
    """
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    offsets = counts_to_offsets(is_shared)[counts_to_offsets(sizes)]
    shingle_ids = shingle_ids[is_shared]
    shared_counts = np.diff(offsets)
    unique_labels, root, component_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    # Process the largest component last, when it has no candidates left to compare against.
    eligible = np.argsort(component_sizes[root], kind="stable")
    eligible = eligible[100 * shared_counts[eligible] >= percent * sizes[eligible]]

    def filter_by_jaccard(overlap: np.ndarray) -> np.ndarray:
        return candidates[
            100 * overlap >= percent * (sizes[candidates] + sizes[current] - overlap)
        ]

    in_current = np.zeros(len(doc_freq), bool)
    for i, current in enumerate(eligible[:-1]):
        candidates = eligible[i + 1 :]
        candidates = candidates[root[candidates] != root[current]]
        candidates = filter_by_jaccard(
            np.minimum(shared_counts[candidates], shared_counts[current])
        )
        if len(candidates):
            current_shingles = shingle_ids[offsets[current] : offsets[current + 1]]
            in_current[current_shingles] = True
            hits = in_current[
                shingle_ids[
                    concat_ranges(offsets[candidates], shared_counts[candidates])
                ]
            ]
            in_current[current_shingles] = False
            matches = filter_by_jaccard(
                np.add.reduceat(
                    hits,
                    counts_to_offsets(shared_counts[candidates])[:-1],
                    dtype=np.int64,
                )
            )
            should_merge = np.zeros(len(unique_labels), bool)
            should_merge[root[matches]] = True
            root[should_merge[root]] = root[current]
    is_relabelled = unique_labels[root] != labels
    return labels[is_relabelled], unique_labels[root][is_relabelled]


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's ``n_shingles``, shingle set ``fingerprint`` and LSH ``buckets``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            shingles, counts = build_shingle_sets(batch["text"], config.shingle_words)
            fingerprints = [
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(counts_to_offsets(counts))
            ]
            signatures = super_min_hash(
                shingles, counts, config.bands * config.band_rows
            )
            buckets = splitmix64(np.arange(config.bands, dtype=np.uint64))
            for band_row in np.split(signatures, config.band_rows, axis=1):
                buckets = splitmix64(buckets ^ band_row)
            buckets = lists(
                buckets.view(np.int64).ravel(), np.full(len(counts), config.bands)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": counts,
                    "fingerprint": fingerprints,
                    "buckets": buckets,
                }
            )

    return map_batches(
        texts,
        hash_batches,
        "id long, n_shingles long, fingerprint binary, buckets array<long>",
    )


def _sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            shingles, counts = build_shingle_sets(batch["text"], config.shingle_words)
            sets = lists(shingles.view(np.int64), counts)
            yield pa.record_batch({"id": batch["id"], "shingles": sets})

    return map_batches(texts, shingle_batches, "id long, shingles array<long>")


def _group_by_min_neighbour(members: DataFrame) -> DataFrame:
    """Group each document by the smallest id in any of its buckets, using that id as the probe."""
    min_neighbours = members.groupBy("id", "n_shingles").agg(
        F.min("first_id").alias("group")
    )
    candidates = min_neighbours.filter("id != group")
    probes = min_neighbours.join(
        candidates.selectExpr("group AS id").distinct(), "id", "left_semi"
    )
    groups = candidates.unionByName(probes.withColumn("group", F.col("id")))
    return groups.selectExpr(
        "group", "id", "id AS label", "n_shingles", "id = group AS probe"
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets that span multiple components and group them by their largest component.

    Members of the other components are marked as probes.
    """
    labelled = materialize_and_release_shuffle(
        _relabel(members.withColumn("label", F.col("id")), components)
    )
    largest_component = F.min_by("label", F.struct(-F.col("count"), "label")).alias(
        "group"
    )
    unresolved = (
        labelled.groupBy("bucket", "group_size", "label")
        .count()
        .groupBy("bucket", "group_size")
        .agg(largest_component, F.count("*").alias("labels"))
        .filter("labels > 1")
    )
    return (
        salted_group_join(labelled, unresolved, "bucket")
        .groupBy("group", "id", "label", "n_shingles")
        .agg(F.max(F.col("label") != F.col("group")).alias("probe"))
    )


def _assign_tiles(
    groups: DataFrame, sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Partition groups so that each ``probe`` shares a tile with every member of its group."""
    gridded, metrics = materialize_and_measure(
        _with_grid(groups, block_shingles), height=F.max("height")
    )
    if (metrics["height"] or 0) > PREFILTER_THRESHOLD_BLOCKS:
        needs_prefilter = F.col("height") > PREFILTER_THRESHOLD_BLOCKS
        candidates = materialize_and_release_shuffle(
            _prune_candidates(
                gridded.filter(needs_prefilter).drop("height", "width"), sets, percent
            )
        )
        gridded = gridded.filter(~needs_prefilter).unionByName(
            _with_grid(candidates, block_shingles)
        )
    height, width = F.col("height"), F.col("width")
    member_hash = F.xxhash64("id", "group")
    gridded = gridded.withColumn(
        "places", height + F.when(F.col("probe"), width).otherwise(0)
    )
    member_columns = ["group", "id", "label", "places"]
    targets = gridded.select(
        *member_columns, explode_range(height), F.pmod(member_hash, width)
    )
    probes = gridded.filter("probe").select(
        *member_columns, F.pmod(member_hash, height), explode_range(width)
    )
    assignments = targets.union(probes).toDF(*member_columns, "row", "column")
    tile = F.xxhash64("group", "row", "column").alias("tile")
    return assignments.select(tile, "id", "label", "places").distinct()


def _with_grid(groups: DataFrame, block_shingles: int) -> DataFrame:
    blocks = (F.col("n_shingles") + SHINGLES_PER_DOCUMENT) / block_shingles
    grids = groups.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("probe"), blocks))).alias("height"),
        F.ceil(F.sum(blocks)).alias("width"),
    )
    return lookup(groups, grids.filter("height > 0"), ["group"], "inner")


def _prune_candidates(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop members that share too few shingles with their group to reach the threshold.

    This eliminates, at linear cost, buckets whose documents only share a passage.
    """
    exploded = groups.join(sets, "id").select(
        "group", "id", F.explode("shingles").alias("shingle")
    )
    doc_freq = exploded.groupBy("group", "shingle").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    unique_counts = doc_freq.filter("n = 1").groupBy("group", "id").count()
    shared_count = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    with_counts = groups.join(unique_counts, ["group", "id"], "left")
    return with_counts.filter(100 * shared_count >= percent * F.col("n_shingles")).drop(
        "count"
    )


def _join_shingle_sets(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each tile assignment to its document's shingle set.

    The probe of a very large group appears in all of its tiles, so the join key is salted according
    to ``places`` (the document's tile count) to avoid skew.
    """
    max_salts = F.lit(4 * get_shuffle_partitions(sets.sparkSession))
    num_salts = F.least(F.ceil(F.col("places") / TILES_PER_SALT), max_salts)
    salted_tiles = tiles.withColumn("salt", F.pmod("tile", num_salts)).drop("places")
    extra_salts = materialize_and_release_shuffle(
        salted_tiles.filter("salt > 0").select("id", "salt").distinct()
    )
    salted_sets = sets.withColumn("salt", F.lit(0).cast("long")).unionByName(
        sets.join(extra_salts, "id")
    )
    return salted_sets.join(salted_tiles.hint("shuffle_hash"), ["id", "salt"]).drop(
        "salt"
    )


def _verified_links(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in rebatch_by_key(batches, "tile"):
            shingles = tile["shingles"]
            sizes = shingles.value_lengths().to_numpy().astype(np.int64)
            labels = tile["label"].to_numpy()
            src, dst = find_spanning_links(
                labels, shingles.flatten().to_numpy(), sizes, percent
            )
            if len(src):
                yield pa.record_batch({"src": src, "dst": dst})

    return (
        _join_shingle_sets(tiles, sets)
        .repartition(get_shuffle_partitions(sets.sparkSession), "tile")
        .sortWithinPartitions("tile", "id")
        .transform(map_batches, verify_tiles, "src long, dst long")
    )


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(rows, components.toDF("label", "_merged"), ["label"])
    return joined.withColumn("label", F.coalesce("_merged", "label")).drop("_merged")
