from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from recgraph.llm import near_dedup
from recgraph.llm.batches import splitmix64
from recgraph.llm.near_dedup import (
    GOLDEN_RATIO,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
    super_min_hash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import collect_rows, get_sample_data_dir


def brute_force_near_dedup(rows: list[tuple], shingle_size: int) -> Counter:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for doc_id, text in dict(rows).items():
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles = shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for other_id, overlap in Counter(
            match_id for shingle in shingles for match_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return Counter(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, _ in rows
    )


def test_sample_matches_brute_force(spark):
    expected = brute_force_near_dedup(sample_rows("documents", "doc_id", "text"), 4)
    assert (
        collect_rows(near_duplicates(spark, get_sample_data_dir("sf0.01"))) == expected
    )


@pytest.mark.parametrize("block_shingles", [near_dedup.BLOCK_SHINGLES, 4000])
def test_clusters_chains_shared_passages_and_edge_cases_match_brute_force(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_dedup, "TILES_PER_SALT", 4)
    rng = random.Random(1)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 90)
    long_text = generate_text(rng, 60_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(150)
    ] + edit_chain
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2],
    ]
    texts += ["a b c d e f g h", "A b c d e f g h i", "a b c d e f g"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    rows += rows[:20]
    docs_df = documents(spark, [*rows, (None, original)])
    assert collect_rows(
        find_near_duplicates(docs_df, block_shingles=block_shingles)
    ) == brute_force_near_dedup(rows, 5)


def test_large_duplicate_cluster_produces_few_tile_rows_per_document(
    spark, monkeypatch
):
    tile_row_counts = []
    original_verified_links = near_dedup._verified_links

    def verified_links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verified_links(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", verified_links_spy)
    rng = random.Random(2)
    original = generate_text(rng, 200)
    docs_df = documents(
        spark,
        [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(3000)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_rows(deduped_df, "doc_id") == Counter([(0,)])
    assert sum(tile_row_counts) < 3 * 3000


def test_empty_table(spark):
    assert find_near_duplicates(
        documents(spark, []), SimilarityConfig(shingle_words=2)
    ).isEmpty()


def test_early_termination_does_not_change_signatures():
    num_slots = 12
    set_sizes = np.array([1, 0, 3, 200, 7])
    elements = splitmix64(np.arange(1, set_sizes.sum() + 1, dtype=np.uint64))
    expected = np.full((len(set_sizes), num_slots), near_dedup.EMPTY_SLOT)
    for element, set_index in zip(
        elements.tolist(), np.repeat(range(len(set_sizes)), set_sizes)
    ):
        permutation = list(range(num_slots))
        for step in range(num_slots):
            random_bits = int(
                splitmix64(
                    np.array([(element + step * GOLDEN_RATIO) % 2**64], np.uint64)
                )[0]
            )
            swap_index = step + ((random_bits >> 40) * (num_slots - step) >> 24)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            candidate = step << 40 | random_bits % 2**40
            expected[set_index, permutation[step]] = min(
                int(expected[set_index, permutation[step]]), candidate
            )
    np.testing.assert_array_equal(
        super_min_hash(elements, set_sizes, num_slots), expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_trials, num_slots = 2000, 64
    unions = splitmix64(np.arange(num_trials * 60, dtype=np.uint64)).reshape(
        num_trials, 60
    )
    left_signatures, right_signatures = (
        super_min_hash(subsets.ravel(), np.full(num_trials, 45), num_slots)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / num_slots
