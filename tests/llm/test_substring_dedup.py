from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from recgraph.llm.substring_dedup import (
    find_triggers,
    remove_repeats,
    repeated_passages,
    max_trigger_bytes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    sample_rows,
)
from tests.support import collect_rows, get_sample_data_dir


def brute_force_substring_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return the document ID, byte count, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        t[start : start + min_length]
        for _, t in texts
        for start in range(len(t) - min_length + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if substring_counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(text), spans, remaining))
    return results


def test_sample_matches_brute_force(spark):
    expected = brute_force_substring_dedup(
        sample_rows("documents", "doc_id", "text", scale="sf0.001"), 200
    )
    assert collect_rows(
        repeated_passages(spark, get_sample_data_dir("sf0.001"))
    ) == Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in expected
    )


@pytest.mark.parametrize(
    ("length", "crowded"), [(200, 2000), (200, 3), (17, 10**6), (9, 50)]
)
def test_edge_case_and_repetitive_texts_match_brute_force(spark, length, crowded):
    rng = random.Random(length)
    passage, long_text, boundary_text, split_text = (
        generate_text(rng, num_words) for num_words in (80, 30_000, 90, 60)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * length,
        "z" * (length + 1),
        "é😀" * 150,
        "\0" * 500,
        "ab" * 300,
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(30))}{passage}{generate_text(rng, 9)}"
        for _ in range(30)
    ]
    texts += [apply_random_edits(rng, passage, 1) for _ in range(30)]
    texts += ["".join(rng.choices(["0" * 60, "01" * 20, "1"], k=40)) for _ in range(20)]
    texts += [
        long_text + " " + long_text[70_000:70_300],
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    texts += [f"<{boundary_text[:length]}>", f"[{boundary_text[:length]}]"]
    texts += [f"<{boundary_text[1 - length :]}>", f"[{boundary_text[1 - length :]}]"]
    rows = [*enumerate(texts), *[(-1, generate_text(rng, 70))] * 2]
    docs_df = documents(spark, [*rows, (None, long_text)])
    actual = remove_repeats(docs_df, length, crowded_occurrences=crowded).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ) == Counter(brute_force_substring_dedup(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text_preserves_row_count(spark, rows):
    assert remove_repeats(documents(spark, rows)).count() == len(rows)


@given(
    st.binary(min_size=9, max_size=300)
    | st.text("ab", min_size=9, max_size=300).map(str.encode)
)
def test_every_min_length_string_contains_a_trigger(data):
    assert len(
        find_triggers(np.frombuffer(data, np.uint8), max_trigger_bytes(len(data)))
    )
