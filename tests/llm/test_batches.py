from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recgraph.llm.batches import ARROW_BATCH_BYTES, rebatch_by_size, map_batches
from tests.support import collect_rows


@given(st.lists(st.lists(st.none() | st.text(max_size=300))), st.integers(1, 600))
@settings(deadline=None)
def test_rebatch_preserves_rows_and_exceeds_size_limit_by_at_most_one_row(
    text_batches, max_bytes
):
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, max_bytes)
    ]
    assert sum(rebatched, []) == sum(text_batches, [])
    assert all(
        len("".join(filter(None, texts[:-1])).encode()) < max_bytes
        for texts in rebatched
    )


def test_map_batches_limits_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "concat(id, repeat('x', 100000)) AS text"
    )
    assert max(collect_rows(map_batches(texts_df, get_batch_sizes, "bytes long"))) < (
        1.1 * ARROW_BATCH_BYTES,
    )
