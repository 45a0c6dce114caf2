from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from recgraph.scratch import materialize, create_scratch_folder, scratch_scope
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.llm.test_toxicity import TOXIC_WORD, LABEL_SCHEMA
from tests.support import make_df, collect_rows

SOURCE_COLUMN_DDL = ", source string"


def test_each_stage_produces_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: f"{generate_text(rng, 100)} {TOXIC_WORD * (doc_id % 4 == 0)}"
        for doc_id in range(400)
    }
    texts |= {
        401: texts[1].replace(" ", "\n"),
        402: apply_random_edits(rng, texts[2], 1),
        403: None,
        405: "",
    }
    texts |= {406: "calm " * 50_000}
    rows = [
        (doc_id, text, [None, "a", "b"][doc_id % 3]) for doc_id, text in texts.items()
    ]
    rows += [rows[3], (None, texts[3], "a")]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    input_df = docs_df = documents(spark, rows, SOURCE_COLUMN_DDL)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs_df, "doc_id").elements())
        )

    non_toxic_ids, exact_deduped_ids, near_deduped_ids, mixed_ids, encoded_ids = (
        ids_by_stage
    )
    assert non_toxic_ids == Counter(doc_id for doc_id in texts if doc_id % 4) + Counter(
        [3, None]
    )
    assert non_toxic_ids - exact_deduped_ids == Counter([3, 401, 405])
    assert exact_deduped_ids - near_deduped_ids == Counter([402])
    assert mixed_ids.keys() <= near_deduped_ids.keys() and max(mixed_ids.values()) == 2
    assert encoded_ids == mixed_ids
    assert docs_df.filter("NOT (parity AND round_trip)").isEmpty()


def test_empty_input_returns_empty_result_and_cleans_up_intermediates(spark, tmp_path):
    documents(spark, [], SOURCE_COLUMN_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    with scratch_scope(spark):
        scratch_dir = Path(create_scratch_folder(spark, "probe").path).parent
        assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
        assert len(list(scratch_dir.iterdir())) == 1
    assert (tmp_path / "documents.parquet").exists()
