from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from recgraph.llm import toxicity
from recgraph.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample_rows
from tests.support import (
    collect_values_by_key,
    make_df,
    collect_rows,
    get_sample_data_dir,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# A made-up insult that marks a test document as toxic.
TOXIC_WORD = "grumpwort"


def test_high_recall_and_low_false_positive_rate_on_holdout(spark):
    scores_pdf = toxicity_scores(spark, get_sample_data_dir("sf0.1")).toPandas()
    assert scores_pdf.doc_id.is_unique and scores_pdf.score.between(0, 1).all()
    scores_pdf["toxic"] = scores_pdf.doc_id.map(
        dict(sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out].dropna()
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.85
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() < 0.01


@pytest.mark.parametrize("batch_bytes", [toxicity.BATCH_BYTES, 3])
def test_features_are_within_word_ngrams_regardless_of_batch_size(
    monkeypatch, batch_bytes
):
    monkeypatch.setattr(toxicity, "BATCH_BYTES", batch_bytes)
    texts = [
        "",
        "a",
        "ab",
        "a b c d e",
        "Über-long,  wordiness! ab",
        generate_text(random.Random(2), 40),
    ]
    expected = Counter()
    for row_index, text in enumerate(texts):
        padded_words = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        expected[row_index] = len(
            {
                w[start : start + n]
                for w in padded_words
                for n in range(4, 9)
                for start in range(len(w) - n + 1)
            }
        )
    assert (
        Counter(toxicity._extract_binary_features(pa.array(texts))[0].tolist())
        == expected
    )


@pytest.mark.parametrize("bounds", [{}, {"sample_rows": 150}])
def test_detects_toxic_word_at_any_position_without_flagging_edge_cases(spark, bounds):
    rng = random.Random(1)
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {TOXIC_WORD * (doc_id % 4 == 0)}")
        for doc_id in range(400)
    ] + [(400, None)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (400, 0),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = train_toxicity(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels), **bounds
    )

    non_toxic_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "calm " * 100_000),
        (None, "calm"),
        (21, "a"),
        (21, "a"),
    ]
    toxic_rows = [
        (30, f"You {TOXIC_WORD.upper()}!"),
        (31, "calm " * 100_000 + TOXIC_WORD),
    ]
    docs_df = documents(spark, non_toxic_rows + toxic_rows)
    assert collect_rows(
        score_toxicity(docs_df, model), "doc_id", "predicted"
    ) == Counter(
        [(doc_id, 0) for doc_id, _ in non_toxic_rows]
        + [(doc_id, 1) for doc_id, _ in toxic_rows]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df, "doc_id", "text") == Counter(non_toxic_rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([(1, 0)], 1 / 4), ([(1, 1)], 1 / 2)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    scores = collect_values_by_key(score_toxicity(docs_df, model), "doc_id", "score")
    assert scores == pytest.approx({1: score, 2: score})


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert score_toxicity(
        docs_df, train_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, [(1, 1)]))
    ).isEmpty()
