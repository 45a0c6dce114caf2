from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from recgraph.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    source_mix,
    with_copy_counts,
)
from recgraph.scratch import materialize
from tests.llm.corpus import documents, sample_rows, split_words
from tests.support import (
    collect_values_by_key,
    make_df,
    collect_rows,
    get_sample_data_dir,
)

SOURCE_COLUMN_DDL = ", source string"


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # Sources with 10, 100, 90 and 0 words and weights 3, 1, 2 and 3 split a 300-word budget.
    # Two of them are capped at twice their size.
    word_counts = {"Z": 10, "a": 100, "é": 90}
    rows = [
        ("w\t", source) for source, count in word_counts.items() for _ in range(count)
    ]
    rows += [(None, None), (" \n", None)]
    docs_df = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SOURCE_COLUMN_DDL
    )
    sizes_df = compute_document_sizes(docs_df)
    weights_df = assign_cyclic_weights(sizes_df)
    assert collect_values_by_key(weights_df, "source", "weight") == {
        "Z": 3,
        "a": 1,
        "é": 2,
        None: 3,
    }
    plan_df = plan_mix(sizes_df, weights_df)
    assert collect_values_by_key(plan_df, "source", "target") == pytest.approx(
        {"Z": 20, "a": 100, "é": 180, None: 0}
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert collect_rows(mixed_df, "source") == Counter(
        {("Z",): 20, ("a",): 100, ("é",): 180}
    )


def test_samples_are_exact_and_nested_for_skewed_source(spark):
    sizes_df = materialize(
        spark.range(50_000).selectExpr("id", "string(null) source", "1L size")
    )
    weights_df = make_df(spark, "source string, weight double", [(None, 1.0)])
    sampled_ids = [
        set(
            collect_rows(
                with_copy_counts(
                    sizes_df, plan_mix(sizes_df, weights_df, fraction)
                ).where("copies = 1"),
                "id",
            )
        )
        for fraction in (0.25, 0.5)
    ]
    assert [len(ids) for ids in sampled_ids] == [12_500, 25_000]
    assert sampled_ids[0] < sampled_ids[1]


def test_copy_counts_for_edge_case_rows(spark):
    rows = [(1, "w " * 300_000, "long"), (2, "a b", "twice"), (2, "a b", "twice")]
    rows += [(None, "a", "unnamed"), (3, "a", "unweighted")]
    sizes_df = compute_document_sizes(documents(spark, rows, SOURCE_COLUMN_DDL))
    weights_df = assign_cyclic_weights(sizes_df).where(F.col("source") != "unweighted")
    mixed_df = with_copy_counts(sizes_df, plan_mix(sizes_df, weights_df, 5))
    assert collect_rows(mixed_df, "id", "size", "copies") == Counter(
        [(1, 300_000, 2), (2, 2, 2), (2, 2, 2), (None, 1, 2), (3, 1, 0)]
    )


def test_sample_source_totals_are_within_half_a_document_of_target(spark):
    mix_pdf = source_mix(spark, get_sample_data_dir("sf0.01")).toPandas()
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == sizes
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    by_source = mix_pdf.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_empty_table(spark):
    docs_df = documents(spark, [], SOURCE_COLUMN_DDL)
    sizes_df = compute_document_sizes(docs_df)
    assert apply_mix(
        docs_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df))
    ).isEmpty()
