from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from recgraph.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from recgraph.llm.frames import salted_group_join, with_group_stats
from tests.llm.corpus import documents
from tests.support import (
    assert_same_rows,
    collect_values_by_key,
    collect_rows,
    settings,
    get_sample_data_dir,
)
from tests.test_scale import LARGE_TABLE_CONF, measure_max_task_fraction

LONG_TEXT = "word " * 200_000


def test_matches_reference_sql_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = conn.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(exact_duplicates(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "options", [{}, {"content_hash": lambda text: F.length(text) % 2}]
)
def test_groups_edge_case_rows_by_content_despite_hash_collisions(spark, options):
    rows = [
        (5, "a \t\nb"),
        (3, "a b"),
        (4, " a b"),
        (6, "A b"),
        (7, "a b"),
        (8, "\n a\x0bb"),
    ]
    rows += [
        (2, None),
        (9, ""),
        (10, LONG_TEXT),
        (11, LONG_TEXT + "x"),
        (12, LONG_TEXT),
        (None, "a b"),
    ]
    rows += [(13, "twice"), (13, "twice")]
    result_df = find_exact_duplicates(documents(spark, rows), **options)
    assert collect_rows(result_df, "doc_id", "keep_id", "group_size") == Counter(
        [
            (3, 3, 2),
            (5, 3, 2),
            (4, 4, 2),
            (8, 4, 2),
            (6, 6, 1),
            (7, 7, 1),
            (2, 2, 2),
            (9, 2, 2),
        ]
        + [(10, 10, 2), (12, 10, 2), (11, 11, 1), (13, 13, 2), (13, 13, 2)]
    )


def test_deduplication_preserves_all_columns(spark):
    input_df = documents(spark, [(2, "a"), (1, "a"), (3, "b"), (None, "a")])
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_values_by_key(deduplicated_df, "doc_id", "text") == {
        1: "a",
        3: "b",
        None: "a",
    }


def test_deduplicates_repeated_rows_regardless_of_input_order(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "y"),
        (2, "a", "x"),
        (2, "a", "x"),
        (3, None, None),
    ] * 2
    rows += [(4, "one", "x"), (4, "another", "x")]
    forward_df, reversed_df = (
        drop_exact_duplicates(documents(spark, input_rows, ", source string"))
        for input_rows in (rows, rows[::-1])
    )
    assert collect_rows(forward_df, "doc_id", "text") == Counter(
        [(1, "a"), (3, None), (4, "one"), (4, "another")]
    )
    assert collect_rows(forward_df, "doc_id", "source") == collect_rows(
        reversed_df, "doc_id", "source"
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_skewed_group_is_distributed_across_tasks(spark):
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    with settings(spark, LARGE_TABLE_CONF):
        members_df = with_group_stats(skewed_df, ["key"])
        groups_df = members_df.filter("id = first_id").select("key", "group_size")
        assert measure_max_task_fraction(members_df) < 0.15
        assert (
            measure_max_task_fraction(salted_group_join(members_df, groups_df, "key"))
            < 0.15
        )
    assert collect_rows(members_df, "group_size") == Counter(
        {(10_000,): 10_000, (1,): 20_000}
    )
