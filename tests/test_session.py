from __future__ import annotations

import time
from functools import partial

import pytest

from recgraph.session import named_view, run_concurrently
from tests.support import SimulatedFailure


def test_run_concurrently_returns_results_in_submission_order(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "quick") == [
        5,
        "quick",
    ]


def test_run_concurrently_cancels_other_actions_on_failure(spark):
    slow_df = spark.range(10**11, numPartitions=2).filter("xxhash64(id) = 0")

    def fail() -> None:
        raise SimulatedFailure

    start_time = time.monotonic()
    with pytest.raises(SimulatedFailure):
        run_concurrently(spark, slow_df.count, fail)
    assert time.monotonic() - start_time < 30
    assert spark.range(3).count() == 3


def test_concurrent_views_with_same_name_are_isolated(spark):
    dfs = [spark.range(1).toDF(f"run_{i}") for i in range(40)]
    views = run_concurrently(spark, *(partial(named_view, df, "shared") for df in dfs))
    assert [view.columns for view in views] == [df.columns for df in dfs]
