"""Spark session defaults and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet file sizes greatly underestimate a table's in-memory size; shuffle sizes don't.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Prefer a shuffled hash join to a sort-merge join when all partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs repeat the same stages; these two settings let them reuse the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A batch application has one session, so per-session class loaders are unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_view_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a Spark session tuned for these jobs. The tuning does not affect results.

    ``settings`` and any ``spark-submit`` configuration take precedence over ``SETTINGS``.
    """
    overrides = SparkConf().setAll(list((settings or {}).items()))
    if master:
        overrides.setMaster(master)
    # Settings from spark-submit become visible only once the JVM is attached.
    SparkContext._ensure_initialized(conf=overrides)
    conf = SparkConf().setAll(overrides.getAll())
    for name, value in SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def named_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a temp view, and resolve it before another thread can replace it."""
    with _view_lock:
        rows.createOrReplaceTempView(name)
        return rows.sparkSession.table(name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so low-parallelism stages don't leave the cluster idle.

    The first failure cancels the other actions' Spark jobs, and its exception is re-raised.
    """
    tag = f"side-by-side-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], Any]) -> Any:
        spark.sparkContext.addJobTag(tag)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_tag),
                action,
            )
            for action in actions
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        # Cancel repeatedly, because an action may be between two Spark jobs.
        while pending:
            spark.sparkContext.cancelJobsWithTag(tag)
            pending = wait(pending, timeout=1).not_done
    for future in futures:
        if future in done and future.exception():
            raise future.exception()
    return [future.result() for future in futures]
