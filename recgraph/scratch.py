"""Intermediate tables, written to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import functools
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from recgraph.folders import Folder, OwnedFolder
from recgraph.session import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a folder under the current scope, or under this application's shared storage path."""
    scope = _scope.get()
    app_path = f"{_get_shared_path(spark)}/recgraph-{spark.sparkContext.applicationId}"
    return OwnedFolder(Folder(spark, scope.path if scope else app_path), f"{prefix}-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Save results before exiting."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return a job's output folder: ``output`` if set, or a scratch folder for a trial run."""
    return Folder(spark, output) if output else create_scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage.

    Unlike an RDD checkpoint, a Parquet table gives the optimizer accurate size statistics and
    supports column pruning.
    """
    return _materialize_to_folder(
        create_scratch_folder(rows.sparkSession, "table"), rows
    )


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _materialize_to_folder(folder, step())


def discard(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed; ignore any others."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    actions = (functools.partial(materialize, df) for df in dfs)
    return run_concurrently(dfs[0].sparkSession, *actions)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def _materialize_to_folder(folder: OwnedFolder, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _folders[materialized_df] = folder
    return materialized_df


def _get_shared_path(spark: SparkSession) -> str:
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="recgraph-", ignore_cleanup_errors=True)
