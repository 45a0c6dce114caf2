"""Publish output tables as compressed, immutable releases, and log each publishing run."""

from __future__ import annotations

import json
import logging
import time
import traceback
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recgraph.folders import COMMITTER_V2_OPTIONS, COMMIT_MARKER, Folder, draft_folder
from recgraph.sources.text import read_csv, write_csv

# Compression codec for each file format.
CODECS = {"parquet": "zstd", "orc": "zstd", "csv": "bzip2"}

MANIFEST_FILE = "_MANIFEST.json"
DATA_FILE_GLOB = "part-*"
ATTEMPT_PREFIX = "data-"

logger = logging.getLogger(__name__)


class IncompleteReleaseError(OSError):
    """Raised when a release was never committed or is missing some of its published files."""


def format_release_timestamp(timestamp: datetime | None = None) -> str:
    """Format ``timestamp`` (default: now) in UTC as ``yyyyMMdd-HHmmss``. Assume UTC if naive."""
    timestamp = timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc)
    return f"{timestamp:%Y%m%d-%H%M%S}"


class ReleaseStore:
    """A folder with one subfolder per release, named by its timestamp.

    Commits avoid folder renames, which are not atomic on object stores. Each publish attempt
    writes to its own subfolder, adds a manifest of its files, columns and parameters, and writes
    a commit marker last. Readers see only a committed attempt, so partial output from an
    interrupted one is never read, and publishing can be retried with the same timestamp.
    """

    def __init__(
        self, folder: Folder, schema: str | StructType, file_format: str
    ) -> None:
        if file_format not in CODECS:
            raise ValueError(
                f"file_format must be one of {sorted(CODECS)}, not {file_format!r}"
            )
        self.folder = folder
        self.schema = schema
        self.file_format = file_format

    def stamps(self) -> list[str]:
        """Return the timestamps of committed releases, oldest first."""
        return [stamp for stamp in self.folder.names("*") if self._completed(stamp)]

    def holds(self, stamp: str, parameters: Mapping[str, Any]) -> bool:
        """Return whether the release is published. Raise if its parameters or format differ."""
        if not self._completed(stamp):
            return False
        manifest = self.manifest(stamp)
        published = {**manifest["parameters"], "file_format": manifest["file_format"]}
        requested = json.loads(
            _to_json({**parameters, "file_format": self.file_format})
        )
        if conflicts := [
            name for name in requested if requested[name] != published.get(name)
        ]:
            raise FileExistsError(
                f"release {stamp} exists with another {', '.join(conflicts)}"
            )
        return True

    def publish(
        self, df: DataFrame, stamp: str, parameters: Mapping[str, Any] | None = None
    ) -> None:
        """Publish a release atomically. A committed release is never overwritten."""
        if self._completed(stamp):
            raise FileExistsError(f"release {stamp} is already published")
        observation = Observation()
        with draft_folder(self.folder / stamp, ATTEMPT_PREFIX) as attempt_folder:
            self.write_files(
                df.observe(observation, F.count("*").alias("rows")), attempt_folder
            )
            manifest = {
                "file_format": self.file_format,
                "compression": CODECS[self.file_format],
                "rows": observation.get["rows"],
                "columns": dict(df.dtypes),
                "parameters": dict(parameters or {}),
                "files": attempt_folder.names(DATA_FILE_GLOB),
            }
            attempt_folder.write_text(MANIFEST_FILE, _to_json(manifest))
            attempt_folder.write_text(COMMIT_MARKER, "")

    def write_files(self, df: DataFrame, attempt_folder: Folder) -> None:
        """Write an attempt's compressed files from the executors to their final location."""
        options = {**COMMITTER_V2_OPTIONS, "compression": CODECS[self.file_format]}
        if self.file_format == "csv":
            write_csv(df, attempt_folder.path, **options)
        else:
            df.write.save(attempt_folder.path, self.file_format, **options)

    def location(self, stamp: str) -> Folder:
        """Return the folder containing the files of a committed release."""
        if not (committed_attempts := self._completed(stamp)):
            raise IncompleteReleaseError(
                f"{self.folder.path} has no complete release {stamp}"
            )
        return self.folder / stamp / min(committed_attempts)

    def manifest(self, stamp: str) -> dict[str, Any]:
        """Load a release's manifest and verify that it lists exactly the data files present."""
        release = self.location(stamp)
        if not (release / MANIFEST_FILE).exists():
            raise IncompleteReleaseError(f"{release.path} has no manifest")
        manifest = json.loads(release.read_text(MANIFEST_FILE))
        if release.names(DATA_FILE_GLOB) != manifest["files"]:
            raise IncompleteReleaseError(
                f"{release.path} doesn't hold the files of its manifest"
            )
        return manifest

    def read(self, stamp: str) -> DataFrame:
        spark = self.folder.spark
        path = self.location(stamp).path
        file_format = self.manifest(stamp)["file_format"]
        if file_format == "csv":
            return read_csv(spark, path, self.schema)
        return spark.read.load(path, file_format, self.schema)

    def _completed(self, stamp: str) -> list[str]:
        return (self.folder / stamp).children_with(COMMIT_MARKER)


class RunLog:
    """Context manager that records a run's steps and saves them as JSON on success or failure."""

    def __init__(
        self, folder: Folder, stamp: str, parameters: Mapping[str, Any]
    ) -> None:
        self.folder = folder
        self.record = {"stamp": stamp, "parameters": dict(parameters), "steps": []}

    def __enter__(self) -> RunLog:
        return self

    def __exit__(self, kind, error, tb) -> None:
        self.record["status"] = "failed" if error else "finished"
        if error:
            self.record["error"] = "".join(traceback.format_exception(error))
        filename = f"{self.record['stamp']}-{uuid.uuid4().hex[:8]}.json"
        self.folder.write_text(filename, _to_json(self.record))

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Log the start of a step and record its duration."""
        logger.info("%s: %s", self.record["stamp"], name)
        start_time = time.monotonic()
        try:
            yield
        finally:
            elapsed_seconds = round(time.monotonic() - start_time, 3)
            self.record["steps"].append({"name": name, "seconds": elapsed_seconds})


def _to_json(record: Mapping[str, Any]) -> str:
    return json.dumps(record, indent=2, default=str)
