"""Batch and streaming readers that load the raw tables as flattened DataFrames."""

from __future__ import annotations

import functools
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from recgraph.session import run_concurrently
from recgraph.sources import schemas
from recgraph.sources.schemas import ARRIVAL_COLUMN, Source
from recgraph.sources.tables import open_table

CATALOG_PREFIX = "catalog:"
LANDED_PREFIX = "landed:"
FILES_PER_BATCH = 10_000


class MissingColumnError(ValueError):
    """Raised when a raw table is missing a field declared in its schema."""


@dataclass(frozen=True)
class Sources:
    """Reader for the raw tables of one data collection.

    Each table's files are listed once, so all steps of a job see the same snapshot as data arrives.

    Attributes:
        location: a folder with one ``<table>.parquet`` file or folder per table;
            ``catalog:<database>`` for tables registered in Spark's catalog; or ``landed:<folder>``
            for the output of ``source_ingest``, which holds the same rows partitioned by day.
        retrieved_before: exclusive cutoff date for tables that have an arrival timestamp.
    """

    spark: SparkSession
    location: str
    retrieved_before: date | None = None

    @functools.cached_property
    def related(self) -> DataFrame:
        return self.read(schemas.RELATED_VIDEOS)

    @functools.cached_property
    def videos(self) -> DataFrame:
        return self.read(schemas.VIDEO_SNIPPETS)

    @functools.cached_property
    def categories(self) -> DataFrame:
        return self.read(schemas.VIDEO_CATEGORIES)

    @functools.cached_property
    def shares(self) -> DataFrame:
        return self.read(schemas.URL_SHARES)

    @functools.cached_property
    def resolutions(self) -> DataFrame:
        return self.read(schemas.RESOLVED_URLS)

    @functools.cached_property
    def classifications(self) -> DataFrame:
        return self.read(schemas.CHANNEL_CLASSIFICATIONS)

    @functools.cached_property
    def snapshots(self) -> DataFrame:
        return self.read(schemas.CHANNEL_STATS)

    def read(self, source: Source) -> DataFrame:
        """Read ``source`` as a flattened DataFrame with its declared column types."""
        if self._is_landed:
            df = self._load(source)
        else:
            df = flatten(self._load(source, source.schema), source)
        if self.retrieved_before and ARRIVAL_COLUMN in source.fields:
            return df.filter(F.to_date(ARRIVAL_COLUMN) < self.retrieved_before)
        return df

    def stream(self, source: Source) -> DataFrame:
        """Read ``source`` as a stream of the files arriving in its folder."""
        if str(self.location).startswith((CATALOG_PREFIX, LANDED_PREFIX)):
            raise ValueError(
                f"a stream needs a folder of raw tables, not {self.location}"
            )
        return read_stream(self.spark, source, self._path(source))

    def require_columns(self) -> None:
        """Raise if a table lacks a declared field, which Spark would silently read as nulls."""
        checks = (
            functools.partial(self._require_columns, s) for s in schemas.ALL_SOURCES
        )
        run_concurrently(self.spark, *checks)

    def fingerprint(self) -> str:
        """Return a checksum of the paths, sizes and modification times of all input files."""
        dfs = (
            self.related,
            self.videos,
            self.categories,
            self.shares,
            self.resolutions,
        )
        dfs += (self.classifications, self.snapshots)
        paths = [unquote(path) for df in dfs for path in df.inputFiles()]
        files_df = self.spark.read.format("binaryFile").load(paths)
        checksum = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files_df.agg(F.hex(checksum)).first()[0]

    @property
    def _is_landed(self) -> bool:
        return str(self.location).startswith(LANDED_PREFIX)

    def _require_columns(self, source: Source) -> None:
        actual_fields = dict(_iter_leaf_fields(self._load(source).schema))
        expected_fields = (
            source.fields.keys() if self._is_landed else source.fields.values()
        )
        if missing := [
            field for field in expected_fields if field not in actual_fields
        ]:
            raise MissingColumnError(f"{source.name} lacks {', '.join(missing)}")

    def _load(self, source: Source, schema: str | None = None) -> DataFrame:
        location = str(self.location)
        if location.startswith(CATALOG_PREFIX):
            return self.spark.table(
                f"{location.removeprefix(CATALOG_PREFIX)}.{source.name}"
            )
        if self._is_landed:
            return self._landed(
                location.removeprefix(LANDED_PREFIX).rstrip("/"), source
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._path(source))

    def _landed(self, folder: str, source: Source) -> DataFrame:
        """Union the landed and rejected rows, since some jobs still use certain rejected rows."""
        landed_df = open_table(self.spark, f"{folder}/{source.name}").read()
        rejects_path = posixpath.join(posixpath.dirname(folder), "rejects", source.name)
        return landed_df.unionByName(
            open_table(self.spark, rejects_path).read().drop("reason")
        )

    def _path(self, source: Source) -> str:
        return f"{self.location}/{source.name}.parquet"


def read_stream(
    spark: SparkSession,
    source: Source,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, flattened to the columns of ``source``."""
    reader = spark.readStream.schema(source.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return flatten(reader.parquet(path), source)


def flatten(df: DataFrame, source: Source) -> DataFrame:
    """Select the nested fields of ``source`` as top-level columns, cast to their declared types."""
    types = dict(_iter_leaf_fields(StructType.fromDDL(source.schema)))
    return df.select(
        *(
            F.col(field).cast(types[field]).alias(name)
            for name, field in source.fields.items()
        )
    )


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        path = prefix + field.name.lower()
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{path}.")
        else:
            yield path, field.dataType
