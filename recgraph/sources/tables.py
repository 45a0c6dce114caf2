"""Versioned result tables that can be updated without overwriting existing files.

Every write is a plain Parquet write to a new numbered subfolder, committed by adding a marker
file. A job that fails midway therefore leaves the table unchanged, even on object stores, and
concurrent readers are unaffected. Each table supports one writer at a time.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from recgraph.config import Period
from recgraph.folders import COMMITTER_V2_OPTIONS, COMMIT_MARKER, Folder, draft_folder
from recgraph.functions.dates import is_in_period
from recgraph.operators.joins import is_small_table, lookup
from recgraph.operators.keys import require_unique
from recgraph.operators.shaping import conform_to_schema, literal_table

LAYOUT_FILE = "_LAYOUT.json"
WRITE_OPTIONS = {**COMMITTER_V2_OPTIONS, "compression": "zstd"}
WHOLE = "whole"
CHANGES = "changes"
FOLDED = "folded"

# Number of same-level segments in a partition that are compacted into one.
PIECES_PER_FOLD = 8
HASH_PARTITIONS = 8

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A committed write. ``scope`` identifies it as a snapshot, changed rows or a date range."""

    number: int
    scope: str
    path: str


class Table:
    """A table with a fixed schema, where each write is a full snapshot.

    A write can include JSON-serializable metadata (``notes``), which is committed with its rows.
    """

    def __init__(
        self, folder: Folder, schema: str | StructType, partition_by: str | None = None
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        versions = []
        for name in sorted(self.folder.children_with(COMMIT_MARKER)):
            version_number, scope, _ = name.split(".")
            versions.append(
                Version(int(version_number), scope, (self.folder / name).path)
            )
        return versions

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if the table doesn't exist yet."""
        return max((version.number for version in self.versions()), default=0)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored rows."""
        return self._write(rows, WHOLE)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist yet."""
        return self._union([self._scan(version.path) for version in self._live()])

    def superseded(self) -> list[str]:
        """Return the folders with no current rows, which a retention policy can expire."""
        live_versions = self._live()
        return [
            version.path for version in self.versions() if version not in live_versions
        ]

    def _live(self) -> list[Version]:
        """Return the latest full snapshot and all later versions."""
        live_versions: list[Version] = []
        for version in self.versions():
            live_versions = (
                [version] if version.scope == WHOLE else [*live_versions, version]
            )
        return live_versions

    def _write(
        self,
        rows: DataFrame,
        scope: str,
        notes: CommitMetadata | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        with self._commit(scope, self.latest_number() + 1, notes) as (staging_dir, _):
            writer = conform_to_schema(rows, self.schema).write.options(**WRITE_OPTIONS)
            writer.parquet(staging_dir.path, partitionBy=self.partition_by)
            written_df = self._scan(staging_dir.path)
            if check:
                check(written_df)
        return written_df

    @contextmanager
    def _commit(
        self, scope: str, version_number: int, notes: CommitMetadata | None
    ) -> Iterator[tuple[Folder, dict]]:
        """Yield a staging folder and its layout, and commit both if the block succeeds."""
        layout = {**self._layout(), "notes": notes or {}}
        with draft_folder(self.folder, f"{version_number:09d}.{scope}.") as staging_dir:
            yield staging_dir, layout
            staging_dir.write_text(LAYOUT_FILE, json.dumps(layout))
            staging_dir.write_text(COMMIT_MARKER, "")

    def _layout(self) -> dict:
        """Return the metadata that ``open_table`` needs to open the table."""
        return {"schema": self.schema.jsonValue()}

    def _stored_layout(self, version: Version) -> dict:
        return json.loads(
            Folder(self.folder.spark, version.path).read_text(LAYOUT_FILE)
        )

    def _scan(self, path: str) -> DataFrame:
        return (
            self.folder.spark.read.schema(self.schema)
            .parquet(path)
            .select(*self.schema.names)
        )

    def _union(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if not dfs:
            return literal_table(self.folder.spark, [], self.schema)
        return functools.reduce(DataFrame.unionByName, dfs)


class UniqueTable(Table):
    """A snapshot table with a unique key constraint. Key comparison is null-safe."""

    def __init__(
        self, folder: Folder, schema: str | StructType, key: Sequence[str]
    ) -> None:
        super().__init__(folder, schema)
        self.key = list(key)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Load ``rows`` atomically: a duplicate key raises and nothing is committed.

        Keys are validated on the staged files, so ``rows`` is computed only once.
        """
        check = functools.partial(require_unique, key=self.key, table=self.folder.path)
        return self._write(rows, WHOLE, check=check)


class KeyedTable(Table):
    """A merge-on-read table whose upsert cost scales with the update. Keys are null-safe.

    It is partitioned on the key column ``divided_by``: by week for dates, otherwise by hash. An
    upsert appends a segment to each affected partition, and the latest row per key takes
    precedence. Tiered compaction keeps the segment count low and rewrites each row only a
    logarithmic number of times. Every commit lists all live segments under ``pieces``.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str | StructType,
        key: Sequence[str],
        divided_by: str,
    ) -> None:
        super().__init__(folder, schema)
        if divided_by not in key:
            raise ValueError(f"{divided_by} is not part of the key")
        self.key = list(key)
        self.divided_by = divided_by

    def notes(self) -> CommitMetadata:
        """Return the metadata of the latest commit."""
        return self._state()["notes"]

    def replace(self, rows: DataFrame) -> DataFrame:
        """Load ``rows`` atomically: a duplicate key raises and nothing is committed."""
        version_number = self.latest_number() + 1
        with self._commit(WHOLE, version_number, None) as (staging_dir, layout):
            segments = self._write_pieces(
                self._stamped(rows, version_number, False), staging_dir
            )
            require_unique(
                self._pieces(list(segments.values())), self.key, self.folder.path
            )
            layout["pieces"] = {
                part: [[segment, None]] for part, segment in segments.items()
            }
        return self.read()

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> int:
        """Upsert ``rows``, delete the keys in ``removed`` and return the new version number.

        Keys must be unique across both inputs.
        """
        version_number = self.latest_number() + 1
        segments = self._state()["pieces"]
        changes_df = self._stamped(rows, version_number, False)
        if removed is not None:
            tombstones_df = self._union([]).unionByName(
                removed.select(*self.key), allowMissingColumns=True
            )
            changes_df = changes_df.union(
                self._stamped(tombstones_df, version_number, True)
            )
        with self._commit(CHANGES, version_number, notes) as (staging_dir, layout):
            for part, segment in self._write_pieces(changes_df, staging_dir).items():
                segments.setdefault(part, []).append([segment, 0])
            layout["pieces"] = segments
        self._fold(segments, version_number, notes)
        return version_number

    def insert(self, rows: DataFrame) -> int:
        """Insert the distinct ``rows`` whose key is not in the table yet."""
        return self.upsert(self.lacking(rows))

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return the distinct ``rows`` with new keys. ``rows`` is evaluated multiple times."""
        if set(self.key) == set(self.schema.names):
            # A single aggregation drops both duplicates and rows already in the table.
            incoming_df = rows.select(*self.key, F.lit(True).alias("_offered"))
            is_present = F.max_by("_removed", "_number").eqNullSafe(False)
            return (
                incoming_df.unionByName(self._unmerged(rows), allowMissingColumns=True)
                .groupBy(*self.schema.names)
                .agg((F.bool_or("_offered") & ~is_present).alias("_new"))
                .filter("_new")
                .drop("_new")
            )
        existing_keys_df = self.read(rows.select(*self.key)).select(*self.key)
        incoming_df = rows.select(*self.schema.names).distinct()
        return lookup(incoming_df, existing_keys_df, self.key, "anti", nulls_match=True)

    def changes(self, version_number: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        paths = [
            v.path
            for v in self.versions()
            if (v.number, v.scope) == (version_number, CHANGES)
        ]
        return self._files(paths).filter("NOT _removed").select(*self.schema.names)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist yet.

        ``keys_df`` is a materialized DataFrame with some of the key columns, used to filter rows
        before merging. If it includes ``divided_by``, other partitions are pruned. A partition's
        base segment, usually most of its data, is anti-joined against later segments, which avoids
        shuffling it as long as those are small. Single-segment partitions need no merge.
        """
        partitions, date_filter = self._touched(self._state()["pieces"], keys_df)

        def read_filtered(pieces: list[str]) -> DataFrame:
            df = self._pieces(pieces).filter(date_filter)
            if keys_df is None or (
                self._is_dated and keys_df.columns == [self.divided_by]
            ):
                return df
            return lookup(
                df, keys_df.distinct(), keys_df.columns, "semi", nulls_match=True
            )

        df = read_filtered(
            [segments[0][0] for segments in partitions if len(segments) == 1]
        )
        if deltas := [
            segment for segments in partitions for segment, _ in segments[1:]
        ]:
            bases = [segments[0][0] for segments in partitions if len(segments) > 1]
            if is_small_table(self._pieces(deltas)):
                needs_dedup = any(len(segments) > 2 for segments in partitions)
                latest_df = (
                    self._newest(read_filtered(deltas))
                    if needs_dedup
                    else read_filtered(deltas)
                )
                delta_keys_df = self._pieces(deltas).select(*self.key)
                unchanged_df = lookup(
                    read_filtered(bases),
                    delta_keys_df,
                    self.key,
                    "anti",
                    nulls_match=True,
                )
                df = df.unionByName(latest_df).unionByName(unchanged_df)
            else:
                df = df.unionByName(self._newest(read_filtered(bases + deltas)))
        return df.filter("NOT _removed").select(*self.schema.names)

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Add a ``stored`` struct with the table's values for each key, or null for new keys.

        ``rows`` must be materialized and unique by key. Each side is shuffled once. All dates of an
        id are colocated, which compresses repeated ids well; skew is bounded by the number of days.
        """
        value_cols = [name for name in self.schema.names if name not in self.key]
        incoming_cols = [name for name in rows.columns if name not in self.key]
        version = F.struct("_number", "_removed", F.struct(*value_cols).alias("values"))
        existing_df = self._unmerged(rows).select(*self.key, version.alias("_known"))
        incoming_df = rows.select(*self.key, F.struct(*incoming_cols).alias("_offered"))
        stored = F.when(~F.col("_known._removed"), F.col("_known.values"))
        return (
            self._by_key(existing_df.unionByName(incoming_df, allowMissingColumns=True))
            .agg(F.max("_known").alias("_known"), F.max("_offered").alias("_offered"))
            .filter(F.col("_offered").isNotNull())
            .select(*self.key, "_offered.*", stored.alias("stored"))
        )

    def superseded(self) -> list[str]:
        partitions = self._state()["pieces"].values()
        live_paths = {
            (self.folder / segment.split("/")[0]).path
            for segments in partitions
            for segment, _ in segments
        }
        return [
            version.path
            for version in self.versions()[:-1]
            if version.path not in live_paths
        ]

    def _unmerged(self, rows: DataFrame) -> DataFrame:
        """Return all stored versions of the keys in ``rows``, plus other keys if it is large."""
        keys_df = rows.select(*self.key)
        partitions, date_filter = self._touched(self._state()["pieces"], keys_df)
        stored_df = self._pieces(
            [segment for segments in partitions for segment, _ in segments]
        ).filter(date_filter)
        if is_small_table(keys_df):
            return lookup(
                stored_df, keys_df.distinct(), self.key, "semi", nulls_match=True
            )
        return stored_df

    def _touched(
        self, pieces: dict, keys_df: DataFrame | None
    ) -> tuple[list[list], Column]:
        """Return the partitions that may match ``keys_df`` and a filter that skips other dates."""
        if not pieces or keys_df is None or self.divided_by not in keys_df.columns:
            return list(pieces.values()), F.lit(True)
        date_col = F.col(self.divided_by) if self._is_dated else F.lit(None)
        # The collected result is bounded by the number of days or hash partitions.
        partition_dates = (
            keys_df.select(self._partition(), date_col).distinct().collect()
        )
        partitions = [
            pieces[part]
            for part in sorted({part for part, _ in partition_dates} & pieces.keys())
        ]
        dates = {value for _, value in partition_dates}
        date_filter = date_col.isin(sorted(dates - {None}))
        return partitions, (
            date_filter | date_col.isNull() if None in dates else date_filter
        )

    def _fold(
        self, pieces: dict, version_number: int, notes: CommitMetadata | None
    ) -> None:
        target_levels = {
            part: level
            for part, segments in pieces.items()
            if (level := _count_compactions_due(segments))
        }
        slices = {
            part: slice(-1 - level * (PIECES_PER_FOLD - 1), None)
            for part, level in target_levels.items()
        }
        if not slices:
            return
        compacted_df = self._newest(
            self._pieces(
                [path for part in slices for path, _ in pieces[part][slices[part]]]
            )
        )
        with self._commit(FOLDED, version_number, notes) as (staging_dir, layout):
            for part, segment in self._write_pieces(compacted_df, staging_dir).items():
                pieces[part][slices[part]] = [[segment, target_levels[part]]]
            layout["pieces"] = pieces

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest_version = F.max(F.struct("_number", "_removed", *value_cols)).alias(
            "_version"
        )
        return self._by_key(rows).agg(latest_version).select(*self.key, "_version.*")

    def _by_key(self, rows: DataFrame) -> GroupedData:
        """Group by key, colocating all dates of the same ids. Assumes few rows per key."""
        group_cols = dict.fromkeys([*self._undated_key, *self.key])
        return rows.repartition(*self._undated_key).groupBy(*group_cols)

    def _write_pieces(self, rows: DataFrame, staging_dir: Folder) -> dict[str, str]:
        """Write one segment per partition and return their paths relative to the table."""
        # Rebalancing yields few files per partition, but splits any that is too large for one task.
        rebalanced_df = rows.withColumn("part", self._partition()).hint(
            "rebalance", "part"
        )
        writer = rebalanced_df.sortWithinPartitions(
            "part", *self._undated_key, self.divided_by
        ).write
        writer.options(**WRITE_OPTIONS).parquet(staging_dir.path, partitionBy="part")
        partition_dirs = staging_dir.names("part=*")
        return {
            name.removeprefix("part="): f"{staging_dir.name}/{name}"
            for name in partition_dirs
        }

    def _stamped(
        self, rows: DataFrame, version_number: int, removed: bool
    ) -> DataFrame:
        metadata_cols = {"_number": F.lit(version_number), "_removed": F.lit(removed)}
        return conform_to_schema(rows, self.schema).withColumns(metadata_cols)

    def _pieces(self, pieces: Sequence[str]) -> DataFrame:
        return self._files([(self.folder / segment).path for segment in pieces])

    def _files(self, paths: Sequence[str]) -> DataFrame:
        empty_df = self._stamped(self._union([]), 0, False)
        reader = self.folder.spark.read.schema(empty_df.schema)
        return reader.parquet(*paths, recursiveFileLookup=True) if paths else empty_df

    @property
    def _is_dated(self) -> bool:
        return self.schema[self.divided_by].dataType == DateType()

    @property
    def _undated_key(self) -> list[str]:
        """The key columns that repeat across dates and compress well when the date sorts last."""
        date_col = self.divided_by if self._is_dated else None
        return [name for name in self.key if name != date_col] or self.key

    def _partition(self) -> Column:
        if self._is_dated:
            return F.coalesce(
                F.trunc(self.divided_by, "week").cast("string"), F.lit("undated")
            )
        return F.pmod(F.xxhash64(self.divided_by), F.lit(HASH_PARTITIONS)).cast(
            "string"
        )

    def _state(self) -> dict:
        """Return the latest metadata and each partition's (segment, level) pairs, oldest first."""
        latest = self.versions()[-1:]
        return self._stored_layout(*latest) if latest else {"pieces": {}, "notes": {}}

    def _layout(self) -> dict:
        return {**super()._layout(), "key": self.key, "divided_by": self.divided_by}


class DailyTable(Table):
    """A table of daily data, where a write replaces a date range and leaves other dates unchanged.

    Rows are stored in input order, and readers use Parquet statistics to skip files from other
    periods. Partitioning by day would cost either another full shuffle or one small file per
    task and day.
    """

    def __init__(self, folder: Folder, schema: str | StructType, day: str) -> None:
        super().__init__(folder, schema)
        self.day = day

    def replace_days(
        self, rows: DataFrame, period: Period, notes: Mapping[date, Any] | None = None
    ) -> None:
        """Replace all data in ``period`` with ``rows``, clearing any days that have no rows."""
        notes_by_day = {str(day): (notes or {}).get(day) for day in period.days()}
        self._write(
            rows.filter(is_in_period(self.day, period)),
            f"{period.first}_{period.last}",
            notes_by_day,
        )

    def stored_days(self) -> dict[date, Any]:
        """Map each day written by ``replace_days``, including empty days, to its metadata."""
        notes = (self._stored_layout(version)["notes"] for version in self._live())
        return {
            date.fromisoformat(day): note
            for notes_by_day in notes
            for day, note in notes_by_day.items()
        }

    def read(self) -> DataFrame:
        dfs = [
            self._scan(version.path).filter(
                ~F.col(self.day).isin(sorted(replaced_days))
            )
            for version, replaced_days in self._replaced_days().items()
        ]
        return self._union(dfs)

    def superseded(self) -> list[str]:
        live_versions = self._replaced_days()
        return [
            version.path for version in self.versions() if version not in live_versions
        ]

    def _layout(self) -> dict:
        return {**super()._layout(), "day": self.day}

    def _replaced_days(self) -> dict[Version, set[date]]:
        """Map each live version to the days that later versions have replaced."""
        replaced_days: dict[Version, set[date]] = {}
        covered_days: set[date] = set()
        for version in reversed(self._live()):
            if version.scope == WHOLE:
                replaced_days[version] = set(covered_days)
            elif not _days(version) <= covered_days:
                replaced_days[version] = _days(version) & covered_days
            covered_days |= _days(version)
        return replaced_days


def _count_compactions_due(segments: list[list]) -> int:
    """Count the cascading compactions triggered by a partition's newest segment."""
    prior_levels, level = [level for _, level in segments[:-1]], 0
    while prior_levels[1 - PIECES_PER_FOLD :] == [level] * (PIECES_PER_FOLD - 1):
        prior_levels, level = prior_levels[: 1 - PIECES_PER_FOLD], level + 1
    return level


def _days(version: Version) -> set[date]:
    if version.scope == WHOLE:
        return set()
    return set(Period(*map(date.fromisoformat, version.scope.split("_"))).days())


def create_distinct_table(folder: Folder, schema: str, divided_by: str) -> KeyedTable:
    """A ``KeyedTable`` of distinct rows: all of its columns are its key."""
    struct = StructType.fromDDL(schema)
    return KeyedTable(folder, struct, struct.names, divided_by)


def store(rows: DataFrame, folder: Folder) -> DataFrame:
    """Replace the table in ``folder`` with ``rows`` and return the stored rows."""
    return Table(folder, rows.schema).replace(rows)


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at ``path`` using its stored layout."""
    folder = Folder(spark, path)
    committed_dirs = folder.children_with(COMMIT_MARKER)
    if not committed_dirs:
        raise FileNotFoundError(f"no table is stored at {path}")
    layout = json.loads((folder / max(committed_dirs)).read_text(LAYOUT_FILE))
    schema = StructType.fromJson(layout["schema"])
    if "divided_by" in layout:
        return KeyedTable(folder, schema, layout["key"], layout["divided_by"])
    return (
        DailyTable(folder, schema, layout["day"])
        if "day" in layout
        else Table(folder, schema)
    )
