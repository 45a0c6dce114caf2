from __future__ import annotations

import functools
import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from recgraph import Period
from recgraph.operators.keys import DuplicateKeyError
from recgraph.scratch import (
    materialize,
    materialize_all,
    create_scratch_folder,
    scratch_scope,
)
from recgraph.sources import tables
from recgraph.sources.releases import (
    CODECS,
    MANIFEST_FILE,
    IncompleteReleaseError,
    ReleaseStore,
)
from recgraph.sources.tables import DailyTable, KeyedTable, UniqueTable
from tests.samples import EDGE_CASE_IDS
from tests.support import (
    collect_values_by_key,
    make_df,
    jan,
    get_physical_plan,
    collect_rows,
    stored,
)

KEY_VALUE_SCHEMA = "k int, v string"

# Synthetic strings that exercise CSV quoting, escaping and null handling.
EDGE_CASE_STRINGS = [
    *EDGE_CASE_IDS,
    None,
    "\r",
    "a\r\nb",
    "\n",
    '"',
    '""',
    "\\",
    '\\"',
    "#",
    "\t x ",
    "\\N",
    "\0",
]


@pytest.mark.parametrize("file_format", CODECS)
def test_release_round_trip_preserves_values(spark, folder, file_format):
    schema = "first string, day date, n bigint, last string"
    rows = [(text, jan(1), 2**62 + 1, text) for text in EDGE_CASE_STRINGS] + [
        (None, None, None, None)
    ]
    releases = ReleaseStore(folder, schema, file_format)
    releases.publish(make_df(spark, schema, rows), "stamp")
    assert collect_rows(releases.read("stamp")) == Counter(rows)


def test_publish_does_not_overwrite_existing_release(spark, folder):
    releases = ReleaseStore(folder, KEY_VALUE_SCHEMA, "parquet")
    releases.publish(make_df(spark, KEY_VALUE_SCHEMA, [(1, "first")]), "stamp")
    with pytest.raises(FileExistsError):
        releases.publish(make_df(spark, KEY_VALUE_SCHEMA, [(1, "second")]), "stamp")
    assert collect_rows(releases.read("stamp")) == Counter([(1, "first")])
    assert [path.name for path in Path(folder.path).iterdir()] == ["stamp"]


@pytest.mark.parametrize("not_copied", [MANIFEST_FILE, "part-00001*"])
def test_release_with_missing_files_is_rejected_as_incomplete(
    spark, folder, not_copied
):
    releases = ReleaseStore(folder, "id bigint", "parquet")
    releases.publish(spark.range(10, numPartitions=2), "whole")
    manifest = releases.manifest("whole")
    assert (manifest["rows"], len(manifest["files"]), manifest["columns"]) == (
        10,
        2,
        {"id": "bigint"},
    )

    complete_path = (folder / "whole").path
    partial_path = (folder / "part").path
    shutil.copytree(
        complete_path, partial_path, ignore=shutil.ignore_patterns(not_copied)
    )
    with pytest.raises(IncompleteReleaseError):
        releases.read("part")
    with pytest.raises(IncompleteReleaseError):
        releases.holds("part", {})


def test_interrupted_release_is_unreadable_until_republished(spark, folder):
    releases = ReleaseStore(folder, "id bigint", "parquet")
    releases.publish(spark.range(3), "first")
    releases.write_files(spark.range(5), folder / "second" / "data-killed")
    (folder / "second" / "data-killed").write_text(MANIFEST_FILE, '{"cut off')
    assert releases.stamps() == ["first"]
    assert not releases.holds("second", {})
    with pytest.raises(IncompleteReleaseError):
        releases.read("second")

    releases.publish(spark.range(10), "second")
    assert releases.stamps() == ["first", "second"]
    assert collect_rows(releases.read("second")) == Counter(zip(range(10)))


@pytest.mark.parametrize(
    "kind", [UniqueTable, functools.partial(KeyedTable, divided_by="k")]
)
def test_replace_rejects_duplicate_keys_and_leaves_no_files(spark, folder, kind):
    table = kind(folder / "things", KEY_VALUE_SCHEMA, ["k"])
    with pytest.raises(DuplicateKeyError, match=r"things: 1 values of the key \(k\)"):
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(None, "a"), (None, "a")]))
    assert not table.folder.names("*")


def test_read_ignores_uncommitted_writes(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["k"], "k")
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "kept")]))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(1).select("id", F.raise_error("stopped")).toDF("k", "v")
        )
    make_df(spark, KEY_VALUE_SCHEMA, [(1, "killed")]).write.parquet(
        (folder / "000000002.changes.lost").path
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    assert collect_values_by_key(table.read(), "k", "v") == {1: "kept", 2: "new"}


def test_upserts_merge_by_key_and_are_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "PIECES_PER_FOLD", 3)
    monkeypatch.setattr(tables, "HASH_PARTITIONS", 1)
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["k"], "k")
    for rows in ([(1, "z"), (None, "z")], [(1, None)], [(2, "b")], [(None, "a")]):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, rows))
    assert collect_values_by_key(table.read(), "k", "v") == {1: None, 2: "b", None: "a"}
    assert collect_values_by_key(
        table.read(make_df(spark, "k int", [(None,), (7,)])), "k", "v"
    ) == {None: "a"}
    assert collect_values_by_key(table.changes(3), "k", "v") == {2: "b"}
    assert len(table.superseded()) == 3
    assert collect_rows(stored(folder)) == collect_rows(table.read())


def test_single_day_batch_reads_and_rewrites_only_its_weekly_partition(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "PIECES_PER_FOLD", 2)
    schema = "day date, v int"
    days = [None, *Period(jan(1), jan(31)).days()]
    table = KeyedTable(folder, schema, ["day"], "day")
    table.upsert(make_df(spark, schema, [(day, 0) for day in days]))
    initial_partitions = set(Path(folder.path).glob("*/part=*"))
    for value in (1, 2, 3):
        batch_df = make_df(spark, schema, [(jan(15), value)])
        table.upsert(batch_df, removed=make_df(spark, "day date", [(jan(15 + value),)]))

    written_partitions = set(Path(folder.path).glob("*/part=*")) - initial_partitions
    scanned_partitions = {
        Path(file).parent for file in table.read(batch_df.select("day")).inputFiles()
    }
    assert {path.name for path in written_partitions} == {"part=2020-01-13"}
    assert [path.name for path in scanned_partitions] == ["part=2020-01-13"]
    remaining_days = [day for day in days if day not in (jan(16), jan(17), jan(18))]
    assert collect_values_by_key(stored(folder), "day", "v") == {
        day: 3 * (day == jan(15)) for day in remaining_days
    }
    assert collect_values_by_key(
        table.read(make_df(spark, "day date", [(None,)])), "day", "v"
    ) == {None: 0}


def test_read_after_small_upsert_does_not_shuffle_base_snapshot(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["k"], "k")
    table.replace(
        spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(7, "new"), (None, "new")]))
    assert collect_rows(table.read(), "v") == Counter({("old",): 999, ("new",): 2})
    assert "hashpartitioning" not in get_physical_plan(table.read())


def test_replace_days_overwrites_days_even_without_new_rows(spark, folder):
    schema = "day date, v string"
    table = DailyTable(folder, schema, "day")
    old_df = make_df(spark, schema, [(jan(d), "old") for d in (1, 2, 3)])
    table.replace_days(old_df, Period(jan(1), jan(3)))
    for _ in range(2):
        new_df = make_df(spark, schema, [(jan(d), "new") for d in (1, 3, 4)])
        table.replace_days(new_df, Period(jan(2), jan(4)))
    assert collect_values_by_key(table.read(), "day", "v") == {
        jan(1): "old",
        jan(3): "new",
        jan(4): "new",
    }
    assert table.stored_days().keys() == set(Period(jan(1), jan(4)).days())
    assert len(table.superseded()) == 1
    assert collect_rows(stored(folder)) == collect_rows(table.read())


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize_all(spark.range(3))[0])
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir) for path in outer_paths + scoped_paths
    )
    assert all(path.exists() for path in outer_paths)
    assert scoped_paths and not any(path.exists() for path in scoped_paths)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
