"""Tests that incremental jobs match a full rebuild, are idempotent and recover from failures."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from recgraph import Sources
from recgraph.plans.upkeep.catalog import VideoCatalog
from recgraph.plans.upkeep.diff import release_diff
from recgraph.plans.upkeep.ingest import source_ingest
from recgraph.sources.schemas import ALL_SOURCES
from recgraph.sources.tables import Table
from tests.samples import EXAMPLE_STUDY, make_example_tables
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    run_reference_sql,
    jan,
    collect_rows,
    stopping_before_commit,
    stored,
    write_sources,
)


def test_ingest_partitions_by_day_and_is_idempotent(spark, tmp_path, folder):
    tables = make_example_tables()
    tables["url_shares"] += [("", "t1", jan(1)), ("u1", "t1", None), (" ", " ", jan(1))]
    source_dir = write_sources(tmp_path, **tables)
    first_run_rows = collect_rows(source_ingest(spark, source_dir, folder.path))
    assert collect_rows(stored(folder / "rejects" / "url_shares"), "reason") == Counter(
        zip(["missing_user_id", "missing_creation_date"])
    )
    assert len(list(Path(folder.path).glob("landed/url_shares/*/creation_date=*"))) == 4
    assert {("url_shares", jan(1), 3, 1), ("url_shares", None, 0, 1)} <= set(
        first_run_rows
    )
    assert collect_rows(source_ingest(spark, source_dir, folder.path)) == first_run_rows


def test_landed_sources_preserve_all_raw_rows(spark, messy, folder):
    source_ingest(spark, messy, folder.path)
    raw = Sources(spark, messy)
    landed = Sources(spark, f"landed:{folder.path}/landed")
    for source in ALL_SOURCES:
        assert collect_rows(landed.read(source)) == collect_rows(raw.read(source))


def test_release_diff_rerun_applies_new_classifications_to_both_sides(
    spark, tmp_path, folder
):
    tables = make_example_tables()
    for new_classifications in ([], [(jan(4), "B", "A", "KINSHIP")]):
        tables["channel_classifications"] += new_classifications
        source_dir = write_sources(tmp_path, **tables)
        assert release_diff(spark, source_dir, EXAMPLE_STUDY, folder.path).isEmpty()


def test_catalog_merge_is_order_independent_idempotent_and_atomic(spark, messy, folder):
    videos_df = Sources(spark, messy).videos
    first_batch_df = videos_df.filter("title <=> 'x'")
    second_batch_df = videos_df.filter("NOT title <=> 'x'")
    catalog = VideoCatalog(folder)
    catalog.merge(first_batch_df)
    rows_before_failure = collect_rows(catalog.read())
    with stopping_before_commit("video_catalog"), pytest.raises(SimulatedFailure):
        catalog.merge(second_batch_df)
    assert collect_rows(catalog.read()) == rows_before_failure

    catalog.merge(second_batch_df)
    catalog.merge(first_batch_df)
    assert_same_rows(
        catalog.read().toArrow(), run_reference_sql("video_catalog_upsert", messy)
    )
