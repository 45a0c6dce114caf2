"""Test the export results and persisted outputs against a hand-computed example."""

from __future__ import annotations

import bz2
import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recgraph import Sources
from recgraph.plans.export.audiences import rolling_channel_overlap
from recgraph.plans.export.edges import build_edges, recommendation_edges
from recgraph.plans.export.loads import load_snapshot_text
from recgraph.plans.export.stats import channel_daily_stats
from recgraph.sources.schemas import ALL_SOURCES
from recgraph.sources.text import read_lines
from tests.samples import EXAMPLE_STUDY, make_example_tables
from tests.support import jan, collect_rows, settings, stored, write_sources

NOON = datetime(2020, 1, 5, 12)


def read_run_statuses(output_dir: Path) -> list[str]:
    return sorted(
        json.loads(log.read_text())["status"] for log in output_dir.glob("logs/*.json")
    )


def test_overlap_rerun_overwrites_only_requested_dates(spark, example, folder):
    rolling_channel_overlap(spark, example, EXAMPLE_STUDY, folder.path)
    last_day_study = replace(EXAMPLE_STUDY, start=jan(4), window_days=1)
    assert collect_rows(
        rolling_channel_overlap(spark, example, last_day_study, folder.path)
    ) == Counter(
        [
            (jan(3), "A", "A", 3),
            (jan(3), "A", "B", 2),
            (jan(3), "B", "A", 2),
            (jan(3), "B", "B", 2),
            (jan(4), "C", "C", 1),
        ]
    )


def test_uncategorized_video_requires_null_category_lookup_row(spark, tmp_path):
    tables = make_example_tables()
    tables["video_categories"].remove(("NULL", "Null Value"))
    edges = build_edges(
        Sources(spark, write_sources(tmp_path, **tables)), EXAMPLE_STUDY
    )
    assert collect_rows(edges, "recommended_video_id") == Counter(
        zip(["b1", "a2", "a1", "c1"])
    )


def test_conflicting_recommendations_are_rejected(spark, tmp_path, folder):
    tables = make_example_tables()
    tables["video_snippets"] += [
        tables["video_snippets"][2],
        ("a2", "later", "A", "10"),
    ]
    tables["related_videos"] += [
        (jan(4), "c1", video, None) for video in ("a1", "b1", "b1")
    ]
    data_dir = write_sources(tmp_path, **tables)
    edges = recommendation_edges(spark, data_dir, EXAMPLE_STUDY, folder.path)
    assert collect_rows(edges, "recommended_video_id") == Counter(
        zip(["b1", "gone", "a1", "c1"])
    )
    rejects = stored(folder / "rejects" / "recommendations")
    assert collect_rows(
        rejects, "seed_video_id", "rank", "recommended_video_id"
    ) == Counter(
        [("a1", 2, "a2"), ("a1", 2, "a2"), ("c1", None, "a1"), ("c1", None, "b1")]
    )


def test_superseded_and_null_key_snapshots_are_rejected(spark, tmp_path, folder):
    snapshots = [
        (jan(1), "A", 1),
        *[(jan(3), "A", 5, 2)] * 2,
        (jan(3), "A", 5, None),
        (None, "A", 6),
        (jan(3), None, 7),
    ]
    data_dir = write_sources(tmp_path, channel_stats=snapshots)
    stats = channel_daily_stats(
        spark, data_dir, EXAMPLE_STUDY, folder.path, view="all_gains"
    )
    assert collect_rows(stats, "view_count", "cumulative_subscriber_count") == Counter(
        [(4, 2)]
    )
    assert spark.table("all_gains").count() == 2
    assert collect_rows(
        stored(folder / "rejects" / "snapshots"), "views", "reason"
    ) == Counter([(5, "displaced"), (6, "missing_key"), (7, "missing_key")])


def test_unclosed_quote_rejects_one_line_and_large_file_is_split(
    spark, tmp_path, folder
):
    # Synthetic data; the first line is intentionally malformed.
    lines = [
        '2020-01-01,"open,1,1,1,1',
        *(f"2020-01-01,c{n},1,1,1,1" for n in range(1000)),
    ]
    (path := tmp_path / "snapshots.csv").write_text("\n".join(lines))
    assert load_snapshot_text(spark, str(path), folder.path).count() == 1000
    rejects = stored(folder / "rejects" / "snapshot_lines")
    assert collect_rows(rejects, "malformed_line") == Counter(zip(lines[:1]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        partition_ids = read_lines(spark, str(path), ["day"]).select(
            F.spark_partition_id()
        )
        assert len(collect_rows(partition_ids)) > 4


def test_reads_sources_from_catalog(spark, example):
    for source in ALL_SOURCES:
        df = spark.read.parquet(f"{example}/{source.name}.parquet")
        df.createOrReplaceGlobalTempView(source.name)
    assert (
        build_edges(Sources(spark, "catalog:global_temp"), EXAMPLE_STUDY).count() == 5
    )


def test_invalid_csv_lines_are_rejected_with_reason(spark, tmp_path, folder):
    # Synthetic data; all lines after the third are intentionally invalid.
    lines = [
        "2020-01-01, é ,9007199254740993,,1,0",
        "2020-01-01, é ,,5,1,0",
        '2020-01-02,"a,b",,,,',
        ",A,1,1,1,1",
        '2020-01-01,"",1,1,1,1',
        ",,,,,",
        "2020-02-30,A,1,1,1,1",
        "2020-01-01,A,many,1,1,1",
        "2020-01-01,A,1",
    ]
    (tmp_path / "snapshots.csv").write_text("\n".join(lines), encoding="utf-8")
    loaded = load_snapshot_text(spark, str(tmp_path / "snapshots.csv"), folder.path)
    assert collect_rows(loaded) == Counter(
        [
            (jan(1), " é ", 2**53 + 1, None, 1, 0, 2),
            (jan(2), "a,b", None, None, None, None, 1),
        ]
    )
    assert collect_rows(
        stored(folder / "rejects" / "snapshot_lines"), "reason"
    ) == Counter(
        {("missing_key",): 3, ("unreadable_value",): 2, ("wrong_field_count",): 1}
    )
