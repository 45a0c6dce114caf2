"""Tests for WARC archiving. All pages and records are synthetic; some are deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recgraph.llm.warc import (
    archive_pages,
    archive_records,
    archived_pages,
    header,
    parse_records,
    read_archive,
    read_warc_files,
    restore_pages,
    write_warc_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns
from tests.support import collect_values_by_key, make_df, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def record(content_type: bytes, block: bytes) -> bytes:
    header_template = (
        b"WARC/1.0\r\nX-Odd:  \xff\r\ncontent-type: %s\r\nContent-Length: %d\r\n\r\n"
    )
    return header_template % (content_type, len(block)) + block


BODY = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n"
RECORDS = {
    1: record(b"application/http", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + BODY),
    2: record(b"application/http;msgtype=response", b"HTTP/1.0 404 No\r\n\r\n" + BODY),
    3: record(b"image/png", BODY),
    4: record(b"text/plain", b""),
    5: record(b"application/http", b"cut off"),
}


@pytest.mark.parametrize("copies", [3, 0])
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, copies):
    texts = [*EDGE_CASE_TEXTS, "a\r\n\r\nWARC/1.1\r\n", "é" * 1_000_000] * copies + [
        "hot"
    ] * 70 * copies
    urls = [None, "", "https://é.example/\r\n\r\nWARC-Type: revisit"]
    rows = [(n - 2, urls[n % 3], text) for n, text in enumerate(texts)]
    rows += rows[:4] + [(999, "u", "alone")][:copies]
    pages_df = with_colliding_columns(
        make_df(spark, PAGE_SCHEMA, [*rows, (None, "u", "hot")])
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_payload, expected = {}, Counter()
    for page_id, _, text in rows:
        payload = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id, len(payload), digest, *type_and_reference] += 1
    assert collect_rows(archived_pages(spark, str(tmp_path), str(tmp_path))) == expected
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == len(
        first_id_by_payload
    )
    restored_df = restore_pages(spark, f"{tmp_path}/archive")
    assert collect_rows(restored_df, "page_id", "html") == Counter(
        (page_id, text or "") for page_id, _, text in rows
    )


def test_archive_exports_valid_warc_without_deduplicating_small_payloads(
    spark, tmp_path
):
    rows = [
        (1, "https://é.example/", "tiny"),
        (2, "b", "tiny"),
        (3, "c", "larger"),
        (4, "d", "larger"),
    ]
    archive_pages(
        make_df(spark, PAGE_SCHEMA, rows), f"{tmp_path}/archive", min_revisit_bytes=5
    )
    write_warc_files(read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/files")
    parsed_df = parse_records(read_warc_files(spark, f"{tmp_path}/files"))
    result_df = parsed_df.select(
        header("warc-target-uri"), header("WARC-Type"), "payload"
    )
    assert collect_rows(result_df) == Counter(
        [("https://é.example/", "response", b"tiny"), ("b", "response", b"tiny")]
        + [("c", "response", b"larger"), ("d", "revisit", b"")]
    )
    assert collect_rows(restore_pages(spark, f"{tmp_path}/archive")) == Counter(rows)


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    gzip_members = [
        gzip.compress(raw_record + b"\r\n\r\n") for raw_record in RECORDS.values()
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip_members))
    archive_records(
        read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/archive"
    )
    payloads = collect_rows(
        spark.read.parquet(f"{tmp_path}/archive/payloads"), "payload"
    )
    assert payloads == Counter(zip([BODY, b"", b"cut off"]))
    restored_df = (
        read_archive(spark, f"{tmp_path}/archive")
        .coalesce(1)
        .sortWithinPartitions("id")
    )
    write_warc_files(restored_df, f"{tmp_path}/files", "none")
    (part_file,) = (tmp_path / "files").glob("part-*")
    assert part_file.read_bytes() == gzip.decompress(b"".join(gzip_members))


@pytest.mark.parametrize("lost", [False, True], ids=["altered", "lost"])
def test_detects_missing_or_corrupt_payload(spark, tmp_path, lost):
    archive_records(
        make_df(spark, "id long, record binary", RECORDS.items()), f"{tmp_path}/whole"
    )
    assert (
        collect_values_by_key(read_archive(spark, f"{tmp_path}/whole"), "id", "record")
        == RECORDS
    )
    shutil.copytree(tmp_path / "whole" / "heads", tmp_path / "damaged" / "heads")
    corrupt_df = spark.read.parquet(f"{tmp_path}/whole/payloads").withColumn(
        "payload", F.lit(b"x")
    )
    corrupt_df.filter(F.lit(not lost)).write.parquet(f"{tmp_path}/damaged/payloads")
    with pytest.raises(Exception, match="missing or corrupt payload"):
        read_archive(spark, f"{tmp_path}/damaged").collect()


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(RECORDS[1][:-5])
    with pytest.raises(Exception, match="incomplete record"):
        read_warc_files(spark, str(tmp_path)).collect()
