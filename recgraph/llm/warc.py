"""Store and read WARC records in a content-addressed archive.

An archive is a directory with two Parquet tables. ``payloads`` holds the deduplicated payloads,
keyed by SHA-256. ``heads`` holds the exact header bytes of every record: the WARC header and any
HTTP header. Reading joins the tables to reconstruct the records and verifies every digest. A
revisit record contains only headers, but keeps the content address of the payload it refers to.

In a DataFrame, ``record`` holds the raw bytes without the blank lines that separate records in a
file.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.llm.frames import (
    fetch_texts_by_id,
    salted_group_join,
    read_table,
    materialize_and_release_shuffle,
    with_group_stats,
)
from recgraph.scratch import resolve_output_folder

BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_TERMINATOR = datetime(1970, 1, 1, tzinfo=timezone.utc)
BATCH_BYTES = 8 << 20

# The base 32 alphabets used by Spark and by RFC 4648, respectively.
BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime = HEADER_TERMINATOR,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write a new archive with one record per page.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id gets a response record and the others get revisit records that refer to it.

    Null HTML becomes an empty payload, and long pages are not truncated. A null URL is replaced by
    the record's id, and line breaks in URLs are escaped. Each id must identify one page: duplicate
    rows produce identical records, and rows with a null id are dropped. Other columns are ignored.
    Empty input produces an empty archive.
    """
    captures = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"),
    ).filter(F.col("id").isNotNull())
    metadata = _store_payloads(
        captures,
        path,
        "url",
        F.length("payload").alias("length"),
        F.sha1("payload").alias("sha1"),
    )
    is_revisit = (F.col("id") != F.col("first_id")) & (
        F.col("length") >= min_revisit_bytes
    )
    head = _build_capture_headers(is_revisit, captured_at).cast("binary").alias("head")
    heads = metadata.select(
        "id", "address", head, "group_size", is_revisit.alias("head_only")
    )
    heads.write.parquet(f"{path}/heads")


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive of arbitrary WARC records from a unique ``id`` and a ``record`` column."""
    head_length = F.length(_extract_headers(F.col("record")))
    split_records = records.select("id", "record", head_length.alias("length")).select(
        "id",
        F.substring("record", 1, F.col("length")).alias("head"),
        F.substring("record", F.col("length") + 1, F.length("record")).alias("payload"),
    )
    heads = _store_payloads(split_records, path, "head").drop("first_id")
    heads.withColumn("head_only", F.lit(False)).write.parquet(f"{path}/heads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``id`` and its exact ``record``. A missing or corrupt payload raises an error.

    ``content`` is the record's payload or, for an archived page's revisit record, the payload of
    the response it refers to.
    """
    heads, payloads = (
        spark.read.parquet(f"{path}/{table}") for table in ("heads", "payloads")
    )
    joined = salted_group_join(heads, payloads, "address", "left", wide_groups=True)
    verified_payload = F.when(
        _content_address(F.col("payload")) == F.col("address"), F.col("payload")
    ).otherwise(
        F.raise_error(F.concat(F.lit("missing or corrupt payload "), F.hex("address")))
    )
    record = F.when(F.col("head_only"), F.col("head")).otherwise(
        F.concat("head", "content")
    )
    return joined.withColumn("content", verified_payload).select(
        "id", record.alias("record"), "content"
    )


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of all pages as stored by ``archive_pages``."""
    return parse_records(read_archive(spark, path)).select(
        F.col("id").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        F.col("content").cast("string").alias("html"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Split ``record`` into ``head`` (Latin-1 text) and ``payload``. See ``header``."""
    with_headers = records.withColumn("head", _extract_headers(F.col("record")))
    payload = F.substring("record", F.length("head") + 1, F.length("record"))
    return with_headers.withColumn("payload", payload).drop("record")


def header(name: str, http: bool = False) -> Column:
    """Extract a WARC or HTTP header field from a parsed record, or null if it is absent."""
    section = F.get(F.split("head", BLANK_LINE), int(http))
    value = F.regexp_extract(section, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.encode(value, "ISO-8859-1").cast("string"), F.lit(""))


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write standard WARC files to a new directory, one per partition, with Spark's file names."""
    lines = records.select(F.col("record").cast("string"))
    lines.write.text(path, compression=compression, lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from plain or gzipped WARC files, with an ``id`` of file and position.

    The format is not splittable, so each task loads one whole file at a time.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                stream = (
                    gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
                )
                rows, buffered_bytes = [], 0
                for position, record in enumerate(_iter_records(stream, file_path)):
                    rows.append(
                        {
                            "id": {"file": file_path, "position": position},
                            "record": record,
                        }
                    )
                    if (buffered_bytes := buffered_bytes + len(record)) > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse_files, "id struct<file: string, position: long>, record binary"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and return their metadata."""
    path = (resolve_output_folder(spark, output) / "archive").path
    archive_pages(read_table(spark, data_dir, "pages"), path)
    records = parse_records(read_archive(spark, path)).withColumn(
        "type", header("WARC-Type")
    )
    payload = F.when(F.col("type") == "revisit", F.col("content")).otherwise(
        F.col("payload")
    )
    with_metadata = records.withColumns(
        {"length": F.length(payload), "sha1": F.sha1(payload)}
    )
    return with_metadata.select(
        _parse_page_id(header("WARC-Record-ID")).alias("page_id"),
        F.col("length").cast("long").alias("payload_bytes"),
        _sha1_to_base32(F.col("sha1")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        _parse_page_id(header("WARC-Refers-To")).alias("refers_to"),
    )


def _store_payloads(
    df: DataFrame, path: str, *metadata_columns: Column | str
) -> DataFrame:
    """Deduplicate and write the ``payload`` column. Only duplicated payloads are shuffled.

    Returns each row's ``id``, ``metadata_columns`` and ``address``, plus the ``first_id`` and
    ``group_size`` of the rows sharing that address.
    """
    address = _content_address(F.col("payload")).alias("address")
    metadata = materialize_and_release_shuffle(
        df.select("id", address, *metadata_columns)
    )
    group_stats = with_group_stats(metadata.select("id", "address"), ["address"])
    duplicates = materialize_and_release_shuffle(
        group_stats.filter("group_size > 1").drop("address").distinct()
    )
    payloads = df.select("id", "payload")
    singletons = payloads.join(duplicates, "id", "left_anti").withColumn(
        "group_size", F.lit(1).cast("long")
    )
    representatives = (
        fetch_texts_by_id(payloads, duplicates.filter("id = first_id"))
        .drop("first_id")
        .distinct()
    )
    deduplicated = singletons.unionByName(representatives).select(
        address, "group_size", "payload"
    )
    deduplicated.write.parquet(f"{path}/payloads", compression="zstd")
    return metadata.join(duplicates, "id", "left").withColumns(
        {
            "first_id": F.coalesce("first_id", "id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _build_capture_headers(is_revisit: Column, captured_at: datetime) -> Column:
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: %s{BLANK_LINE}",
        "length",
    )
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    # Fields with a null value are omitted.
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string("<urn:page:%s>", "id"),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(url, F.format_string("urn:page:%s", "id")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _sha1_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string("<urn:page:%s>", "first_id")
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("length")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(BLANK_LINE), http_header
    )


def _extract_headers(record: Column) -> Column:
    """Extract the WARC header and any HTTP header it declares, as one character per byte."""
    header_block = rf".*?{BLANK_LINE}"
    http_lookahead = r"(?=(?:[^\r]++\r\n)*?Content-Type:[ \t]*application/http)"
    pattern = rf"(?is)\A(?:{http_lookahead}(?>{header_block}))?{header_block}"
    return F.regexp_extract(F.decode(record, "ISO-8859-1"), pattern, 0)


def _sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to base 32, mapping every ten hex digits to eight base 32 digits."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    return F.translate(F.concat(*chunks), BASE32HEX_DIGITS, BASE32_DIGITS)


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _iter_records(stream: BinaryIO, file_path: str) -> Iterator[bytes]:
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{file_path} holds something other than WARC records")
        head = line
        while line.strip():
            head += (line := stream.readline())
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", head)
        if not length_match or len(block := stream.read(int(length_match[1]))) < int(
            length_match[1]
        ):
            raise ValueError(f"{file_path} holds an incomplete record")
        yield head + block
