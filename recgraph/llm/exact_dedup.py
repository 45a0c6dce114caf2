"""Exact deduplication by content hash with byte-level verification, using only Spark built-ins."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.llm.frames import (
    fetch_texts_by_id,
    select_texts_with_id,
    salted_group_join,
    select_kept_documents,
    read_table,
    with_group_stats,
)
from recgraph.scratch import materialize

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def collapse_white_space(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces are skipped for speed."""
    return F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def group_by_content(contents: DataFrame, digest: Column, *facts: Column) -> DataFrame:
    """Group (``id``, ``content``) rows by exact content, even if ``digest`` has collisions.

    Returns ``id``, ``digest``, the extra ``facts`` columns, and each group's ``first_id`` and
    ``group_size``. Rows are first grouped by digest only. Duplicate candidates are then compared
    with the first member of their group, and hash collisions are regrouped by the full content.
    """
    digests = materialize(contents.select("id", digest.alias("digest"), *facts))
    grouped = with_group_stats(digests.select("id", "digest"), ["digest"])
    candidates = materialize(
        grouped.filter("group_size > 1").drop("digest").dropDuplicates(["id"])
    )
    members = materialize(
        fetch_texts_by_id(contents.select("id", "content"), candidates)
    )
    representatives = members.filter("id = first_id").groupBy("first_id", "group_size")
    joined = salted_group_join(
        members, representatives.agg(F.min("content").alias("first")), "first_id"
    )
    is_collision = F.col("content") != F.col("first")
    variants = joined.select(
        "id",
        F.col("first_id").alias("suspected"),
        F.when(is_collision, F.array("content")).otherwise(F.array()).alias("variant"),
    )
    verified = with_group_stats(materialize(variants), ["suspected", "variant"])
    verified = verified.select("id", "first_id", "group_size").dropDuplicates(["id"])
    return digests.join(verified, "id", "left").withColumns(
        {
            "first_id": F.coalesce("first_id", "id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = collapse_white_space,
    content_hash: Callable[[Column], Column] = lambda content: F.unhex(F.md5(content)),
    facts: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Group documents by normalized text and flag the one to keep in each group.

    Returns the id, ``keep_id`` (the smallest id in the group), ``group_size``, ``kept`` and one
    column per entry in ``facts``, which maps column names to functions of the normalized text.

    Null text is treated as empty, and texts are compared without truncation. Each id must identify
    a single text. Repeated rows are all counted and get the same result, and rows with a null id
    are excluded. Other columns are ignored. Empty input produces empty output.
    """
    facts = facts or {}
    texts = select_texts_with_id(documents, id_column, text_column)
    contents = texts.select(
        "id", normalize(F.col("text")).cast("binary").alias("content")
    )
    content = F.col("content")
    extra_columns = [function(content).alias(name) for name, function in facts.items()]
    return group_by_content(contents, content_hash(content), *extra_columns).select(
        F.col("id").alias(id_column),
        F.col("first_id").alias("keep_id"),
        "group_size",
        (F.col("id") == F.col("first_id")).alias("kept"),
        *facts,
    )


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate documents by normalized text, keeping the smallest id and all columns.

    Repeated rows are kept once, and all rows with a null id are kept. See
    ``find_exact_duplicates`` for details.
    """
    duplicates = find_exact_duplicates(documents, id_column, text_column)
    return select_kept_documents(documents, duplicates, id_column, text_column)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group."""
    documents = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(
        documents, facts={"text_sha256": lambda content: F.sha2(content, 256)}
    )
