"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_sample_data_dir

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id score kept size hash bucket content group_size first_id label _salt a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "\0",
    "É é é 😀",
    "one",
    "One  two\n",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of id, text and ``extra_schema`` columns, plus ``COLLIDING_COLUMNS``."""
    return with_colliding_columns(
        make_df(spark, f"doc_id long, text string{extra_schema}", rows)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefgh"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1, "xyz")
    return " ".join(words)


def sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_sample_data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
