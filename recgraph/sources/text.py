"""CSV I/O that preserves quotes, line breaks and whitespace, and distinguishes null from empty."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180 quoting, as expected by R, pandas and spreadsheets.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so keep them small.
ROWS_PER_FILE = 2_000_000

MALFORMED_COLUMN = "malformed_line"


def write_csv(rows: DataFrame, path: str, header: bool = True, **options: str) -> None:
    """Write CSV, encoding null as an empty field and an empty string as a pair of quotes."""
    writer = rows.write.options(
        **_CSV_OPTIONS, **options, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, header=header)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a header, failing on malformed rows."""
    # Spark fills empty fields with nullValue and then nulls any value equal to it. A sentinel
    # that never occurs in the data prevents quoted empty strings from being read as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        path, header=True, enforceSchema=False, multiLine=True, mode="FAILFAST"
    )


def write_lines(rows: DataFrame, path: str) -> None:
    r"""Write headerless CSV with one line per row, using the escapes ``\n``, ``\r`` and ``\\``."""
    escaped_cols = [
        _replace_all(
            F.col(name).cast("string"), {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}
        ).alias(name)
        for name in rows.columns
    ]
    write_csv(rows.select(*escaped_cols), path, header=False)


def read_lines(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read the ``write_lines`` format into string ``fields``, with exactly one row per line.

    Large files are split across tasks, and an unbalanced quote corrupts only its own line. A line
    with the wrong number of fields is also preserved verbatim in ``MALFORMED_COLUMN``.
    """
    schema = ", ".join(f"{name} string" for name in (*fields, MALFORMED_COLUMN))
    options = {
        "escape": _CSV_OPTIONS["escape"],
        "columnNameOfCorruptRecord": MALFORMED_COLUMN,
    }
    parsed_df = spark.read.text(path).select(
        F.inline(F.array(F.from_csv("value", schema, options)))
    )
    return parsed_df.withColumns({name: _unescape(F.col(name)) for name in fields})


def _unescape(value: Column) -> Column:
    parts = F.transform(
        F.split(value, r"\\\\"), lambda p: _replace_all(p, {"\\n": "\n", "\\r": "\r"})
    )
    return F.when(value.contains("\\"), F.array_join(parts, "\\")).otherwise(value)


def _replace_all(value: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        value = F.replace(value, F.lit(old), F.lit(new))
    return value
