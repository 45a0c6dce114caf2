"""Helpers for building DataFrames and conforming them to a schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from recgraph.functions.values import sentinel_to_null


def conform_to_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Empty strings become null when cast."""
    source_schema = df.schema
    columns = []
    for field in _as_struct(schema):
        column = F.col(field.name)
        source_type = source_schema[field.name].dataType
        if source_type != field.dataType:
            column = (
                sentinel_to_null(column, "") if source_type == StringType() else column
            )
            column = column.cast(field.dataType).alias(field.name)
        columns.append(column)
    return df.select(*columns)


def fill_missing(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls with the per-column ``defaults``, adding any columns that are missing."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            c: F.coalesce(c, value) if c in existing_cols else value
            for c, value in defaults.items()
        }
    )


def rename_columns(
    df: DataFrame, pattern: str, exclude: Iterable[str] = ()
) -> DataFrame:
    """Rename all columns not in ``exclude`` using a pattern such as ``"seed_{}"`` or ``"{}_1"``."""
    excluded = set(exclude)
    return df.toDF(
        *(name if name in excluded else pattern.format(name) for name in df.columns)
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Build a small DataFrame of summary rows from literals, without needing a Python worker."""
    fields = _as_struct(schema).fields
    records = [
        F.struct(
            *(
                F.lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, fields)
            )
        )
        for row in rows or [[None] * len(fields)]
    ]
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(*records)))
    return df if rows else df.limit(0)


def _as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
