"""Expressions for missing values, labels and counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(value: Column) -> Column:
    """Check whether a value is null or an empty string. Whitespace does not count as blank."""
    return value.isNull() | (value.cast("string") == "")


def fill_null_key(key: Column, sentinel: str) -> Column:
    """Replace a null join key with the lookup table's sentinel value so that it can match."""
    return F.coalesce(key, F.lit(sentinel))


def sentinel_to_null(value: Column, sentinel: str) -> Column:
    """Replace a missing-value sentinel with null."""
    return F.nullif(value, F.lit(sentinel))


def nullify_blank_pair(first_column: str, second_column: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that sets two columns to null only if both are blank."""
    has_value = ~(is_blank(F.col(first_column)) & is_blank(F.col(second_column)))
    return {
        name: F.when(has_value, F.col(name)) for name in (first_column, second_column)
    }


def map_label(value: Column, labels: Mapping[str, str]) -> Column:
    """Map a value to its label, or to null if there is no exact match."""
    return F.coalesce(*(F.when(value == key, label) for key, label in labels.items()))


def positive_difference(current: Column, previous: Column) -> Column:
    """Return ``current - previous``, or 0 if the difference is negative or either is null."""
    return F.when(current > previous, current - previous).otherwise(0)


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(expr))


def jaccard(intersection: str, size_1: str, size_2: str) -> Column:
    """Compute Jaccard similarity from the sizes of two sets and of their intersection."""
    return F.col(intersection) / (F.col(size_1) + F.col(size_2) - F.col(intersection))
