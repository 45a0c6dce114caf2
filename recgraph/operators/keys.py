"""Key validation and deduplication for tables without unique constraints. Nulls compare equal.

Every operation is an aggregation with fixed-size state, so any number of duplicates of a key are
combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFLICT = "conflict"


class DuplicateKeyError(ValueError):
    """Raised when rows violate a table's unique key."""

    def __init__(
        self, table: str, key: Sequence[str], rows: int, repeated_keys: int
    ) -> None:
        super().__init__(
            f"{table}: {repeated_keys} values of the key ({', '.join(key)}) are repeated "
            f"among {rows} rows"
        )
        self.rows = rows
        self.repeated_keys = repeated_keys


def require_unique(
    rows: DataFrame, key: Sequence[str], table: str, copies: str | None = None
) -> None:
    """Raise ``DuplicateKeyError`` if two rows, identical or not, share a key.

    ``copies`` names a column holding the number of rows each row represents. Key hashes are checked
    first; the keys themselves are shuffled in a second pass only if a duplicate hash is found.
    """

    def get_duplicate_stats(*by: Column | str) -> tuple[int, int]:
        counts = rows.groupBy(*by).agg(
            (F.sum(copies) if copies else F.count("*")).alias("count")
        )
        return counts.agg(F.sum("count"), F.count_if(F.col("count") > 1)).first()

    _, num_duplicate_hashes = get_duplicate_stats(F.xxhash64(*key))
    if num_duplicate_hashes:
        num_rows, num_duplicate_keys = get_duplicate_stats(*key)
        if num_duplicate_keys:
            raise DuplicateKeyError(table, key, num_rows, num_duplicate_keys)


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count`` and number of distinct ``versions``."""
    row_counts = rows.groupBy(*rows.columns).count()
    key_counts = row_counts.groupBy(*key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )
    return key_counts.filter(F.col("row_count") > 1)


def max_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum ``order_by`` tuple (nulls lowest) and any ``aggregates`` per key."""
    aggregated = rows.groupBy(*key).agg(
        F.max(F.struct(*order_by)).alias("_best"), *aggregates
    )
    return aggregated.select(*key, "_best.*", *aggregated.columns[len(key) + 1 :])


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, setting ``conflict`` if its rows differ or were already flagged.

    Keeps the greatest row, comparing the remaining columns in order with nulls lowest.
    """
    values = F.struct(*(name for name in rows.columns if name not in (*key, CONFLICT)))
    conflict = F.min(values) != F.max(values)
    if CONFLICT in rows.columns:
        conflict |= F.bool_or(CONFLICT)
    deduplicated = rows.groupBy(*key).agg(
        F.max(values).alias("_values"), conflict.alias(CONFLICT)
    )
    return deduplicated.select(*key, "_values.*", CONFLICT)
