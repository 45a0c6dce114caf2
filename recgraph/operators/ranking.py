"""Ranks and exact quantiles within groups that may be too large to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recgraph.operators.joins import lookup
from recgraph.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their 1-based ``position``.

    For limits up to 1,000, Spark also pushes the limit down to each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("position", position).filter(F.col("position") <= limit)
    return top_rows.withColumn("position", F.col("position").cast("long"))


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``preceding``, the cumulative sum of ``weight`` per group, excluding the current row.

    ``order_by`` must have no ties within a group. Rows are range-partitioned so that a large group
    spans many tasks; each task adds the totals of earlier partitions to its local cumulative sum.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*group_cols, "_range").agg(
        F.sum(weight).alias("_total")
    )
    offset = _sum_before(
        F.col("_total"), Window.partitionBy(*group_cols).orderBy("_range")
    )
    # Only a partition's first group can have an offset, so at most one row each is broadcast.
    offsets = totals.select(*group_cols, "_range", offset.alias("_carried")).filter(
        "_carried != 0"
    )
    local_sum = _sum_before(
        weight, Window.partitionBy(*group_cols, "_range").orderBy(*order_by)
    )
    return (
        lookup(
            partitioned, F.broadcast(offsets), [*group_cols, "_range"], nulls_match=True
        )
        .withColumn("preceding", local_sum + F.coalesce("_carried", F.lit(0)))
        .drop("_range", "_carried")
    )


def order_statistics(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    **positions: Callable[[Column], Column],
) -> DataFrame:
    """Return the values at the given positions in each group, sorted in ascending order.

    ``histogram`` holds the ``count`` per group and value. Each function in ``positions`` maps the
    group size to a 1-based position.
    """
    cumulative = with_preceding_sum(histogram, group_cols, [value_col], F.col("count"))
    sizes = cumulative.groupBy(*group_cols).agg(F.sum("count").alias("_size"))

    def get_value_at(position: Column) -> Column:
        in_bin = (position - F.col("preceding")).between(1, F.col("count"))
        return F.max(F.when(in_bin, F.col(value_col)))

    return (
        lookup(cumulative, sizes, group_cols, nulls_match=True)
        .groupBy(*group_cols)
        .agg(
            *(
                get_value_at(fn(F.col("_size"))).alias(name)
                for name, fn in positions.items()
            )
        )
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the middle two values for even counts.

    Nulls are ignored, and groups with only nulls are omitted.
    """
    histogram = df.dropna(subset=value_col).groupBy(*group_cols, value_col).count()
    middle = order_statistics(
        histogram,
        group_cols,
        value_col,
        _low=lambda n: F.ceil(n / 2),
        _high=lambda n: F.floor(n / 2) + 1,
    )
    return middle.select(
        *group_cols, (F.col("_low") / 2 + F.col("_high") / 2).alias("median")
    )


def _sum_before(weight: Column, window: WindowSpec) -> Column:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(weight).over(preceding_frame), F.lit(0))
