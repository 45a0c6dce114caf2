"""Operators for cumulative counter time series, with one row per key and day.

This grain bounds each window partition by the number of days, regardless of skew in the raw data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recgraph.functions.values import positive_difference


def previous_value(column: str, window: WindowSpec) -> Column:
    """Return the previous row's value, even if null. The first row gets its own value."""
    is_first_row = F.row_number().over(window) == 1
    return F.when(is_first_row, F.col(column)).otherwise(F.lag(column).over(window))


def with_gains(
    totals: DataFrame,
    key: Sequence[str],
    day_column: str,
    gain_columns: Mapping[str, str],
) -> DataFrame:
    """Add each total's increase since the key's previous row, regardless of date gaps.

    ``gain_columns`` maps output columns to cumulative total columns. The gain is 0 for a key's
    first row, on a decrease, or when either value is null, so gains may not sum to the net change.
    """
    window = Window.partitionBy(*key).orderBy(day_column)
    return totals.withColumns(
        {
            gain_column: positive_difference(
                F.col(total_column), F.lag(total_column).over(window)
            )
            for gain_column, total_column in gain_columns.items()
        }
    )
