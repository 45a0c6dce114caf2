"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import Period

# The video site's UTC timestamp format, e.g. 2019-12-01T08:00:00.000Z.
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"


def is_in_period(column: str, period: Period) -> Column:
    """Check whether a date is in ``period``. Supports file skipping and partition pruning."""
    return F.col(column).between(period.first, period.last)


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``day`` row per date in ``period``, so reports can show dates with no data."""
    offsets = spark.range(period.length, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(period.first), F.col("id").cast("int")).alias("day")
    )


def window_bounds(
    day: Column, window_days: int, offset_days: int = 0
) -> tuple[Column, Column]:
    """Return the inclusive start and end dates of the trailing window for ``day``."""
    return F.date_add(day, offset_days - window_days + 1), F.date_add(day, offset_days)


def days_between(start: Column | str, end: Column | str) -> Column:
    return F.datediff(end, start).cast("long")


def parse_utc_date(timestamp: Column) -> Column:
    """Parse the date from a UTC timestamp string; return null if the format or date is invalid."""
    return F.when(
        timestamp.rlike(_UTC_TIMESTAMP_PATTERN),
        F.substring(timestamp, 1, 10).try_cast("date"),
    )
