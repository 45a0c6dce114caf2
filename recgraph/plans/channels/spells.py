"""Channel label history as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.plans.export.leanings import compute_daily_leanings
from recgraph.sources.readers import Sources


def build_label_periods(leanings: DataFrame) -> DataFrame:
    """Collapse runs of days with the same label into validity periods.

    Unlabelled days do not end a period, and each channel's last period is open-ended.
    """
    date_col = "creation_date"
    # Gaps and islands: the row number difference counts earlier days with other labels, so it is
    # constant within a run and differs between runs of the same label.
    channel_row_num = F.row_number().over(
        Window.partitionBy("channel_id").orderBy(date_col)
    )
    label_row_num = F.row_number().over(
        Window.partitionBy("channel_id", "leaning").orderBy(date_col)
    )
    periods = (
        leanings.withColumn("days_so_far", channel_row_num)
        .withColumn("spell", F.col("days_so_far") - label_row_num)
        .groupBy("channel_id", "leaning", "spell")
        .agg(
            F.min(date_col).alias("valid_from"),
            F.max(date_col).alias("last_seen"),
            F.count("*").alias("labelled_days"),
        )
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("channel_id").orderBy("valid_from")
    )
    return periods.select(
        "channel_id",
        "valid_from",
        F.date_sub(next_start, 1).alias("valid_to"),
        "last_seen",
        F.col("leaning").alias("political_leaning"),
        "labelled_days",
    )


def leaning_spells(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build each channel's label history, showing which channels changed leaning.

    Returns one row per run of days with the same label. ``valid_to`` is the day before the next run
    starts, or null for the current run.
    """
    return build_label_periods(
        compute_daily_leanings(Sources(spark, data_dir).classifications, study)
    )
