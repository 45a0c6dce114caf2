"""Latest metadata per video, deduplicated to prevent fan-out when joined to recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.folders import Folder
from recgraph.operators.keys import max_per_key
from recgraph.scratch import resolve_output_folder
from recgraph.sources.readers import Sources
from recgraph.sources.schemas import ARRIVAL_COLUMN
from recgraph.sources.tables import KeyedTable

METADATA_COLUMNS = ["published_at", "channel_id", "category_id"]


class VideoCatalog:
    """Table of the latest metadata per video. Merges are idempotent and order-independent."""

    def __init__(self, folder: Folder) -> None:
        self.table = KeyedTable(
            folder / "video_catalog",
            f"""video_id string, published_at string, channel_id string, category_id string,
                first_seen date, {ARRIVAL_COLUMN} timestamp_ntz""",
            ["video_id"],
            "video_id",
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("last_seen", F.to_date(ARRIVAL_COLUMN))
            .drop(ARRIVAL_COLUMN)
        )

    def merge(self, videos: DataFrame) -> None:
        """Upsert each video's latest record in full, breaking ties by greatest metadata values."""
        incoming = videos.dropna(subset="video_id").select(
            "video_id",
            *METADATA_COLUMNS,
            F.to_date(ARRIVAL_COLUMN).alias("first_seen"),
            ARRIVAL_COLUMN,
        )
        candidates = incoming.unionByName(self.table.read(incoming.select("video_id")))
        first_seen = F.min("first_seen").alias("first_seen")
        self.table.upsert(
            max_per_key(
                candidates,
                ["video_id"],
                [ARRIVAL_COLUMN, *METADATA_COLUMNS],
                first_seen,
            )
        )


def video_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_batch_from: date = date(2019, 12, 1),
) -> DataFrame:
    """Upsert the latest metadata for every video into the catalogue.

    Records are merged in two batches, split by arrival date. Returns one row per video, with the
    fields from its latest fetch, even if null, and the dates it was first and last fetched.
    """
    videos = Sources(spark, data_dir).videos
    catalog = VideoCatalog(resolve_output_folder(spark, output))
    in_first_batch = F.to_date(ARRIVAL_COLUMN) < second_batch_from
    catalog.merge(videos.filter(in_first_batch))
    catalog.merge(videos.filter(~in_first_batch))
    return catalog.read()
