"""Watermarks that track the progress of each feed's incremental loads."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import FEEDS, Feed
from sirenlake.functions.times import from_micros
from sirenlake.settings import INITIAL_FETCH_WATERMARK, INITIAL_LOAD_WATERMARK
from sirenlake.sources.folders import HadoopFolder

# The bronze watermark is the latest event time fetched from the source. The silver and gold
# watermarks are the latest ingestion time that was cleaned or loaded into the fact tables.
INITIAL_WATERMARKS = {
    "bronze": INITIAL_FETCH_WATERMARK,
    "silver": INITIAL_LOAD_WATERMARK,
    "gold": INITIAL_LOAD_WATERMARK,
}


@dataclass(frozen=True)
class Watermark:
    """The high watermark of an incremental load.

    Attributes:
        mark_at: The latest timestamp covered by the load.
        rows_loaded: The number of rows processed.
        status: 'init' before the first load, 'complete' after one.
    """

    mark_at: datetime
    rows_loaded: int | None = 0
    status: str | None = "init"


class WatermarkStore:
    """Storage for a lake's watermarks, one file each so that concurrent jobs never share a file."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = HadoopFolder(spark, location)

    def find(self, layer: str, feed: Feed) -> Watermark | None:
        """Return the saved watermark, or None if it does not exist."""
        if not self._folder.exists(file_name := _watermark_file_name(layer, feed)):
            return None
        entry = json.loads(self._folder.read(file_name))
        return Watermark(
            **entry | {"mark_at": datetime.fromisoformat(entry["mark_at"])}
        )

    def get(self, layer: str, feed: Feed) -> Watermark:
        """Return the saved watermark, falling back to the layer's initial watermark."""
        return self.find(layer, feed) or Watermark(INITIAL_WATERMARKS[layer])

    def save(self, layer: str, feed: Feed, watermark: Watermark) -> None:
        """Save a watermark. Call this only after the rows it covers are written."""
        entry = asdict(watermark) | {"mark_at": watermark.mark_at.isoformat()}
        self._folder.put_text(_watermark_file_name(layer, feed), json.dumps(entry))

    def create(
        self, layer: str, feed: Feed, watermark: Watermark | None = None
    ) -> None:
        """Save the given watermark, or the layer's initial one, if none exists yet."""
        if self.find(layer, feed) is None:
            self.save(layer, feed, watermark or Watermark(INITIAL_WATERMARKS[layer]))

    def adopt(self, watermarks_df: DataFrame) -> None:
        """Import a legacy system's watermarks for known layers and feeds, keeping existing ones."""
        feeds_by_name = {feed.name: feed for feed in FEEDS}
        known_df = watermarks_df.filter(
            F.col("layer").isin(*INITIAL_WATERMARKS)
            & F.col("feed").isin(*feeds_by_name)
        )
        with_micros_df = known_df.withColumn("micros", F.unix_micros("mark_at"))
        for row in with_micros_df.take(len(INITIAL_WATERMARKS) * len(feeds_by_name)):
            watermark_time = from_micros(row.micros) or INITIAL_WATERMARKS[row.layer]
            self.create(
                row.layer,
                feeds_by_name[row.feed],
                Watermark(watermark_time, row.rows_loaded, row.status),
            )


def _watermark_file_name(layer: str, feed: Feed) -> str:
    return f"{layer}_{feed.name}.json"
