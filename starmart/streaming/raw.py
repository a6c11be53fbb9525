"""Append-only raw feed tables and their change feeds.

A raw table is a folder of Parquet files that loads only ever add to.  Its change feed is
a file-source stream: each consumer keeps its own checkpoint, which records the files it
has read, so every row is delivered once across runs and restarts, and a consumer created
before the first load sees the whole history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import CANCER_STAR, Star
from starmart.sources.catalog import StarStore


class RawFeeds:
    """The raw feed folders of a store."""

    def __init__(self, store: StarStore, star: Star = CANCER_STAR):
        self.store = store
        self.star = star

    def folder(self, feed: str) -> str:
        return self.store.path("raw", feed)

    def schema(self, feed: str):
        return self.store.spark.createDataFrame([], self.star.feed(feed).raw_ddl).schema

    def append(self, feed: str, rows: DataFrame) -> None:
        """Append rows (feed columns plus SOURCE_FILE and LOADED_AT) as new files."""
        cols = [f.name for f in self.schema(feed).fields]
        rows.select(*cols).write.mode("append").option("compression", "zstd").parquet(self.folder(feed))

    def append_window(self, feed: str, rows: DataFrame, start: datetime | None, end: datetime | None) -> None:
        """Append the rows loaded in ``[start, end)``; a bound of None is open."""
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("LOADED_AT") >= F.lit(start))
        if end is not None:
            cond = cond & (F.col("LOADED_AT") < F.lit(end))
        self.append(feed, rows.where(cond))

    def table(self, feed: str) -> DataFrame:
        return self._reader(self.store.spark.read, feed).parquet(self.folder(feed))

    def _reader(self, reader, feed: str):
        """Reads a feed's files wherever they lie in its folder, as each load writes to a folder of its own."""
        return reader.schema(self.schema(feed)).option("recursiveFileLookup", "true")

    def ensure(self, feed: str) -> None:
        """Create the raw folder empty if no load has written it yet."""
        try:
            self.table(feed)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            self.store.spark.createDataFrame([], self.schema(feed)).write.mode("append").parquet(self.folder(feed))

    def change_feed(self, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The feed's new rows as a stream; a consumer started before any load sees all of them."""
        self.ensure(feed)
        reader = self._reader(self.store.spark.readStream, feed)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.folder(feed))

    def checkpoint(self, consumer: str, feed: str) -> str:
        return self.store.path("checkpoints", consumer, feed)


def run_available(query_builder, checkpoint: str) -> None:
    """Run a streaming query over everything available now and wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
