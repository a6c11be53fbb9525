"""Streaming jobs over the raw feeds' change feeds.

Every job keeps its position in a checkpoint and writes what it emits so that a replayed
micro-batch overwrites its own output instead of adding to it: file sinks commit through
their metadata log, and ``foreachBatch`` jobs write each batch to a folder named by its
batch id.  A restart therefore neither loses nor doubles a batch.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.merge import partition_predicate, touched_partition_values
from starmart.sources.catalog import StarStore
from starmart.sources.landing import RawLoader, numbered_lines, text_lines
from starmart.streaming.raw import RawFeeds, run_available

RECORD = ["DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", "AGE_GROUP_YEARS", "COUNT"]
CELL = ["YEAR", "SEX", "AGE_GROUP_YEARS", "CANCER_GROUP_SITE"]
REVISION_CELL = ["DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", "AGE_GROUP_YEARS"]


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows a ``foreachBatch`` job wrote to ``folder/batch_id=N``, with that column."""
    ddl = StructType(schema.fields).add("batch_id", "long")
    try:
        return spark.read.schema(ddl).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], ddl)


def write_batch(df: DataFrame, folder: str, batch_id: int, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{folder}/batch_id={batch_id}")


def unseen(batch: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """The batch's distinct ``keys`` that ``old`` lacks, NULL equal to NULL, found with one grouping of both."""
    marked = batch.select(*keys, F.lit(False).alias("known")).unionByName(old.select(*keys, F.lit(True).alias("known")))
    return marked.groupBy(*keys).agg(F.bool_or("known").alias("known")).where(~F.col("known")).drop("known")


class FileSinkJob:
    """Deliver a projection of a feed's change feed to a Parquet folder, exactly once."""

    def __init__(self, raw: RawFeeds, name: str):
        self.raw = raw
        self.name = name

    def output(self, feed: str) -> str:
        return self.raw.store.path("streams", self.name, feed)

    def run(self, feed: str, columns: list[str] | None = None) -> None:
        stream = self.raw.change_feed(feed)
        if columns:
            stream = stream.select(*columns)
        writer = stream.writeStream.format("parquet").option("path", self.output(feed)).outputMode("append")
        run_available(writer, self.raw.checkpoint(self.name, feed))

    def delivered(self, feed: str) -> DataFrame:
        return self.raw.store.spark.read.parquet(self.output(feed))


class CancerStatsJob:
    """Keep the mortality-incidence drill-across current as both feeds grow.

    Each batch's records are reduced to those not seen before; new mortality records pair
    with all incidence records seen so far and new incidence records with the mortality
    records seen before this batch, so every pair is emitted once, in the batch where its
    later record arrives.  Seen records are stored by YEAR, not held as join state, and a batch
    reads only the years it has records of.
    """

    name = "cancer_stats"

    def __init__(self, raw: RawFeeds):
        self.raw = raw
        self.seen_dir = raw.store.path("streams", self.name, "seen")
        self.pairs_dir = raw.store.path("streams", self.name, "pairs")
        self.record_schema = raw.store.spark.createDataFrame(
            [], "side string, DATA_TYPE string, CANCER_GROUP_SITE string, YEAR int, SEX string, "
                "AGE_GROUP_YEARS string, COUNT bigint").schema
        self.pair_schema = raw.store.spark.createDataFrame(
            [], "YEAR int, SEX string, AGE_GROUP_YEARS string, CANCER_GROUP_SITE string, COUNT_MORTALITY bigint, "
                "COUNT_INCIDENCE bigint").schema

    def _body(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        years = touched_partition_values(batch, "YEAR")
        seen = read_batches(spark, self.seen_dir, self.record_schema).where(partition_predicate("YEAR", years))
        old = seen.where(F.col("batch_id") < batch_id).drop("batch_id")
        write_batch(unseen(batch, old, ["side", *RECORD]), self.seen_dir, batch_id, "YEAR")
        new = read_batches(spark, self.seen_dir, self.record_schema).where(F.col("batch_id") == batch_id)

        def side(df, s, count_name):
            return df.where(F.col("side") == s).select(*CELL, F.col("COUNT").alias(count_name))

        new_m, new_i = side(new, "m", "COUNT_MORTALITY"), side(new, "i", "COUNT_INCIDENCE")
        old_m, old_i = side(old, "m", "COUNT_MORTALITY"), side(old, "i", "COUNT_INCIDENCE")
        pairs = new_m.join(old_i.unionByName(new_i), CELL).unionByName(old_m.join(new_i, CELL))
        write_batch(pairs.select(*[f.name for f in self.pair_schema.fields]), self.pairs_dir, batch_id)

    def run(self) -> None:
        m = self.raw.change_feed("mortality").select(F.lit("m").alias("side"), *RECORD)
        i = self.raw.change_feed("incidence").select(F.lit("i").alias("side"), *RECORD)
        run_available(m.unionByName(i).writeStream.foreachBatch(self._body), self.raw.checkpoint(self.name, "both"))

    def pairs(self) -> DataFrame:
        spark = self.raw.store.spark
        return read_batches(spark, self.pairs_dir, StructType(self.pair_schema.fields)).drop("batch_id")


LATE_FEEDS = (("incidence", "AGE_GROUP_YEARS"), ("mortality", "AGE_GROUP_YEARS"),
              ("incidence_territory", "STATE_OR_TERRITORY"))


class LateRowsJob:
    """Set aside history-year rows that land after their feed's increment began.

    Rows arrive in load-time order, so the increment start (least load time of a row at
    or after the cutoff year) is known when a later history row arrives.  The starts are
    one row per feed, kept per batch and joined back as a broadcast of bounded size.
    """

    name = "late_rows"

    def __init__(self, raw: RawFeeds, cutoff: int = 2019):
        self.raw = raw
        self.cutoff = cutoff
        self.starts_dir = raw.store.path("streams", self.name, "starts")
        self.late_dir = raw.store.path("streams", self.name, "late")
        spark = raw.store.spark
        self.start_schema = spark.createDataFrame([], "feed string, start timestamp").schema
        self.late_schema = spark.createDataFrame(
            [], "feed string, DATA_TYPE string, CANCER_GROUP_SITE string, YEAR int, SEX string, GROUP_LABEL string, "
                "COUNT bigint, SOURCE_FILE string, LOADED_AT timestamp, increment_started_at timestamp").schema

    def _body(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Each batch writes the starts known by then, so the last one's are enough.
        old = read_batches(spark, self.starts_dir, self.start_schema).where(F.col("batch_id") == batch_id - 1)
        fresh = batch.where(F.col("YEAR") >= self.cutoff).groupBy("feed").agg(F.min("LOADED_AT").alias("start"))
        starts = old.drop("batch_id").unionByName(fresh).groupBy("feed").agg(F.min("start").alias("start"))
        write_batch(starts, self.starts_dir, batch_id)
        starts = spark.read.parquet(f"{self.starts_dir}/batch_id={batch_id}")
        late = (batch.where(F.col("YEAR") < self.cutoff).join(F.broadcast(starts), "feed")
                .where(F.col("LOADED_AT") > F.col("start")).withColumnRenamed("start", "increment_started_at"))
        write_batch(late.select(*[f.name for f in self.late_schema.fields]), self.late_dir, batch_id)

    def run(self) -> None:
        streams = [self.raw.change_feed(f).select(
            F.lit(f).alias("feed"), "DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", F.col(g).alias("GROUP_LABEL"),
            "COUNT", "SOURCE_FILE", "LOADED_AT") for f, g in LATE_FEEDS]
        union = streams[0]
        for s in streams[1:]:
            union = union.unionByName(s)
        run_available(union.writeStream.foreachBatch(self._body), self.raw.checkpoint(self.name, "all"))

    def late_rows(self) -> DataFrame:
        return read_batches(self.raw.store.spark, self.late_dir, StructType(self.late_schema.fields)).drop("batch_id")


class RevisionConflict(ValueError):
    """Rows of one cell loaded at one time carry different counts."""


ALERT_DDL = ("DATA_TYPE string, CANCER_GROUP_SITE string, YEAR int, SEX string, AGE_GROUP_YEARS string, "
             "LOADED_AT timestamp, previous_count bigint, new_count bigint")
STATE_DDL = ("DATA_TYPE string, CANCER_GROUP_SITE string, SEX string, AGE_GROUP_YEARS string, "
             "last_at timestamp, last_count bigint, last_batch bigint, before_at timestamp, before_count bigint, "
             "YEAR int")


class RevisionAlertsJob:
    """Flag each load that changes a cell's published incidence count.

    A batch is first reduced to distinct (cell, load time) versions, so a republished cell
    costs one row per load.  One window pass over the cell's earlier state and its new
    versions yields the alerts, any same-time conflict and the cell's next state.  The state
    table is partitioned by YEAR; a batch reads and rewrites only the years it touches, and
    the rewrite is rebalanced so a hot year is split over several tasks.  Each state row also
    keeps the value it replaced, so a batch replayed after a partial write starts again from
    the state before it.
    """

    name = "revision_alerts"

    def __init__(self, raw: RawFeeds):
        self.raw = raw
        base = raw.store.path("streams", self.name)
        self.alerts_dir, self.state_dir, self.stage_dir = f"{base}/alerts", f"{base}/state", f"{base}/staging"

    def _state(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(STATE_DDL).parquet(self.state_dir)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return spark.createDataFrame([], STATE_DDL)

    def _body(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cells = batch.where(" AND ".join(f"{c} IS NOT NULL" for c in REVISION_CELL))
        touched = [r[0] for r in cells.select("YEAR").distinct().collect()]
        if not touched:
            write_batch(spark.createDataFrame([], ALERT_DDL), self.alerts_dir, batch_id)
            return
        kept = ["last_at", "last_count", "last_batch", "before_at", "before_count"]
        state = self._state(spark).where(F.col("YEAR").isin(touched))
        replayed = F.col("last_batch") >= batch_id
        prior = state.select(
            *REVISION_CELL, *kept,
            F.when(replayed, F.col("before_at")).otherwise(F.col("last_at")).alias("t"),
            F.when(replayed, F.col("before_count")).otherwise(F.col("last_count")).alias("c"),
            F.lit(False).alias("is_new"),
        ).where(F.col("t").isNotNull())
        versions = cells.select(*REVISION_CELL, "LOADED_AT", "COUNT").distinct()
        new = versions.select(
            *REVISION_CELL,
            *[F.lit(None).cast(t).alias(k) for k, t in zip(kept, ["timestamp", "bigint", "bigint", "timestamp",
                                                                   "bigint"])],
            F.col("LOADED_AT").alias("t"), F.col("COUNT").alias("c"), F.lit(True).alias("is_new"))
        cell = Window.partitionBy(*REVISION_CELL)
        ordered = cell.orderBy("t", F.col("c").asc_nulls_first())
        steps = prior.unionByName(new).select(
            "*",
            F.lag("t").over(ordered).alias("prev_t"), F.lag("c").over(ordered).alias("prev_c"),
            F.lag("is_new").over(ordered).alias("prev_new"), F.lead("t").over(ordered).alias("next_t"),
            F.max("is_new").over(cell).alias("touched"),
            F.max(F.when(~F.col("is_new"), F.col("t"))).over(cell).alias("prior_t"),
            F.max(F.when(~F.col("is_new"), F.col("c"))).over(cell).alias("prior_c"))
        staged_path = f"{self.stage_dir}/batch_id={batch_id}"
        steps.write.mode("overwrite").parquet(staged_path)
        steps = spark.read.parquet(staged_path)
        bad = steps.where(F.col("is_new") & F.col("prev_new") & (F.col("prev_t") == F.col("t"))).limit(1).collect()
        if bad:
            raise RevisionConflict(f"cell loaded at one time with different counts: {bad[0].asDict()}")
        alerts = steps.where(F.col("is_new") & F.col("prev_t").isNotNull() & ~F.col("c").eqNullSafe(F.col("prev_c")))
        write_batch(alerts.select(*REVISION_CELL, F.col("t").alias("LOADED_AT"), F.col("prev_c").alias("previous_count"),
                                  F.col("c").alias("new_count")), self.alerts_dir, batch_id)
        last = steps.where(F.col("next_t").isNull())
        touched_cell = F.col("touched")
        next_state = last.select(
            *REVISION_CELL,
            F.when(touched_cell, F.col("t")).otherwise(F.col("last_at")).alias("last_at"),
            F.when(touched_cell, F.col("c")).otherwise(F.col("last_count")).alias("last_count"),
            F.when(touched_cell, F.lit(batch_id).cast("bigint")).otherwise(F.col("last_batch")).alias("last_batch"),
            F.when(touched_cell, F.col("prior_t")).otherwise(F.col("before_at")).alias("before_at"),
            F.when(touched_cell, F.col("prior_c")).otherwise(F.col("before_count")).alias("before_count"))
        (next_state.hint("rebalance", "YEAR").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("YEAR").parquet(self.state_dir))

    def run(self) -> None:
        stream = self.raw.change_feed("incidence").select(*REVISION_CELL, "LOADED_AT", "COUNT")
        run_available(stream.writeStream.foreachBatch(self._body), self.raw.checkpoint(self.name, "incidence"))

    def alerts(self) -> DataFrame:
        return read_batches(self.raw.store.spark, self.alerts_dir,
                            StructType(self.raw.store.spark.createDataFrame([], ALERT_DDL).schema.fields)
                            ).drop("batch_id")


def new_store(spark: SparkSession, label: str) -> tuple[StarStore, RawFeeds]:
    store = StarStore.fresh(spark, label)
    return store, RawFeeds(store)


LANDING_DDL = "file_name string, landed_at timestamp, line_no bigint, line string"
REPORT_DDL = "file_name string, landed_at timestamp, feed string, status string, rows_loaded bigint, bad_records bigint"


class LandedFilesJob:
    """Load feed files as they land, each file name once, into the raw tables.

    Landed lines are appended to a landing folder whole landings at a time; each
    micro-batch goes through the same typed loader as a one-off load, whose table of loaded
    names carries across batches and restarts.  The batch id names the load, so a replayed
    batch overwrites its own raw rows instead of adding them again.
    """

    name = "landed_files"

    def __init__(self, store: StarStore):
        self.store = store
        self.loader = RawLoader(store)
        self.landing_dir = store.path("landing")
        self.reports_dir = store.path("streams", self.name, "reports")

    def land(self, lines: DataFrame) -> None:
        lines.select("file_name", "landed_at", "line_no", "line").write.mode("append").parquet(self.landing_dir)

    def _body(self, batch: DataFrame, batch_id: int) -> None:
        feed_lines = batch.where(~F.col("file_name").startswith("legacy/"))
        write_batch(self.loader.load(feed_lines, load_id=f"{self.name}-{batch_id}"), self.reports_dir, batch_id)

    def run(self) -> None:
        stream = self.store.spark.readStream.schema(LANDING_DDL).parquet(self.landing_dir)
        run_available(stream.writeStream.foreachBatch(self._body),
                      self.store.path("checkpoints", self.name, "landing"))

    def reports(self) -> DataFrame:
        schema = self.store.spark.createDataFrame([], REPORT_DDL).schema
        return read_batches(self.store.spark, self.reports_dir, schema).drop("batch_id")


class FolderLoad:
    """Loads the feed files of a folder, and at each later run only those that came since.

    The folder is a streaming source, whose checkpoint in the store remembers the files it has read.
    """

    name = "folder"

    def __init__(self, store: StarStore, folder: str):
        self.store = store
        self.folder = folder
        self.loader = RawLoader(store)
        self.key = f"{self.name}-{md5(folder.encode()).hexdigest()[:12]}"
        self.reports_dir = store.path("streams", self.key, "reports")

    def _body(self, batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch, self.store.path("staging", self.key, f"{batch_id}"))
        write_batch(self.loader.load(lines, load_id=f"{self.key}-{batch_id}"), self.reports_dir, batch_id)

    def run(self) -> None:
        # A file may be older than those read before it, however long it took to arrive.
        texts = (self.store.spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
                 .option("maxFileAge", "36500d").text(self.folder))
        run_available(text_lines(texts).writeStream.foreachBatch(self._body), self.store.path("checkpoints", self.key))

    def reports(self) -> DataFrame:
        """One row per file read, with the ``batch_id`` that read it."""
        return read_batches(self.store.spark, self.reports_dir, self.store.spark.createDataFrame([], REPORT_DDL).schema)
