"""Loading landed pipe-delimited files into the typed raw tables.

Landed files arrive as rows of ``(file_name, landed_at, line_no, line)``, which ``landed_folder``
reads from a folder of text files; a landing is one ``(file_name, landed_at)``.  Records are typed by position against the feed's fixed schema.
A landing with any invalid record loads nothing (its lines go to quarantine), the first
valid landing of a file name loads, and later landings of a loaded name are skipped.  Loaded
names are remembered in a table, so running the load again adds nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.fields import parse_record, record_failures
from starmart.model import CANCER_STAR, Feed, Star
from starmart.sources.catalog import RAW, StarStore

log = logging.getLogger(__name__)

LANDING = ["file_name", "landed_at"]
LOADED_FILES = "LOADED_FILES"
QUARANTINE = "QUARANTINED_LINES"

# The twelve fields of a legacy wide incidence record, in file order.
LEGACY_COLUMNS = (
    ("DataType", "string", None), ("CancerGroupSite", "string", None), ("Year", "int", None),
    ("Sex", "string", None), ("AgeGroup", "string", None), ("Count", "bigint", None),
    ("AgeSpecificRate", "double", None), ("AgeStandardisedRate2001", "double", None),
    ("AgeStandardisedRate2023", "double", None), ("AgeStandardisedRateWHO", "double", None),
    ("AgeStandardisedRateSegi", "double", None), ("ICD10Codes", "string", None),
)


def feed_columns(feed: Feed) -> list[tuple[str, str, int | None]]:
    limits = dict(feed.lengths)
    return [(c, t, limits.get(c, 50) if t == "string" else None) for c, t in feed.columns]


def feed_of(file_name) -> F.Column:
    return F.substring_index(file_name, "/", 1)


def landed_folder(spark: SparkSession, folder: str, staged: str) -> DataFrame:
    """Landed lines of the text files (gzipped or plain) in ``folder/<feed>/``, written to ``staged`` first.

    A file is named by its feed's folder and its own name, and landed when it was last modified.
    Spark reads a gzipped file in one task and numbers rows in reading order, so a line's number is
    its distance from the least number in its file.  Plain files may be split over tasks; the
    blocks' starts then keep their lines in order.
    """
    return numbered_lines(text_lines(spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)), staged)


def text_lines(texts: DataFrame) -> DataFrame:
    """Lines read from text files, with the file's name and time, and where in the file its block starts."""
    url = F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")
    return texts.select(F.substring_index(F.url_decode(url), "/", -2).alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("landed_at"),
                        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame, staged: str) -> DataFrame:
    """``text_lines`` with the number of each line, written to ``staged`` first, so that files are read once."""
    spark = lines.sparkSession
    place = F.struct("block", F.monotonically_increasing_id().alias("row")).alias("place")
    lines.select("file_name", "landed_at", place, "line").write.mode("overwrite").parquet(staged)
    lines = spark.read.parquet(staged)
    blocks = lines.groupBy("file_name", "place.block").agg(F.min("place.row").alias("first_row"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    placed = lines.withColumn("block", F.col("place.block")).join(starts, ["file_name", "block"])
    return placed.select(*LANDING, (F.col("before") + F.col("place.row") - F.col("first_row") + 1).alias("line_no"), "line")


def feed_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Typed records of one feed's files (header lines left out) with ``reason`` for invalid ones."""
    values, reason = parse_record(F.col("line"), feed_columns(feed))
    type_failure, length_failure = record_failures(F.col("line"), feed_columns(feed))
    mine = lines.where((feed_of(F.col("file_name")) == feed.name) & (F.col("line_no") > 1))
    return mine.select(*LANDING, "line_no", "line", *values, reason.alias("reason"),
                       type_failure.alias("type_failure"), length_failure.alias("length_failure"))


def legacy_records(lines: DataFrame) -> DataFrame:
    """Typed records of legacy files: no header, twelve fields each."""
    values, reason = parse_record(F.col("line"), LEGACY_COLUMNS)
    mine = lines.where(F.col("file_name").startswith("legacy/"))
    return mine.select(*LANDING, "line_no", "line", *values, reason.alias("reason"))


def landing_status(records: DataFrame, already_loaded: DataFrame | None = None,
                   landed: DataFrame | None = None) -> DataFrame:
    """One row per landing: status, rows loaded and bad records.

    Per file name, the earliest landing without bad records loads; landings after it are
    skipped, earlier ones failed.  A name in ``already_loaded`` is skipped altogether.  ``landed``
    adds the landings that hold no record, such as files with only a header: they load no rows.
    """
    landings = records.groupBy(*LANDING).agg(
        F.count("*").alias("n_records"), F.count("reason").alias("n_bad"))
    if landed is not None:
        landings = (landed.select(*LANDING).distinct().join(landings, LANDING, "left")
                    .select(*LANDING, *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_records", "n_bad")]))
    first_good = landings.where(F.col("n_bad") == 0).groupBy("file_name").agg(
        F.min("landed_at").alias("first_good"))
    out = landings.join(first_good, "file_name", "left")
    if already_loaded is not None:
        out = out.join(already_loaded.select("file_name", F.lit(True).alias("seen")).distinct(), "file_name", "left")
    else:
        out = out.withColumn("seen", F.lit(None).cast("boolean"))
    status = (F.when(F.col("seen"), "skipped")
              .when(F.col("landed_at") == F.col("first_good"), "loaded")
              .when(F.col("landed_at") > F.col("first_good"), "skipped")
              .otherwise("failed"))
    return out.select(
        *LANDING, status.alias("status"),
        F.when(status == "loaded", F.col("n_records")).otherwise(0).cast("bigint").alias("rows_loaded"),
        F.when(status == "skipped", 0).otherwise(F.col("n_bad")).cast("bigint").alias("bad_records"))


def failure_counts(records: DataFrame) -> DataFrame:
    """Records per landing whose types fail, and whose labels are longer than declared."""
    return records.groupBy(*LANDING).agg(F.count_if("type_failure").alias("type_failures"),
                                         F.count_if("length_failure").alias("length_failures"))


class RawLoader:
    """Appends landed records to the raw feed tables of a store, once per file name.

    Every load writes its raw rows, loaded-file entries and quarantined lines into folders
    named by its load id, overwriting them if the same load runs again; the tables read
    all such folders.  A load replayed after a crash therefore replaces its own partial
    output instead of adding to it, and ignores its own earlier loaded-file entries.  The tables
    lie in the store's raw layer, where its change feeds find the rows.
    """

    def __init__(self, store: StarStore, star: Star = CANCER_STAR):
        self.store = store.layer(RAW)
        self.star = star

    def table(self, name: str) -> DataFrame:
        """A raw table by the name that ``raw_table`` gives, or ``LOADED_FILES`` or ``QUARANTINE``."""
        return self.store.table(name)

    def _table(self, name: str, ddl: str, folder: str) -> str:
        if not self.store.table_exists(name):
            self.store.spark.sql(f"CREATE TABLE {self.store.name(name)} ({ddl}) USING parquet "
                                 f"OPTIONS (recursiveFileLookup 'true') LOCATION '{self.store.path(folder)}'")
        return name

    def raw_table(self, feed: Feed) -> str:
        """The feed's raw table, created if missing; Spark rejects inserted labels longer than declared."""
        cols = [f"`{name}` {f'varchar({limit})' if limit else kind}" for name, kind, limit in feed_columns(feed)]
        cols += ["`SOURCE_FILE` string", "`LOADED_AT` timestamp"]
        return self._table(feed.name.upper(), ", ".join(cols), f"raw/{feed.name}")

    def _write(self, rows: DataFrame, table: str, load_id: str, part: str) -> None:
        location = self.store.path(*self._locations[table].split("/"), f"load_id={load_id}", part)
        rows.select(*self.store.table(table).columns).write.mode("overwrite").parquet(location)

    @property
    def _locations(self) -> dict[str, str]:
        out = {LOADED_FILES: "raw/_loaded_files", QUARANTINE: "raw/_quarantine"}
        out.update({f.name.upper(): f"raw/{f.name}" for f in self.star.feeds})
        return out

    def append(self, feed: Feed, rows: DataFrame, load_id: str) -> None:
        """Add typed rows with SOURCE_FILE and LOADED_AT to a feed's raw table; the same load replaces its own rows."""
        table = self.raw_table(feed)
        self._write(rows, table, load_id, "rows")
        self.store.spark.catalog.refreshTable(self.store.name(table))

    def load(self, lines: DataFrame, load_id: str | None = None) -> DataFrame:
        """Load every feed file of ``lines``; returns the per-landing report and logs each raw table's columns.

        Records are parsed once and staged, so validation, quarantine and the appends read
        the staged typed rows instead of parsing the text again.
        """
        spark = self.store.spark
        load_id = load_id or _token()
        self._table(LOADED_FILES, "file_name string, landed_at timestamp, feed string, load_id string",
                    self._locations[LOADED_FILES])
        self._table(QUARANTINE, "file_name string, landed_at timestamp, line_no bigint, line string, reason string",
                    self._locations[QUARANTINE])
        stage_path = self.store.path("staging", "landing", load_id)
        spark.catalog.refreshTable(self.store.name(LOADED_FILES))
        self.store.table(LOADED_FILES).where(F.col("load_id") != load_id).write.mode("overwrite").parquet(
            f"{stage_path}/_loaded_before")
        registry = spark.read.parquet(f"{stage_path}/_loaded_before")
        # One pass over the landed lines; each feed then reads its own part.
        (lines.withColumn("feed", feed_of(F.col("file_name"))).where(F.col("feed").isin([f.name for f in self.star.feeds]))
         .write.mode("overwrite").partitionBy("feed").parquet(f"{stage_path}/_lines"))
        landed_lines = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in lines.schema)}, "
                                         "feed string").parquet(f"{stage_path}/_lines")
        reports = []
        for feed in self.star.feeds:
            path = f"{stage_path}/{feed.name}"
            mine = landed_lines.where(F.col("feed") == feed.name)
            feed_records(mine, feed).write.mode("overwrite").parquet(path)
            records = spark.read.parquet(path)
            report = landing_status(records, registry.where(F.col("feed") == feed.name), mine)
            report = report.join(failure_counts(records), LANDING, "left").select(*report.columns, *[
                F.when(F.col("status") == "skipped", 0).otherwise(F.coalesce(n, F.lit(0))).cast("bigint").alias(n)
                for n in ("type_failures", "length_failures")])
            report_path = f"{stage_path}/_report_{feed.name}"
            report.withColumn("feed", F.lit(feed.name)).write.mode("overwrite").parquet(report_path)
            report = spark.read.parquet(report_path)
            loaded = report.where(F.col("status") == "loaded").select(*LANDING)
            rows = records.join(loaded, LANDING, "left_semi").select(
                *feed.column_names, F.col("file_name").alias("SOURCE_FILE"), F.col("landed_at").alias("LOADED_AT"))
            table = self.raw_table(feed)
            self._write(rows, table, load_id, "rows")
            self._write(records.where(F.col("reason").isNotNull()), QUARANTINE, load_id, feed.name)
            self._write(loaded.select(*LANDING, F.lit(feed.name).alias("feed"), F.lit(load_id).alias("load_id")),
                        LOADED_FILES, load_id, feed.name)
            reports.append(report)
            log.info("%s: %s", table, ", ".join(self.store.table(table).columns))
        for table in self._locations:
            if self.store.table_exists(table):
                spark.catalog.refreshTable(self.store.name(table))
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        return out.select("file_name", "landed_at", "feed", "status", "rows_loaded", "bad_records",
                          "type_failures", "length_failures")


def _token() -> str:
    return uuid.uuid4().hex[:12]
