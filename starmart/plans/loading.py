"""Queries that load landed files into typed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.fields import field_problem, typed_value
from starmart.model import CANCER_STAR, Feed
from starmart.operators.merge import now_utc
from starmart.operators.star import union_all
from starmart.sources.catalog import StarStore
from starmart.sources.feeds import read_table
from starmart.sources.landing import (
    LANDING, QUARANTINE, RawLoader, feed_columns, landing_status, legacy_records,
)
from starmart.sources.workbooks import DATA_SHEETS, DataSheet
from starmart.sources.xlsx import decode_files
from starmart.streaming.jobs import FolderLoad

#: What a loaded record may hold, over all feeds.
RECORD_COLUMNS = {
    "DATA_TYPE": "string", "CANCER_GROUP_SITE": "string", "YEAR": "int", "PERIOD_YEARS": "string", "SEX": "string",
    "AGE_GROUP_YEARS": "string", "STATE_OR_TERRITORY": "string", "YEARS_AFTER_DIAGNOSIS": "int", "COUNT": "bigint",
    "SURVIVAL": "double", "CI_95_LOWER_BOUND": "double", "CI_95_UPPER_BOUND": "double",
}


def load_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed feed file into the four raw tables; one status row per landing."""
    store = StarStore.fresh(spark, "raw_load")
    return RawLoader(store).load(read_table(spark, data_dir, "landing_lines")).drop("type_failures", "length_failures")


def raw_table_lengths_enforced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed feed files and tell over-long labels from failed types, per landing."""
    store = StarStore.fresh(spark, "raw_lengths")
    return RawLoader(store).load(read_table(spark, data_dir, "landing_lines")).drop("bad_records")


def load_feed_folder(spark: SparkSession, folder: str, store: StarStore) -> DataFrame:
    """Load a folder of feed files into a store's raw tables; returns every record they then hold.

    Loading the folder again reads only the files that came since, so it adds nothing else.
    """
    folder_load = FolderLoad(store, folder)
    folder_load.run()
    loader = folder_load.loader
    return union_all([as_record(loader.table(loader.raw_table(feed)), feed, ["SOURCE_FILE"]) for feed in CANCER_STAR.feeds])


def as_record(rows: DataFrame, feed: Feed, first: list[str]) -> DataFrame:
    """A feed's rows with the columns of all feeds: the columns ``first``, the feed's name, then the fields."""
    renamed = rows.withColumnRenamed(feed.type_column, "DATA_TYPE")
    return renamed.select(*first, F.lit(feed.name).alias("feed"), *[
        F.col(c) if c in renamed.columns else F.lit(None).cast(kind).alias(c) for c, kind in RECORD_COLUMNS.items()])


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed feed record that cannot be typed, with the first rule it breaks."""
    store = StarStore.fresh(spark, "quarantine")
    loader = RawLoader(store)
    loader.load(read_table(spark, data_dir, "landing_lines"))
    return loader.table(QUARANTINE)


def load_legacy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the headerless legacy files; a landing with a bad record loads nothing."""
    store = StarStore.fresh(spark, "legacy_load")
    stage = store.path("staging", "legacy")
    legacy_records(read_table(spark, data_dir, "landing_lines")).write.parquet(stage)
    records = spark.read.parquet(stage)
    loaded = landing_status(records).where(F.col("status") == "loaded").select(*LANDING)
    rows = records.join(loaded, LANDING, "left_semi").drop("landed_at", "line", "reason")
    spark.sql(f"CREATE TABLE {store.name('RAW_INCIDENCE_LEGACY')} "
              f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema.fields)}) "
              f"USING parquet LOCATION '{store.path('raw', 'legacy_incidence')}'")
    rows.select(*store.table("RAW_INCIDENCE_LEGACY").columns).write.insertInto(store.name("RAW_INCIDENCE_LEGACY"))
    return store.table("RAW_INCIDENCE_LEGACY")


def sheet_records(sheet_rows: DataFrame, layout: DataSheet) -> DataFrame:
    """Typed records of one feed's data sheets, with ``problem`` where a cell does not fit its column."""
    value = F.exists("cells", lambda c: c.isNotNull() & (c != ""))
    in_sheet = Window.partitionBy("workbook")
    body = (sheet_rows.where(F.col("sheet") == layout.sheet).withColumn("filled", value)
            .withColumn("last", F.max(F.when(F.col("filled"), F.col("row_idx"))).over(in_sheet))
            .where(F.col("filled") & (F.col("row_idx") > layout.preamble_rows + 1)
                   & (F.col("row_idx") <= F.col("last") - layout.footer_rows)))
    feed = next(f for f in CANCER_STAR.feeds if f.name == layout.feed)
    columns = feed_columns(feed)
    cells = [F.get("cells", F.lit(i)) for i in range(len(columns))]
    texts = [F.when((c != "") & (c != layout.sentinel), c) for c in cells]
    if layout.year_position:
        body = body.where(texts[layout.year_position - 1].isNotNull())
    problems = [field_problem(t, kind, limit, name) for t, (name, kind, limit) in zip(texts, columns)]
    return body.select(F.col("workbook").alias("path"), "row_idx", F.coalesce(*problems).alias("problem"),
                       *[typed_value(t, kind).alias(name) for t, (name, kind, _) in zip(texts, columns)])


def load_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load report workbooks into the typed raw tables straight from their files; one row per loaded sheet row.

    A file that cannot be read, or in which any record has a cell that does not fit, loads nothing and is
    listed in the store's table ``FAILED_WORKBOOKS``.
    """
    store = StarStore.fresh(spark, "workbook_load")
    loader, stamp = RawLoader(store), now_utc()
    files = read_table(spark, data_dir, "workbook_files")
    decoded = store.path("staging", "sheet_rows")
    decode_files(files).write.parquet(decoded)
    loaded = []
    for layout in DATA_SHEETS:
        feed = next(f for f in CANCER_STAR.feeds if f.name == layout.feed)
        staged = store.path("staging", "records", feed.name)
        sheet_records(spark.read.parquet(decoded), layout).write.parquet(staged)
        records = spark.read.parquet(staged)
        good = records.join(records.where("problem IS NOT NULL").select("path").distinct(), "path", "left_anti")
        loader.append(feed, good.select("*", F.col("path").alias("SOURCE_FILE"), F.lit(stamp).alias("LOADED_AT")), "workbooks")
        loaded.append(as_record(good, feed, ["path", "row_idx"]))
    rows = union_all(loaded)
    failed = files.select("path").join(rows.select("path").distinct(), "path", "left_anti")
    spark.sql(f"CREATE TABLE {store.name('FAILED_WORKBOOKS')} (path string) USING parquet "
              f"LOCATION '{store.path('raw', '_failed_workbooks')}'")
    failed.write.insertInto(store.name("FAILED_WORKBOOKS"))
    return rows
