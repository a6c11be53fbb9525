"""Stars kept in a storage folder: found again by a new process, repaired by year, cleaned; and folders of feed files."""

import gzip
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.model import INCIDENCE, INCIDENCE_FACT, STORED_RELATIONS, SURVIVAL
from starmart.operators.merge import open_star, rebuild_fact, refresh_star
from starmart.operators.star import sort_members
from starmart.plans.legacy import keep_cancer_stats
from starmart.plans.loading import load_feed_folder
from starmart.session import new_run_dir
from starmart.sources import storage
from starmart.sources.catalog import StarStore
from starmart.sources.landing import RawLoader, landed_folder
from starmart.streaming.jobs import FolderLoad
from starmart.streaming.raw import RawFeeds

FIRST, SECOND = datetime(2030, 1, 1), datetime(2030, 1, 2)
HEADER = "DATA_TYPE|CANCER_GROUP_SITE|YEAR|SEX|AGE_GROUP_YEARS|COUNT"


def incidence(spark, *cells):
    """Made-up incidence rows of ``(site, year, count)``."""
    rows = [("Actual", site, year, "Males", "90+", n, "made-up.csv", FIRST) for site, year, n in cells]
    return spark.createDataFrame(rows, INCIDENCE.raw_ddl)


def forget(store):
    """Drop the catalog's knowledge of a store, as when its process ends; the files stay."""
    for database in store.databases():
        store.spark.sql(f"DROP DATABASE `{database}` CASCADE")


def contents(store):
    return {r: sorted(map(str, store.table(r).drop("META_UPDATED_AT").collect())) for r in STORED_RELATIONS}


def test_a_half_written_version_is_passed_over(spark):
    store = StarStore.fresh(spark, "half_written")
    refresh_star(store, {"incidence": incidence(spark, ("Lung", 2018, 1))})
    store.table("SEX").limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        store.path("tables", "SEX", "v00000009"))
    forget(store)
    again = open_star(spark, store.root)
    assert again.table("SEX").count() == 1
    refresh_star(again, {"incidence": incidence(spark, ("Lung", 2019, 1))})
    assert again.table("SEX").count() == 1


def test_rebuilt_years_leave_the_others_alone(spark):
    store = StarStore.fresh(spark, "rebuilt")
    feed = incidence(spark, ("Lung", 2018, 1), ("Lung", None, 2), ("Lung", 2019, 3), ("Skin", 2020, 4))
    refresh_star(store, {"incidence": feed.unionByName(incidence(spark, ("Lung", 2021, 5)))}, FIRST)
    store.clear_partition("INCIDENCE", "YEAR", 2019)
    assert store.table("INCIDENCE").count() == 4
    for _ in range(2):
        rebuild_fact(store, INCIDENCE_FACT, feed, 2019, SECOND)
        got = {r.YEAR: (r.COUNT, r.META_UPDATED_AT) for r in store.table("INCIDENCE").collect()}
        assert got == {2018: (1, FIRST), None: (2, FIRST), 2019: (3, SECOND), 2020: (4, SECOND)}


def test_cleaning_removes_only_what_was_replaced(spark):
    store = StarStore.fresh(spark, "cleaned")
    for site in ("Lung", "Skin"):
        refresh_star(store, {"incidence": incidence(spark, (site, 2018, 1))})
    view = store.table("INCIDENCE_VIEW").count()
    removed = dict(store.clean())
    assert "tables/SEX/v00000001" in removed and all(removed.values())
    assert storage.subfolders(spark, store.path("tables", "SEX")) == ["v00000002"]
    assert store.table("INCIDENCE_VIEW").count() == view == 2 and store.clean() == []


def test_raw_tables_reject_labels_longer_than_declared(spark):
    store = StarStore.fresh(spark, "lengths")
    loader = RawLoader(store)
    table = loader.raw_table(INCIDENCE)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        incidence(spark, ("x" * 256, 2018, 1)).write.insertInto(loader.store.name(table))


def test_over_long_labels_are_told_from_failed_types(spark):
    lines = [HEADER, f"Actual|Lung|2018|{'x' * 21}|90+|1", f"Actual|Lung|2O18|{'x' * 21}|90+|1", "Actual|Lung", "a|b|1|c|d|x"]
    df = spark.createDataFrame([("incidence/a.csv", FIRST, i, line) for i, line in enumerate(lines, 1)],
                               "file_name string, landed_at timestamp, line_no bigint, line string")
    row = RawLoader(StarStore.fresh(spark, "failures")).load(df).first()
    assert (row.status, row.bad_records, row.type_failures, row.length_failures) == ("failed", 4, 3, 2)


def test_folder_of_feed_files(spark, tmp_path):
    """Made-up files: good ones with a repeat and odd names, one with only a header, one with a bad record."""
    (tmp_path / "incidence").mkdir()
    good = [HEADER, 'Actual|"a|b"|2018|Males|90+|1', 'Actual|"a|b"|2018|Males|90+|1', "|||||"]
    for name, lines in {"a+b c%.csv.gz": good, "header.csv.gz": [HEADER], "bad.csv.gz": [HEADER, ""]}.items():
        (tmp_path / "incidence" / name).write_bytes(gzip.compress("".join(f"{x}\n" for x in lines).encode()))
    store = StarStore.fresh(spark, "folder")
    name = "incidence/a+b c%.csv.gz"
    for _ in range(2):
        got = load_feed_folder(spark, str(tmp_path), store).collect()
        assert sorted((r.SOURCE_FILE, r.feed, r.CANCER_GROUP_SITE or "", r.COUNT or 0) for r in got) == [
            (name, "incidence", "", 0), (name, "incidence", "a|b", 1), (name, "incidence", "a|b", 1)]


def test_a_second_run_over_a_folder_opens_only_new_files(spark, tmp_path):
    """Made-up files; the second one is older than the first, but comes later."""
    (tmp_path / "incidence").mkdir()
    store = StarStore.fresh(spark, "new_files")
    for run, name in enumerate(("first.csv", "second.csv")):
        path = tmp_path / "incidence" / name
        path.write_text(f"{HEADER}\nActual|Lung|{2018 + run}|Males|90+|1\n")
        os.utime(path, (1_600_000_000 - run * 10**8,) * 2)
        load = FolderLoad(store, str(tmp_path))
        load.run()
        load.run()
    read = {(r.batch_id, r.file_name, r.status) for r in load.reports().collect()}
    assert read == {(0, "incidence/first.csv", "loaded"), (1, "incidence/second.csv", "loaded")}
    assert load.loader.table("INCIDENCE").count() == 2


def test_blank_and_missing_periods_stay_apart(spark):
    """Made-up survival rows that differ only in a null, blank or given period, merged one after the other."""
    store = StarStore.fresh(spark, "periods")
    for period in (None, "", "2013–2017", None):
        row = ("Observed", "Lung", period, "Males", 5, "85+", 50.0, None, None, "made-up.csv", FIRST)
        refresh_star(store, {"survival": spark.createDataFrame([row], SURVIVAL.raw_ddl)})
    for rows in (store.table("SURVIVAL"), store.table("SURVIVAL_VIEW")):
        assert sorted(map(repr, (r.PERIOD_YEARS for r in rows.collect()))) == ["''", "'2013–2017'", "None"]
    forget(store)
    assert open_star(spark, store.root).table("SURVIVAL").where("PERIOD_YEARS = ''").count() == 1


def test_kept_views_are_found_by_a_new_process(spark):
    """Made-up mortality and incidence rows of one cell; more come after the store is opened again."""
    store = open_star(spark, new_run_dir(spark, "kept_views"))
    for feed in ("incidence", "mortality"):
        RawFeeds(store).append(feed, incidence(spark, ("Lung", 2018, 1)))
    keep_cancer_stats(store)
    store.publish_view("SHORT_LIVED", "SELECT 1 AS one", keep=True)
    store.drop_view("SHORT_LIVED")
    forget(store)
    again = open_star(spark, store.root)
    assert [tuple(r)[-2:] for r in again.table("CANCER_STATS_VIEW").collect()] == [(1, 1)]
    assert not again.view_exists("SHORT_LIVED") and list(again.kept_views()) == ["CANCER_STATS_VIEW"]


def test_members_in_reading_order(spark):
    labels = ["rf", "Re", "ré", "re", "r e", "Zoo", "apple", "Ärzte"]
    rows = sort_members(spark.createDataFrame([("D", x) for x in labels], "dimension string, label string")).orderBy("position")
    assert [r.label for r in rows.collect()] == ["apple", "Ärzte", "r e", "re", "Re", "ré", "rf", "Zoo"]


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    (tmp_path / "incidence").mkdir()
    (tmp_path / "incidence" / "plain.csv").write_text("".join(f"line {i}\n" for i in range(1, 2001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = landed_folder(spark, str(tmp_path), f"{StarStore.fresh(spark, 'split').root}/lines")
        assert lines.where(F.concat(F.lit("line "), "line_no") != F.col("line")).count() == 0 and lines.count() == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
