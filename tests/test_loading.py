"""The landed-file loader against a plain Python reading of the same lines."""

import csv
import io
import re
from collections import Counter

from pyspark.sql import functions as F

from starmart.plans import loading
from starmart.sources.catalog import StarStore
from starmart.sources.feeds import read_table
from starmart.sources.landing import RawLoader

LIMITS = {"incidence": "s50 s255 i s20 s50 i", "mortality": "s50 s255 i s20 s50 i",
          "incidence_territory": "s50 s255 i s20 s50 i", "survival": "s50 s255 s50 s20 i s50 d d d"}


def valid(line: str, spec: str) -> bool:
    kinds = spec.split()
    if re.sub(r'"(?:[^"]|"")*"', "Q", line).count('"'):
        return False
    fields = next(csv.reader(io.StringIO(line), delimiter="|", quotechar='"')) if line else [""]
    if len(fields) != len(kinds):
        return False
    for value, kind in zip(fields, kinds):
        if value == "":
            continue
        if kind.startswith("s") and len(value) > int(kind[1:]):
            return False
        if kind == "i" and not re.fullmatch(r"-?[0-9]+(\.0)?", value):
            return False
        if kind == "d" and not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", value):
            return False
    return True


def expected_report(rows):
    landings = {}
    for r in rows:
        feed = r.file_name.split("/")[0]
        if feed not in LIMITS or r.line_no == 1:
            continue
        n = landings.setdefault((r.file_name, r.landed_at, feed), [0, 0])
        n[0] += 1
        n[1] += 0 if valid(r.line, LIMITS[feed]) else 1
    loaded, out = set(), []
    for (name, at, feed), (n, bad) in sorted(landings.items(), key=lambda kv: kv[0][1]):
        if name in loaded:
            out.append((name, at, feed, "skipped", 0, 0))
        elif bad:
            out.append((name, at, feed, "failed", 0, bad))
        else:
            loaded.add(name)
            out.append((name, at, feed, "loaded", n, 0))
    return Counter(out)


def made_up_lines(spark):
    """Landed lines made up for the test: a bad file, the same name landed again fixed, a repeat."""
    t = [F.lit(x).cast("timestamp") for x in ("2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00")]
    header = "DATA_TYPE|CANCER_GROUP_SITE|YEAR|SEX|AGE_GROUP_YEARS|COUNT"
    rows = [
        ("incidence/a.csv.gz", 0, 1, header), ("incidence/a.csv.gz", 0, 2, "Actual|Lung|2O18|Males|00–04|1"),
        ("incidence/a.csv.gz", 1, 1, header), ("incidence/a.csv.gz", 1, 2, "Actual|Lung|2018|Males|00–04|1"),
        ("incidence/a.csv.gz", 2, 1, header), ("incidence/a.csv.gz", 2, 2, "Actual|Lung|2018|Males|00–04|1"),
        ("incidence/b.csv.gz", 0, 1, header + "\r"), ("incidence/b.csv.gz", 0, 2, 'Actual|"x|y"|2019|Males|90+|15.0'),
        ("incidence/b.csv.gz", 0, 3, 'Actual|"x|y"|2019|Males|90+|15.0'),
    ]
    df = spark.createDataFrame(rows, "file_name string, t int, line_no bigint, line string")
    when = F.when(F.col("t") == 0, t[0]).when(F.col("t") == 1, t[1]).otherwise(t[2])
    return df.select("file_name", when.alias("landed_at"), "line_no", "line")


def test_made_up_landings(spark):
    lines = made_up_lines(spark)
    got = Counter(tuple(r) for r in RawLoader(StarStore.fresh(spark, "made_up")).load(lines).select(
        "file_name", "landed_at", "feed", "status", "rows_loaded", "bad_records").collect())
    assert got == expected_report(lines.collect())
    assert {r[3] for r in got} == {"loaded", "failed", "skipped"}


def test_loader_matches_plain_python(spark, sf001):
    lines = read_table(spark, sf001, "landing_lines")
    got = Counter(tuple(r) for r in loading.load_raw_feeds(spark, sf001).select(
        "file_name", "landed_at", "feed", "status", "rows_loaded", "bad_records").collect())
    assert got == expected_report(lines.collect())


def test_second_load_adds_nothing(spark):
    store = StarStore.fresh(spark, "reload")
    loader = RawLoader(store)
    lines = made_up_lines(spark)
    loader.load(lines).collect()
    before = loader.table("INCIDENCE").count()
    second = loader.load(lines).collect()
    assert loader.table("INCIDENCE").count() == before == 3
    assert all(r.status != "loaded" for r in second)


def test_replayed_load_replaces_its_own_output(spark):
    store = StarStore.fresh(spark, "replay")
    loader = RawLoader(store)
    lines = made_up_lines(spark)
    first = sorted(tuple(r) for r in loader.load(lines, load_id="batch-1").collect())
    again = sorted(tuple(r) for r in loader.load(lines, load_id="batch-1").collect())
    assert first == again
    assert loader.table("INCIDENCE").count() == 3
    assert loader.table("QUARANTINED_LINES").count() == 1


def test_streamed_landings_equal_one_load(spark):
    import os
    from starmart.plans import streams
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    once = loading.load_raw_feeds(spark, folder).groupBy("feed").agg(
        F.sum("rows_loaded").alias("rows_loaded"), F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "failed").alias("files_failed"),
        F.count_if(F.col("status") == "skipped").alias("files_skipped"))
    streamed = streams.stream_load_landed_files(spark, folder)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, streamed.collect()))
    assert sum(r.files_failed for r in streamed.collect()) > 0
