"""Writes that touch part of a table, and inputs that hold nothing."""

from datetime import datetime

from pyspark.sql.types import IntegerType, StructType
from starmart.sources.catalog import StarStore
from starmart.sources.landing import RawLoader

LANDED = datetime(2024, 5, 1)
HEADER = "DATA_TYPE|CANCER_GROUP_SITE|YEAR|SEX|AGE_GROUP_YEARS|COUNT"


def test_a_partition_write_keeps_the_others_in_any_session(spark):
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    store = StarStore.fresh(spark, "partitions")
    store.ensure_target("FACTS", StructType().add("n", IntegerType()).add("YEAR", IntegerType()), "YEAR")
    for year, n in ((2018, 1), (2019, 2), (2019, 3)):
        rows = spark.createDataFrame([(n, year, LANDED)], "n int, YEAR int, META_UPDATED_AT timestamp")
        store.overwrite_partitions("FACTS", rows, "YEAR")
    assert sorted((r["YEAR"], r["n"]) for r in store.table("FACTS").collect()) == [(2018, 1), (2019, 3)]


def test_landings_without_records_and_numbers_with_line_breaks(spark):
    # Made-up landed files: only a header, a count followed by a carriage return, and a good one.
    lines = [("incidence/empty.csv.gz", LANDED, 1, HEADER),
             ("incidence/broken.csv.gz", LANDED, 1, HEADER), ("incidence/broken.csv.gz", LANDED, 2, "Actual|Site|2001|Males|90+|12\r"),
             ("incidence/good.csv.gz", LANDED, 1, HEADER), ("incidence/good.csv.gz", LANDED, 2, "Actual|Site|2001|Males|90+|12")]
    df = spark.createDataFrame(lines, "file_name string, landed_at timestamp, line_no long, line string")
    report = {r["file_name"].split("/")[1].split(".")[0]: (r["status"], r["rows_loaded"], r["bad_records"])
              for r in RawLoader(StarStore.fresh(spark, "few_lines")).load(df).collect()}
    assert report == {"empty": ("loaded", 0, 0), "broken": ("failed", 0, 1), "good": ("loaded", 1, 0)}
