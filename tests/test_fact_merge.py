"""What a fact merge moves and keeps."""

import time
from datetime import datetime

from pyspark.sql import functions as F

from starmart.model import CANCER_STAR, INCIDENCE_FACT
from starmart.operators.merge import audit_stamp, dealt_fact, refresh_star, upsert_fact
from starmart.operators.star import build_fact, fact_rows
from starmart.sources.catalog import StarStore

FIRST, SECOND = datetime(2030, 1, 1), datetime(2030, 1, 2)


def feed(spark, counts):
    rows = [("Actual", "Site", 2019, "Males", "0-4", n, "f", FIRST) for n in counts]
    return spark.createDataFrame(rows, CANCER_STAR.feed("incidence").raw_ddl)


def test_merge_keeps_foreign_ids_and_moves_rows_once(spark):
    known = fact_rows(feed(spark, [1, 2]), INCIDENCE_FACT).select("*", audit_stamp(FIRST))
    other = known.where("COUNT = 1").withColumn("INCIDENCE_ID", F.lit("other"))
    without = known.where("COUNT = 1").withColumn("INCIDENCE_ID", F.lit(None).cast("string"))
    target = known.unionByName(other).unionByName(without).unionByName(without)
    source = fact_rows(feed(spark, [2, 3, 3]), INCIDENCE_FACT).select("*", audit_stamp(SECOND))
    merged, row_id = upsert_fact(target, source, INCIDENCE_FACT, CANCER_STAR)
    ids = {r.COUNT: r.INCIDENCE_ID for r in fact_rows(feed(spark, [1, 2, 3]), INCIDENCE_FACT).collect()}
    got = merged.select(row_id.alias("id"), "COUNT", F.year("META_UPDATED_AT") * 100 + F.dayofmonth("META_UPDATED_AT")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (ids[1], 1, 203001), (ids[2], 2, 203002), (ids[3], 3, 203002), ("other", 1, 203001), (None, 1, 203001), (None, 1, 203001)], key=repr)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_rows_of_new_partitions_are_hashed_after_their_only_shuffle(spark):
    rows = feed(spark, [1, 2, 2, None])
    merged, row_id = dealt_fact(rows, INCIDENCE_FACT, CANCER_STAR)
    got = merged.withColumn("INCIDENCE_ID", row_id)
    expected = build_fact(rows, INCIDENCE_FACT)
    assert sorted(map(tuple, got.select(*expected.columns).collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "md5" in plan and "md5" not in plan.split("Exchange ")[1]


def test_first_and_later_merges_store_the_same_rows(spark):
    once, twice = StarStore.fresh(spark, "once"), StarStore.fresh(spark, "twice")
    ddl = CANCER_STAR.feed("survival").raw_ddl
    rows = [("Observed", "Site", period, "Males", 5, "0-4", value, None, 50.0, "f", FIRST)
            for period in ("2001-2005", " ", None) for value in (45.0, 45.0000001, 46.0, None)]
    refresh_star(once, {"survival": spark.createDataFrame(rows, ddl)}, SECOND)
    for batch, stamp in ((rows[::2], FIRST), (rows, SECOND)):
        refresh_star(twice, {"survival": spark.createDataFrame(batch, ddl)}, stamp)
    stored = [sorted(map(tuple, s.table("SURVIVAL").collect()), key=repr) for s in (once, twice)]
    assert stored[0] == stored[1] and len(stored[0]) == 9


def test_refresh_leaves_no_shuffle_files(spark):
    store, rows = StarStore.fresh(spark, "shuffles"), feed(spark, range(50))
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {name for name in files.getAllFiles().mkString(" ").split() if "shuffle_" in name}

    before = shuffles()
    refresh_star(store, {"incidence": rows}, FIRST, relations={"INCIDENCE"}, publish=False)
    for _ in range(50):
        if not (left := shuffles() - before):
            break
        time.sleep(0.1)
    assert not left
