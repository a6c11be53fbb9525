"""Edge cases of the star pipeline on small frames built by the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.functions.fields import parse_record
from starmart.functions.labels import fold_label, normalize_header
from starmart.model import CANCER_STAR
from starmart.operators.merge import publish_views, refresh_star
from starmart.operators.rank import dense_rank_key, grouped_index
from starmart.plans.dashboards import constraint_rules
from starmart.plans.legacy import cancer_stats
from starmart.plans.profiles import split_side
from starmart.plans.workbooks import WRITE_OPTIONS
from starmart.sources.catalog import StarStore
from starmart.sources.landing import feed_columns
from starmart.streaming.jobs import CancerStatsJob
from starmart.streaming.raw import RawFeeds
from tests.test_keys import INCIDENCE_DDL

# A statistics row made up for the tests.
BASE = ("Actual", "Lung", 2018, "Males", "60-79", 120, "incidence/a.csv.gz", dt.datetime(2024, 1, 1))
STAMPS = (dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 2))


def incidence(spark, *rows):
    return spark.createDataFrame(list(rows), INCIDENCE_DDL)


def with_count(row, count):
    return row[:5] + (count,) + row[6:]


def test_null_measure_merged_twice_is_one_row(spark):
    store = StarStore.fresh(spark, "null_measure")
    batch = {"incidence": incidence(spark, with_count(BASE, None))}
    refresh_star(store, batch, STAMPS[0])
    refresh_star(store, batch, STAMPS[1])
    rows = store.table("INCIDENCE").collect()
    assert len(rows) == 1 and rows[0].INCIDENCE_ID == "e15cbf94aaf40e95ef62621ea0cb0e38"
    assert rows[0].META_UPDATED_AT == STAMPS[1]


def test_revised_measure_adds_a_row_and_repeats_collapse(spark):
    store = StarStore.fresh(spark, "revision")
    refresh_star(store, {"incidence": incidence(spark, BASE, BASE)}, STAMPS[0])
    assert store.table("INCIDENCE").count() == 1
    refresh_star(store, {"incidence": incidence(spark, with_count(BASE, 121))}, STAMPS[1])
    assert sorted(r.COUNT for r in store.table("INCIDENCE").collect()) == [120, 121]


def test_null_label_drops_the_fact_row_and_stores_no_member(spark):
    store = StarStore.fresh(spark, "null_label")
    refresh_star(store, {"incidence": incidence(spark, BASE[:3] + (None,) + BASE[4:])}, STAMPS[0])
    assert store.table("INCIDENCE").count() == 0
    assert store.table("SEX").where(F.col("SEX_TYPE").isNull()).count() == 0


def test_late_row_rewrites_only_its_partition(spark):
    store = StarStore.fresh(spark, "late_row")
    later = BASE[:2] + (2021,) + BASE[3:]
    refresh_star(store, {"incidence": incidence(spark, later)}, STAMPS[0])
    files_2021 = {f for f in store.table("INCIDENCE").inputFiles() if "YEAR=2021" in f}
    refresh_star(store, {"incidence": incidence(spark, BASE[:2] + (2016,) + BASE[3:])}, STAMPS[1])
    after = store.table("INCIDENCE").inputFiles()
    assert files_2021 == {f for f in after if "YEAR=2021" in f}
    assert store.table("INCIDENCE").count() == 2


def test_null_year_is_its_own_partition(spark):
    store = StarStore.fresh(spark, "nullyear")
    refresh_star(store, {"incidence": incidence(spark, BASE[:2] + (None,) + BASE[3:])}, STAMPS[0])
    refresh_star(store, {"incidence": incidence(spark, BASE[:2] + (None,) + BASE[3:])}, STAMPS[1])
    rows = store.table("INCIDENCE").collect()
    assert len(rows) == 1 and rows[0].YEAR is None


def test_split_side(spark):
    df = spark.createDataFrame([(2018,), (2019,), (None,)], "YEAR int")
    assert [r[0] for r in df.select(split_side()).collect()] == ["history", "increment", "neither"]


def test_field_typing(spark):
    cols = feed_columns(CANCER_STAR.feed("incidence"))
    values, reason = parse_record(F.col("line"), cols)
    # Landed lines made up for the test, some deliberately malformed.
    lines = ["Actual|a. .b|2018|Males|60-79|12.0", "Actual|Lung|2018|Males|60-79|n.p.",
             "Actual|Lung|2O18|Males|60-79|5", "Actual|Lung|2018|Males|60-79", 'Actual|"a|""b"""|2018|Males|x|1',
             "Actual|Lung|2018|Males|60-79|12.5", "Actual||2018|Males|60-79|"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(*values, reason.alias("r")).collect()
    assert rows[0].COUNT == 12 and rows[0].CANCER_GROUP_SITE == "a. .b" and rows[0].r is None
    assert rows[1].r and rows[2].r and rows[3].r and rows[5].r
    assert rows[4].CANCER_GROUP_SITE == 'a|"b"' and rows[4].r is None
    assert rows[6].CANCER_GROUP_SITE is None and rows[6].COUNT is None and rows[6].r is None


def test_rank_keys_put_null_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("a",)], "label string")
    keys = {r.label: r.k for r in dense_rank_key(df, ["label"], "k").collect()}
    assert keys == {"b": 3, None: 4, "B": 1, "a": 2}
    grouped = grouped_index(df.withColumn("d", F.lit("X")), "d", [F.col("label").asc_nulls_last()], "k")
    assert {r.label: r.k for r in grouped.collect()} == keys


def test_drill_across_ignores_data_type(spark):
    rows = [BASE, ("Projections",) + BASE[1:]]
    pairs = cancer_stats(incidence(spark, *rows), incidence(spark, *rows))
    assert pairs.count() == 4


def test_publish_and_drop_views_are_repeatable(spark):
    store = StarStore.fresh(spark, "views")
    refresh_star(store, {"incidence": incidence(spark, BASE)}, STAMPS[0], publish=False)
    assert publish_views(store) == ["INCIDENCE_VIEW"]
    assert publish_views(store) == ["INCIDENCE_VIEW"]
    assert store.table("INCIDENCE_VIEW").collect()[0].SEX_TYPE == "Males"
    store.drop_view("INCIDENCE_VIEW")
    store.drop_view("INCIDENCE_VIEW")
    assert not store.view_exists("INCIDENCE_VIEW")


def test_header_names(spark):
    names = ["Cancer group/site", "Age group  (years)", "95% CI lower bound", "__a  b__", "Sex "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(normalize_header(F.col("n"))).collect()] == [
        "CANCER_GROUP_SITE", "AGE_GROUP_YEARS", "95_CI_LOWER_BOUND", "A_B", "SEX"]


def test_fold_label(spark):
    df = spark.createDataFrame([(" All ages ",), ("10-14",), ("10–14 ",)], "n string")
    assert [r[0] for r in df.select(fold_label(F.col("n"))).collect()] == ["all ages", "10-14", "10-14"]


def test_delimited_round_trip(spark, tmp_path):
    labels = ["pipe | inside", 'a "quote"', "en–dash", "trailing ", " leading", None]
    df = spark.createDataFrame([(x, i) for i, x in enumerate(labels)], "LABEL string, N int")
    out = os.path.join(str(tmp_path), "out")
    df.write.options(**WRITE_OPTIONS).csv(out)
    back = spark.read.schema("LABEL string, N int").options(**WRITE_OPTIONS).csv(out)
    assert sorted(back.collect(), key=lambda r: r.N) == sorted(df.collect(), key=lambda r: r.N)


def test_constraint_rules_count_each_violation(spark):
    store = StarStore.fresh(spark, "constraints")
    refresh_star(store, {"incidence": incidence(spark, BASE)}, STAMPS[0])
    sex = store.table("SEX")
    extra = spark.createDataFrame([("x", None, STAMPS[0])], sex.schema)
    store.replace_table("SEX", sex.unionByName(sex).unionByName(extra))
    fact = store.table("INCIDENCE")
    orphan = fact.withColumn("SEX_ID", F.lit("orphan")).withColumn("INCIDENCE_ID", F.lit("o"))
    store.overwrite_partitions("INCIDENCE", fact.unionByName(orphan))
    for name in ("MORTALITY", "SURVIVAL", "INCIDENCE_TERRITORY", "STATE_TERRITORY"):
        assert not store.table_exists(name)
    got = {}
    for df in constraint_rules_available(store):
        for r in df.collect():
            got[(r.relation, r.rule)] = r.v
    assert got[("SEX", "pk_unique")] == 1
    assert got[("SEX", "label_not_null")] == 1
    assert got[("INCIDENCE", "fk_SEX_ID")] == 1
    assert got[("INCIDENCE", "pk_unique")] == 0


def constraint_rules_available(store):
    """The constraint rules of the tables this small star has."""
    from starmart.model import STORED_RELATIONS
    missing = [r for r in STORED_RELATIONS if not store.table_exists(r)]
    for rel in missing:
        from starmart.plans.dashboards import target_schema
        schema = target_schema(rel, {f.name: store.spark.createDataFrame([], f.raw_ddl).schema
                                     for f in CANCER_STAR.feeds})
        part = CANCER_STAR.fact(rel).partition_column if rel in {f.name for f in CANCER_STAR.facts} else None
        store.ensure_target(rel, schema, part)
    return constraint_rules(store)


def test_drill_across_pair_emitted_once_in_later_batch(spark):
    store = StarStore.fresh(spark, "pairs")
    raw = RawFeeds(store)
    raw.append("mortality", incidence(spark, with_count(BASE, 3)))
    CancerStatsJob(raw).run()
    assert CancerStatsJob(raw).pairs().count() == 0
    raw.append("incidence", incidence(spark, BASE))
    CancerStatsJob(raw).run()
    pairs = spark.read.parquet(CancerStatsJob(raw).pairs_dir)
    assert [(r.batch_id, r.COUNT_MORTALITY, r.COUNT_INCIDENCE) for r in pairs.collect()] == [(1, 3, 120)]
    CancerStatsJob(raw).run()
    assert CancerStatsJob(raw).pairs().count() == 1


def test_revision_alerts_survive_a_replayed_batch(spark):
    from starmart.streaming.jobs import RevisionAlertsJob
    store = StarStore.fresh(spark, "revisions")
    raw = RawFeeds(store)
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    raw.append("incidence", incidence(spark, BASE[:7] + (t1,), BASE[:7] + (t1,)))
    RevisionAlertsJob(raw).run()
    second = incidence(spark, with_count(BASE, 130)[:7] + (t2,))
    raw.append("incidence", second)
    job = RevisionAlertsJob(raw)
    job.run()
    alerts = [(r.previous_count, r.new_count) for r in job.alerts().collect()]
    assert alerts == [(120, 130)]
    state_before = sorted(tuple(r) for r in job._state(spark).collect())
    job._body(second, 1)
    assert [(r.previous_count, r.new_count) for r in job.alerts().collect()] == [(120, 130)]
    assert sorted(tuple(r) for r in job._state(spark).collect()) == state_before


def test_revision_conflict_fails(spark):
    from starmart.streaming.jobs import RevisionAlertsJob
    store = StarStore.fresh(spark, "conflict")
    raw = RawFeeds(store)
    raw.append("incidence", incidence(spark, BASE, with_count(BASE, 1)))
    with pytest.raises(Exception, match="different counts"):
        RevisionAlertsJob(raw).run()
