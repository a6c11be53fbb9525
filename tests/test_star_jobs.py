"""Jobs over a few hand-written feed rows, all made up: what two loads leave in keys, dimensions and facts."""

from datetime import datetime

import pytest

from starmart.model import CANCER_STAR
from starmart.operators.merge import extend_member_keys
from starmart.plans import dashboards, legacy, loading, profiles
from starmart.sources.catalog import StarStore

EARLY, LATE = datetime(2024, 1, 1), datetime(2024, 7, 1)
LANDED = "file_name string, landed_at timestamp, line_no bigint, line string"


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Incidence: Bone and Lung before the cutoff; Lung again, Aorta and Skin after it.  The other feeds are empty."""
    folder = tmp_path_factory.mktemp("feeds")
    cells = [("Bone", EARLY), ("Lung", EARLY), ("Lung", LATE), ("Aorta", LATE), ("Skin", LATE), (None, LATE)]
    rows = [("Actual", site, 2018, "Males", "90+", 1, "made-up.csv", at) for site, at in cells]
    for feed in CANCER_STAR.feeds:
        spark.createDataFrame(rows if feed.name == "incidence" else [], feed.raw_ddl).write.parquet(f"{folder}/{feed.name}.parquet")
    return str(folder)


def test_keys_stay_when_members_are_added(spark, feeds):
    keys = {(r.dimension, r.label): r.member_key for r in legacy.lasting_member_keys(spark, feeds).collect()}
    assert [keys["CANCER_GROUP", site] for site in ("Bone", "Lung", "Aorta", "Skin")] == [1, 2, 3, 4]
    assert len(keys) == 7


def test_a_replayed_batch_adds_no_keys(spark, feeds):
    store = StarStore.fresh(spark, "replayed_keys")
    batch = {"incidence": spark.read.parquet(f"{feeds}/incidence.parquet")}
    assert extend_member_keys(store, batch).count() == extend_member_keys(store, batch).count() == 7


def test_reported_columns(spark, feeds):
    got = [tuple(r) for r in profiles.schema_report(spark, feeds).where("relation = 'incidence'").orderBy("position").collect()]
    names = ["DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", "AGE_GROUP_YEARS", "COUNT", "SOURCE_FILE", "LOADED_AT"]
    assert [(r[1], r[2]) for r in got] == list(enumerate(names, 1)) and got[2][3] == "int" and got[7][3] == "timestamp"
    targets = dashboards.ensure_targets(spark, feeds).orderBy("relation", "position").collect()
    assert len({r.relation for r in targets}) == 9
    last = {r.relation: (r.column_name, r.data_type) for r in targets}
    assert set(last.values()) == {("META_UPDATED_AT", "timestamp")}
    assert {r.column_name: r.data_type for r in targets if r.relation == "INCIDENCE"}["YEAR"] == "int"


def test_legacy_files_with_a_bad_record_load_nothing(spark, tmp_path):
    good = "Actual|Skin (C44)|1992|Persons|00–04|334|9.0|9.0|9.0|9.0|9.0|C44"
    lines = [("legacy/good.csv", EARLY, 1, good), ("legacy/good.csv", EARLY, 2, good.replace("1992", "1993")),
             ("legacy/bad.csv", EARLY, 1, good), ("legacy/bad.csv", EARLY, 2, good + "|one too many"),
             ("incidence/other.csv", EARLY, 1, good)]
    spark.createDataFrame(lines, LANDED).write.parquet(f"{tmp_path}/landing_lines.parquet")
    got = loading.load_legacy_files(spark, str(tmp_path)).collect()
    assert sorted((r.file_name, r.line_no) for r in got) == [("legacy/good.csv", 1), ("legacy/good.csv", 2)]
