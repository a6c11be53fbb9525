"""Surrogate keys: label hashes and row hashes with the data-type id as separator."""

from pyspark.sql import functions as F

from starmart.functions.keys import packed_key, unpacked_key
from starmart.model import CANCER_STAR
from starmart.operators.star import build_fact, fact_rows

INCIDENCE_DDL = ("DATA_TYPE string, CANCER_GROUP_SITE string, YEAR int, SEX string, AGE_GROUP_YEARS string, "
                 "COUNT bigint, SOURCE_FILE string, LOADED_AT timestamp")
SURVIVAL_DDL = ("SURVIVAL_TYPE string, CANCER_GROUP_SITE string, PERIOD_YEARS string, SEX string, "
                "YEARS_AFTER_DIAGNOSIS int, AGE_GROUP_YEARS string, SURVIVAL double, CI_95_LOWER_BOUND double, "
                "CI_95_UPPER_BOUND double, SOURCE_FILE string, LOADED_AT timestamp")


def test_label_hash(spark):
    df = spark.createDataFrame([("Actual",)], "label string")
    assert df.select(F.md5("label")).first()[0] == "d57ceb4533b61b9746f4fc10d958f5c5"


def test_incidence_row_ids(spark):
    # Rows made up for the test; the expected ids are the published key vectors.
    rows = [("Actual", "Lung", 2018, "Males", "60-79", 120, "f", None),
            ("Actual", "Lung", 2018, "Males", "60-79", None, "f", None)]
    df = spark.createDataFrame(rows, INCIDENCE_DDL)
    ids = {r[0] for r in fact_rows(df, CANCER_STAR.fact("INCIDENCE")).select("INCIDENCE_ID").collect()}
    assert ids == {"4cf3a1be60c67dd301e56b1a365aea7c", "e15cbf94aaf40e95ef62621ea0cb0e38"}


def test_survival_row_id(spark):
    rows = [("Observed", "Lung", "2015-2018", "Males", 5, "60-79", 65.3, 60.0, 70.25, "f", None)]
    df = spark.createDataFrame(rows, SURVIVAL_DDL)
    got = fact_rows(df, CANCER_STAR.fact("SURVIVAL")).select("SURVIVAL_ID").first()[0]
    assert got == "f5e3b7dae481e13de21f41b3d5b8ffea"


def test_swapped_null_bounds_get_different_ids(spark):
    rows = [("Observed", "Lung", "2015-2018", "Males", 5, "60-79", 45.0, None, 50.0, "f", None),
            ("Observed", "Lung", "2015-2018", "Males", 5, "60-79", 45.0, 50.0, None, "f", None)]
    df = spark.createDataFrame(rows, SURVIVAL_DDL)
    assert build_fact(df, CANCER_STAR.fact("SURVIVAL")).count() == 2


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [("Actual", f"Site {i % 7}", 2000 + i % 20, "Males", "00–04", i, "f", None) for i in range(200)]
    df = spark.createDataFrame(rows, INCIDENCE_DDL)
    fact = CANCER_STAR.fact("INCIDENCE")
    one = {tuple(r) for r in build_fact(df.coalesce(1), fact).collect()}
    many = {tuple(r) for r in build_fact(df.repartition(13), fact).collect()}
    assert one == many and len(one) == 200


def test_packed_keys_halve_digests_and_return_any_text(spark):
    digest = "00ff" * 8
    keys = [digest, digest.upper(), digest[:30], "orphan", "", "fifteen letters", "é" * 8, None]
    packed = spark.createDataFrame([(k,) for k in keys], "k string").select("k", packed_key(F.col("k")).alias("p"))
    got = packed.select("k", F.length("p").alias("size"), unpacked_key(F.col("p")).alias("back")).collect()
    assert [r.back for r in got] == keys
    assert got[0].size == 16 and all(r.size > 16 for r in got[1:-1])
