"""What the shuffle carries when fact ids are resolved through joins."""

from datetime import datetime

from starmart.model import CANCER_STAR
from starmart.operators.star import build_dimension, build_fact, resolve_keys


def test_joined_facts_get_their_row_ids_after_the_shuffle(spark, tmp_path):
    fact = CANCER_STAR.fact("INCIDENCE")
    rows = [("Actual", f"Site {n % 3}", 2019, "Males", "0-4", n % 5, "f", datetime(2024, 1, 1)) for n in range(30)]
    feed = spark.createDataFrame(rows, CANCER_STAR.feed("incidence").raw_ddl)
    dims = {}
    for dim in CANCER_STAR.dimensions:
        if any(p.dimension == dim.name for p in (fact.separator, *fact.parts)):
            build_dimension({"incidence": feed}, dim).write.parquet(f"{tmp_path}/{dim.name}")
            dims[dim.name] = spark.read.parquet(f"{tmp_path}/{dim.name}")
    joined = resolve_keys(feed, fact, dims)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, build_fact(feed, fact).collect()))
    plan = resolve_keys(feed, fact, dims)._jdf.queryExecution().executedPlan().toString()
    assert "INCIDENCE_ID" not in plan[plan.index("Exchange hashpartitioning"):]
