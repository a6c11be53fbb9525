"""How streams tell new records from those seen before."""

from starmart.streaming.jobs import unseen


def test_unseen_records_take_one_shuffle_and_no_join(spark):
    batch = spark.createDataFrame([("m", 1), ("m", 1), ("m", None), ("i", None), ("i", 2)], "side string, n int")
    old = spark.createDataFrame([("m", None), ("i", 2), ("i", 3)], "side string, n int")
    new = unseen(batch, old, ["side", "n"])
    assert sorted(map(tuple, new.collect()), key=repr) == [("i", None), ("m", 1)]
    plan = new._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange ") == 1 and "Join" not in plan
