"""What a merge of facts with integer keys moves and keeps."""

from datetime import datetime

from starmart.model import SURVIVAL_FACT
from starmart.operators.keyed_star import upsert_keyed

KEYS = "PERIOD_YEARS string, CANCER_GROUP_KEY int, SURVIVAL double, CI_95_LOWER_BOUND double, CI_95_UPPER_BOUND double"
FIRST, SECOND = datetime(2030, 1, 1), datetime(2030, 1, 2)


def test_keyed_merge_restamps_known_rows_and_moves_rows_once(spark):
    target = spark.createDataFrame([("a", "2013-2017", 1, 50.0, None, 60.0, FIRST), ("b", None, 1, 51.0, None, 60.0, FIRST)],
                                   f"SURVIVAL_ID string, {KEYS}, META_UPDATED_AT timestamp")
    source = spark.createDataFrame([("2013-2017", 1, 50.0, None, 60.0, SECOND), ("2013-2017", 2, 50.0, None, 60.0, SECOND)],
                                   f"{KEYS}, META_UPDATED_AT timestamp")
    merged = upsert_keyed(target, source, SURVIVAL_FACT)
    got = merged.select("PERIOD_YEARS", "CANCER_GROUP_KEY", "SURVIVAL", "META_UPDATED_AT").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("2013-2017", 1, 50.0, SECOND), ("2013-2017", 2, 50.0, SECOND), (None, 1, 51.0, FIRST)], key=repr)
    assert upsert_keyed(target, source, SURVIVAL_FACT)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
