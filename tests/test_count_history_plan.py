"""How often rows are moved while count versions are found."""

from datetime import datetime

from starmart.operators.history import CELL, versions


def test_versions_move_rows_once(spark):
    cell = ("incidence", "Actual", "Site", 2019, "Males", "0-4")
    loads = [(*cell, n, datetime(2024, 1, day)) for day, n in ((1, 5), (2, 5), (3, 6))]
    published = spark.createDataFrame(loads, "feed string, DATA_TYPE string, CANCER_GROUP_SITE string, YEAR int, SEX string, "
                                             "GROUP_LABEL string, COUNT bigint, LOADED_AT timestamp")
    found = versions(published)
    assert found.columns[:6] == CELL and [r.COUNT for r in found.orderBy("valid_from").collect()] == [5, 6]
    assert versions(published)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
