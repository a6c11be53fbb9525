"""Properties of the star over generated feed rows with NULLs, repeats and label variants."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.model import CANCER_STAR
from starmart.operators.merge import publish_views, refresh_star
from starmart.operators.star import view_rows_from_feed
from starmart.sources.catalog import StarStore
from tests.test_keys import INCIDENCE_DDL

# Feed values made up for the tests, with the dirt the feeds carry: case, trailing space,
# hyphen for en dash, pipes and quotes in labels, NULLs.
labels = st.sampled_from(["Actual", "actual", "Actual ", None])
sites = st.sampled_from(["Lung", "Lung cancer | all", 'Skin "other"', None])
sexes = st.sampled_from(["Males", "Females", None])
ages = st.sampled_from(["00–04", "00-04", "All ages", None])
years = st.one_of(st.none(), st.integers(2015, 2021))
counts = st.one_of(st.none(), st.integers(0, 50))
rows = st.lists(st.tuples(labels, sites, years, sexes, ages, counts), min_size=1, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def with_load(rs):
    return [r + ("f", dt.datetime(2024, 1, 1)) for r in rs]


def expected_view(rs):
    return sorted({(d, c, a, s, y, n) for d, c, y, s, a, n in rs if None not in (d, c, s, a)}, key=repr)


@SETTINGS
@given(rows)
def test_view_is_distinct_records_with_labels(spark, rs):
    df = spark.createDataFrame(with_load(rs), INCIDENCE_DDL)
    got = sorted((tuple(r) for r in view_rows_from_feed(df, CANCER_STAR.view("INCIDENCE_VIEW")).collect()), key=repr)
    assert got == expected_view(rs)


@SETTINGS
@given(rows, st.integers(0, 25))
def test_two_loads_equal_one(spark, rs, cut):
    stamp = dt.datetime(2030, 1, 1)
    one = StarStore.fresh(spark, "one")
    refresh_star(one, {"incidence": spark.createDataFrame(with_load(rs), INCIDENCE_DDL)}, stamp)
    two = StarStore.fresh(spark, "two")
    for part in (rs[:cut], rs[cut:]):
        if part:
            refresh_star(two, {"incidence": spark.createDataFrame(with_load(part), INCIDENCE_DDL)}, stamp)
    for store in (one, two):
        publish_views(store)
    for rel in ("INCIDENCE", "SEX", "AGE_GROUP", "INCIDENCE_VIEW"):
        if one.table_exists(rel) or one.view_exists(rel):
            assert sorted(map(tuple, one.table(rel).collect()), key=repr) == \
                sorted(map(tuple, two.table(rel).collect()), key=repr)
    view = sorted((tuple(r) for r in two.table("INCIDENCE_VIEW").collect()), key=repr) \
        if two.view_exists("INCIDENCE_VIEW") else []
    assert view == expected_view(rs)
