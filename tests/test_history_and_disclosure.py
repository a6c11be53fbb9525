"""Count history, recoverable suppressions, lasting keys and the legacy migration on made-up rows."""

import random
from datetime import datetime, timedelta

from starmart.model import INCIDENCE
from starmart.operators.history import extend_history
from starmart.operators.keyed_star import keyed_members, refresh_keyed_star
from starmart.operators.merge import open_star, refresh_star
from starmart.plans.disclosure import AGES, SEXES, recoverable
from starmart.plans.migration import MIGRATED_CELLS, migrate_legacy, stored_cells
from starmart.session import new_run_dir
from starmart.sources.catalog import StarStore

START = datetime(2030, 1, 1)
PUBLISHED = ("feed string, DATA_TYPE string, CANCER_GROUP_SITE string, YEAR int, SEX string, GROUP_LABEL string, "
             "COUNT bigint, LOADED_AT timestamp")


def published(spark, *rows):
    """Made-up publications ``(year, count, day)`` of one cell a year."""
    return spark.createDataFrame([("incidence", "Actual", "Lung", year, "Males", "90+", n, START + timedelta(days=day))
                                  for year, n, day in rows], PUBLISHED)


def test_history_is_the_same_in_one_load_or_several(spark):
    loads = [[(2018, 5, 0), (2018, None, 1), (2019, 7, 0), (None, 1, 0)], [(2018, None, 2), (2018, 5, 3), (2018, 5, 3)],
             [(2018, 4, 3), (2018, 6, 4), (2019, 8, 4), (2019, 9, 4)]]
    store, whole = StarStore.fresh(spark, "history"), StarStore.fresh(spark, "history")
    for load in [*loads, loads[-1]]:  # the last one comes twice
        got = extend_history(store, published(spark, *load))
    def spans(df):
        return sorted((r.YEAR, (r.valid_from - START).days, r.valid_to and (r.valid_to - START).days, r.COUNT) for r in df.collect())
    want = [(2018, 0, 1, 5), (2018, 1, 3, None), (2018, 3, 4, 5), (2018, 4, None, 6), (2019, 0, 4, 7), (2019, 4, None, 9)]
    assert spans(got) == want == spans(extend_history(whole, published(spark, *sum(loads, []))))


def worked_out(counts):
    """Rounds of subtraction over one site and year, cell by cell."""
    sums = [[(s, a) for s in SEXES] for a in AGES] + [[(s, a) for a in AGES] for s in SEXES]
    known, steps = {c for c, n in counts.items() if n is not None}, {}
    for step in range(1, len(counts) + 2):
        new = set()
        for cells in sums:
            unknown = [c for c in cells if c not in known]
            if len(unknown) == 1 and unknown[0] in counts:
                new.add(unknown[0])
        steps |= dict.fromkeys(new, step)
        known |= new
    return steps


def test_recoverable_cells_equal_rounds_by_hand(spark):
    chance, rows, want = random.Random(5), [], set()
    for year in range(60):
        hidden, absent = chance.choice([0.05, 0.2, 0.4]), chance.choice([0, 0, 0.03])
        counts = {(s, a): None if chance.random() < hidden else 1 for s in SEXES for a in AGES if chance.random() >= absent}
        rows += [("Actual", "Lung", year, s, a, n) for (s, a), n in counts.items()]
        want |= {(year, *cell, step) for cell, step in worked_out(counts).items()}
    rows.append(("Actual", "Lung", 0, "persons", "90+", None))
    cells = spark.createDataFrame(rows, INCIDENCE.ddl)
    assert {(r.YEAR, r.SEX, r.AGE_GROUP_YEARS, r.step) for r in recoverable(cells).collect()} == want
    assert max(step for *_, step in want) > 3


def incidence(spark, *cells):
    """Made-up incidence rows of ``(site, year, count)``."""
    return spark.createDataFrame([("Actual", site, year, "Males", "90+", n) for site, year, n in cells], INCIDENCE.ddl)


def test_keys_last_and_facts_carry_them(spark):
    store = StarStore.fresh(spark, "keyed")
    refresh_keyed_star(store, {"incidence": incidence(spark, ("Lung", 2018, 1), ("Skin", None, 2), (None, 2018, 3))}, 1)
    for _ in range(2):
        refresh_keyed_star(store, {"incidence": incidence(spark, ("Bone", 2018, 4), ("Lung", 2018, 1), ("Lung", 2019, None))}, 2)
        sites = keyed_members(store).where("dimension = 'CANCER_GROUP'").collect()
        assert {(r.member_key, r.label, r.first_run) for r in sites} == {(1, "Lung", 1), (2, "Skin", 1), (3, "Bone", 2)}
        facts = store.table("INCIDENCE").collect()
        assert sorted((r.CANCER_GROUP_KEY, r.YEAR or 0, r.COUNT or 0) for r in facts) == [(1, 2018, 1), (1, 2019, 0), (2, 0, 2), (3, 2018, 4)]


def test_migrating_again_changes_nothing(spark):
    store = open_star(spark, new_run_dir(spark, "migrated"))
    refresh_star(store, {"incidence": incidence(spark, ("Lung", 2018, None))})
    legacy = spark.createDataFrame(
        [("Actual", "Lung", 2018, "Males", "90+", 5), ("Actual", "Eye", 1982, "Males", "90+", 2), ("Actual", "Eye", 1982, "Males", "90+", 3),
         ("Actual", None, 1982, "Males", "90+", 3)], "DataType string, CancerGroupSite string, Year int, Sex string, AgeGroup string, Count bigint")
    for _ in range(2):
        migrate_legacy(store, legacy)
        assert {(r.CANCER_GROUP_SITE, r.YEAR, r.COUNT) for r in stored_cells(store).collect()} == {("Lung", 2018, None), ("Eye", 1982, 3)}
        assert store.table(MIGRATED_CELLS).count() == 1 and store.table("INCIDENCE").count() == 2
