"""Cell-level history of the count and survival feeds: current values and revisions.

A cell is a feed's grain without its measures.  Rows are first reduced to distinct
(cell, value) versions, so a republished cell weighs one version however often it was
loaded, and only the few versions of a cell meet in one group.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.history import CELL as HISTORY_CELL, extend_history
from starmart.operators.merge import upsert
from starmart.sources.catalog import StarStore
from starmart.sources.feeds import read_table
from starmart.operators.star import union_all

COUNT_CELL = ["DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", "AGE_GROUP_YEARS"]
SURVIVAL_CELL = ["SURVIVAL_TYPE", "CANCER_GROUP_SITE", "PERIOD_YEARS", "SEX", "YEARS_AFTER_DIAGNOSIS",
                 "AGE_GROUP_YEARS"]
SURVIVAL_MEASURES = ["SURVIVAL", "CI_95_LOWER_BOUND", "CI_95_UPPER_BOUND"]


class ConflictingVersions(ValueError):
    """Rows of one cell loaded at the same time carry different values."""


def _non_null(cols):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def latest_versions(df: DataFrame, cell: list[str], measures: list[str]) -> DataFrame:
    """Per cell: the values at the greatest LOADED_AT, that time, the number of distinct values,
    and ``conflict`` when several values share the greatest time.

    Versions are grouped by (cell, values) first; each version keeps its last load time, and
    the cell's versions are ranked by that time.  NULL values compare equal.
    """
    rows = df.where(_non_null(cell))
    versions = rows.groupBy(*cell, *measures).agg(F.max("LOADED_AT").alias("last_at"))
    ranked = versions.groupBy(*cell).agg(
        F.count("*").alias("n_versions"),
        F.max("last_at").alias("LOADED_AT"),
        F.max_by(F.struct(*measures), "last_at").alias("latest"),
        F.sort_array(F.collect_list("last_at"), asc=False).alias("times"),
    )
    conflict = (F.size("times") > 1) & (F.element_at("times", 1) == F.element_at("times", 2))
    return ranked.select(*cell, *[F.col(f"latest.{m}").alias(m) for m in measures], "LOADED_AT", "n_versions",
                         conflict.alias("conflict"))


def _current_table(spark: SparkSession, df: DataFrame, cell: list[str], label: str) -> DataFrame:
    """Stage the per-cell result, fail on conflicts, then upsert it into a cell-keyed table."""
    store = StarStore.fresh(spark, label)
    staged_path = store.path("staging", label)
    df.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    bad = staged.where("conflict").limit(1).collect()
    if bad:
        raise ConflictingVersions(f"cell loaded twice at one time with different values: {bad[0].asDict()}")
    current = staged.drop("conflict")
    name = label.upper()
    store.ensure_target(name, current.schema)
    target = store.table(name).drop("META_UPDATED_AT")
    merged = upsert(target, current, cell)
    store.replace_table(name, merged.withColumn("META_UPDATED_AT", F.current_timestamp()))
    return store.table(name).drop("META_UPDATED_AT")


def latest_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current incidence count per cell, the latest load winning; fails on same-time conflicts."""
    df = latest_versions(read_table(spark, data_dir, "incidence"), COUNT_CELL, ["COUNT"])
    return _current_table(spark, df, COUNT_CELL, "latest_cell_counts")


def survival_latest_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current survival estimate and bounds per cell, the latest load winning."""
    df = latest_versions(read_table(spark, data_dir, "survival"), SURVIVAL_CELL, SURVIVAL_MEASURES)
    return _current_table(spark, df, SURVIVAL_CELL, "survival_latest_estimates")


COUNT_FEEDS = (("incidence", "AGE_GROUP_YEARS"), ("mortality", "AGE_GROUP_YEARS"), ("incidence_territory", "STATE_OR_TERRITORY"))


def count_history(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 1)) -> DataFrame:
    """Every published version of each count with its time of validity, kept over two loads, before and after ``cutoff``."""
    store = StarStore.fresh(spark, "count_history")
    published = union_all([read_table(spark, data_dir, feed).select(
        F.lit(feed).alias("feed"), "DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", F.col(group).alias("GROUP_LABEL"), "COUNT",
        "LOADED_AT") for feed, group in COUNT_FEEDS])
    early = F.col("LOADED_AT") < F.lit(cutoff)
    for loaded in (early, ~early):
        history = extend_history(store, published.where(loaded))
    return history.select(*HISTORY_CELL, "valid_from", "valid_to", "COUNT")


def revised_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells published with more than one value across loads."""
    frames = []
    for feed, group in (("incidence", "AGE_GROUP_YEARS"), ("mortality", "AGE_GROUP_YEARS"),
                        ("incidence_territory", "STATE_OR_TERRITORY")):
        cell = ["DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", group]
        df = read_table(spark, data_dir, feed).where(_non_null(cell))
        values = df.select(*cell, "COUNT").distinct()
        cells = values.groupBy(*cell).agg(F.count("*").alias("n_values"), F.min("COUNT").alias("min_count"),
                                          F.max("COUNT").alias("max_count"))
        frames.append(cells.where(F.col("n_values") >= 2).select(
            F.lit(feed).alias("feed"), "DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX",
            F.col(group).alias("GROUP_LABEL"), "n_values", "min_count", "max_count"))
    return union_all(frames)


LATEST_CELL_COUNTS_SQL = """
WITH r AS (SELECT * FROM incidence WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL
             AND YEAR IS NOT NULL AND SEX IS NOT NULL AND AGE_GROUP_YEARS IS NOT NULL),
g AS (SELECT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, max(LOADED_AT) AS t,
        count(DISTINCT coalesce(CAST("COUNT" AS VARCHAR), '<null>')) AS n_versions
      FROM r GROUP BY DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS),
v AS (SELECT DISTINCT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, LOADED_AT, "COUNT" FROM r)
SELECT g.DATA_TYPE, g.CANCER_GROUP_SITE, g.YEAR, g.SEX, g.AGE_GROUP_YEARS, v."COUNT", g.t AS LOADED_AT, g.n_versions
FROM g JOIN v USING (DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS)
WHERE v.LOADED_AT = g.t
"""

SURVIVAL_LATEST_ESTIMATES_SQL = """
WITH r AS (SELECT * FROM survival WHERE SURVIVAL_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL
             AND PERIOD_YEARS IS NOT NULL AND SEX IS NOT NULL AND YEARS_AFTER_DIAGNOSIS IS NOT NULL
             AND AGE_GROUP_YEARS IS NOT NULL),
g AS (SELECT SURVIVAL_TYPE, CANCER_GROUP_SITE, PERIOD_YEARS, SEX, YEARS_AFTER_DIAGNOSIS, AGE_GROUP_YEARS,
        max(LOADED_AT) AS t, count(DISTINCT (SURVIVAL, CI_95_LOWER_BOUND, CI_95_UPPER_BOUND)) AS n_versions
      FROM r GROUP BY SURVIVAL_TYPE, CANCER_GROUP_SITE, PERIOD_YEARS, SEX, YEARS_AFTER_DIAGNOSIS, AGE_GROUP_YEARS),
v AS (SELECT DISTINCT SURVIVAL_TYPE, CANCER_GROUP_SITE, PERIOD_YEARS, SEX, YEARS_AFTER_DIAGNOSIS, AGE_GROUP_YEARS,
        LOADED_AT, SURVIVAL, CI_95_LOWER_BOUND, CI_95_UPPER_BOUND FROM r)
SELECT g.SURVIVAL_TYPE, g.CANCER_GROUP_SITE, g.PERIOD_YEARS, g.SEX, g.YEARS_AFTER_DIAGNOSIS, g.AGE_GROUP_YEARS,
  v.SURVIVAL, v.CI_95_LOWER_BOUND, v.CI_95_UPPER_BOUND, g.t AS LOADED_AT, g.n_versions
FROM g JOIN v USING (SURVIVAL_TYPE, CANCER_GROUP_SITE, PERIOD_YEARS, SEX, YEARS_AFTER_DIAGNOSIS, AGE_GROUP_YEARS)
WHERE v.LOADED_AT = g.t
"""

REVISED_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, {g} AS GROUP_LABEL, "
    f"count(DISTINCT coalesce(CAST(\"COUNT\" AS VARCHAR), '<null>')) AS n_values, min(\"COUNT\") AS min_count, "
    f"max(\"COUNT\") AS max_count FROM {feed} WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND "
    f"YEAR IS NOT NULL AND SEX IS NOT NULL AND {g} IS NOT NULL GROUP BY ALL HAVING n_values >= 2"
    for feed, g in (("incidence", "AGE_GROUP_YEARS"), ("mortality", "AGE_GROUP_YEARS"),
                    ("incidence_territory", "STATE_OR_TERRITORY"))
)

_PUBLISHED = " UNION ALL ".join(
    f'SELECT \'{feed}\' AS feed, DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, {group} AS GROUP_LABEL, LOADED_AT, "COUNT" FROM {feed}'
    for feed, group in COUNT_FEEDS)

COUNT_HISTORY_SQL = f"""
WITH v AS (SELECT feed, DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, GROUP_LABEL, LOADED_AT, max("COUNT") AS n FROM ({_PUBLISHED})
           WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND YEAR IS NOT NULL AND SEX IS NOT NULL
             AND GROUP_LABEL IS NOT NULL GROUP BY ALL),
s AS (SELECT * FROM v WINDOW w AS (PARTITION BY feed, DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, GROUP_LABEL ORDER BY LOADED_AT)
      QUALIFY row_number() OVER w = 1 OR n IS DISTINCT FROM lag(n) OVER w)
SELECT feed, DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, GROUP_LABEL, LOADED_AT AS valid_from,
  lead(LOADED_AT) OVER (PARTITION BY feed, DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, GROUP_LABEL ORDER BY LOADED_AT) AS valid_to,
  n AS "COUNT"
FROM s
"""
