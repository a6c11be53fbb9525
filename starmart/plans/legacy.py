"""The earlier model: rank-keyed composite dimensions, integer member keys and the
mortality-incidence drill-across over the raw feeds.

Rank keys are computed over the full member set, so adding a member renumbers the ones
after it; they suit full rebuilds, while incremental refreshes use the hash keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import CANCER_STAR
from starmart.operators.keyed_star import keyed_members, refresh_keyed_star
from starmart.operators.merge import extend_member_keys
from starmart.operators.rank import dense_rank_key, grouped_index
from starmart.operators.star import join_with_suffix, labels_by_dimension, union_all, union_distinct
from starmart.sources.catalog import StarStore
from starmart.sources.feeds import read_feeds, read_table
from starmart.sources.landing import RawLoader

RECORD = ["DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", "AGE_GROUP_YEARS", "COUNT"]
CELL = ["YEAR", "SEX", "AGE_GROUP_YEARS", "CANCER_GROUP_SITE"]


def _insert_legacy(spark: SparkSession, label: str, table: str, rows: DataFrame) -> DataFrame:
    """Create the legacy table in a new store, insert ``rows`` by column name and read it back."""
    store = StarStore.fresh(spark, label)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE {store.name(table)} ({cols}) USING parquet LOCATION '{store.path('tables', table)}'")
    rows.select(*spark.table(store.name(table)).columns).write.insertInto(store.name(table))
    return store.table(table)


def dim_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (sex, age group) pair of three feeds, NULLs included, with a dense rank key."""
    feeds = read_feeds(spark, data_dir, names=("incidence", "mortality", "survival"))
    pairs = union_distinct([df.select(F.col("SEX").alias("Sex"), F.col("AGE_GROUP_YEARS").alias("AgeGroup"))
                            for df in feeds.values()])
    ranked = dense_rank_key(pairs, ["Sex", "AgeGroup"], "DemographicKey")
    return _insert_legacy(spark, "demographic", "DemographicDim", ranked)


def dim_cancer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (site, ICD-10 code list) pair of the legacy feed with a dense rank key."""
    legacy = read_table(spark, data_dir, "legacy_incidence")
    ranked = dense_rank_key(legacy, ["CancerGroupSite", "ICD10Codes"], "CancerTypeKey")
    return _insert_legacy(spark, "cancer_type", "CancerTypeDim", ranked)


def row_number_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the five dimensions numbered 1..n in label order, NULL last."""
    feeds = read_feeds(spark, data_dir)
    members = labels_by_dimension(feeds, CANCER_STAR.dimensions).distinct()
    return grouped_index(members, "dimension", [F.col("label").asc_nulls_last()], "member_key").select(
        "dimension", "member_key", "label")


def lasting_member_keys(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 1)) -> DataFrame:
    """Integer keys of all dimension members after two loads, those before ``cutoff`` and the rest.

    Unlike the numbers of ``row_number_dimensions``, a member's key stays when others are added.
    """
    store, feeds = StarStore.fresh(spark, "member_keys"), read_feeds(spark, data_dir)
    early = F.col("LOADED_AT") < F.lit(cutoff)
    for loaded in (early, ~early):
        keys = extend_member_keys(store, {name: rows.where(loaded) for name, rows in feeds.items()})
    return keys.select("dimension", "member_key", "label")


def integer_key_star(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 1)) -> DataFrame:
    """Members of a star with lasting integer keys after two runs, with the run that gave each key."""
    store, feeds = StarStore.fresh(spark, "keyed_star"), read_feeds(spark, data_dir)
    early = F.col("LOADED_AT") < F.lit(cutoff)
    for run, loaded in enumerate((early, ~early), 1):
        refresh_keyed_star(store, {name: rows.where(loaded) for name, rows in feeds.items()}, run)
    return keyed_members(store)


def cancer_stats(mortality: DataFrame, incidence: DataFrame) -> DataFrame:
    """Pair each distinct mortality record with every distinct incidence record of its cell.

    DATA_TYPE is not compared, so a cell with several data types or revised counts yields
    every pairing; NULL cell values never match.
    """
    m = mortality.select(*RECORD).distinct()
    i = incidence.select(*RECORD).distinct()
    pairs = join_with_suffix(m, i, CELL, "_INCIDENCE")
    return pairs.select(*CELL, F.col("COUNT").alias("COUNT_MORTALITY"), F.col("COUNT_INCIDENCE"))


def view_cancer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drill-across, published as the temporary view CANCER_STATS_VIEW."""
    feeds = read_feeds(spark, data_dir, names=("incidence", "mortality"))
    cancer_stats(feeds["mortality"], feeds["incidence"]).createOrReplaceTempView("CANCER_STATS_VIEW")
    return spark.table("CANCER_STATS_VIEW")


DEMOGRAPHIC_DIMENSION_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY Sex ASC NULLS LAST, AgeGroup ASC NULLS LAST) AS INT) AS DemographicKey,
  Sex, AgeGroup
FROM (SELECT SEX AS Sex, AGE_GROUP_YEARS AS AgeGroup FROM incidence
      UNION SELECT SEX, AGE_GROUP_YEARS FROM mortality UNION SELECT SEX, AGE_GROUP_YEARS FROM survival)
"""

CANCER_TYPE_DIMENSION_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY CancerGroupSite ASC NULLS LAST, ICD10Codes ASC NULLS LAST) AS INT)
  AS CancerTypeKey, CancerGroupSite, ICD10Codes
FROM (SELECT DISTINCT CancerGroupSite, ICD10Codes FROM legacy_incidence)
"""

ROW_NUMBER_DIMENSIONS_SQL = """
WITH src AS (
  SELECT 'DATA_TYPE' AS dimension, DATA_TYPE AS label FROM incidence
  UNION SELECT 'DATA_TYPE', DATA_TYPE FROM mortality UNION SELECT 'DATA_TYPE', SURVIVAL_TYPE FROM survival
  UNION SELECT 'DATA_TYPE', DATA_TYPE FROM incidence_territory
  UNION SELECT 'CANCER_GROUP', CANCER_GROUP_SITE FROM incidence UNION SELECT 'CANCER_GROUP', CANCER_GROUP_SITE FROM mortality
  UNION SELECT 'CANCER_GROUP', CANCER_GROUP_SITE FROM survival
  UNION SELECT 'CANCER_GROUP', CANCER_GROUP_SITE FROM incidence_territory
  UNION SELECT 'SEX', SEX FROM incidence UNION SELECT 'SEX', SEX FROM mortality UNION SELECT 'SEX', SEX FROM survival
  UNION SELECT 'SEX', SEX FROM incidence_territory
  UNION SELECT 'AGE_GROUP', AGE_GROUP_YEARS FROM incidence UNION SELECT 'AGE_GROUP', AGE_GROUP_YEARS FROM mortality
  UNION SELECT 'AGE_GROUP', AGE_GROUP_YEARS FROM survival
  UNION SELECT 'STATE_TERRITORY', STATE_OR_TERRITORY FROM incidence_territory)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY label ASC NULLS LAST) AS INT) AS member_key,
  label
FROM src
"""

_LABELLED_LOADS = " UNION ALL ".join(
    f"SELECT '{d.name}' AS dimension, {column} AS label, LOADED_AT FROM {feed}" for d in CANCER_STAR.dimensions for feed, column in d.sources)

INTEGER_KEY_STAR_SQL = f"""
WITH members AS (
  SELECT dimension, label, min(LOADED_AT) >= TIMESTAMP '2024-06-01' AS late
  FROM ({_LABELLED_LOADS}) WHERE label IS NOT NULL GROUP BY dimension, label)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY late, label) AS INT) AS member_key, label,
  CAST(late AS INT) + 1 AS first_run
FROM members
"""

LASTING_MEMBER_KEYS_SQL = f"SELECT dimension, member_key, label FROM ({INTEGER_KEY_STAR_SQL})"

CANCER_STATS_VIEW_SQL = """
WITH m AS (SELECT DISTINCT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, "COUNT" FROM mortality),
i AS (SELECT DISTINCT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, "COUNT" FROM incidence)
SELECT m.YEAR, m.SEX, m.AGE_GROUP_YEARS, m.CANCER_GROUP_SITE, m."COUNT" AS COUNT_MORTALITY,
  i."COUNT" AS COUNT_INCIDENCE
FROM m JOIN i ON m.YEAR = i.YEAR AND m.SEX = i.SEX AND m.AGE_GROUP_YEARS = i.AGE_GROUP_YEARS
  AND m.CANCER_GROUP_SITE = i.CANCER_GROUP_SITE
"""


def _stats_query(mortality: str, incidence: str) -> str:
    """SQL of the drill-across over two tables."""
    sides = [f"(SELECT DISTINCT {', '.join(f'`{c}`' for c in RECORD)} FROM {table})" for table in (mortality, incidence)]
    return (f"SELECT {', '.join(CELL)}, m.`COUNT` AS COUNT_MORTALITY, i.`COUNT` AS COUNT_INCIDENCE "
            f"FROM {sides[0]} m JOIN {sides[1]} i USING ({', '.join(CELL)})")


def keep_cancer_stats(store: StarStore) -> None:
    """Publish CANCER_STATS_VIEW over the store's raw tables and keep it: whoever opens the star later can query it."""
    loader = RawLoader(store)
    mortality, incidence = (loader.store.name(loader.raw_table(store.star.feed(f))) for f in ("mortality", "incidence"))
    store.publish_view("CANCER_STATS_VIEW", _stats_query(mortality, incidence), keep=True)


def publish_cancer_stats_view(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 1)) -> DataFrame:
    """Publish the drill-across as a stored view, append later rows to its tables, and count its pairs by year.

    The view belongs to its store's database, so another store's view of that name stays as it is.
    """
    store = StarStore.fresh(spark, "stats_view")
    feeds = {name.upper(): read_table(spark, data_dir, name) for name in ("incidence", "mortality")}
    early = F.col("LOADED_AT") < F.lit(cutoff)
    for name, rows in feeds.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {store.name(name)} ({columns}) USING parquet LOCATION '{store.path('raw', name)}'")
        rows.where(early).write.insertInto(store.name(name))
    store.publish_view("CANCER_STATS_VIEW", _stats_query(store.name("MORTALITY"), store.name("INCIDENCE")))
    view = store.table("CANCER_STATS_VIEW")
    before = view.groupBy("YEAR").agg(F.count("*").alias("pairs_before")).checkpoint()
    for name, rows in feeds.items():
        rows.where(~early).write.insertInto(store.name(name))
    after = store.table("CANCER_STATS_VIEW").groupBy("YEAR").agg(F.count("*").alias("pairs_after"))
    return after.join(before, "YEAR", "left").select(
        "YEAR", F.coalesce("pairs_before", F.lit(0)).alias("pairs_before"), "pairs_after")


_PAIRS_SQL = """SELECT YEAR, count(*) AS n
  FROM (SELECT DISTINCT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, "COUNT" FROM mortality WHERE {when}) m
  JOIN (SELECT DISTINCT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, "COUNT" FROM incidence WHERE {when}) i
  USING (YEAR, SEX, AGE_GROUP_YEARS, CANCER_GROUP_SITE) GROUP BY YEAR"""

PUBLISHED_CANCER_STATS_SQL = f"""
WITH b AS ({_PAIRS_SQL.format(when="LOADED_AT < TIMESTAMP '2024-06-01'")}), a AS ({_PAIRS_SQL.format(when="true")})
SELECT YEAR, coalesce(b.n, 0) AS pairs_before, a.n AS pairs_after FROM a LEFT JOIN b USING (YEAR)
"""
