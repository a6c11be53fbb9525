"""Queries that build the star: the five dimensions, the four facts and the dashboard views.

Each query reads the raw feeds of a data folder, writes the star tables it needs into a new
store below the shared root and returns what it stored (audit column left out).  The SQL
constants state the same results over the raw feeds for DuckDB, as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CANCER_STAR, View
from starmart.operators.merge import AUDIT_COLUMN, publish_views, refresh_star
from starmart.operators.star import fact_columns, labels_by_dimension, resolve_keys, sort_members
from starmart.sources.catalog import StarStore
from starmart.sources.feeds import read_feeds


def build_star(spark: SparkSession, data_dir: str, label: str, relations: set[str] | None = None,
               publish: bool = True) -> StarStore:
    """Refresh a new store from every row of the four feeds in one batch."""
    store = StarStore.fresh(spark, label)
    refresh_star(store, read_feeds(spark, data_dir), relations=relations, publish=publish)
    return store


def _stored(spark: SparkSession, data_dir: str, relation: str) -> DataFrame:
    store = build_star(spark, data_dir, relation.lower(), {relation})
    return store.table(relation).drop(AUDIT_COLUMN)


def _stored_fact(spark: SparkSession, data_dir: str, relation: str) -> DataFrame:
    return _stored(spark, data_dir, relation).select(*fact_columns(CANCER_STAR.fact(relation)))


def dim_data_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-type dimension from DATA_TYPE and SURVIVAL_TYPE of the four feeds."""
    return _stored(spark, data_dir, "DATA_TYPE")


def dim_cancer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancer group/site dimension from the four feeds."""
    return _stored(spark, data_dir, "CANCER_GROUP")


def dim_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex dimension from the four feeds."""
    return _stored(spark, data_dir, "SEX")


def dim_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-group dimension from incidence, mortality and survival."""
    return _stored(spark, data_dir, "AGE_GROUP")


def dim_state_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """State or territory dimension from the regional incidence feed."""
    return _stored(spark, data_dir, "STATE_TERRITORY")


def fact_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence fact, partitioned by YEAR."""
    return _stored_fact(spark, data_dir, "INCIDENCE")


def fact_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality fact, partitioned by YEAR."""
    return _stored_fact(spark, data_dir, "MORTALITY")


def fact_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival fact, partitioned by PERIOD_YEARS."""
    return _stored_fact(spark, data_dir, "SURVIVAL")


def fact_incidence_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional incidence fact, partitioned by YEAR."""
    return _stored_fact(spark, data_dir, "INCIDENCE_TERRITORY")


def fact_incidence_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incidence fact with ids resolved through dimension joins instead of label hashes.

    The dimensions are built from the four feeds and stored, so that Spark knows how small they are and need not
    shuffle the feed by labels that a third of its rows share; inner joins drop rows with a NULL label.
    Equal to ``fact_incidence``, which is why the hash form can skip the joins.
    """
    feeds = read_feeds(spark, data_dir)
    names = {d.name for d in CANCER_STAR.dimensions}
    store = build_star(spark, data_dir, "lookup_dimensions", names, publish=False)
    dims = {name: store.table(name) for name in names}
    return resolve_keys(feeds["incidence"], CANCER_STAR.fact("INCIDENCE"), dims)


def _published_view(spark: SparkSession, data_dir: str, view: View) -> DataFrame:
    fact = CANCER_STAR.fact(view.fact)
    needed = {fact.name} | {c.dimension for c in view.columns if c.dimension}
    store = build_star(spark, data_dir, view.name.lower(), needed)
    assert view.name in publish_views(store)
    return store.table(view.name)


def view_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """INCIDENCE_VIEW: the incidence fact with its ids replaced by labels."""
    return _published_view(spark, data_dir, CANCER_STAR.view("INCIDENCE_VIEW"))


def view_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """MORTALITY_VIEW: the mortality fact with its ids replaced by labels."""
    return _published_view(spark, data_dir, CANCER_STAR.view("MORTALITY_VIEW"))


def view_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """SURVIVAL_VIEW: the survival fact with its ids replaced by labels."""
    return _published_view(spark, data_dir, CANCER_STAR.view("SURVIVAL_VIEW"))


def view_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """INC_TERRITORY_VIEW: the regional incidence fact with its ids replaced by labels."""
    return _published_view(spark, data_dir, CANCER_STAR.view("INC_TERRITORY_VIEW"))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over the raw feeds.

def sorted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members of every dimension in reading order, for the filter lists of dashboards."""
    labels = labels_by_dimension(read_feeds(spark, data_dir), CANCER_STAR.dimensions)
    return sort_members(labels.where("label is not null").select("dimension", "label").distinct())


DATA_TYPE_DIMENSION_SQL = """
SELECT md5(label) AS DATA_TYPE_ID, label AS DATA_TYPE_NAME FROM (
  SELECT DATA_TYPE AS label FROM incidence UNION SELECT DATA_TYPE FROM mortality
  UNION SELECT SURVIVAL_TYPE FROM survival UNION SELECT DATA_TYPE FROM incidence_territory
) WHERE label IS NOT NULL
"""

CANCER_GROUP_DIMENSION_SQL = """
SELECT md5(label) AS CANCER_GROUP_ID, label AS CANCER_GROUP_SITE_NAME FROM (
  SELECT CANCER_GROUP_SITE AS label FROM incidence UNION SELECT CANCER_GROUP_SITE FROM mortality
  UNION SELECT CANCER_GROUP_SITE FROM survival UNION SELECT CANCER_GROUP_SITE FROM incidence_territory
) WHERE label IS NOT NULL
"""

SEX_DIMENSION_SQL = """
SELECT md5(label) AS SEX_ID, label AS SEX_TYPE FROM (
  SELECT SEX AS label FROM incidence UNION SELECT SEX FROM mortality
  UNION SELECT SEX FROM survival UNION SELECT SEX FROM incidence_territory
) WHERE label IS NOT NULL
"""

AGE_GROUP_DIMENSION_SQL = """
SELECT md5(label) AS AGE_GROUP_ID, label AS AGE_GROUP_YEARS FROM (
  SELECT AGE_GROUP_YEARS AS label FROM incidence UNION SELECT AGE_GROUP_YEARS FROM mortality
  UNION SELECT AGE_GROUP_YEARS FROM survival
) WHERE label IS NOT NULL
"""

STATE_TERRITORY_DIMENSION_SQL = """
SELECT md5(label) AS STATE_TERRITORY_ID, label AS STATE_OR_TERRITORY_NAME FROM (
  SELECT DISTINCT STATE_OR_TERRITORY AS label FROM incidence_territory
) WHERE label IS NOT NULL
"""

INCIDENCE_FACT_SQL = """
SELECT DISTINCT
  md5(concat_ws(md5(DATA_TYPE), md5(CANCER_GROUP_SITE), coalesce(CAST(YEAR AS VARCHAR), '<null>'), md5(SEX),
                md5(AGE_GROUP_YEARS), coalesce(CAST("COUNT" AS VARCHAR), '<null>'))) AS INCIDENCE_ID,
  md5(DATA_TYPE) AS DATA_TYPE_ID, md5(CANCER_GROUP_SITE) AS CANCER_GROUP_ID, YEAR, md5(SEX) AS SEX_ID,
  md5(AGE_GROUP_YEARS) AS AGE_GROUP_ID, "COUNT"
FROM incidence
WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND SEX IS NOT NULL AND AGE_GROUP_YEARS IS NOT NULL
"""

MORTALITY_FACT_SQL = INCIDENCE_FACT_SQL.replace("INCIDENCE_ID", "MORTALITY_ID").replace(
    "FROM incidence", "FROM mortality")

INCIDENCE_TERRITORY_FACT_SQL = """
SELECT DISTINCT
  md5(concat_ws(md5(DATA_TYPE), md5(CANCER_GROUP_SITE), coalesce(CAST(YEAR AS VARCHAR), '<null>'), md5(SEX),
                md5(STATE_OR_TERRITORY), coalesce(CAST("COUNT" AS VARCHAR), '<null>'))) AS INCIDENCE_TERRITORY_ID,
  md5(DATA_TYPE) AS DATA_TYPE_ID, md5(CANCER_GROUP_SITE) AS CANCER_GROUP_ID, YEAR, md5(SEX) AS SEX_ID,
  md5(STATE_OR_TERRITORY) AS STATE_TERRITORY_ID, "COUNT"
FROM incidence_territory
WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND SEX IS NOT NULL AND STATE_OR_TERRITORY IS NOT NULL
"""

SURVIVAL_FACT_SQL = """
SELECT DISTINCT
  md5(concat_ws(md5(SURVIVAL_TYPE), md5(CANCER_GROUP_SITE), coalesce(PERIOD_YEARS, '<null>'), md5(SEX),
                coalesce(CAST(YEARS_AFTER_DIAGNOSIS AS VARCHAR), '<null>'), md5(AGE_GROUP_YEARS),
                coalesce(CAST(CAST(SURVIVAL AS DECIMAL(18,6)) AS VARCHAR), '<null>'),
                coalesce(CAST(CAST(CI_95_LOWER_BOUND AS DECIMAL(18,6)) AS VARCHAR), '<null>'),
                coalesce(CAST(CAST(CI_95_UPPER_BOUND AS DECIMAL(18,6)) AS VARCHAR), '<null>'))) AS SURVIVAL_ID,
  md5(SURVIVAL_TYPE) AS DATA_TYPE_ID, md5(CANCER_GROUP_SITE) AS CANCER_GROUP_ID, PERIOD_YEARS, md5(SEX) AS SEX_ID,
  YEARS_AFTER_DIAGNOSIS, md5(AGE_GROUP_YEARS) AS AGE_GROUP_ID, SURVIVAL, CI_95_LOWER_BOUND, CI_95_UPPER_BOUND
FROM survival
WHERE SURVIVAL_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND SEX IS NOT NULL AND AGE_GROUP_YEARS IS NOT NULL
"""

INCIDENCE_VIEW_SQL = """
SELECT DISTINCT DATA_TYPE AS DATA_TYPE_NAME, CANCER_GROUP_SITE AS CANCER_GROUP_SITE_NAME, AGE_GROUP_YEARS,
  SEX AS SEX_TYPE, YEAR, "COUNT"
FROM incidence
WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND SEX IS NOT NULL AND AGE_GROUP_YEARS IS NOT NULL
"""

MORTALITY_VIEW_SQL = INCIDENCE_VIEW_SQL.replace("FROM incidence", "FROM mortality")

SURVIVAL_VIEW_SQL = """
SELECT DISTINCT SURVIVAL_TYPE AS DATA_TYPE_NAME, CANCER_GROUP_SITE AS CANCER_GROUP_SITE_NAME, AGE_GROUP_YEARS,
  SEX AS SEX_TYPE, PERIOD_YEARS, YEARS_AFTER_DIAGNOSIS, SURVIVAL, CI_95_LOWER_BOUND, CI_95_UPPER_BOUND
FROM survival
WHERE SURVIVAL_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND SEX IS NOT NULL AND AGE_GROUP_YEARS IS NOT NULL
"""

TERRITORY_VIEW_SQL = """
SELECT DISTINCT DATA_TYPE AS DATA_TYPE_NAME, CANCER_GROUP_SITE AS CANCER_GROUP_SITE_NAME,
  STATE_OR_TERRITORY AS STATE_OR_TERRITORY_NAME, SEX AS SEX_TYPE, YEAR, "COUNT"
FROM incidence_territory
WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND SEX IS NOT NULL AND STATE_OR_TERRITORY IS NOT NULL
"""
