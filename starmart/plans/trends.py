"""Analyses over the headline rows of the feeds, each cell counted as it was last published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.star import union_all
from starmart.sources.feeds import read_table

ALL_AGES = "All ages"
#: Age groups of the survival feed with the first and last of the five-year groups they cover.
SURVIVAL_AGES = {"00–44": (0, 40), "45–64": (45, 60), "65–74": (65, 70), "75–84": (75, 80), "85+": (85, 90)}


def last_published(rows: DataFrame, cell: list[str], measures: list[str]) -> DataFrame:
    """One row per cell without NULL labels: the measures loaded last, the greatest if several were.

    The choice is one aggregate, so a cell republished in every file is reduced before the shuffle.
    """
    known = rows.dropna(subset=cell)
    return (known.groupBy(*cell).agg(F.max(F.struct("LOADED_AT", *measures)).alias("last"))
            .select(*cell, *[F.col("last")[m].alias(m) for m in measures]))


def territory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """National cases of each cell next to the sum of its regions."""
    cell = ["DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX"]
    nation = last_published(read_table(spark, data_dir, "incidence").where(F.col("AGE_GROUP_YEARS") == ALL_AGES),
                            cell, ["COUNT"]).withColumnRenamed("COUNT", "national_count")
    regions = last_published(read_table(spark, data_dir, "incidence_territory"), [*cell, "STATE_OR_TERRITORY"], ["COUNT"])
    summed = regions.groupBy(*cell).agg(F.sum("COUNT").alias("regional_count"), F.count("*").alias("n_regions"),
                                        F.count_if(F.col("COUNT").isNull()).alias("n_suppressed"))
    return nation.join(summed, cell, "full").select(
        *cell, "national_count", "regional_count", F.coalesce("n_regions", F.lit(0)).alias("n_regions"),
        F.coalesce("n_suppressed", F.lit(0)).alias("n_suppressed"),
        (F.col("national_count") - F.col("regional_count")).alias("difference"))


TERRITORY_RECONCILIATION_SQL = """
WITH n AS (SELECT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, "COUNT" AS c FROM incidence
           WHERE AGE_GROUP_YEARS = 'All ages' AND DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL
             AND YEAR IS NOT NULL AND SEX IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX
                                      ORDER BY LOADED_AT DESC, "COUNT" DESC NULLS LAST) = 1),
t AS (SELECT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, "COUNT" AS c FROM incidence_territory
      WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND YEAR IS NOT NULL AND SEX IS NOT NULL
        AND STATE_OR_TERRITORY IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, STATE_OR_TERRITORY
                                 ORDER BY LOADED_AT DESC, "COUNT" DESC NULLS LAST) = 1),
r AS (SELECT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, CAST(sum(c) AS BIGINT) AS regional_count, count(*) AS n_regions,
        count(*) - count(c) AS n_suppressed FROM t GROUP BY ALL)
SELECT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, c AS national_count, regional_count, coalesce(n_regions, 0) AS n_regions,
  coalesce(n_suppressed, 0) AS n_suppressed, c - regional_count AS difference
FROM n FULL JOIN r USING (DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX)
"""


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cases and deaths per site and sex, with yearly change and five-year mean."""
    series = ["feed", "CANCER_GROUP_SITE", "SEX"]
    cells = union_all([
        last_published(read_table(spark, data_dir, feed).where(F.col("AGE_GROUP_YEARS") == ALL_AGES),
                       ["CANCER_GROUP_SITE", "SEX", "YEAR"], ["COUNT"]).select(F.lit(feed).alias("feed"), "*")
        for feed in ("incidence", "mortality")])
    by_year = Window.partitionBy(*series).orderBy("YEAR")
    return cells.select(*series, "YEAR", "COUNT",
                        (F.col("COUNT") - F.max("COUNT").over(by_year.rangeBetween(-1, -1))).alias("change"),
                        F.avg("COUNT").over(by_year.rangeBetween(-4, 0)).alias("five_year_mean"))


SITE_TRENDS_SQL = """
WITH u AS (SELECT 'incidence' AS feed, CANCER_GROUP_SITE, SEX, YEAR, "COUNT", LOADED_AT, AGE_GROUP_YEARS FROM incidence
           UNION ALL SELECT 'mortality', CANCER_GROUP_SITE, SEX, YEAR, "COUNT", LOADED_AT, AGE_GROUP_YEARS FROM mortality),
c AS (SELECT feed, CANCER_GROUP_SITE, SEX, YEAR, "COUNT" FROM u
      WHERE AGE_GROUP_YEARS = 'All ages' AND CANCER_GROUP_SITE IS NOT NULL AND SEX IS NOT NULL AND YEAR IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY feed, CANCER_GROUP_SITE, SEX, YEAR
                                 ORDER BY LOADED_AT DESC, "COUNT" DESC NULLS LAST) = 1)
SELECT c.*, c."COUNT" - p."COUNT" AS change,
  (SELECT avg(w."COUNT") FROM c AS w WHERE w.feed = c.feed AND w.CANCER_GROUP_SITE = c.CANCER_GROUP_SITE AND w.SEX = c.SEX
     AND w.YEAR BETWEEN c.YEAR - 4 AND c.YEAR) AS five_year_mean
FROM c LEFT JOIN c AS p ON p.feed = c.feed AND p.CANCER_GROUP_SITE = c.CANCER_GROUP_SITE AND p.SEX = c.SEX AND p.YEAR = c.YEAR - 1
"""


def survival_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of five-year survival from one diagnosis period to the next, and whether the bounds part."""
    measures = ["SURVIVAL", "CI_95_LOWER_BOUND", "CI_95_UPPER_BOUND"]
    rows = read_table(spark, data_dir, "survival").where(
        (F.col("SURVIVAL_TYPE") == "Relative") & (F.col("YEARS_AFTER_DIAGNOSIS") == 5) & (F.col("AGE_GROUP_YEARS") == ALL_AGES))
    cells = last_published(rows, ["CANCER_GROUP_SITE", "SEX", "PERIOD_YEARS"], measures)
    periods = Window.partitionBy("CANCER_GROUP_SITE", "SEX").orderBy("PERIOD_YEARS")
    before = {c: F.lag(c).over(periods) for c in ["PERIOD_YEARS", *measures]}
    low, high = F.col("CI_95_LOWER_BOUND"), F.col("CI_95_UPPER_BOUND")
    old_low, old_high = before["CI_95_LOWER_BOUND"], before["CI_95_UPPER_BOUND"]
    missing = low.isNull() | high.isNull() | old_low.isNull() | old_high.isNull()
    verdict = (F.when(missing, F.lit(None)).when(low > old_high, "up").when(high < old_low, "down").otherwise("unclear"))
    return cells.select("CANCER_GROUP_SITE", "SEX", "PERIOD_YEARS", "SURVIVAL", before["PERIOD_YEARS"].alias("previous_period"),
                        (F.col("SURVIVAL") - before["SURVIVAL"]).alias("change"), verdict.alias("verdict"))


SURVIVAL_GAINS_SQL = """
WITH c AS (SELECT CANCER_GROUP_SITE, SEX, PERIOD_YEARS, SURVIVAL, CI_95_LOWER_BOUND AS lo, CI_95_UPPER_BOUND AS hi FROM survival
           WHERE SURVIVAL_TYPE = 'Relative' AND YEARS_AFTER_DIAGNOSIS = 5 AND AGE_GROUP_YEARS = 'All ages'
             AND CANCER_GROUP_SITE IS NOT NULL AND SEX IS NOT NULL AND PERIOD_YEARS IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY CANCER_GROUP_SITE, SEX, PERIOD_YEARS ORDER BY LOADED_AT DESC,
             SURVIVAL DESC NULLS LAST, CI_95_LOWER_BOUND DESC NULLS LAST, CI_95_UPPER_BOUND DESC NULLS LAST) = 1),
p AS (SELECT *, lag(PERIOD_YEARS) OVER w AS previous_period, lag(SURVIVAL) OVER w AS s, lag(lo) OVER w AS plo, lag(hi) OVER w AS phi
      FROM c WINDOW w AS (PARTITION BY CANCER_GROUP_SITE, SEX ORDER BY PERIOD_YEARS))
SELECT CANCER_GROUP_SITE, SEX, PERIOD_YEARS, SURVIVAL, previous_period, SURVIVAL - s AS change,
  CASE WHEN lo IS NULL OR hi IS NULL OR plo IS NULL OR phi IS NULL THEN NULL
       WHEN lo > phi THEN 'up' WHEN hi < plo THEN 'down' ELSE 'unclear' END AS verdict
FROM p
"""


def _survival_age(age: str) -> Column:
    """The survival feed's age group that covers an incidence age group; null if none does."""
    covered = F.when(F.col(age) == ALL_AGES, ALL_AGES)
    for group, (first, last) in SURVIVAL_AGES.items():
        covered = covered.when(F.col(age).isin(*["90+" if a == 90 else f"{a:02d}–{a + 4:02d}" for a in range(first, last + 1, 5)]), group)
    return covered


def expected_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases diagnosed in each survival cell's period, and how many of them are expected to be alive after its years.

    Cases are summed by year and survival age group first, so the join on periods meets few rows.
    """
    group = ["CANCER_GROUP_SITE", "SEX", "AGE_GROUP_YEARS"]
    observed = read_table(spark, data_dir, "survival").where(
        (F.col("SURVIVAL_TYPE") == "Observed") & F.col("PERIOD_YEARS").rlike(r"\A[0-9]{4}–[0-9]{4}\z"))
    survival = last_published(observed, ["CANCER_GROUP_SITE", "PERIOD_YEARS", "SEX", "YEARS_AFTER_DIAGNOSIS", "AGE_GROUP_YEARS"],
                              ["SURVIVAL"])
    counts = last_published(read_table(spark, data_dir, "incidence").where(F.col("DATA_TYPE") == "Actual"),
                            [*group, "YEAR"], ["COUNT"])
    yearly = (counts.withColumn("AGE_GROUP_YEARS", _survival_age("AGE_GROUP_YEARS")).dropna(subset=["AGE_GROUP_YEARS"])
              .groupBy(*group, "YEAR").agg(F.sum("COUNT").alias("cases")))
    periods = observed.select(*group, "PERIOD_YEARS").distinct()
    year = F.col("YEAR").between(F.substring("PERIOD_YEARS", 1, 4).cast("int"), F.substring("PERIOD_YEARS", 6, 4).cast("int"))
    cases = periods.join(yearly, group).where(year).groupBy(*group, "PERIOD_YEARS").agg(F.sum("cases").alias("cases"))
    return survival.join(cases, [*group, "PERIOD_YEARS"], "left").select(
        "CANCER_GROUP_SITE", "PERIOD_YEARS", "SEX", "YEARS_AFTER_DIAGNOSIS", "AGE_GROUP_YEARS", "SURVIVAL", "cases",
        (F.col("cases") * F.col("SURVIVAL") / 100).alias("expected_survivors"))


EXPECTED_SURVIVORS_SQL = """
WITH s AS (SELECT CANCER_GROUP_SITE, PERIOD_YEARS, SEX, YEARS_AFTER_DIAGNOSIS, AGE_GROUP_YEARS, SURVIVAL FROM survival
           WHERE SURVIVAL_TYPE = 'Observed' AND regexp_full_match(PERIOD_YEARS, '[0-9]{4}–[0-9]{4}') AND CANCER_GROUP_SITE IS NOT NULL
             AND SEX IS NOT NULL AND YEARS_AFTER_DIAGNOSIS IS NOT NULL AND AGE_GROUP_YEARS IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY CANCER_GROUP_SITE, PERIOD_YEARS, SEX, YEARS_AFTER_DIAGNOSIS, AGE_GROUP_YEARS
                                      ORDER BY LOADED_AT DESC, SURVIVAL DESC NULLS LAST) = 1),
i AS (SELECT CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS AS age, "COUNT" AS n,
        CASE WHEN AGE_GROUP_YEARS = '90+' THEN 90
             WHEN regexp_full_match(AGE_GROUP_YEARS, '[0-8][05]–[0-8][49]') THEN CAST(left(AGE_GROUP_YEARS, 2) AS INT) END AS from_age
      FROM incidence WHERE DATA_TYPE = 'Actual' AND CANCER_GROUP_SITE IS NOT NULL AND YEAR IS NOT NULL AND SEX IS NOT NULL
        AND (AGE_GROUP_YEARS IN ('All ages', '90+') OR (regexp_full_match(AGE_GROUP_YEARS, '[0-8][05]–[0-8][49]')
             AND CAST(right(AGE_GROUP_YEARS, 2) AS INT) = CAST(left(AGE_GROUP_YEARS, 2) AS INT) + 4))
      QUALIFY row_number() OVER (PARTITION BY CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS
                                 ORDER BY LOADED_AT DESC, "COUNT" DESC NULLS LAST) = 1),
a(band, low, high) AS (VALUES ('00–44', 0, 40), ('45–64', 45, 60), ('65–74', 65, 70), ('75–84', 75, 80), ('85+', 85, 90)),
b AS (SELECT CANCER_GROUP_SITE, YEAR, SEX, n, coalesce(band, age) AS band FROM i LEFT JOIN a ON from_age BETWEEN low AND high)
SELECT *, cases * SURVIVAL / 100 AS expected_survivors FROM (
SELECT s.CANCER_GROUP_SITE, PERIOD_YEARS, s.SEX, YEARS_AFTER_DIAGNOSIS, s.AGE_GROUP_YEARS, SURVIVAL, CAST(sum(n) AS BIGINT) AS cases
FROM s LEFT JOIN b ON b.CANCER_GROUP_SITE = s.CANCER_GROUP_SITE AND b.SEX = s.SEX AND band = s.AGE_GROUP_YEARS
  AND YEAR BETWEEN CAST(left(PERIOD_YEARS, 4) AS INT) AND CAST(right(PERIOD_YEARS, 4) AS INT)
GROUP BY ALL)
"""
