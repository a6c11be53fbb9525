"""Carrying the legacy incidence table over into the current star."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.merge import audit_stamp, now_utc, open_star, refresh_star, upsert
from starmart.plans.cells import COUNT_CELL
from starmart.plans.trends import last_published
from starmart.session import new_run_dir
from starmart.sources.catalog import StarStore
from starmart.sources.feeds import read_table

#: Cells that the incidence fact has from the legacy table.
MIGRATED_CELLS = "MIGRATED_CELLS"
LEGACY_CELL = ["DataType", "CancerGroupSite", "Year", "Sex", "AgeGroup"]


def stored_cells(store: StarStore) -> DataFrame:
    """Incidence cells and counts of the star, under the feed's column names."""
    return store.table("INCIDENCE_VIEW").select(
        F.col("DATA_TYPE_NAME").alias("DATA_TYPE"), F.col("CANCER_GROUP_SITE_NAME").alias("CANCER_GROUP_SITE"), "YEAR",
        F.col("SEX_TYPE").alias("SEX"), "AGE_GROUP_YEARS", "COUNT")


def migrate_legacy(store: StarStore, legacy: DataFrame, stamp: datetime | None = None) -> None:
    """Add the legacy cells that the star lacks to its dimensions and incidence fact.

    A cell's greatest count is taken.  The cells are noted in ``MIGRATED_CELLS`` before the star is changed, so a
    migration that stopped half way is completed by the next one; one that finds nothing to add writes nothing.
    """
    stamp = stamp or now_utc()
    named = legacy.dropna(subset=LEGACY_CELL).groupBy(*LEGACY_CELL).agg(F.max("Count").alias("legacy_count")).select(
        *[F.col(old).alias(new) for old, new in zip(LEGACY_CELL, COUNT_CELL)], F.col("legacy_count").alias("COUNT"))
    lacking = store.path("staging", f"legacy-{stamp:%Y%m%dT%H%M%S%f}")
    named.join(stored_cells(store), COUNT_CELL, "left_anti").write.mode("overwrite").parquet(lacking)
    store.supersede(lacking)
    new = store.spark.read.parquet(lacking)
    store.ensure_target(MIGRATED_CELLS, StructType(new.schema.fields))
    if new.isEmpty():
        return
    store.replace_table(MIGRATED_CELLS, upsert(store.table(MIGRATED_CELLS), new.select("*", audit_stamp(stamp)), COUNT_CELL))
    refresh_star(store, {"incidence": new}, stamp)


def migrate_legacy_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incidence cell with its count, taken from the current feed where it has the cell, else from the legacy table."""
    store = open_star(spark, new_run_dir(spark, "migration"))
    refresh_star(store, {"incidence": last_published(read_table(spark, data_dir, "incidence"), COUNT_CELL, ["COUNT"])})
    migrate_legacy(store, read_table(spark, data_dir, "legacy_incidence"))
    migrated = store.table(MIGRATED_CELLS).select(*COUNT_CELL, F.lit("legacy").alias("origin"))
    return stored_cells(store).join(migrated, COUNT_CELL, "left").select(
        *COUNT_CELL, "COUNT", F.coalesce("origin", F.lit("current")).alias("origin"))


MIGRATED_INCIDENCE_SQL = """
WITH c AS (SELECT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, "COUNT" FROM incidence
           WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND YEAR IS NOT NULL AND SEX IS NOT NULL
             AND AGE_GROUP_YEARS IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS
                                      ORDER BY LOADED_AT DESC, "COUNT" DESC NULLS LAST) = 1),
l AS (SELECT DataType AS DATA_TYPE, CancerGroupSite AS CANCER_GROUP_SITE, "Year" AS YEAR, Sex AS SEX,
        AgeGroup AS AGE_GROUP_YEARS, max("Count") AS "COUNT" FROM legacy_incidence
      WHERE DataType IS NOT NULL AND CancerGroupSite IS NOT NULL AND "Year" IS NOT NULL AND Sex IS NOT NULL
        AND AgeGroup IS NOT NULL GROUP BY ALL)
SELECT *, 'current' AS origin FROM c
UNION ALL SELECT *, 'legacy' FROM l ANTI JOIN c USING (DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS)
"""
