"""Every published version of a count with the time during which it was valid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.merge import audit_stamp, now_utc, touched_partition_values
from starmart.sources.catalog import StarStore

COUNT_HISTORY = "COUNT_HISTORY"
CELL = ["feed", "DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", "GROUP_LABEL"]
_DDL = ("feed string, DATA_TYPE string, CANCER_GROUP_SITE string, YEAR int, SEX string, GROUP_LABEL string, "
        "valid_from timestamp, valid_to timestamp, COUNT bigint, last_published timestamp")


def versions(published: DataFrame) -> DataFrame:
    """Versions of each cell from ``(cell, COUNT, LOADED_AT)`` rows.

    Of several counts at one time the greatest holds, NULL being least.  Equal counts that follow each other are one
    version.  Rows are dealt out once, by ranges of years and cells, which serves each step here and a write by year.
    """
    dealt = published.repartitionByRange("YEAR", *[c for c in CELL if c != "YEAR"])
    values = dealt.groupBy(*CELL, "LOADED_AT").agg(F.max("COUNT").alias("COUNT"))
    in_time = Window.partitionBy(*CELL).orderBy("LOADED_AT")
    starts = F.lag("LOADED_AT").over(in_time).isNull() | ~F.col("COUNT").eqNullSafe(F.lag("COUNT").over(in_time))
    numbered = values.withColumn("starts", starts).withColumn("version", F.count_if("starts").over(in_time))
    spans = numbered.groupBy(*CELL, "version").agg(
        F.min("LOADED_AT").alias("valid_from"), F.max("LOADED_AT").alias("last_published"), F.max("COUNT").alias("COUNT"))
    following = F.lead("valid_from").over(Window.partitionBy(*CELL).orderBy("version"))
    return spans.select(*CELL, "valid_from", following.alias("valid_to"), "COUNT", "last_published")


def extend_history(store: StarStore, published: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """Add a load to the stored history, and return the whole history.

    Loads come in the order of LOADED_AT; one that is repeated changes nothing.  A stored version stands for its
    first and its last publication, so the batch and the touched years of the table go through the same rule.
    Rows with a NULL in the cell are left out.
    """
    store.ensure_target(COUNT_HISTORY, StructType.fromDDL(_DDL), "YEAR")
    known = published.dropna(subset=CELL)
    years = touched_partition_values(known, "YEAR")
    if years:
        stored = store.partitions(COUNT_HISTORY, "YEAR", years)
        seen = stored.select(*CELL, "COUNT", F.explode(F.array_distinct(F.array("valid_from", "last_published"))).alias("LOADED_AT"))
        merged = versions(seen.unionByName(known.select(*CELL, "COUNT", "LOADED_AT")))
        store.overwrite_partitions(COUNT_HISTORY, merged.select("*", audit_stamp(stamp or now_utc())), "YEAR", dealt=True)
    return store.table(COUNT_HISTORY)
