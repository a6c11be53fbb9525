"""One name for all spellings of a dimension member."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.labels import fold_label
from starmart.model import CANCER_STAR, Star
from starmart.operators.merge import audit_stamp, now_utc
from starmart.operators.star import labels_by_dimension
from starmart.sources.catalog import StarStore

MEMBER_NAMES = "MEMBER_NAMES"


def member_names(feeds: Mapping[str, DataFrame], star: Star = CANCER_STAR) -> DataFrame:
    """``(dimension, label, name)``: labels alike but for case, spacing or dashes share the name most rows carry.

    Ties go to the first label in code point order.  Labels are counted before they are compared, so a window
    holds the few spellings of one member.
    """
    labels = labels_by_dimension(feeds, star.dimensions).where(F.col("label").isNotNull())
    counted = labels.groupBy("dimension", "label").agg(F.count("*").alias("n_rows"))
    spellings = Window.partitionBy("dimension", fold_label(F.col("label"))).orderBy(F.desc("n_rows"), "label")
    return counted.select("dimension", "label", F.first("label").over(spellings).alias("name"))


def keep_member_names(store: StarStore, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Store the names of all labels in the star's table ``MEMBER_NAMES``, and return it."""
    store.ensure_target(MEMBER_NAMES, StructType.fromDDL("dimension string, label string, name string"))
    store.replace_table(MEMBER_NAMES, member_names(feeds, store.star).select("*", audit_stamp(now_utc())))
    return store.table(MEMBER_NAMES)


def with_member_names(feed: str, rows: DataFrame, names: DataFrame, star: Star = CANCER_STAR) -> DataFrame:
    """A feed's rows with each label replaced by its member's name.

    Only labels that change are looked up; Spark broadcasts them if their measured size allows.
    """
    changed = names.where("label != name")
    for dim in star.dimensions:
        for column in [c for f, c in dim.sources if f == feed]:
            renamed = changed.where(F.col("dimension") == dim.name).select(
                F.col("label").alias(column), F.col("name").alias("__name"))
            rows = rows.join(renamed, column, "left").withColumn(column, F.coalesce("__name", column)).drop("__name")
    return rows
