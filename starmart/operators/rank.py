"""Gapless integer keys in a total order, without a one-partition window.

Rows are range-partitioned on the order, numbered within each partition, and shifted by
the row counts of the partitions before them.  The offsets table has one row per
partition, so it is broadcast with a size bound set by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_root


def ordered_index(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in ``order``, which must be a total order over the rows.

    The range-partitioned frame is checkpointed to the shared checkpoint folder, so the
    numbering and the offsets see the same partition boundaries even if a task reruns.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__part", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    sizes = ranged.groupBy("__part").agg(F.count("*").alias("__size"))
    offsets = sizes.select("__part", F.coalesce(
        F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__offset"))
    return (local.join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.col("__local") + F.col("__offset")).cast("int"))
            .drop("__part", "__local", "__offset"))


def dense_rank_key(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Dense rank over ``columns`` ascending, NULLs last: distinct tuples numbered 1..n."""
    members = df.select(*columns).distinct()
    return ordered_index(members, [F.col(c).asc_nulls_last() for c in columns], name).select(name, *columns)


def extended_keys(known: DataFrame, members: DataFrame, group: str, label: str, name: str) -> DataFrame:
    """``(group, label, name)`` of the members that ``known`` lacks.

    Their keys go on from the highest known one of their group, in label order, so a known key never
    changes and none is given twice.  NULL labels have no key.
    """
    new = members.where(F.col(label).isNotNull()).select(group, label).distinct().join(known, [group, label], "left_anti")
    highest = known.groupBy(group).agg(F.max(name).alias("__highest"))
    return grouped_index(new, group, [F.col(label)], name).join(highest, group, "left").select(
        group, label, (F.col(name) + F.coalesce("__highest", F.lit(0))).cast("int").alias(name))


def grouped_index(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number rows 1..n within each ``group`` value in ``order``.

    One global numbering over (group, order) minus each group's first number.
    """
    numbered = ordered_index(df, [F.col(group).asc_nulls_last(), *order], "__global")
    firsts = numbered.groupBy(group).agg(F.min("__global").alias("__first"))
    return (numbered.join(firsts, group).withColumn(name, (F.col("__global") - F.col("__first") + 1).cast("int"))
            .drop("__global", "__first"))
