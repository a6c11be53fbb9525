"""Intermediate tables in the folder that driver and executors share, and ids that tell their rows apart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_dir, shuffles_freed
from starmart.sources.storage import remove


def _written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps then read what they need of it instead of computing it again, also after an executor
    is lost.  The shuffle files behind it are deleted as soon as it is written.
    """
    return _written(df, new_run_dir(df.sparkSession, label))


@contextmanager
def stored_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` as ``stored`` gives it, for the steps that run inside a ``with`` block; then its files are removed."""
    path = new_run_dir(df.sparkSession, label)
    try:
        yield _written(df, path)
    finally:
        remove(df.sparkSession, path)


def map_by_id(docs: DataFrame, rows: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``docs.mapInPandas(rows, schema)`` with exact ids.

    ``doc_id``, a long on both sides, is text inside ``rows``: pandas would turn whole numbers beside a null into floats.
    """
    told = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(rows, schema.replace("doc_id long", "doc_id string"))
    return told.withColumn("doc_id", F.col("doc_id").cast("long"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_ids(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a new column ``name`` that only rows of equal ``doc_id`` and text share.

    It is the ``doc_id`` where that is enough.  Rows without one, and rows whose ``doc_id`` stands for
    several texts, get a hash of both from 2**62 on, so they come after the others.
    """
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    keyed = docs.withColumn(name, F.coalesce("doc_id", hashed))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return keyed
    texts = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"))
    mark = free_name(keyed, "several_texts")
    several = texts.where("low != high").select(F.col("doc_id").alias(name), F.lit(True).alias(mark))
    return keyed.join(several, name, "left").withColumn(name, F.when(F.col(mark), hashed).otherwise(F.col(name))).drop(mark)
