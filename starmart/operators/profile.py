"""Reusable profile aggregations over feed DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_row(df: DataFrame, entries: Sequence[tuple[Column, ...]], names: Sequence[str]) -> DataFrame:
    """Turn the columns of a one-row-per-group aggregate into rows of ``names``."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(entry, names)]) for entry in entries]
    return df.select(F.inline(F.array(*structs)))


def grid(spark, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """A small fixed frame of label combinations (a vocabulary, not data)."""
    return spark.createDataFrame(list(rows), ddl)
