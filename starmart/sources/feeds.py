"""Reading the raw feed tables and other named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CANCER_STAR, Star


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, data_dir: str, star: Star = CANCER_STAR,
               names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The raw feed tables of ``star`` as a name -> DataFrame mapping."""
    wanted = names or tuple(f.name for f in star.feeds)
    return {n: read_table(spark, data_dir, n) for n in wanted}
