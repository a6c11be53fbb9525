"""Listing and removing folders through the cluster's own file system, be it local, HDFS or object storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``, in order; none if it is missing."""
    files, path = _located(spark, folder)
    if not files.exists(path):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(path) if s.isDirectory())


def remove(spark: SparkSession, folder: str) -> int:
    """Remove ``folder`` with all it holds; returns the bytes freed, 0 if it is missing."""
    files, path = _located(spark, folder)
    if not files.exists(path):
        return 0
    size = files.getContentSummary(path).getLength()
    files.delete(path, True)
    return size
