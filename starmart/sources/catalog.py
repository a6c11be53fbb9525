"""Star tables in catalog databases whose files live under one shared root folder.

A store has a database for each layer: raw tables as loaded, rows staged by a refresh, and the star itself.
Tables of different layers may therefore share a name, as the raw feed and the fact ``INCIDENCE`` do.

Parquet tables cannot ``MERGE``, so dimensions are rewritten into a fresh version folder
and the table is pointed at it, while facts replace only the partitions a batch touches
(dynamic partition overwrite).  Versions are numbered, so a process that knows only the root
folder finds the current one and its catalog can be filled again from the files.  Earlier
versions stay until ``clean`` removes them.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starmart.model import CANCER_STAR, Star
from starmart.session import new_run_dir
from starmart.sources import storage

AUDIT_COLUMN = "META_UPDATED_AT"
FIRST_VERSION = "v00000000"
#: Layers beside the star's own.
RAW, STAGING = "raw", "staging"
#: Partition column of tables that are partitioned by text.  Spark stores a blank partition value as NULL, so this
#: one holds the value behind a sign, and the value itself stays an ordinary column.
TEXT_PARTITION = "PARTITION_KEY"
_SAFE_NAME = re.compile(r"^[A-Za-z0-9_]+$")


def _check(name: str) -> str:
    if not _SAFE_NAME.match(name):
        raise ValueError(f"unsupported object name {name!r}")
    return name


class StarStore:
    """The stored star of one model: tables, views and their files."""

    def __init__(self, spark: SparkSession, root: str, star: Star = CANCER_STAR, layer: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        folder = re.sub(r"\W", "_", self.root.rsplit("/", 1)[-1])
        self._prefix = f"{folder}_{hashlib.md5(self.root.encode()).hexdigest()[:8]}".lower()
        self.database = f"{self._prefix}_{layer}" if layer else self._prefix
        self.star = star
        self._written: dict[str, str] = {}  # where this object wrote each table's current rows
        self._superseded: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog{layer and '-' + layer}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, star: Star = CANCER_STAR) -> "StarStore":
        """A new, empty store in its own folder below the shared root."""
        return cls(spark, new_run_dir(spark, _check(label)), star)

    def layer(self, name: str) -> "StarStore":
        """The store's tables of another layer: the same folder, a database of their own."""
        other = StarStore(self.spark, self.root, self.star, name)
        other._superseded = self._superseded  # cleaned together
        return other

    def databases(self) -> list[str]:
        """The databases of all layers that the catalog knows."""
        return [d for d in (self._prefix, *(f"{self._prefix}_{n}" for n in (RAW, STAGING))) if self.spark.catalog.databaseExists(d)]

    # -- names and lookups -------------------------------------------------------------
    def name(self, relation: str) -> str:
        return f"`{self.database}`.`{_check(relation)}`"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, relation: str) -> DataFrame:
        return self.spark.table(self.name(relation)).drop(TEXT_PARTITION)

    def partitions(self, relation: str, partition: str, values: list) -> DataFrame:
        """Rows of the partitions ``values``, without reading others; None stands for rows without a value."""
        rows = self.spark.table(self.name(relation))
        by_text = TEXT_PARTITION in rows.columns
        present = [f"={v}" if by_text else v for v in values if v is not None]
        column = F.col(TEXT_PARTITION if by_text else partition)
        chosen = column.isin(present) if present else F.lit(False)
        return rows.where(chosen | column.isNull() if None in values else chosen).drop(TEXT_PARTITION)

    def _table_type(self, relation: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{self.database}.{relation}"):
            return None
        return self.spark.catalog.getTable(f"{self.database}.{relation}").tableType

    def table_exists(self, relation: str) -> bool:
        """True for a stored table; a view of that name does not count."""
        kind = self._table_type(relation)
        return kind is not None and kind != "VIEW"

    def view_exists(self, relation: str) -> bool:
        return self._table_type(relation) == "VIEW"

    # -- tables ------------------------------------------------------------------------
    def ensure_target(self, relation: str, schema: StructType, partition: str | None = None) -> bool:
        """Create ``relation`` with ``schema`` plus the audit column if the catalog lacks it.

        The table is empty unless an earlier process left its rows in the store's folder.  Returns
        True when the table was created.  An existing table is left as it is.
        """
        if self.table_exists(relation):
            return False
        cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != AUDIT_COLUMN]
        cols.append(f"`{AUDIT_COLUMN}` timestamp")
        if partition and schema[partition].dataType == StringType():
            partition = TEXT_PARTITION
            cols.append(f"`{TEXT_PARTITION}` string")
        # The overwrite mode is a property of the table, so a partition overwrite leaves the other
        # partitions alone whatever the session is set to.  Ids in hexadecimal digits take half the space with zstd.
        parted = f" OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') PARTITIONED BY (`{partition}`)" if partition else ""
        # A partitioned table keeps its first folder; others live in their last completely written one.
        complete = [] if partition else [v for v in self._versions(relation) if storage.exists(
            self.spark, self.path("tables", relation, v, "_SUCCESS"))]
        location = self.path("tables", relation, complete[-1] if complete else FIRST_VERSION)
        self.spark.sql(
            f"CREATE TABLE {self.name(relation)} ({', '.join(cols)}) USING parquet{parted} LOCATION '{location}'"
        )
        if partition and storage.exists(self.spark, location):
            self.spark.sql(f"ALTER TABLE {self.name(relation)} RECOVER PARTITIONS")
        return True

    def _versions(self, relation: str) -> list[str]:
        return storage.subfolders(self.spark, self.path("tables", relation))

    def point_at(self, relation: str, location: str) -> None:
        """Make ``relation`` read the rows just written to ``location``."""
        self.spark.sql(f"ALTER TABLE {self.name(relation)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name(relation))
        before = self._written.get(relation)
        if before and before != location:
            self.supersede(before)
        self._written[relation] = location

    def supersede(self, folder: str) -> None:
        """Mark a folder this object wrote as no longer needed."""
        self._superseded.append(folder)

    def clean(self) -> list[tuple[str, int]]:
        """Remove superseded folders; returns each one's path below the root and the bytes freed.

        Only folders that this object wrote are removed.  Call it between refreshes, when no query
        still reads an earlier version.
        """
        folders = list(self._superseded)
        self._superseded.clear()
        return [(f[len(self.root) + 1:], storage.remove(self.spark, f)) for f in folders]

    def replace_table(self, relation: str, rows: DataFrame) -> None:
        """Write ``rows`` to a new version folder and point the table at it."""
        number = max([int(v[1:]) for v in self._versions(relation)], default=0) + 1
        location = self.path("tables", relation, f"v{number:08d}")
        columns = self.table(relation).columns
        rows.select(*columns).write.parquet(location)
        self.point_at(relation, location)

    def overwrite_partitions(self, relation: str, rows: DataFrame, partition: str | None = None,
                             dealt: bool = False) -> None:
        """Replace exactly the partitions present in ``rows``; others keep their files.

        Rows are rebalanced on ``partition`` first: adaptive execution then
        gives each partition value about one task's worth of files, splitting a hot value
        over several tasks and merging small ones, instead of every task writing a small
        file into every value.  Rows already ``dealt`` out by ranges of ``partition`` stay where they are.
        A table that is not partitioned by text knows its ``partition`` itself.
        """
        columns = self.spark.table(self.name(relation)).columns
        partition = partition or next(c.name for c in self.spark.catalog.listColumns(self.name(relation)) if c.isPartition)
        if not dealt:
            rows = rows.hint("rebalance", partition)
        if TEXT_PARTITION in columns:
            rows = rows.withColumn(TEXT_PARTITION, F.concat(F.lit("="), partition))
        rows.select(*columns).write.insertInto(self.name(relation), overwrite=True)
        self.spark.catalog.refreshTable(self.name(relation))

    def clear_partition(self, relation: str, partition: str, value: int) -> None:
        """Remove all rows of one partition."""
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.table(relation).schema
                            if f.name != partition)
        self.spark.sql(f"INSERT OVERWRITE {self.name(relation)} PARTITION (`{partition}` = {int(value)}) "
                       f"SELECT {nothing} WHERE false")
        self.spark.catalog.refreshTable(self.name(relation))

    # -- views -------------------------------------------------------------------------
    def publish_view(self, name: str, query: str, keep: bool = False) -> None:
        """Create or replace a view; with ``keep`` its definition is also stored beside the data, for later processes."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS {query}")
        if keep and self.kept_views().get(name) != query:
            self._define(name, query)

    def _define(self, name: str, query: str | None) -> None:
        """Add a definition to the store's own list, in which a view's latest one counts and NULL stands for none."""
        line = self.spark.createDataFrame([(name, query)], "name string, query string")
        line.withColumn("defined_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path("views"))

    def kept_views(self) -> dict[str, str]:
        """Name and query of every view whose definition is stored beside the data."""
        if not storage.exists(self.spark, self.path("views", "_SUCCESS")):
            return {}
        lines = self.spark.read.schema("name string, query string, defined_at timestamp").parquet(self.path("views"))
        latest = lines.groupBy("name").agg(F.max_by(F.struct("query"), "defined_at").alias("latest"))
        return {r["name"]: r["latest"]["query"] for r in latest.collect() if r["latest"]["query"] is not None}

    def drop_view(self, name: str) -> None:
        """Drop a view and its stored definition; an absent view is not an error."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name(name)}")
        if name in self.kept_views():
            self._define(name, None)
