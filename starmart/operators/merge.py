"""Upserts of dimensions and facts, and the refresh of a whole star from one batch.

A merge overwrites matched rows (restamping them), inserts new ones and never deletes.
Fact rows keep their partition for life, because the partition column is part of the
hashed id, so a fact merge reads and rewrites only the partitions the batch touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starmart.model import CANCER_STAR, Dimension, Fact, Star, View
from starmart.functions.keys import hash_key, packed_key, unpacked_key, value_text
from starmart.operators.rank import extended_keys
from starmart.operators.star import (
    double_columns, fact_columns, fact_id, fact_rows, label_filter, labels_by_dimension, partition_value,
)
from starmart.session import shuffles_freed
from starmart.sources.catalog import AUDIT_COLUMN, StarStore
from starmart.sources.landing import RawLoader

#: Table of the integer keys that dimension members have been given.
MEMBER_KEYS = "MEMBER_KEYS"


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def audit_stamp(stamp: datetime) -> Column:
    """``META_UPDATED_AT``: one timestamp literal for all rows a run touches."""
    return F.lit(stamp).cast("timestamp").alias(AUDIT_COLUMN)


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Leave out columns whose name contains ``METADATA`` (``META_UPDATED_AT`` stays)."""
    return df.drop(*[c for c in df.columns if "METADATA" in c])


def upsert(target: DataFrame, source: DataFrame, key: str | list[str]) -> DataFrame:
    """Target rows whose key the source lacks, then every source row.

    For tables whose payload is not a function of the key (a cell and its latest value).
    A NULL key matches nothing, as in SQL, so such rows are kept and inserted.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source)


def _prefer_source(c: str) -> Column:
    """A group's value of ``c``: the source's if it has one, else the target's."""
    return F.coalesce(F.max(F.when(F.col("__src") == 1, F.col(c))), F.max(F.col(c))).alias(c)


def upsert_hashed(target: DataFrame, source: DataFrame, key: str, doubles: list[str] = ()) -> DataFrame:
    """Upsert for tables keyed by a content hash, in one aggregation.

    Every column but the doubles and the audit stamp is a function of the key, so target
    and source rows of one key group together on those columns; the group takes the
    source's stamp and doubles when the source has the key.  Identical source rows collapse
    on the way.  Unlike an anti-join, the source is computed once and only one shuffle runs.
    Rows with a NULL key match nothing and are kept as they are.
    """
    flagged = target.withColumn("__src", F.lit(0)).unionByName(source.withColumn("__src", F.lit(1)))
    keyed = flagged.where(F.col(key).isNotNull())
    group = [c for c in target.columns if c not in doubles and c != AUDIT_COLUMN]

    merged = keyed.groupBy(*group).agg(*[_prefer_source(c) for c in [*doubles, AUDIT_COLUMN]])
    return merged.select(*target.columns).unionByName(
        flagged.where(F.col(key).isNull()).select(*target.columns))


def upsert_fact(target: DataFrame, source: DataFrame, fact: Fact, star: Star) -> tuple[DataFrame, Column]:
    """``upsert_hashed`` for a fact: the merged rows without their ids, and the column that gives these.

    A row id differs on every row and hardly compresses, so it would be most of what a shuffle carries.  Rows are
    grouped by what the id is computed from instead, doubles by the text that is hashed.  A stored row with another
    id keeps it, and one without an id matches nothing.

    The rows are dealt out by ranges that begin with the partition column: one shuffle serves the grouping and the
    write into partitions, and neighbours share most of their ids.  Until they lie in order, rows hold their dimension
    ids as bytes, so that more of them fit into memory and into a block that a shuffle compresses.
    """
    ids = _dimension_ids(fact, star)
    stored_id, computed, doubles = F.col(fact.id_column), fact_id(fact, star), double_columns(fact)
    own = F.when(F.coalesce(stored_id != computed, F.lit(True)), F.struct(
        stored_id.alias("id"), F.when(stored_id.isNull(), F.monotonically_increasing_id()).alias("row")))
    stored = target.withColumn("__own", own).withColumn("__src", F.lit(0)).withColumns({i: packed_key(F.col(i)) for i in ids})
    new = source.withColumn("__own", F.lit(None).cast("struct<id: string, row: bigint>")).withColumn("__src", F.lit(1))
    new = new.withColumns({i: F.unhex(i) for i in ids})  # ids just hashed from labels need no check
    flagged = stored.drop(fact.id_column).unionByName(new.drop(fact.id_column))
    group = [c for c in flagged.columns if c not in (*doubles, AUDIT_COLUMN, "__src")]
    hashed = [value_text(F.col(c), "double").alias(f"__text_{c}") for c in doubles]
    dealt = [fact.partition_column, *[c for c in group if c not in (fact.partition_column, "__own")]]
    merged = flagged.repartitionByRange(*dealt).groupBy(*group, *hashed).agg(*[_prefer_source(c) for c in [*doubles, AUDIT_COLUMN]])
    # Stored in order, neighbours share most of their ids: the files are smaller, and so are the shuffles of later merges.
    ordered = merged.sortWithinPartitions(fact.partition_column, *[i for i in ids if i != fact.partition_column])
    return ordered.withColumns({i: unpacked_key(F.col(i)) for i in ids}), F.when(F.col("__own").isNull(), computed).otherwise(F.col("__own.id"))


def dealt_fact(feed: DataFrame, fact: Fact, star: Star, chosen: Callable[[str], Column] = F.max) -> tuple[DataFrame, Column]:
    """A batch's distinct fact rows without their ids, for partitions of which no stored row stays, and the column of ids.

    They are dealt out and ordered as by ``upsert_fact``.  As there are no stored ids to compare with, rows travel with their
    labels, and these are hashed once per distinct row, after the shuffle.  ``chosen`` picks among doubles that are hashed alike.
    """
    doubles, used = double_columns(fact), list(dict.fromkeys(p.column for p in (fact.separator, *fact.parts)))
    group = [c for c in used if c not in doubles]
    first = next(p.column for p in (fact.separator, *fact.parts)
                 if fact.partition_column == (star.dimension(p.dimension).id_column if p.dimension else p.column))
    dealt = feed.where(label_filter(fact)).select(*used).repartitionByRange(first, *[c for c in group if c != first])
    hashed = [value_text(F.col(c), "double").alias(f"__text_{c}") for c in doubles]
    records = dealt.groupBy(*group, *hashed).agg(*[chosen(c).alias(c) for c in doubles]) if doubles else dealt.distinct()
    rows = fact_rows(records, fact, star).drop(fact.id_column)
    ids = [i for i in _dimension_ids(fact, star) if i != fact.partition_column]
    return rows.sortWithinPartitions(fact.partition_column, *ids), fact_id(fact, star)


def _dimension_ids(fact: Fact, star: Star) -> list[str]:
    return list(dict.fromkeys(star.dimension(p.dimension).id_column for p in (*fact.parts, fact.separator) if p.dimension))


def _with_audit(df: DataFrame, stamp: datetime) -> DataFrame:
    """The rows without metadata columns, stamped with this run's audit time."""
    kept = drop_metadata_columns(df)
    return kept.select(*[c for c in kept.columns if c != AUDIT_COLUMN], audit_stamp(stamp))


def ensure_dimension(store: StarStore, dim: Dimension) -> bool:
    """Create the dimension table empty if it is missing: id, label, audit column."""
    schema = StructType([StructField(dim.id_column, StringType()), StructField(dim.label_column, StringType())])
    return store.ensure_target(dim.name, schema)


def ensure_fact(store: StarStore, fact: Fact, feed_schema: StructType) -> bool:
    """Create the fact table empty if it is missing, typed from its feed and partitioned."""
    types = {f.name: f.dataType for f in feed_schema.fields}
    fields = [StructField(name, types.get(name, StringType())) for name in fact_columns(fact, store.star)]
    return store.ensure_target(fact.name, StructType(fields), fact.partition_column)


def merge_dimension(store: StarStore, dim: Dimension, members: DataFrame, stamp: datetime) -> None:
    """Upsert members by id into the stored dimension (created if missing)."""
    ensure_dimension(store, dim)
    source = _with_audit(members.where(F.col(dim.label_column).isNotNull()), stamp)
    merged = upsert_hashed(store.table(dim.name), source, dim.id_column)
    store.replace_table(dim.name, merged)


def touched_partition_values(rows: DataFrame, column: str) -> list:
    """Distinct partition values of a batch; bounded by the table's partition count."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def partition_predicate(column: str, values: list) -> Column:
    """Null-safe membership in ``values``, usable for partition pruning."""
    present = [v for v in values if v is not None]
    pred = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        pred = pred | F.col(column).isNull()
    return pred


def merge_fact(store: StarStore, fact: Fact, feed_rows: DataFrame, stamp: datetime) -> None:
    """Upsert a batch's fact rows by id, rewriting only the partitions the rows fall in.

    The touched partitions are read off the feed rows (one cheap column scan; a fact row
    keeps its feed row's partition value), so the target scan is pruned before the fact
    rows are hashed and de-duplicated, once, inside the write.
    """
    ensure_fact(store, fact, feed_rows.schema)
    part = fact.partition_column
    values = touched_partition_values(
        feed_rows.where(label_filter(fact)).select(partition_value(fact, store.star)), part)
    if not values:
        return
    target = store.partitions(fact.name, part, values)
    if target.isEmpty():
        _replace_partitions(store, fact, *dealt_fact(feed_rows, fact, store.star), stamp)
        return
    source = _with_audit(fact_rows(feed_rows, fact, store.star), stamp)
    merged, row_id = upsert_fact(target, source, fact, store.star)
    store.overwrite_partitions(fact.name, merged.withColumn(fact.id_column, row_id), part, dealt=True)


def _replace_partitions(store: StarStore, fact: Fact, rows: DataFrame, row_id: Column, stamp: datetime) -> None:
    stamped = _with_audit(rows.withColumn(fact.id_column, row_id), stamp)
    store.overwrite_partitions(fact.name, stamped, fact.partition_column, dealt=True)


def rebuild_fact(store: StarStore, fact: Fact, feed_rows: DataFrame, first_year: int, stamp: datetime) -> None:
    """Replace a year-based fact's partitions from ``first_year`` on by what the raw feed gives.

    Earlier years and rows without a year keep their files and audit times.  A year the feed no
    longer has is emptied.  Only the chosen years are read, from the feed as from the table.
    """
    ensure_fact(store, fact, feed_rows.schema)
    part = fact.partition_column
    chosen = F.col(part) >= first_year
    stored_years = set(touched_partition_values(store.table(fact.name).where(chosen), part))
    wanted = feed_rows.where(chosen)
    feed_years = set(touched_partition_values(wanted.where(label_filter(fact)), part))
    if feed_years:
        _replace_partitions(store, fact, *dealt_fact(wanted, fact, store.star, F.min), stamp)
    for year in sorted(stored_years - feed_years):
        store.clear_partition(fact.name, part, year)


def view_sql(store: StarStore, view: View) -> str:
    """SQL of a dashboard view over the stored tables: the fact joined to its dimensions."""
    star = store.star
    fact = star.fact(view.fact)
    select, joins = [], []
    for i, vc in enumerate(view.columns):
        if vc.dimension is None:
            select.append(f"f.`{vc.column}`")
            continue
        dim = star.dimension(vc.dimension)
        alias = f"d{i}"
        select.append(f"{alias}.`{dim.label_column}` AS `{vc.column}`")
        joins.append(f"JOIN {store.name(dim.name)} {alias} ON f.`{dim.id_column}` = {alias}.`{dim.id_column}`")
    return f"SELECT {', '.join(select)} FROM {store.name(fact.name)} f " + " ".join(joins)


def publish_views(store: StarStore) -> list[str]:
    """Create or replace every dashboard view whose tables exist; returns their names."""
    published = []
    for view in store.star.views:
        fact = store.star.fact(view.fact)
        needed = [fact.name] + [c.dimension for c in view.columns if c.dimension]
        if all(store.table_exists(n) for n in needed):
            store.publish_view(view.name, view_sql(store, view))
            published.append(view.name)
    return published


def open_star(spark: SparkSession, root: str, star: Star = CANCER_STAR) -> StarStore:
    """The star kept in a storage folder, ready to query, whichever process wrote it.

    The catalog of a new process may know none of its tables; they are declared again over the
    files, and the views over them, with those that the store keeps definitions of.  Relations without
    files are empty.
    """
    store = StarStore(spark, root, star)
    for dim in star.dimensions:
        ensure_dimension(store, dim)
    for fact in star.facts:
        ensure_fact(store, fact, spark.createDataFrame([], star.feed(fact.feed).raw_ddl).schema)
    publish_views(store)
    if kept := store.kept_views():
        loader = RawLoader(store, star)
        for feed in star.feeds:  # kept views may read the raw tables
            loader.raw_table(feed)
        for name, query in kept.items():
            store.publish_view(name, query)
    return store


def extend_member_keys(store: StarStore, batch: Mapping[str, DataFrame], stamp: datetime | None = None) -> DataFrame:
    """Give the batch's new dimension members integer keys, and return the whole key table.

    The table only grows: a member keeps its key for good, and new ones go on from the highest key of
    their dimension.  A replayed batch finds its members known and adds nothing.
    """
    schema = StructType([StructField("dimension", StringType()), StructField("label", StringType()),
                         StructField("member_key", IntegerType())])
    store.ensure_target(MEMBER_KEYS, schema)
    members = labels_by_dimension(batch, store.star.dimensions)
    new = extended_keys(store.table(MEMBER_KEYS), members, "dimension", "label", "member_key")
    new.select("*", audit_stamp(stamp or now_utc())).write.insertInto(store.name(MEMBER_KEYS))
    return store.table(MEMBER_KEYS)


def batch_members(store: StarStore, batch: Mapping[str, DataFrame], dims: list[Dimension]) -> DataFrame | None:
    """Distinct (dimension, label) pairs of a batch for all ``dims``, staged once.

    One pass over each feed replaces one scan per dimension and source column; the
    dimension merges then read this small staged set.
    """
    if not dims:
        return None
    pairs = labels_by_dimension(batch, dims).where(F.col("label").isNotNull()).distinct()
    path = store.path("staging", "members", uuid.uuid4().hex[:12])
    pairs.write.parquet(path)
    store.supersede(path)
    return store.spark.read.parquet(path)


def member_rows(members: DataFrame, dim: Dimension) -> DataFrame:
    """One dimension's members from the staged pairs, with their label-hash ids."""
    labels = members.where(F.col("dimension") == dim.name).select("label")
    return labels.select(hash_key(F.col("label")).alias(dim.id_column), F.col("label").alias(dim.label_column))


def refresh_star(store: StarStore, batch: Mapping[str, DataFrame], stamp: datetime | None = None,
                 stop_after_dimensions: bool = False, publish: bool = True,
                 relations: set[str] | None = None) -> None:
    """Merge one batch of feed rows into the star: dimensions, then facts, then views.

    ``batch`` maps feed names to their new rows; feeds without new rows are left out so
    their targets are not written.  ``stop_after_dimensions`` ends the refresh after the
    dimension merges (used to rehearse a failure between the two steps); ``relations``
    limits the refresh to some stored tables.
    """
    stamp = stamp or now_utc()
    star: Star = store.star
    dims = [d for d in star.dimensions if (relations is None or d.name in relations)
            and any(f in batch for f, _ in d.sources)]
    members = batch_members(store, batch, dims)
    dim_tasks = [lambda dim=dim: merge_dimension(store, dim, member_rows(members, dim), stamp) for dim in dims]
    with shuffles_freed(store.spark):
        run_concurrently(dim_tasks)
    if stop_after_dimensions:
        raise RefreshInterrupted("stopped after the dimension merges")
    fact_tasks = []
    for fact in star.facts:
        if relations is not None and fact.name not in relations:
            continue
        if fact.feed in batch:
            fact_tasks.append(lambda fact=fact: merge_fact(store, fact, batch[fact.feed], stamp))
    with shuffles_freed(store.spark):
        run_concurrently(fact_tasks)
    if publish:
        publish_views(store)


def run_concurrently(tasks: list) -> None:
    """Run independent table merges as concurrent Spark jobs; re-raise the first failure.

    Each task writes its own table, so the jobs share the cluster without touching each
    other's files; the caller's step order (dimensions, then facts) is kept.
    """
    if len(tasks) <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


class RefreshInterrupted(RuntimeError):
    """Raised when a refresh is stopped on purpose between its steps."""
