"""A star whose facts refer to dimension members by small integer keys that never change."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.keys import hash_key, value_text
from starmart.model import Dimension, Fact
from starmart.operators.merge import audit_stamp, batch_members, now_utc, run_concurrently, touched_partition_values
from starmart.operators.rank import extended_keys
from starmart.operators.star import double_columns, fact_id, label_filter, partition_value, union_all
from starmart.sources.catalog import AUDIT_COLUMN, StarStore


def key_column(dim: Dimension) -> str:
    return dim.id_column.removesuffix("_ID") + "_KEY"


def keyed_members(store: StarStore) -> DataFrame:
    """``(dimension, member_key, label, first_run)`` of all stored members."""
    for dim in store.star.dimensions:
        store.ensure_target(dim.name, StructType.fromDDL(f"{key_column(dim)} int, {dim.label_column} string, FIRST_RUN int"))
    return union_all([store.table(d.name).select(
        F.lit(d.name).alias("dimension"), F.col(key_column(d)).alias("member_key"), F.col(d.label_column).alias("label"),
        F.col("FIRST_RUN").alias("first_run")) for d in store.star.dimensions])


def upsert_keyed(target: DataFrame, source: DataFrame, fact: Fact) -> DataFrame:
    """The rows of both without their ids; where they agree, the source's doubles and audit time hold.

    Rows are grouped by keys and measures, doubles by the text that is hashed, and are dealt out once for that and for
    a write into partitions.  Their ids, which hardly compress, follow from what is left and are not moved.
    """
    part, doubles = fact.partition_column, double_columns(fact)
    rows = target.drop(fact.id_column).withColumn("__new", F.lit(False)).unionByName(source.withColumn("__new", F.lit(True)))
    group = [part, *[c for c in rows.columns if c not in (part, *doubles, AUDIT_COLUMN, "__new")]]
    texts = [value_text(F.col(c), "double").alias(f"__text_{c}") for c in doubles]
    return rows.repartitionByRange(*group).groupBy(*group, *texts).agg(*[
        F.coalesce(F.min(F.when(F.col("__new"), F.col(c))), F.max(c)).alias(c) for c in [*doubles, AUDIT_COLUMN]])


def _merge_fact(store: StarStore, fact: Fact, feed_rows: DataFrame, stamp: datetime) -> None:
    """Upsert a batch's fact rows, labels swapped for keys, into the partitions that they fall in."""
    part = fact.partition_column
    parts = [fact.separator, *fact.parts]
    source = feed_rows.where(label_filter(fact)).select(*dict.fromkeys(p.column for p in parts))
    dims = {p.column: store.star.dimension(p.dimension) for p in parts if p.dimension}
    for column, dim in dims.items():
        keys = store.table(dim.name).select(F.col(dim.label_column).alias(column), key_column(dim))
        source = source.join(keys, column).drop(column)
    types = {f.name: f.dataType for f in source.schema}
    measures = [p.column for p in parts if not p.dimension]
    keyed = [key_column(dim) for dim in dims.values()]
    store.ensure_target(fact.name, StructType([StructField(fact.id_column, StringType()), *[
        StructField(c, types[c]) for c in [*measures, *keyed]]]), part)
    values = touched_partition_values(feed_rows.where(label_filter(fact)).select(partition_value(fact, store.star)), part)
    if not values:
        return
    merged = upsert_keyed(store.partitions(fact.name, part, values), source.select("*", audit_stamp(stamp)), fact)
    for dim in dims.values():
        merged = merged.join(store.table(dim.name).select(key_column(dim), hash_key(F.col(dim.label_column)).alias(dim.id_column)), key_column(dim))
    store.overwrite_partitions(fact.name, merged.withColumn(fact.id_column, fact_id(fact, store.star)), part, dealt=True)


def refresh_keyed_star(store: StarStore, batch: Mapping[str, DataFrame], run: int, stamp: datetime | None = None) -> None:
    """Merge one batch of feed rows: new members get the next keys of their dimension, then the facts are merged.

    The store is one of its own, as its tables are named like those with label-hash ids.  A replayed batch finds
    its members known and its facts stored, so only their audit times change.
    """
    stamp, known = stamp or now_utc(), keyed_members(store)
    members = batch_members(store, batch, list(store.star.dimensions))
    new = extended_keys(known.select("dimension", "label", "member_key"), members, "dimension", "label", "member_key").checkpoint()
    for dim in store.star.dimensions:
        new.where(F.col("dimension") == dim.name).select(
            "member_key", "label", F.lit(run), audit_stamp(stamp)).write.insertInto(store.name(dim.name))
    run_concurrently([lambda fact=fact: _merge_fact(store, fact, batch[fact.feed], stamp)
                      for fact in store.star.facts if fact.feed in batch])
