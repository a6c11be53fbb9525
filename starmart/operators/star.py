"""Building dimensions, facts and dashboard rows from feed DataFrames.

Dimension ids are label hashes, so a fact resolves its ids by hashing its own labels
instead of joining the dimensions: the two are equal whenever the dimension was built from
the same rows, which holds for every batch here.  ``resolve_keys`` keeps the join form for
dimensions supplied from elsewhere.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import hash_key, row_hash_key, value_text
from starmart.model import CANCER_STAR, Dimension, Fact, FactPart, Star, View


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by position of frames with the same column count."""
    return reduce(DataFrame.unionAll, frames)


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """Set union by position: one row per distinct tuple, NULL equal to NULL."""
    return union_all(frames).distinct()


def sort_members(members: DataFrame) -> DataFrame:
    """``(dimension, position, label)`` of ``(dimension, label)`` rows, numbered in reading order from 1.

    Letters decide first, then accents, then case, by Unicode's own order for all languages; a binary order would
    put capitals and accented letters apart.  Labels that this order holds equal follow by code point.
    """
    reading = Window.partitionBy("dimension").orderBy(F.collate("label", "UNICODE"), "label")
    return members.select("dimension", F.row_number().over(reading).alias("position"), "label")


def join_with_suffix(left: DataFrame, right: DataFrame, on: list[str], suffix: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``on``; right-hand columns whose names collide with the left get ``suffix``.

    NULL keys never match.  Spark picks the join strategy from measured sizes: a broadcast
    only when one side is under the broadcast threshold, else a sort-merge join.
    """
    clash = [c for c in right.columns if c in left.columns and c not in on]
    renamed = right.withColumnsRenamed({c: f"{c}{suffix}" for c in clash})
    return left.join(renamed, on, how)


def pooled_labels(feeds: Mapping[str, DataFrame], dim: Dimension, keep_nulls: bool = False) -> DataFrame:
    """The dimension's source columns of the given feeds stacked into one ``label`` column."""
    parts = [feeds[f].select(F.col(c).alias("label")) for f, c in dim.sources if f in feeds]
    pooled = union_all(parts)
    return pooled if keep_nulls else pooled.where(F.col("label").isNotNull())


def labels_by_dimension(feeds: Mapping[str, DataFrame], dims, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(dimension, label, *extra)`` for every source column of ``dims``, NULL labels included.

    Each feed is scanned once: its label columns are turned into (dimension, label) rows with
    an ``inline`` of an array of structs, instead of one scan per source column.
    """
    frames = []
    for feed_name, df in feeds.items():
        pairs = [(d.name, c) for d in dims for f, c in d.sources if f == feed_name]
        if not pairs:
            continue
        arr = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("label")) for d, c in pairs])
        frames.append(df.select(F.inline(arr), *extra))
    return union_all(frames)


def build_dimension(feeds: Mapping[str, DataFrame], dim: Dimension) -> DataFrame | None:
    """Distinct non-NULL labels of the dimension's sources among ``feeds``, with md5 ids.

    The distinct is a partial then final hash aggregate, so a label repeated on many rows
    (a headline total, say) is combined on the map side before the shuffle.  Returns None
    when none of the dimension's feeds is present.
    """
    if not any(f in feeds for f, _ in dim.sources):
        return None
    members = pooled_labels(feeds, dim).distinct()
    return members.select(hash_key(F.col("label")).alias(dim.id_column), F.col("label").alias(dim.label_column))


def label_filter(fact: Fact) -> Column:
    """True for rows whose dimension labels are all non-NULL."""
    parts = (fact.separator, *fact.parts)
    return reduce(lambda a, b: a & b, [F.col(p.column).isNotNull() for p in parts if p.dimension])


def _part_output(part: FactPart, star: Star) -> Column:
    if part.dimension is None:
        return F.col(part.column)
    return hash_key(F.col(part.column)).alias(star.dimension(part.dimension).id_column)


def _part_text(part: FactPart) -> Column:
    if part.dimension is not None:
        return hash_key(F.col(part.column))
    return value_text(F.col(part.column), part.kind)


def fact_rows(feed: DataFrame, fact: Fact, star: Star = CANCER_STAR, nulls: str = "mark") -> DataFrame:
    """Fact rows for every feed row with non-NULL labels, before de-duplication."""
    sep_dim = star.dimension(fact.separator.dimension)
    separator = hash_key(F.col(fact.separator.column))
    row_id = row_hash_key(separator, [_part_text(p) for p in fact.parts], nulls=nulls)
    cols = [row_id.alias(fact.id_column), separator.alias(sep_dim.id_column)]
    cols += [_part_output(p, star) for p in fact.parts]
    return feed.where(label_filter(fact)).select(*cols)


def fact_id(fact: Fact, star: Star = CANCER_STAR) -> Column:
    """The row id computed from a fact's own columns; equal to the one that ``fact_rows`` takes from labels."""
    texts = [F.col(star.dimension(p.dimension).id_column) if p.dimension else value_text(F.col(p.column), p.kind) for p in fact.parts]
    return row_hash_key(F.col(star.dimension(fact.separator.dimension).id_column), texts).alias(fact.id_column)


def double_columns(fact: Fact) -> list[str]:
    """Fact columns holding doubles: hashed at fixed scale, so not exactly functions of the id."""
    return [p.column for p in fact.parts if p.kind == "double"]


def collapse_by_id(rows: DataFrame, id_column: str, doubles: list[str]) -> DataFrame:
    """One row per id of rows whose non-double columns are all functions of the id.

    Grouping on every non-double column (instead of ``dropDuplicates`` on the id, which has
    to carry string payloads through a sort-based aggregate) keeps a hash aggregate with
    map-side combining; doubles that agree to the hashed scale take their least value.
    """
    if not doubles:
        return rows.distinct()
    keys = [c for c in rows.columns if c not in doubles]
    return rows.groupBy(*keys).agg(*[F.min(c).alias(c) for c in doubles]).select(*rows.columns)


def build_fact(feed: DataFrame, fact: Fact, star: Star = CANCER_STAR, nulls: str = "mark") -> DataFrame:
    """One row per distinct fact id: repeated and republished rows collapse.

    Partial aggregation folds republished copies of a cell before they leave the map side,
    so a hot headline cell costs one row per map task in the shuffle.  Rows collapse by their labels
    and measures, doubles by the text that is hashed; the ids follow from what is left and are not moved.
    """
    if nulls == "mark":
        doubles, used = double_columns(fact), list(dict.fromkeys(p.column for p in (fact.separator, *fact.parts)))
        rows = feed.where(label_filter(fact)).select(*used)
        texts = [value_text(F.col(c), "double").alias(f"__text_{c}") for c in doubles]
        records = rows.groupBy(*[c for c in used if c not in doubles], *texts).agg(
            *[F.min(c).alias(c) for c in doubles]) if doubles else rows.distinct()
        return fact_rows(records, fact, star)
    return collapse_by_id(fact_rows(feed, fact, star, nulls), fact.id_column, double_columns(fact))


def partition_value(fact: Fact, star: Star = CANCER_STAR) -> Column:
    """The fact's partition column computed from a feed row (a copied column or a label hash)."""
    for part in (fact.separator, *fact.parts):
        if part.dimension is None and part.column == fact.partition_column:
            return F.col(part.column).alias(fact.partition_column)
        if part.dimension and star.dimension(part.dimension).id_column == fact.partition_column:
            return hash_key(F.col(part.column)).alias(fact.partition_column)
    raise ValueError(f"{fact.name} has no column {fact.partition_column} to partition by")


def fact_columns(fact: Fact, star: Star = CANCER_STAR) -> list[str]:
    sep = star.dimension(fact.separator.dimension).id_column
    return [fact.id_column, sep] + [
        star.dimension(p.dimension).id_column if p.dimension else p.column for p in fact.parts
    ]


def resolve_keys(feed: DataFrame, fact: Fact, dims: Mapping[str, DataFrame], star: Star = CANCER_STAR) -> DataFrame:
    """Join form of key resolution: swap each label for its id through a dimension join.

    Inner joins drop rows whose label is NULL or missing from the dimension.  Spark picks
    broadcast or sort-merge joins from the dimensions' measured sizes.
    """
    out = feed
    for part in (fact.separator, *fact.parts):
        if part.dimension is None:
            continue
        dim = star.dimension(part.dimension)
        d = dims[dim.name].select(F.col(dim.id_column), F.col(dim.label_column).alias(f"__label_{dim.name}"))
        out = out.join(d, out[part.column] == d[f"__label_{dim.name}"], "inner").drop(f"__label_{dim.name}")
    columns, doubles = fact_columns(fact, star), double_columns(fact)
    # Row ids hardly compress and follow from the other columns, so they are computed after the shuffle.
    group = [c for c in columns if c not in (fact.id_column, *doubles)]
    texts = [value_text(F.col(c), "double").alias(f"__text_{c}") for c in doubles]
    records = out.groupBy(*group, *texts).agg(*[F.min(c).alias(c) for c in doubles]) if doubles else out.select(*group).distinct()
    return records.withColumn(fact.id_column, fact_id(fact, star)).select(*columns)


def view_select(view: View, star: Star = CANCER_STAR) -> list[str]:
    return [c.column for c in view.columns]


def denormalize(fact_df: DataFrame, dims: Mapping[str, DataFrame], view: View, star: Star = CANCER_STAR) -> DataFrame:
    """Replace every dimension id of a fact by its label (inner joins, no aggregation)."""
    out = fact_df
    for vc in view.columns:
        if vc.dimension is None:
            continue
        dim = star.dimension(vc.dimension)
        out = out.join(dims[dim.name].select(dim.id_column, F.col(dim.label_column).alias(vc.column)),
                       dim.id_column, "inner")
    return out.select(*view_select(view, star))


def view_rows_from_feed(feed: DataFrame, view: View, star: Star = CANCER_STAR) -> DataFrame:
    """Dashboard rows computed straight from a feed: distinct records with labels renamed.

    Equal to ``denormalize`` over a star built from the same rows, because every id of a
    fact built from a batch is found in the dimensions built from that batch.
    """
    fact = star.fact(view.fact)
    separator = hash_key(F.col(fact.separator.column))
    row_id = row_hash_key(separator, [_part_text(p) for p in fact.parts])
    label_of = {p.dimension: p.column for p in (fact.separator, *fact.parts) if p.dimension}
    out_cols = [F.col(label_of[vc.dimension]).alias(vc.column) if vc.dimension else F.col(vc.column)
                for vc in view.columns]
    rows = feed.where(label_filter(fact)).select(row_id.alias(fact.id_column), *out_cols)
    return collapse_by_id(rows, fact.id_column, double_columns(fact)).drop(fact.id_column)
