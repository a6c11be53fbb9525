"""Exact search for the vectors with the largest inner products, with cover trees over both sides.

Each task grows a cover tree over its candidates and walks it together with a tree over the queries.  No
inner product between two nodes can exceed that of their centres by more than their covering radii allow,
so a pair of nodes is skipped once every query in it has ``k`` better candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_run_dir

#: Queries sent to the tasks at a time, and candidates in one tree.
QUERIES_AT_ONCE = 20_000
TREE_VECTORS = 4096
LEAF_VECTORS = 64
#: Score of a place that no candidate has taken yet.
UNTAKEN = -np.iinfo(np.int64).max


@dataclass
class Node:
    """A ball that covers its ``members`` (row numbers): centre, radius, and smaller balls within."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list["Node"] = field(default_factory=list)

    def __post_init__(self):
        self.length = float(np.linalg.norm(self.centre))


def _leaves(vectors: np.ndarray, members: np.ndarray) -> list[Node]:
    found = []
    for at in range(0, len(members), LEAF_VECTORS):
        part = members[at:at + LEAF_VECTORS]
        centre = vectors[part].mean(axis=0)
        found.append(Node(centre, float(np.linalg.norm(vectors[part] - centre, axis=1).max()), part))
    return found


def cover_tree(vectors: np.ndarray, members: np.ndarray | None = None) -> Node:
    """The tree of ``vectors``: children halve the radius and their centres lie further apart than it.

    Vectors that cover no other at half the radius are gathered in leaves of ``LEAF_VECTORS``.
    """
    members = np.arange(len(vectors)) if members is None else members
    centre = vectors[members[0]]
    node = Node(centre, float(np.linalg.norm(vectors[members] - centre, axis=1).max()), members)
    if len(members) <= LEAF_VECTORS or node.radius == 0:
        node.children = _leaves(vectors, members) if len(members) > LEAF_VECTORS else []
        return node
    rest, alone = members, []
    while len(rest):
        near = np.linalg.norm(vectors[rest] - vectors[rest[0]], axis=1) <= node.radius / 2
        covered = rest[near]
        if len(covered) == 1:
            alone.append(covered)
        else:
            node.children.append(cover_tree(vectors, covered))
        rest = rest[~near]
    if alone:
        node.children += _leaves(vectors, np.concatenate(alone))
    return node


class Search:
    """The ``k`` best candidates of each query so far: highest score, then smallest id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = query_ids, queries, k
        self.tree = cover_tree(queries.astype(np.float64))
        self.scores = np.full((len(queries), k), UNTAKEN)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search one tree of candidates, each of another id than those before."""
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.queries).max(initial=0)) * vectors.shape[1]
        kind = np.float64 if largest < 2 ** 53 else np.int64
        self._walk(self.tree, cover_tree(vectors.astype(np.float64)), self.queries.astype(kind), ids, vectors.astype(kind))

    def _walk(self, group: Node, node: Node, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        most = (group.centre @ node.centre + group.length * node.radius + node.length * group.radius
                + group.radius * node.radius)
        if most + abs(most) * 1e-9 + 1 < self.scores[group.members, -1].min():
            return
        if group.children and (group.radius >= node.radius or not node.children):
            for part in group.children:
                self._walk(part, node, queries, ids, vectors)
        elif node.children:
            near = [-float(group.centre @ c.centre) - group.length * c.radius for c in node.children]
            for at in np.argsort(near, kind="stable"):
                self._walk(group, node.children[at], queries, ids, vectors)
        else:
            self._compare(group.members, queries, ids[node.members], vectors[node.members])

    def _compare(self, group: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = (queries[group] @ vectors.T).astype(np.int64)
        scores[self.ids[group][:, None] == ids[None, :]] = UNTAKEN
        better = scores.max(axis=1) >= self.scores[group, -1]
        group, scores = group[better], scores[better]
        if not len(group):
            return
        scores = np.concatenate((self.scores[group], scores), axis=1)
        found = np.concatenate((self.found[group], np.broadcast_to(ids, (len(group), len(ids)))), axis=1)
        order = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[group] = np.take_along_axis(scores, order, axis=1)
        self.found[group] = np.take_along_axis(found, order, axis=1)

    def rows(self) -> pd.DataFrame:
        real = self.scores > UNTAKEN
        return pd.DataFrame({"query_id": np.repeat(self.ids, self.k).reshape(-1, self.k)[real],
                             "vec_id": self.found[real], "score": self.scores[real]})


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Neither null nor empty, without null or non-finite components."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest integer inner products of every query row.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of whole numbers.  All rows but the query's own
    are candidates; ties go to the smaller ``vec_id``, and a query with fewer candidates gets all.  Vectors
    of another length than the query's aren't candidates, and rows that repeat a ``vec_id`` count once.

    Rows without a ``vec_id`` take no part.

    Queries go to the tasks in blocks of ``QUERIES_AT_ONCE``, and each block is held against all rows; a
    task returns ``k`` candidates per query of the block.  A block's result is written before the next block is
    read, so the driver holds one block at a time.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "nearest")
    vectors = vectors.where("vec_id is not null").select("vec_id", "embedding", F.size("embedding").alias("length"))
    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        asked = (queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
                 .drop_duplicates("vec_id").sort_values("vec_id"))
        asked = {n: (g["vec_id"].to_numpy(), np.stack(g["embedding"].to_list())) for n, g in asked.groupby("length")}

        def search(batches: Iterator[pd.DataFrame], asked=asked) -> Iterator[pd.DataFrame]:
            searches = {n: Search(ids, rows, k) for n, (ids, rows) in asked.items()}
            seen = np.zeros(0, np.int64)
            for batch in batches:
                batch = batch.drop_duplicates("vec_id")
                batch = batch[~batch["vec_id"].isin(seen)]
                seen = np.concatenate((seen, batch["vec_id"].to_numpy()))
                for n, same in batch.groupby("length"):
                    for at in range(0, len(same) if n in searches else 0, TREE_VECTORS):
                        part = same.iloc[at:at + TREE_VECTORS]
                        searches[n].add(part["vec_id"].to_numpy(), np.stack(part["embedding"].to_list()))
            yield from (s.rows() for s in searches.values())

        (vectors.mapInPandas(search, "query_id long, vec_id long, score long").distinct()
         .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/{block}"))
    return (spark.read.schema("query_id long, rank int, vec_id long, score long")
            .parquet(*[f"{folder}/{block}" for block in range(blocks)]))
