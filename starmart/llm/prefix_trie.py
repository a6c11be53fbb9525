"""How conversations share their beginnings: a trie of turns, grown as a burst trie over many tasks.

A container holds the conversations that begin with the same turns.  All start in one; a container with
more than ``CONTAINER_ROWS`` different conversations bursts: its common beginning becomes a head of the trie
and its conversations move on to a container for each next turn.  The containers that are left are dealt
out to tasks, sorted, and swept once into nodes.  What a subtree adds up to is then summed for the heads above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_root

#: Different conversations a container may hold before it bursts.
CONTAINER_ROWS = 1024
#: Nodes a task hands over at a time.
BATCH_NODES = 10_000

_WAITING = ["container", "depth", "parent_conv_id", "heads", "turns", "sequence", "n_convs", "conv_id"]
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_SWEPT = pa.schema([*((c.split()[0], pa.int64()) for c in _NODE.split(", ")), ("sequence", pa.string()), ("heads", pa.list_(pa.string()))])


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the ``(role, text)`` of each conversation by ``turn``, null first, then by role and text.

    Null roles and texts become empty.  Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = F.sort_array(F.collect_list(turn))
    return (conversations.where("conv_id is not null").groupBy("conv_id")
            .agg(F.transform(in_order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _turn(turn: Column) -> Column:
    """What tells a turn apart, and the words of its text."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.struct(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"))


def _next(container: Column, turn_id: Column) -> Column:
    return F.md5(F.concat(container, turn_id))


@dataclass
class _Node:
    """An open node of the sweep; ``below`` are the finished rows of its children, which wait for its ``conv_id``."""

    depth: int
    turn: str
    words: int
    sequence: str | None = None
    conv_id: int | None = None
    n_convs: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    below: list[tuple] = field(default_factory=list)

    def count(self, n_convs: int, conv_id: int) -> None:
        self.n_convs += n_convs
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)


class _Sweep:
    """Turns the sorted conversations of one container after the other into rows of nodes."""

    def __init__(self):
        self.container, self.parent, self.heads = None, None, None
        self.path: list[_Node] = []
        self.rows: list[tuple] = []

    def _close(self) -> None:
        node = self.path.pop()
        node.n_leaves = node.n_leaves or 1
        node.saved_tokens += (node.n_convs - 1) * node.words
        self.rows += [(*row[:2], node.conv_id, *row[3:]) for row in node.below]
        heads = None if self.path else self.heads
        row = (node.conv_id, node.depth, self.parent, node.n_convs, len(node.below), node.n_leaves, node.saved_tokens, node.sequence, heads)
        if not self.path:
            self.rows.append(row)
            return
        above = self.path[-1]
        above.below.append(row)
        above.count(node.n_convs, node.conv_id)
        above.n_leaves += node.n_leaves
        above.saved_tokens += node.saved_tokens

    def finish(self) -> None:
        while self.path:
            self._close()

    def add(self, container: str, depth: int, parent: int | None, heads: list[str], turns: list[dict], sequence: str,
            n_convs: int, conv_id: int) -> None:
        if container != self.container:
            self.finish()
            self.container, self.parent, self.heads = container, parent, heads
            top = turns[depth - 1] if depth else {"id": "", "words": 0}
            self.path.append(_Node(depth, top["id"], top["words"]))
        kept = 1
        while kept < len(self.path) and depth + kept <= len(turns) and self.path[kept].turn == turns[depth + kept - 1]["id"]:
            kept += 1
        while len(self.path) > kept:
            self._close()
        for at in range(depth + kept - 1, len(turns)):
            self.path.append(_Node(at + 1, turns[at]["id"], turns[at]["words"]))
        self.path[-1].sequence = sequence
        self.path[-1].count(n_convs, conv_id)

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SWEPT)], schema=_SWEPT)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sweep = _Sweep()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in _WAITING)):
            sweep.add(*row)
            if len(sweep.rows) >= BATCH_NODES:
                yield sweep.take()
    sweep.finish()
    if sweep.rows:
        yield sweep.take()


def _burst(waiting: DataFrame, container_rows: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The containers that fit, and the heads of those that burst."""
    whole, heads = [], []
    while True:
        last_words = F.when(F.col("depth") > 0, F.get("turns", F.col("depth") - 1)["words"]).otherwise(0)
        full = (waiting.groupBy("container").agg(
                    F.count("*").alias("rows"), F.sum("n_convs").alias("head_convs"), F.min("conv_id").alias("head_conv_id"),
                    F.max("depth").alias("head_depth"), F.max("parent_conv_id").alias("head_parent"), F.max(last_words).alias("words"))
                .where(F.col("rows") > container_rows).checkpoint())
        if full.isEmpty():
            return [*whole, waiting], heads
        joined = waiting.join(full, "container", "left")
        whole.append(joined.where("rows is null").select(_WAITING))
        moved = (joined.where((F.col("rows") > 0) & (F.size("turns") > F.col("depth")))
                 .withColumns({"heads": F.array_append("heads", F.col("container")), "parent_conv_id": F.col("head_conv_id"),
                               "container": _next(F.col("container"), F.get("turns", F.col("depth"))["id"]),
                               "depth": F.col("depth") + 1}).select(_WAITING).checkpoint())
        above = joined.where("rows > 0").select("container", "heads").distinct()
        heads.append(full.join(above, "container").select(
            F.col("head_conv_id").alias("conv_id"), F.col("head_depth").alias("depth"), F.col("head_parent").alias("parent_conv_id"),
            F.col("head_convs").alias("n_convs"), ((F.col("head_convs") - 1) * F.col("words")).alias("own_saved"),
            F.col("container").alias("sequence"), "heads"))
        waiting = moved


def _ends(members: DataFrame) -> DataFrame:
    """``(sequence, ends_sha256)``: the digest of the ascending ids of all conversations that are this sequence.

    A digest reads its ids in order, so they are first joined to pieces of up to 4096 ids in parallel.
    """
    pieces = (members.groupBy("sequence", F.shiftright("conv_id", 12).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist()):
                if sequence == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = sequence, sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["sequence", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["sequence", "ends_sha256"])

    return (pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids")
            .mapInArrow(digests, "sequence string, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """One row per distinct beginning of the conversations ``(conv_id, turns)``, from the empty one down.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number of turns; then come the
    parent's ``conv_id`` (null at depth 0), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in
    the subtree, itself included), ``saved_tokens`` (words that need not be processed again, over the subtree, if each
    shared turn is processed once) and ``ends_sha256`` (of the ids, comma-joined, of the conversations that end here).

    ``turns`` is an array of ``(role, text)``; null fields equal empty ones, and a null array is a conversation without turns.
    Conversations with equal turns are one row from the start, so thousands of copies weigh no more than
    one.  Each row counts as a conversation; rows without a ``conv_id`` are left out.  An empty table has no nodes.
    """
    shared_root(conversations.sparkSession)
    turns = F.coalesce(F.transform("turns", _turn), F.array().cast("array<struct<id:string,words:bigint>>"))
    members = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns"))
    members = members.withColumn("sequence", F.aggregate("turns", F.lit(""), lambda key, t: _next(key, t["id"]))).checkpoint()
    different = members.groupBy("turns", "sequence").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    whole, heads = _burst(different.select(
        F.lit("").alias("container"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.array().cast("array<string>").alias("heads"), "turns", "sequence", "n_convs", "conv_id").checkpoint(), container_rows)
    nodes = (reduce(DataFrame.unionByName, whole).repartition("container").sortWithinPartitions("container", "turns")
             .mapInArrow(_sweep, f"{_NODE}, sequence string, heads array<string>").checkpoint())
    if heads:
        upper = reduce(DataFrame.unionByName, heads).checkpoint()
        tops = nodes.where("heads is not null").select("heads", "n_leaves", "saved_tokens").unionByName(
            upper.select("heads", F.lit(0).cast("long").alias("n_leaves"), F.col("own_saved").alias("saved_tokens")))
        sums = (tops.select("n_leaves", "saved_tokens", F.size("heads").alias("above"), F.posexplode("heads").alias("at", "sequence"))
                .groupBy("sequence").agg(F.count_if(F.col("at") == F.col("above") - 1).alias("n_children"),
                                         F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below")))
        nodes = nodes.drop("heads").unionByName(upper.join(sums, "sequence").withColumn(
            "saved_tokens", F.col("own_saved") + F.col("saved_below")).select(*nodes.drop("heads").columns))
    return (nodes.join(_ends(members), "sequence", "left")
            .select(*[c.split()[0] for c in _NODE.split(", ")], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
