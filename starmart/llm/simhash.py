"""Near-duplicate detection by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints differ in at most ``2h`` bits exactly when some 64-bit value lies within ``h`` bits
of both.  Every fingerprint therefore emits all values of its ball of radius ``h``, and fingerprints
that emit one value are a link.  Sending each value through the shuffle would cost about two thousand
rows a fingerprint at ``h = 2``, so the values are dealt out by their leading bits: a fingerprint
travels once to each cell its ball reaches, and the cell's task spells out the values that lie in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import free_name, map_by_id, with_row_ids
from starmart.session import shared_root

HASH_SEED = 42
#: Distinct fingerprints a cell holds on average, and values that a task spells out at a time.
CELL_ROWS = 1024
VALUES_AT_ONCE = 1_000_000
#: A cell with so many times the average is full and is split on so many further bits.
FULL_CELLS = 64
SPLIT_BITS = 8
#: Shingles whose bits are counted at a time, which bounds the memory of a very long text.
SHINGLES_AT_ONCE = 65_536

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of one text: a bit is set if over half of its shingles' hashes have it set.

    Words are runs without ASCII white space, A-Z in lower case; a text with fewer words than a
    shingle is one shingle, a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    span = min(shingle_words, len(words))
    starts = np.concatenate(([0], spaces + 1))[: len(words) - span + 1].tolist()
    ends = np.append(spaces, len(joined))[span - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(joined[s:e], HASH_SEED)
                            for s, e in zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fp)`` of every row; the fingerprint is a long that holds the 64 bits."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fp": [text_fingerprint(t, shingle_words) for t in batch["text"]]})

    return map_by_id(docs.select("doc_id", "text"), rows, "doc_id long, fp long")


@cache
def _masks(bits: int, weight: int) -> np.ndarray:
    """All values with exactly ``weight`` of the lowest ``bits`` bits set."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), weight)], np.uint64)


def _meetings(fps: np.ndarray, reach: np.ndarray, cell: int, fixed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (index, index of the first of its group) of fingerprints whose balls share a value in a cell.

    The cell holds the values that start with the ``fixed`` bits of ``cell``; ``reach`` is how many
    of the remaining bits a fingerprint may still change.
    """
    free, most = 64 - fixed, int(reach.max())
    sizes = np.cumsum([comb(free, changed) for changed in range(most + 1)])
    if sizes[reach].sum() > VALUES_AT_ONCE and free > 8:
        step = 8 if free > 16 else free - 8
        own = (fps >> np.uint64(free - step)) & np.uint64((1 << step) - 1)
        for part in range(1 << step):
            left = reach - np.bitwise_count(own ^ np.uint64(part)).astype(reach.dtype)
            inside = np.flatnonzero(left >= 0)
            if len(inside) > 1:
                for a, b in _meetings(fps[inside], left[inside], (cell << step) | part, fixed + step):
                    yield inside[a], inside[b]
        return
    low = fps & np.uint64((1 << free) - 1)
    values, owners = [], []
    for changed in range(most + 1):
        who = np.flatnonzero(reach >= changed)
        masks = _masks(free, changed)
        values.append((low[who][:, None] ^ masks[None, :]).ravel())
        owners.append((who, len(masks)))
    spelled = np.concatenate(values)
    ordered = np.sort(spelled)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, spelled), len(shared) - 1)
    hit = np.flatnonzero(shared[at] == spelled)
    owner = np.concatenate([np.repeat(who, n) for who, n in owners])[hit]
    group = at[hit]
    order = np.lexsort((owner, group))
    owner, group = owner[order], group[order]
    first = np.concatenate(([True], group[1:] != group[:-1]))
    head = owner[np.maximum.accumulate(np.where(first, np.arange(len(owner)), 0))]
    pairs = np.unique(np.stack([owner, head], 1)[owner != head], axis=0)
    yield pairs[:, 0], pairs[:, 1]


def _dealt(prints: DataFrame, fixed: int, bits: int, radius: int) -> DataFrame:
    """``prints`` once in every cell of ``fixed + bits`` leading bits that what is left of its ball reaches.

    Its ``cell`` so far has ``fixed`` leading bits, and ``reach`` of the bits after them may be changed.
    """
    if not bits:
        return prints
    masks = [int(m) for changed in range(min(radius, bits) + 1) for m in _masks(bits, changed)]
    own = F.shiftrightunsigned("fp", 64 - fixed - bits).bitwiseAND(F.lit((1 << bits) - 1))
    return (prints.select("*", F.explode(F.lit(masks).cast("array<long>")).alias("mask"))
            .where(F.bit_count("mask") <= F.col("reach"))
            .select("fp", "rep", F.shiftleft("cell", bits).bitwiseOR(own.bitwiseXOR(F.col("mask"))).alias("cell"),
                    (F.col("reach") - F.bit_count("mask")).alias("reach")))


def close_pairs(prints: DataFrame, max_bits: int = 4, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(left, right)`` links between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row ``(fp, rep)`` per distinct fingerprint.  The links hold together all
    fingerprints that any chain of close pairs holds together, without listing every pair: those that
    meet in one value are pairwise close, and each is linked to the first of them.  Cells start with about
    ``cell_rows`` fingerprints; those that dense clusters fill are split on further bits.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both fingerprints change the same number of bits")
    radius = max_bits // 2
    fixed = max(0, int(np.ceil(np.log2(max(prints.count(), 1) / cell_rows))))
    waiting = _dealt(prints.select("fp", "rep", F.lit(0).cast("long").alias("cell"), F.lit(radius).alias("reach")), 0, fixed, radius)
    cells = []
    while fixed + SPLIT_BITS < 64:
        full = (waiting.groupBy("cell").agg(F.count("*").alias("rows")).where(F.col("rows") > FULL_CELLS * cell_rows)
                .select("cell").checkpoint())
        if full.isEmpty():
            break
        cells.append(waiting.join(full, "cell", "left_anti").withColumn("fixed", F.lit(fixed)))
        waiting = _dealt(waiting.join(full, "cell", "left_semi"), fixed, SPLIT_BITS, radius)
        fixed += SPLIT_BITS
    cells.append(waiting.withColumn("fixed", F.lit(fixed)))

    def collide(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rep")
        fps, reps = group["fp"].to_numpy().view(np.uint64), group["rep"].to_numpy()
        fixed, cell = map(int, key)
        meetings = _meetings(fps, group["reach"].to_numpy(np.int64), cell, fixed) if len(fps) > 1 else ()
        found = [np.stack([a, b], 1) for a, b in meetings]
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        near = np.bitwise_count(fps[pairs[:, 0]] ^ fps[pairs[:, 1]]) <= max_bits
        return pd.DataFrame({"left": reps[pairs[near, 0]], "right": reps[pairs[near, 1]]})

    return (reduce(DataFrame.unionByName, cells).groupBy("fixed", "cell")
            .applyInPandas(collide, "left long, right long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` that a chain of fingerprints, each at most
    ``max_bits`` bits from the next, reaches.  Null and empty texts share fingerprint 0.  Copies of a
    text meet as one fingerprint before anything is compared, so a group of any size costs one row.
    Rows without a ``doc_id`` are compared like others and never name a group that has an id.  An empty table gives an empty result; further columns of ``docs`` are ignored.
    """
    shared_root(docs.sparkSession)
    marked = with_fingerprints(docs, shingle_words).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("rep")).checkpoint()
    joined = connected_components(close_pairs(prints, max_bits), "left", "right")
    classes = (prints.join(joined, prints["rep"] == joined["node"], "left")
               .select("fp", F.coalesce("component", "rep").alias("component_id")).checkpoint())
    return marked.join(classes, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Rows without a ``doc_id``, and rows that share one but differ in text, are documents of their own.  They
    stay only where their group has no other document, the one whose hash is lowest.  Rows equal in
    ``doc_id`` and text are one document, of which any row stays.
    """
    shared_root(docs.sparkSession)
    row_id = free_name(docs, "own_row_id")
    rows = with_row_ids(docs, row_id)
    groups = near_duplicates(rows.select(F.col(row_id).alias("doc_id"), "text"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row_id)).distinct()
    return rows.join(kept, row_id, "left_semi").dropDuplicates([row_id]).select(*docs.columns)
