"""Mixing the sources of a corpus to target weights.

A source's weight is its token share raised to an exponent between 0 and 1, normalised.  1 keeps the
corpus as it is, 0 gives every source the same weight.  The exponent is found by bisection, for a
target entropy of the mixture or for a limit on how often a source may be repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_root

#: Documents a block holds on average.  A source is used in whole blocks, then in part of one.
BLOCK_DOCS = 1000
BISECTIONS = 50


def mixture_weights(shares: list[float], exponent: float) -> list[float]:
    """Normalised ``share ** exponent``; a source without tokens has weight 0."""
    powers = [s ** exponent if s > 0 else 0.0 for s in shares]
    total = sum(powers)
    return [p / total for p in powers]


def entropy(weights: list[float]) -> float:
    return -sum(w * log(w) for w in weights if w > 0)


def most_repeats(shares: list[float], weights: list[float]) -> float:
    """Passes over the most repeated source when the least repeated one is used exactly once."""
    ratios = [w / s for s, w in zip(shares, weights) if s > 0]
    return max(ratios) / min(ratios)


def _bisect(flat_enough: Callable[[float], bool]) -> float:
    """The exponent at which ``flat_enough`` turns false, given that it falls from 0 to 1."""
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return low


def solve_exponent(shares: list[float], target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent whose mixture has ``target_entropy`` (nats), or repeats no source over ``max_repeats`` times.

    With both, the larger exponent wins, so the limit holds and the entropy is met as far as it can be.
    """
    found = [0.0]
    if target_entropy is not None:
        found.append(_bisect(lambda x: entropy(mixture_weights(shares, x)) > target_entropy))
    if max_repeats is not None and most_repeats(shares, mixture_weights(shares, 0.0)) > max_repeats:
        found.append(_bisect(lambda x: most_repeats(shares, mixture_weights(shares, x)) > max_repeats))
    return max(found)


def _plan(counted: DataFrame, target_entropy: float | None, max_repeats: float | None,
          budget: float | None) -> DataFrame:
    """One row per source: whole passes, share of its tokens in the last one, and number of blocks."""
    sources = counted.groupBy("mix_source").agg(F.sum("mix_tokens").alias("own"), F.count("*").alias("rows")).collect()
    total = sum(r["own"] for r in sources)
    shares = [r["own"] / total if total else 0.0 for r in sources]
    weights = mixture_weights(shares, solve_exponent(shares, target_entropy, max_repeats)) if total else shares
    size = budget if budget is not None else max((r["own"] / w for r, w in zip(sources, weights) if w), default=0.0)
    rows = []
    for source, weight in zip(sources, weights):
        passes = round(size * weight / source["own"], 9) if source["own"] else 1.0
        rows.append((source["mix_source"], int(passes), (passes % 1.0) * source["own"],
                     max(1, source["rows"] // BLOCK_DOCS)))
    # The driver has just held these rows, one per source, so they are small enough to send to every task.
    return F.broadcast(counted.sparkSession.createDataFrame(rows, "mix_source string, mix_whole int, mix_rest double, mix_blocks long"))


def _last_pass(counted: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with where each source's last pass ends: ``mix_end_block`` and ``mix_end_doc``, both places in its order."""
    dealt = counted.join(plan, "mix_source").select("*", *_places(F.col("mix_whole") + 1))
    blocks = dealt.groupBy("mix_source", "mix_rest", "mix_block").agg(F.sum("mix_tokens").alias("held"))
    in_order = Window.partitionBy("mix_source").orderBy("mix_block")
    cut = (blocks.withColumn("upto", F.sum("held").over(in_order))
           .where("upto > mix_rest and upto - held <= mix_rest")
           .select("mix_source", "mix_block", (F.col("mix_rest") - F.col("upto") + F.col("held")).alias("room")))
    by_doc = Window.partitionBy("mix_source").orderBy("mix_doc")
    docs = dealt.join(cut, ["mix_source", "mix_block"]).withColumn("upto", F.sum("mix_tokens").over(by_doc))
    ends = (docs.groupBy("mix_source", F.col("mix_block").alias("mix_end_block"))
            .agg(F.max(F.when(F.col("upto") <= F.col("room"), F.col("mix_doc"))).alias("mix_end_doc")))
    return plan.join(ends, "mix_source", "left")


def _places(number: Column) -> list[Column]:
    """A document's block and its own place in pass ``number``, both as positions in that pass's pseudo-random order."""
    block = F.pmod(F.xxhash64("mix_id"), F.col("mix_blocks"))
    return [F.xxhash64("mix_source", block, number).alias("mix_block"),
            F.xxhash64("mix_id", number).alias("mix_doc")]


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = 1.5,
                budget: float | None = None) -> DataFrame:
    """``docs`` as often as the mixture uses them, with ``mix_pass``, ``mix_block``, ``mix_doc`` and ``mix_tokens``.

    Sorting a source by pass, block and document gives its order in the mixture: each pass goes through
    the source's blocks, and each block through its documents, in a permutation of its own.  ``budget`` is the mixture's size in tokens, which are words
    here; by default it is the smallest that uses every document at least once.  A source takes whole
    passes, then whole blocks of a last pass, then single documents while its budget lasts, so it misses
    its budget by less than a document.

    Where the last pass ends is one row per source, and each document decides by itself whether it
    comes before, so texts are not shuffled and no source is gathered in one task.  Null sources are one
    source, and rows without a ``doc_id`` are used alike.  Documents without words take part in whole passes, and a source that has no others is used
    once.  Columns of ``docs`` that start with ``mix_`` are left out.  Rows that repeat a ``doc_id`` are used alike.  An empty table gives an empty mixture.
    """
    shared_root(docs.sparkSession)
    own = [c for c in docs.columns if not c.startswith("mix_")]
    keyed = docs.select(*own, F.coalesce(F.col("source").cast("string"), F.lit("\0null")).alias("mix_source"),
                        F.col("doc_id").alias("mix_id"),
                        F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("mix_tokens"))
    counted = keyed.select("mix_source", "mix_id", "mix_tokens").checkpoint()
    plan = _last_pass(counted, _plan(counted, target_entropy, max_repeats, budget)).checkpoint()
    in_last = (F.col("mix_rest") > 0) & ((F.col("mix_block") < F.col("mix_end_block")) | (
        (F.col("mix_block") == F.col("mix_end_block")) & (F.col("mix_doc") <= F.col("mix_end_doc"))))
    used = (keyed.join(F.broadcast(plan), "mix_source").select("*", *_places(F.col("mix_whole") + 1))
            .withColumn("mix_times", F.col("mix_whole") + F.coalesce(in_last, F.lit(False)).cast("int"))
            .where("mix_times > 0").drop("mix_block", "mix_doc"))
    return (used.select("*", F.explode(F.sequence(F.lit(1), F.col("mix_times"))).alias("mix_pass"))
            .select(*own, "mix_pass", *_places(F.col("mix_pass")), "mix_tokens"))
