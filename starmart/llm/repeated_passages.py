"""Passages that occur more than once in a corpus, found by grouping hashed runs of words.

Of all suffixes of all texts only those are retained that start at a minimiser: the position whose next
``PREFIX_WORDS`` words have the least name among ``GAP`` positions in a row.  The choice depends on the
words alone, so a passage of ``PREFIX_WORDS + GAP - 1`` words keeps the same suffix wherever it occurs.

No suffixes are sorted.  Their prefixes are grouped by name, a 64-bit hash of a run of words, which takes
the place of a sorted suffix array: neighbours in word order can miss a passage's best partner, and a passage
shared by a third of all documents would meet in one task, while groups are summed before the shuffle.
Suffixes whose prefix occurs again are extended to the left and to the right by naming the runs of
``min_words`` words around them, and those found again are the repeated passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import free_name, stored, with_row_ids
from starmart.session import shared_root

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.int64).view(np.uint64)
_WORD = re.compile(r"[^ \t-\r]+")


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64))), dtype=np.uint64)


class RunNames:
    """Names of all runs of words of one text: equal runs have equal names, whatever white space is between.

    A name is a polynomial of the run's bytes modulo 2**64, taken from running sums.
    """

    _up, _down = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)

    def __init__(self, text: str | None):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        self.joined = b" ".join(words)
        data = np.frombuffer(self.joined, np.uint8)
        if len(data) >= len(RunNames._up):
            RunNames._up, RunNames._down = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        self.n_words = len(words)
        spaces = np.flatnonzero(data == 0x20)
        self.starts, self.ends = np.concatenate(([0], spaces + 1)), np.append(spaces, len(data))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * self._up[: len(data)])))

    def of(self, length: int) -> np.ndarray:
        """The name of each run of ``length`` words, by first word."""
        starts, ends = self.starts[: self.n_words - length + 1], self.ends[length - 1:]
        name = (self.sums[ends] - self.sums[starts]) * self._down[starts]
        name = (name ^ (name >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return name ^ (name >> np.uint64(32))


def minimisers(names: np.ndarray, gap: int) -> np.ndarray:
    """Positions that hold the least name (the first, if tied) of some ``gap`` positions in a row."""
    least = np.lib.stride_tricks.sliding_window_view(names, gap).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))


def _suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Retained suffixes ``(name, text_name, doc_id, at)``, and one row per text with ``at = -n_words``."""
    gap = min_words // 2

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, wholes, ids, places = [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                runs = RunNames(text)
                if runs.n_words < min_words:
                    continue
                prefixes, whole = runs.of(min_words - gap + 1), runs.of(runs.n_words)
                at = minimisers(prefixes, gap)
                names += [prefixes[at], whole]
                places += [at, [-runs.n_words]]
                wholes.append(np.repeat(whole, len(at) + 1))
                ids.append(np.repeat(doc_id, len(at) + 1))
            if ids:
                yield pd.DataFrame({"name": np.concatenate(names).view(np.int64),
                                    "text_name": np.concatenate(wholes).view(np.int64),
                                    "doc_id": np.concatenate(ids), "at": np.concatenate(places).astype(np.int32)})

    return docs.select("doc_id", "text").mapInPandas(rows, "name long, text_name long, doc_id long, at int")


def _extensions(docs: DataFrame, shared: DataFrame, min_words: int) -> DataFrame:
    """Names of all runs of ``min_words`` words that hold the prefix of a suffix with an equal neighbour."""
    gap = min_words // 2

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, wholes, ids, places = [], [], [], []
            for doc_id, text, places_of in zip(batch["doc_id"], batch["text"], batch["places"]):
                runs = RunNames(text)
                if runs.n_words < min_words:
                    continue
                starts = np.unique(np.asarray(places_of)[:, None] - np.arange(gap)[None, :])
                starts = starts[(starts >= 0) & (starts <= runs.n_words - min_words)]
                names.append(runs.of(min_words)[starts])
                wholes.append(np.repeat(runs.of(runs.n_words), len(starts)))
                ids.append(np.repeat(doc_id, len(starts)))
                places.append(starts)
            if ids:
                yield pd.DataFrame({"name": np.concatenate(names).view(np.int64),
                                    "text_name": np.concatenate(wholes).view(np.int64),
                                    "doc_id": np.concatenate(ids), "at": np.concatenate(places).astype(np.int32)})

    return (docs.select("doc_id", "text").join(shared, "doc_id")
            .mapInPandas(rows, "name long, text_name long, doc_id long, at int"))


def _met_again(runs: DataFrame) -> DataFrame:
    """``(name, first_doc, first_at)`` of names found at two places, not counting copies of a whole text."""
    place = F.struct("text_name", "at")
    return (runs.groupBy("name").agg(F.min(place).alias("low"), F.max(place).alias("high"),
                                     F.min(F.struct("doc_id", "at")).alias("first"))
            .where("low != high").select("name", "first").checkpoint())


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, first_word, n_words, first)`` of every passage of ``min_words`` or more that occurs again.

    Words are runs without ASCII white space, compared exactly.  ``first`` marks the occurrence with the
    smallest ``doc_id`` and position, the one to keep; passages that overlap in a document are one row.
    Null and shorter texts have no passages; rows that repeat a ``doc_id`` count as one document.  Rows without a
    ``doc_id`` are documents of their own after all others, unless their texts are equal, and keep their null.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    if docs.where("doc_id is null").isEmpty():
        return _passages(docs, min_words)
    named = with_row_ids(docs.where("doc_id is null"), "row_id")
    found = _passages(docs.where("doc_id is not null").unionByName(named.select(F.col("row_id").alias("doc_id"), "text")), min_words)
    nameless = named.select(F.col("row_id").alias("doc_id"), F.lit(True).alias("nameless")).distinct()
    return found.join(nameless, "doc_id", "left").select(
        F.when(F.col("nameless").isNull(), F.col("doc_id")).alias("doc_id"), "first_word", "n_words", "first")


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """The passages of documents that all have a ``doc_id``.

    Copies of a whole text are found by the text's own name, without comparing their passages.
    """
    suffixes = stored(_suffixes(docs, min_words), "suffixes")
    inner = suffixes.where("at >= 0")
    shared = (inner.join(_met_again(inner).select("name"), "name").groupBy("doc_id")
              .agg(F.collect_set("at").alias("places")))
    runs = stored(_extensions(docs, shared, min_words), "passages")
    passages = runs.join(_met_again(runs), "name").select(
        "doc_id", F.col("at").alias("low"), (F.col("at") + min_words).alias("high"),
        (F.struct("doc_id", "at") == F.col("first")).alias("first"))
    texts = suffixes.where("at < 0")
    copied = (texts.groupBy("name").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
              .where("original != last").checkpoint())
    copies = texts.join(copied, "name").select(
        "doc_id", F.lit(0).alias("low"), (-F.col("at")).alias("high"), (F.col("doc_id") == F.col("original")).alias("first"))
    in_text = Window.partitionBy("doc_id", "first").orderBy("low", "high")
    before = F.max("high").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (passages.unionByName(copies).withColumn("opens", F.coalesce(F.col("low") > before, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "first", "passage").agg(F.min("low").alias("first_word"), F.max("high").alias("end"))
            .select("doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "first"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` (first word, number of words) and the white space after them."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for first, n in sorted(spans):
        kept.append(text[at:max(at, starts[first])])
        at = max(at, starts[first + n])
    return "".join(kept) + text[at:]


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with each repeated passage left only where it occurs first; texts that were nothing else go.

    All columns stay as they are but ``text``.  Documents without repeated passages are unchanged.  Rows
    without a ``doc_id``, and rows that share one but differ in text, are documents of their own after all others.
    """
    shared_root(docs.sparkSession)
    row_id, to_cut, after = (free_name(docs, name) for name in ("own_row_id", "repeats_to_cut", "text_after_cuts"))
    rows = with_row_ids(docs, row_id)
    passages = _passages(rows.select(F.col(row_id).alias("doc_id"), "text"), min_words)
    cuts = (passages.where("not first").groupBy(F.col("doc_id").alias(row_id))
            .agg(F.collect_list(F.struct("first_word", "n_words")).alias(to_cut)))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or f is None else cut_words(t, list(zip(f, c)))
                          for t, f, c in zip(texts, firsts, counts)], dtype=object)

    cut = cut.asNondeterministic()  # or Spark would cut each text again for the filter below
    joined = rows.join(cuts, row_id, "left")
    text = F.when(F.col(to_cut).isNull(), F.col("text")).otherwise(cut("text", f"{to_cut}.first_word", f"{to_cut}.n_words"))
    return (joined.withColumn(after, text)
            .where(F.col(to_cut).isNull() | F.col(after).rlike(r"[^ \t-\r]"))
            .select(*[F.col(after).alias("text") if c == "text" else F.col(c) for c in docs.columns]))
