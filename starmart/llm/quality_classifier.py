"""Text quality by logistic regression over hashed word n-grams, trained with FTRL-proximal updates.

Single words and pairs are hashed as they stand and by form.  A word's form keeps its case pattern and
punctuation, or says that it repeats the word before, so what marks junk carries over to unseen words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import map_by_id

BUCKET_BITS = 18
CACHE_ENTRIES = 800_000
#: A text's n-gram shares add up to this, so that weights stay near 1.
TEXT_MASS = 20.0
_RUNS = [(re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a"), (re.compile(r"\d+"), "0")]
_REPEATED = np.uint64(0x5BD1E995)


class _WordCodes(dict):
    """Word -> hash of the word in the upper 32 bits, of its form in the lower."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        form = word
        for pattern, sign in _RUNS:
            form = pattern.sub(sign, form)
        code = (xxhash.xxh32_intdigest(word.lower().encode("utf-8", "surrogatepass")) << 32
                | xxhash.xxh32_intdigest(form.encode("utf-8", "surrogatepass")))
        self[word] = code
        return code


@cache
def _codes() -> _WordCodes:
    return _WordCodes()


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hashed words, word pairs, forms and form pairs of a whole text, repeats included."""
    words = (text or "").split()
    codes = np.fromiter(map(_codes().__getitem__, words), np.uint64, len(words))
    word, form = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    form[1:][word[1:] == word[:-1]] = _REPEATED
    grams = [word + np.uint64(1 << 33), form + np.uint64(1 << 34)]
    grams += [s[:-1] * np.uint64(31) + s[1:] + np.uint64(k << 35) for k, s in ((1, word), (2, form))]
    return (np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)


def score(weights: np.ndarray, text: str | None) -> float:
    """Probability of label 1; the last weight is the bias, all there is for an empty text."""
    buckets = ngram_buckets(text)
    total = weights[-1] + (TEXT_MASS * weights[buckets].mean() if len(buckets) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def follow_regularised_leader(texts: list[str | None], labels: np.ndarray, passes: int = 2, alpha: float = 0.3,
                              beta: float = 1.0, l1: float = 0.01, l2: float = 0.1) -> np.ndarray:
    """Weights after FTRL-proximal updates on each text in turn."""
    rows = []
    for text in texts:
        buckets, counts = np.unique(ngram_buckets(text), return_counts=True)
        rows.append((np.append(buckets, 1 << BUCKET_BITS).astype(np.int64),
                     np.append(TEXT_MASS * counts / max(1, counts.sum()), 1.0)))
    z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)

    def weights_at(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for (at, value), label in zip(rows, labels):
            now = weights_at(at)
            error = 1 / (1 + np.exp(-np.clip(now @ value, -35, 35))) - label
            gradient = error * value
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * now
            n[at] += gradient ** 2
    return weights_at(slice(None))


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, shards: int = 8) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, quality) on at most ``max_docs`` texts, those whose ids hash lowest.

    The texts are dealt over ``shards`` tasks, and the weights are the mean of what the tasks learn, so
    only weights reach the driver.  Rows without a label or a ``doc_id`` are left out; without any, all weights are 0.
    An id with several labels counts as its highest, and rows that repeat a ``doc_id`` each teach its label.
    """
    chosen = (labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        weights = follow_regularised_leader(group["text"].tolist(), group["quality"].to_numpy())
        used = np.union1d(np.flatnonzero(weights), [1 << BUCKET_BITS])  # every task tells its bias, also one of 0
        return pd.DataFrame({"bucket": used, "weight": weights[used]})

    place = F.xxhash64("doc_id", F.lit("order"))
    learned = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
               .select("text", "quality", place.alias("place"), F.pmod(place, F.lit(shards)).alias("shard"))
               .groupBy("shard").applyInPandas(learn, "bucket int, weight double")
               .groupBy("bucket").agg(F.sum("weight").alias("weight"), F.count("*").alias("tasks")).toPandas())
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    weights[learned["bucket"]] = learned["weight"] / learned["tasks"].max()
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` of every row; null and empty texts get the score of the bias."""
    light = weights.astype(np.float32)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([score(light, t) for t in batch["text"]], np.float64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores,
                                "predicted": (scores >= threshold).astype(np.int32)})

    return map_by_id(docs.select("doc_id", "text"), rows, "doc_id long, score double, predicted int")
