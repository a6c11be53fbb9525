"""Language identification word by word, so that mixed-language texts are labelled span by span.

Each word is scored in every language that uses its script, by the trigrams of its letters.  A Viterbi
pass over the words then picks the sequence of languages with the best total score, where each change of
language costs a fixed penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_root

#: Blocks of letters by script: first and last code point.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
SCRIPTS = ["none", *SCRIPT_RANGES, "other"]
#: Trigrams share this many counters.
BUCKETS = 1 << 16
#: A language uses a script if at least this share of its training letters is written in it.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"
#: What a change of language costs, in units of log-probability.
SWITCH_PENALTY = 12.0
#: Letters and other characters labelled together, which bounds a worker's memory.
CHARS_AT_ONCE = 4_000_000


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the script of a letter (0 for all else), and its lower case."""
    script = np.zeros(0x110000, np.uint8)
    letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    script[letters] = len(SCRIPTS) - 1
    for number, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script[first:last + 1][letters[first:last + 1]] = number
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in np.flatnonzero(letters):
        if len(small := chr(c).lower()) == 1:
            lower[c] = ord(small)
    return script, lower


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of each letter, and each word's first letter and script; a word is a run of letters."""
    script, lower = letter_tables()
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = script[points]
    is_letter = kind > 0
    letter = np.where(is_letter, lower[points], 0).astype(np.uint32)
    mixed = letter[:-2] * np.uint32(0x9E3779B1) ^ letter[1:-1] * np.uint32(0x85EBCA77) ^ letter[2:] * np.uint32(0xC2B2AE3D)
    here = is_letter[1:-1]
    buckets = ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16))[here]
    first = (here & ~is_letter[:-2])[here]
    return buckets, np.flatnonzero(first), kind[1:-1][here][first]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each trigram bucket by language, and which languages use which script."""

    languages: tuple[str, ...]
    scores: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (word, language) and letters of each word, and whether any language uses its script."""
        buckets, starts, scripts = _words(text)
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32), np.zeros(0, np.int64), np.zeros(0, bool)
        scores = np.add.reduceat(self.scores[buckets], starts, axis=0)
        allowed = self.uses_script[scripts]
        scores[~allowed] = -1e4
        known = allowed.any(axis=1)
        scores[~known] = 0
        return scores, np.diff(np.append(starts, len(buckets))), known


def viterbi(scores: list[np.ndarray], switch_penalty: float) -> list[np.ndarray]:
    """Best language of each word of each text; all texts take a step at the same time."""
    lengths = np.array([len(s) for s in scores])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    flat = np.concatenate([scores[i] for i in order])
    base = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    came_from = np.zeros(len(flat), np.int16)
    switched = np.zeros(flat.shape, bool)
    total = np.zeros((len(lengths), flat.shape[1]), np.float64)
    for step, n in enumerate(active):
        now, at = total[:n], base[:n] + step
        if step:
            best = now.argmax(axis=1)
            changed = now[np.arange(n), best][:, None] - switch_penalty
            came_from[at], switched[at] = best, changed > now
            now = np.maximum(now, changed)
        total[:n] = now + flat[at]
    state, labels = total.argmax(axis=1), np.zeros(len(flat), np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = base[:n] + step
        labels[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], came_from[at], state[:n])
    found: list[np.ndarray] = [labels[:0]] * len(scores)
    for place, i in enumerate(order):
        found[i] = labels[base[place]:base[place] + lengths[place]]
    return found


def train_languages(docs: DataFrame, docs_per_language: int = 2000) -> LanguageModel:
    """Trigram model of the values of ``lang``, from at most ``docs_per_language`` texts of each.

    The texts are those whose ids hash lowest, so the choice depends neither on order nor on partitions.
    Rows without text or language teach nothing.
    """
    shared_root(docs.sparkSession)
    known = docs.where("lang is not null and text is not null")
    # Three times as many ids as are needed hash below this share, so no language is ranked as a whole.
    shares = known.groupBy("lang").agg((F.lit(3.0 * docs_per_language) / F.count("*")).alias("share"))
    hashed = known.select("doc_id", "lang", (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0 ** 53)).alias("hash"))
    lowest = Window.partitionBy("lang").orderBy("hash", "doc_id")
    # One row a language, fewer than the model holds, so every task can have them all.
    chosen = (hashed.join(F.broadcast(shares.checkpoint()), "lang").where(F.col("hash") < F.col("share"))
              .withColumn("place", F.row_number().over(lowest))
              .where(F.col("place") <= docs_per_language).select("doc_id").distinct())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                trigrams, letters = np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPTS), np.int64)
                for text in texts:
                    buckets, starts, scripts = _words(text)
                    trigrams += np.bincount(buckets, minlength=BUCKETS)
                    np.add.at(letters, scripts, np.diff(np.append(starts, len(buckets))))
                both = np.concatenate((trigrams, letters))
                seen = np.flatnonzero(both)
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": both[seen]})

    counts = (known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
              .mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"]] = counts["n"]
    trigrams, letters = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    shares = letters / np.maximum(letters.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).T.astype(np.float32).copy(),
                         (shares >= SCRIPT_SHARE).T.copy())


def _label(texts: list[str | None], model: LanguageModel, switch_penalty: float) -> Iterator[tuple]:
    """Language, its share of letters, the share of letters in known scripts, and spans of each text."""
    scored = [model.word_scores(t if t and model.languages else "") for t in texts]
    labels = viterbi([s for s, *_ in scored], switch_penalty) if any(len(s) for s, *_ in scored) else []
    for i, (_, letters, known) in enumerate(scored):
        if not len(letters):
            yield UNDETERMINED, 0.0, 0.0, []
            continue
        held = np.bincount(labels[i], weights=letters * known, minlength=len(model.languages))
        turns = np.concatenate(([0], np.flatnonzero(np.diff(labels[i])) + 1, [len(letters)]))
        yield model.languages[held.argmax()], held.max() / letters.sum(), held.sum() / letters.sum(), [
            {"lang": model.languages[labels[i][a]], "first_word": int(a), "n_words": int(b - a)}
            for a, b in zip(turns[:-1], turns[1:])]


def _labelled(text: str, model: LanguageModel, switch_penalty: float) -> Column:
    """The labels of column ``text`` as a struct ``(lang_pred, score, known_share, spans)``."""

    @F.pandas_udf("lang_pred string, score double, known_share double, spans array<struct<lang: string, first_word: int, n_words: int>>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum([len(t or "") for t in batch]) // CHARS_AT_ONCE
            rows = [row for _, texts in batch.groupby(part) for row in _label(texts.to_list(), model, switch_penalty)]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "known_share", "spans"])

    return label(text)


def label_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(doc_id, lang_pred, score, spans)`` of every row.

    ``spans`` lists the text's runs of one language with first word and number of words, a word being a
    run of letters.  ``lang_pred`` is the language of most letters and ``score`` its share of all letters.
    Words in a script that no language of the model uses join the span around them but count for no
    language, so a text of nothing else has score 0.  Null texts, texts without letters and all texts under
    an empty model are ``und`` with score 0.
    """
    return docs.select("doc_id", _labelled("text", model, switch_penalty).alias("label")).select(
        "doc_id", "label.lang_pred", "label.score", "label.spans")


def id_fold(folds: int) -> Column:
    """The fold of a document: its id's checksum modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def in_known_languages(docs: DataFrame, model: LanguageModel, min_share: float = 0.3) -> DataFrame:
    """``docs`` without texts that are not in the model's languages.

    Those are texts without letters, texts with over half of their letters in scripts that no language of
    the model uses, and texts in which no language has ``min_share`` of the letters.  An unknown language
    in a known script can't be told from the known ones and stays.
    """
    label = _labelled("text", model, SWITCH_PENALTY)
    return docs.where((label["lang_pred"] != UNDETERMINED) & (label["known_share"] >= 0.5) & (label["score"] >= min_share))
