"""Quality rules: counts every text must pass, then how well a public vocabulary fits the text.

A tokenizer trained on ordinary text needs more tokens, falls back to bytes more often and repeats other
tokens on junk.  What is ordinary differs by language, so each language has its own bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.language_id import SCRIPTS, letter_tables
from starmart.llm.repeated_passages import RunNames
from starmart.llm.tables import map_by_id, stored

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
CACHE_ENTRIES = 800_000
#: Measures with a band, and the least distance of a band's ends from the quartiles.
BANDS = {"chars_per_token": 0.25, "byte_share": 0.03, "entropy_level": 0.02}


class _PieceIds(dict):
    """Word -> its ids in a SentencePiece vocabulary, as 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        ids = np.array(self.model.encode(word), "<i4").tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _pieces(path: str) -> _PieceIds:
    return _PieceIds(path)


def _words(text: str) -> list[str]:
    """Runs of characters without ASCII white space, and empty strings where white space follows white space."""
    for character in WHITE_SPACE[1:]:
        text = text.replace(character, " ")
    return text.split(" ")


def repeated_window_words(text: str, window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text."""
    runs = RunNames(text)
    if runs.n_words <= window:
        return 0
    _, which, counts = np.unique(runs.of(window), return_inverse=True, return_counts=True)
    inside = np.zeros(runs.n_words, bool)
    for shift in range(window):
        inside[shift:runs.n_words - window + 1 + shift] |= counts[which] > 1
    return int(inside.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _measure(text: str | None, pieces: _PieceIds) -> tuple:
    text = text or ""
    words = _words(text)
    n_words = len(words) - words.count("")
    ids = np.frombuffer(b"".join(map(pieces.__getitem__, words)), "<i4")
    _, counts = np.unique(ids, return_counts=True)
    share = counts / max(1, len(ids))
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    kinds = np.bincount(letter_tables()[0][np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)],
                        minlength=len(SCRIPTS))[1:]
    return (n_words, word_chars, sum(map(text.count, SYMBOLS)), duplicate_lines(text), repeated_window_words(text),
            float(kinds.sum()) / len(ids) if len(ids) else None, float(pieces.is_byte[ids].mean()) if len(ids) else None,
            float(-(share * np.log(share)).sum() / np.log(len(ids))) if len(ids) > 1 else None,
            SCRIPTS[1 + int(kinds.argmax())] if kinds.any() else SCRIPTS[0])


_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "chars_per_token double, byte_share double, token_entropy double, script string")


def measure_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Counts and vocabulary measures of every text, with its ``doc_id`` and ``lang``.

    ``chars_per_token`` is the vocabulary's fertility, the letters that a token covers, ``byte_share`` the share of tokens that stand for
    single bytes, and ``token_entropy`` the entropy of the text's tokens as a share of its maximum.  They
    are null where a text has too few tokens to tell.  A null text counts as empty.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(vocabulary_path)
        names = [column.split()[0] for column in _MEASURES.split(", ")]
        for batch in batches:
            found = pd.DataFrame([_measure(t, pieces) for t in batch["text"]], columns=names)
            yield pd.concat([batch[["doc_id", "lang"]].reset_index(drop=True), found], axis=1)

    return map_by_id(docs.select("doc_id", "lang", "text"), rows, f"doc_id long, lang string, {_MEASURES}")


def base_failed() -> Column:
    """Too few words, or over half of them in repeated runs of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def apply_quality_rules(docs: DataFrame, vocabulary_path: str, reach: float = 3.0) -> DataFrame:
    """Measures of every text with ``base_failed`` and ``kept``.

    Bands are set by language, or by main script where the language is null: from the lower quartile to
    the upper, widened on both sides by ``reach`` times their distance.  Quartiles are taken over all texts
    that pass the base rules.  A text outside any band is rejected; one in a group of its own is inside.

    ``token_entropy`` falls with the logarithm of a text's length, so its band is set after that trend is
    taken out and holds for texts of any length.  The other two bands are wider for short texts, in which
    one code or number weighs more.
    """
    measured = stored(measure_texts(docs, vocabulary_path).withColumn("base_failed", base_failed())
                      .withColumn("norm", F.coalesce("lang", F.concat(F.lit("script "), "script"))), "measures")
    length = F.log(F.greatest("n_words", F.lit(1)))
    trends = measured.where("not base_failed").groupBy("norm").agg(
        F.coalesce(F.regr_slope("token_entropy", length), F.lit(0.0)).alias("trend")).checkpoint()
    # One row a language or script, so every task can have them all.
    levelled = (measured.join(F.broadcast(trends), "norm", "left")
                .withColumn("entropy_level", F.col("token_entropy") - F.col("trend") * length))
    quartiles = levelled.where("not base_failed").groupBy("norm").agg(
        *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_quartiles") for m in BANDS]).checkpoint()
    inside = F.lit(True)
    for measure, least in BANDS.items():
        low, high = F.col(f"{measure}_quartiles")[0], F.col(f"{measure}_quartiles")[1]
        margin = F.greatest(reach * (high - low), F.lit(least))
        if measure != "entropy_level":
            margin *= 1 + 50 / F.greatest("n_words", F.lit(1))
        inside &= F.coalesce(F.col(measure).between(low - margin, high + margin), F.lit(True))
    return (levelled.join(F.broadcast(quartiles), "norm", "left").withColumn("kept", ~F.col("base_failed") & inside)
            .select(*[c for c in measured.columns if c not in ("norm", "base_failed")], "base_failed", "kept"))
