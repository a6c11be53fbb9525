"""Packing tokenized documents into fixed-length training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import map_by_id
from starmart.llm.word_tokens import WordIds
from starmart.session import shared_root

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces packed together in one task.  Best fit leaves a few sequences of each group part empty, so
#: larger groups waste less; this many take about a second.
GROUP_PIECES = 20_000


@dataclass(frozen=True)
class Capacities:
    """What one sequence may hold, and how much each part counts when sequences are compared.

    ``attention`` bounds the sum of squared piece lengths, the cost of attention within documents.
    The defaults for documents and attention never exclude what the token capacity admits.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        if self.tokens < 1 or self.documents < 1 or self.attention < self.tokens ** 2:
            raise ValueError("a sequence must be able to hold one full piece")


def token_pieces(docs: DataFrame, tokenizer_path: str, tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of each document: its ids, closed by ``end_id``, cut only if longer than ``tokens``.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers.  A null or
    empty text is a document of one token.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = WordIds(tokenizer_path).text_ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_of(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at:at + 4 * tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_by_id(docs.select("doc_id", "text"), cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, limits: Capacities = Capacities(), rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of each piece, longest pieces first.

    A piece goes where all three residual capacities admit it and, by ``rule``, either what would be
    left is least (``norm``, weighted squares of the shares left) or piece and residual point the same
    way (``dot``, weighted dot product).  A piece that fits nowhere opens a sequence.
    """
    full = np.array([limits.tokens, limits.documents, limits.attention], np.float64)
    weights = np.array(limits.weights)
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((3, len(lengths)))
    names = np.empty(len(lengths), np.int64)
    n_open = n_all = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], np.float64)
        room = left[:, :n_open]
        fits = np.flatnonzero((room[0] >= need[0]) & (room[1] >= need[1]) & (room[2] >= need[2]))
        if len(fits):
            if rule == "norm":
                rest = (room[:, fits] - need[:, None]) / full[:, None]
                at = fits[np.argmin(weights @ (rest * rest))]
            else:
                at = fits[np.argmax((weights * need / full ** 2) @ room[:, fits])]
        else:
            at, n_open = n_open, n_open + 1
            left[:, at], names[at] = full, n_all
            n_all += 1
        sequence[i], offset[i] = names[at], limits.tokens - left[0, at]
        left[:, at] -= need
        if left[0, at] <= 0 or left[1, at] <= 0:
            n_open -= 1
            left[:, at], names[at] = left[:, n_open], names[n_open]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, limits: Capacities = Capacities(),
                   end_id: int = 1, rule: str = "norm") -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its gapless ``offset`` there.

    Pieces are dealt at random into groups of about ``GROUP_PIECES``, each packed by one task, so no
    group grows with the data or with a frequent document.  Rows that repeat a ``doc_id`` or have none are packed
    as documents of their own; an empty table packs into none; further columns are ignored.
    """
    shared_root(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, limits.tokens, end_id).checkpoint()
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="group")
        sequence, offset = best_fit(group["length"].to_numpy(), limits, rule)
        return group.assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    packed = (pieces.select("*", F.floor(F.rand(7) * groups).cast("long").alias("group"))
              .withColumn("doc_id", F.col("doc_id").cast("string"))
              .groupBy("group").applyInPandas(pack, f"{PIECE_SCHEMA}, sequence_id long, offset long".replace("doc_id long", "doc_id string")))
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
