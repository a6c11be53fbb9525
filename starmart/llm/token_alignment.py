"""Which tokens of two tokenizers cover the same text, and how often each pair meets in a corpus.

Both tokenizers encode the whole text first.  Where a token with a leading space starts in both at the same
byte, the text is cut into windows.  Windows are mostly single words, so the alignment of a window is
remembered under the ids it holds.  Documents are aligned in blocks: a block knows its distinct pairs, which are summed
over all blocks, and the sums go back to the blocks instead of to every token.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.session import shared_root

#: How the byte-level vocabulary splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens of the documents that are summed up as one block, and ids in remembered windows, which bounds a task's memory.
BLOCK_TOKENS = 2_000_000
REMEMBERED_IDS = 1_500_000

_ALIGNED = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                      ("pairs", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),
                      ("codes", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64()))])
_ALIGNED_SPARK = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                  "pairs array<int>, times array<long>, codes array<long>, docs array<long>")
_RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """A tokenizer's ids for a text that starts with a space, and the bytes that each id stands for."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.sizes = [len(p) for p in pieces]
        self.lengths = np.array(self.sizes, np.int64)
        self.spaced = np.array([p.startswith(b" ") for p in pieces])


class ByteLevel(Vocabulary):
    def __init__(self, path: str):
        """``path`` is a byte-level BPE file of the ``tokenizers`` library, whose ids follow the order of its merges."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special, byte = {t["content"] for t in spec["added_tokens"]}, _byte_of_character()
        ranks = {bytes(map(byte.__getitem__, piece)): n for piece, n in spec["model"]["vocab"].items() if piece not in special}
        pieces = [b""] * (1 + max(spec["model"]["vocab"].values()))
        for piece, n in ranks.items():
            pieces[n] = piece
        super().__init__(pieces)
        self._encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)


class Pieces(Vocabulary):
    def __init__(self, path: str):
        """``path`` is a SentencePiece model that puts a space before the text and falls back to bytes."""
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(n) for n in range(self._model.get_piece_size())]
        super().__init__([bytes([int(p[3:5], 16)]) if self._model.is_byte(n) else p.replace("▁", " ").encode()
                          for n, p in enumerate(names)])

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class Aligner:
    """Aligns texts one by one and remembers windows: for each its groups as text, their number, and its pairs.

    Groups are the shortest runs of tokens of both sides that end at the same byte.
    """

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.forget()

    def forget(self) -> None:
        self.at: dict[bytes, int] = {}
        self.texts: list[str] = []
        self.n_groups, self.codes, self.times, self.ends = array("q"), array("q"), array("q"), array("q", [0])
        self.n_ids = 0

    def _remember(self, key: bytes) -> int:
        """``key`` is the window's tuple of ids, packed: those of ``a``, then those of ``b``, which count on from ``a``."""
        n, a_sizes, b_sizes = len(self.a.pieces), self.a.sizes, self.b.sizes
        ids = memoryview(key).cast("I").tolist()
        a, b = [i for i in ids if i < n], [i - n for i in ids if i >= n]
        groups, links = [], []
        i = j = left = right = a_from = b_from = 0
        while i < len(a) or j < len(b):
            if left <= right:
                left += a_sizes[a[i]]
                i += 1
            else:
                right += b_sizes[b[j]]
                j += 1
            if left == right:
                if i - a_from == j - b_from == 1:
                    groups.append(f"{a[a_from]}|{b[b_from]}")
                    links.append((a[a_from] << 32 | b[b_from], 1))
                else:
                    own, other = a[a_from:i], b[b_from:j]
                    groups.append(f"{','.join(map(str, own))}|{','.join(map(str, other))}")
                    if len(own) * len(other) <= 16:
                        links += [(x << 32 | y, 1) for x in own for y in other]
                    else:
                        theirs = Counter(other)
                        links += [(x << 32 | y, times * m) for x, times in Counter(own).items() for y, m in theirs.items()]
                a_from, b_from = i, j
        self.texts.append(";".join(groups))
        self.n_groups.append(len(groups))
        codes, times = zip(*links)
        self.codes.extend(codes)
        self.times.extend(times)
        self.ends.append(len(self.codes))
        self.n_ids += len(ids)
        at = self.at[key] = len(self.texts) - 1
        return at

    def align(self, text: str | None) -> tuple[int, int, list[int]]:
        """Number of tokens on both sides, and the windows by number; none if a side doesn't give the text back."""
        if not text:
            return 0, 0, []
        a, b = self.a.encode(text), self.b.encode(text)
        whole = b" " + text.encode("utf-8", "surrogatepass")
        if b"".join(map(self.a.pieces.__getitem__, a)) != whole or b"".join(map(self.b.pieces.__getitem__, b)) != whole:
            return 0, 0, []
        a_ids, b_ids = np.array(a), np.array(b)
        a_starts, b_starts = (np.cumsum(v.lengths[ids]) - v.lengths[ids] for v, ids in ((self.a, a_ids), (self.b, b_ids)))
        anchors = np.intersect1d(a_starts[self.a.spaced[a_ids]], b_starts[self.b.spaced[b_ids]], assume_unique=True)
        a_cuts, b_cuts = (4 * np.append(np.searchsorted(starts, anchors), len(starts)) for starts in (a_starts, b_starts))
        a_packed, b_packed = a_ids.astype(np.uint32).tobytes(), (b_ids + len(self.a.pieces)).astype(np.uint32).tobytes()
        a_cuts, b_cuts = a_cuts.tolist(), b_cuts.tolist()
        keys = [a_packed[i:j] + b_packed[k:m] for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])]
        found = list(map(self.at.get, keys))
        if None in found:
            found = [self.at[key] if key in self.at else self._remember(key) for key in keys]
        return len(a), len(b), found


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values, kind))


class _Block:
    """Aligned documents until they are summed up together."""

    def __init__(self):
        self.rows, self.used, self.times, self.n_tokens = [], [], [], 0

    def add(self, doc_id: int | None, text: str | None, aligner: Aligner) -> None:
        n_a, n_b, found = aligner.align(text)
        used, times = np.unique(np.array(found, np.int64), return_counts=True)
        digest = sha256(";".join(map(aligner.texts.__getitem__, found)).encode()).hexdigest() if found else ""
        self.rows.append((doc_id, n_a, n_b, digest))
        self.used.append(used)
        self.times.append(times)
        self.n_tokens += n_a + n_b

    def summed(self, number: int, aligner: Aligner) -> pa.RecordBatch:
        """A row for each document with its pairs, as places in the block's list, and one with that list."""
        n = len(self.rows)
        used, times = np.concatenate(self.used), np.concatenate(self.times)
        owner = np.repeat(np.arange(n), [len(u) for u in self.used])
        n_groups = np.bincount(owner, np.array(aligner.n_groups, np.int64)[used] * times, n).astype(np.int64)
        held, used = np.unique(used, return_inverse=True)
        window_ends = np.array(aligner.ends, np.int64)
        sizes = window_ends[held + 1] - window_ends[held]
        pairs = _ranges(window_ends[held], sizes)
        codes, places = np.unique(np.array(aligner.codes, np.int64)[pairs], return_inverse=True)
        links = np.array(aligner.times, np.int64)[pairs]
        at = _ranges((np.cumsum(sizes) - sizes)[used], sizes[used])
        keys = np.repeat(owner, sizes[used]) * max(1, len(codes)) + places[at]
        weights = links[at] * np.repeat(times, sizes[used])
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
        weights = np.add.reduceat(weights, first) if len(first) else weights
        owner, place = np.divmod(keys[first], max(1, len(codes)))
        per_doc = np.bincount(owner, minlength=n)
        n_links = np.add.reduceat(np.append(weights, 0), np.minimum(np.cumsum(per_doc) - per_doc, len(weights))) * (per_doc > 0)
        ids, n_a, n_b, digests = map(list, zip(*self.rows))
        none = np.zeros(1, np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([number] * (n + 1), pa.int64()), pa.array([*ids, None], pa.int64()), *(
                pa.array([*c, None], pa.int64()) for c in (n_a, n_b, n_groups.tolist(), n_links.tolist())), pa.array([*digests, None], pa.string()),
            _lists(place, np.append(per_doc, none), pa.int32()), _lists(weights, np.append(per_doc, none), pa.int64()),
            _lists(codes, np.append(np.zeros(n, np.int64), len(codes)), pa.int64()),
            _lists(np.bincount(place, minlength=len(codes)), np.append(np.zeros(n, np.int64), len(codes)), pa.int64())], schema=_ALIGNED)


def _with_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with what their pairs' counts add up to."""
    counts = counts.sort_by("code")
    n, best = counts.column("n").to_numpy(), counts.column("best").to_numpy().astype(np.int64)
    columns = {c: docs.column(c) for c in _RESULT if c in docs.column_names}
    sizes = docs.column("pairs").combine_chunks().value_lengths().to_numpy()
    pairs, times = (np.concatenate([c.flatten().to_numpy() for c in docs.column(name).chunks] or [np.zeros(0, np.int64)]) for name in ("pairs", "times"))
    ends = np.cumsum(sizes)
    for name, values in (("n_best", best), ("count_sum", n)):
        sums = np.concatenate(([0], np.cumsum(values[pairs] * times))) if len(pairs) else np.zeros(1, np.int64)
        columns[name] = pa.array(sums[ends] - sums[ends - sizes], pa.int64())
    return pa.table({c: columns[c] for c in _RESULT})


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """How the tokens of two vocabularies line up in each text, and how common its pairs are in all texts.

    Per row of ``docs``: ``doc_id``; tokens ``n_a`` (byte-level BPE) and ``n_b`` (SentencePiece); ``n_groups``, the shortest stretches
    that both cover with whole tokens; ``n_links``, the pairs of tokens that share a group; ``n_best``, those of them that
    are the most common partner of their first token, ties included; ``count_sum``, over the links, in how many
    documents their pair is linked; and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a vocabulary can't give back byte for byte, have no tokens: all
    counts are 0 and the digest is empty.  Each row is a document, also where ``doc_id`` is null or repeated.  A text is
    encoded whole by one task.  Other columns are ignored.
    """
    shared_root(docs.sparkSession)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, number = Aligner(ByteLevel(byte_level_path), Pieces(pieces_path)), _Block(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                block.add(doc_id, text.as_py(), aligner)
                if block.n_tokens >= block_tokens:
                    yield block.summed(number, aligner)
                    block, number = _Block(), number + 1
                    if aligner.n_ids > REMEMBERED_IDS:
                        aligner.forget()
        if block.rows:
            yield block.summed(number, aligner)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(texts.mapInArrow(aligned, _ALIGNED_SPARK), "token-alignments")
    pairs = rows.where("n_a is null").select("block", F.inline(F.arrays_zip(F.col("codes").alias("code"), F.col("docs").alias("docs"))))
    totals = pairs.groupBy("code").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("code", 32)).checkpoint()
    most = totals.groupBy("a").agg(F.max("n").alias("most"))
    known = totals.join(most, "a").select("code", "n", (F.col("n") == F.col("most")).alias("best")).checkpoint()
    counts = pairs.join(known, "code").select(F.col("block").alias("counted_block"), "code", "n", "best")
    aligned_docs = rows.where("n_a is not null").drop("codes", "docs")
    return (aligned_docs.groupBy("block").cogroup(counts.groupBy("counted_block")).applyInArrow(
        _with_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
