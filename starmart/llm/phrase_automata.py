"""Words that repeat a phrase of an earlier document, located by Aho-Corasick automata.

Phrases are runs of a fixed number of words.  First the recurring ones are confirmed.  Each phrase holds a shorter run of words
whose hash is the least in it, its anchor, so only phrases with an anchor that two documents share are compared, and
those found in two documents are traced to the first of them.  Then documents are dealt into blocks.  Automata for each block are
compiled from the passages of the first documents that its phrases were traced to, and every document of the block is streamed through them.
Hashes only choose what is compiled; what the automata find are equal words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.repeated_passages import RunNames, minimisers
from starmart.llm.tables import stored, stored_for_now
from starmart.session import shared_root

#: Phrases that the documents of a block hold on average, and that one automaton may hold.
BLOCK_PHRASES = 50_000
AUTOMATON_PHRASES = 200_000
#: Place in the order of documents of a row without an id: after all others.
LAST = (1 << 63) - 1


def _anchor_words(phrase_words: int) -> int:
    return (phrase_words + 1) // 2


def _list(rows: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *rows]))


def _anchors(docs: DataFrame, phrase_words: int) -> DataFrame:
    """A row per document: words, digest and name of the whole text, and the anchors of its phrases."""
    size = _anchor_words(phrase_words)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, digests, texts, anchors = [], [], [], []
            for value in batch.column("text"):
                runs = RunNames(value.as_py())
                n_words.append(runs.n_words)
                digests.append(sha256(runs.joined).hexdigest())
                texts.append(int(runs.of(runs.n_words)[0].view(np.int64)) if runs.n_words else 0)
                names = runs.of(size) if runs.n_words >= phrase_words else np.zeros(0, np.uint64)
                anchors.append(np.unique(names[minimisers(names, phrase_words - size + 1)] if len(names) else names).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("place"), pa.array(n_words, pa.int64()),
                                              pa.array(digests, pa.string()), pa.array(texts, pa.int64()), _list(anchors)],
                                             ["doc_id", "place", "n_words", "words_sha256", "text_name", "anchors"])

    return docs.mapInArrow(rows, "doc_id long, place long, n_words long, words_sha256 string, text_name long, anchors array<long>")


def _candidates(docs: DataFrame, phrase_words: int) -> DataFrame:
    """Documents with ``shared`` anchors: names of the phrases that hold one, and the passages that these phrases cover."""
    size = _anchor_words(phrase_words)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, phrases, passages = [], [], []
            for value, shared in zip(batch.column("text"), batch.column("shared")):
                runs = RunNames(value.as_py())
                texts.append(int(runs.of(runs.n_words)[0].view(np.int64)) if runs.n_words else 0)
                at, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if runs.n_words >= phrase_words:
                    names = runs.of(size).view(np.int64)
                    least = np.lib.stride_tricks.sliding_window_view(names.view(np.uint64), phrase_words - size + 1).argmin(axis=1)
                    at = np.flatnonzero(np.isin(names[least + np.arange(len(least))], shared.values.to_numpy()))
                    found = np.unique(runs.of(phrase_words)[at]).view(np.int64)
                phrases.append(found)
                breaks = np.flatnonzero(np.diff(at) > 1)
                words = runs.joined.split(b" ")
                passages.append([b" ".join(words[a:b + phrase_words]).decode() for a, b in
                                 zip(at[np.append(0, breaks + 1)].tolist(), at[np.append(breaks, -1)].tolist())] if len(at) else [])
            yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(texts, pa.int64()), batch.column("text"), _list(phrases),
                                              pa.array(passages, pa.list_(pa.string()))],
                                             ["place", "text_name", "text", "phrases", "passages"])

    return docs.mapInArrow(rows, "place long, text_name long, text string, phrases array<long>, passages array<string>")


def _blocks(found: DataFrame) -> DataFrame:
    """``found`` with a ``block`` each.

    Documents whose least phrase is the same mostly share many, so they go to one block, which then needs each passage once.
    A phrase that is the least of too many documents has them spread over several blocks.
    """
    phrases = found.select(F.array_min("phrases").alias("least"), F.size("phrases").alias("held"))
    common = stored(phrases.groupBy("least").agg(F.sum("held").alias("total")).where(F.col("total") > BLOCK_PHRASES), "common-phrases")
    n_blocks = 1 + (phrases.agg(F.sum("held")).first()[0] or 0) // BLOCK_PHRASES
    part = F.pmod(F.xxhash64("place"), 1 + F.floor(F.coalesce("total", F.lit(0)) / BLOCK_PHRASES))
    return (found.withColumn("least", F.array_min("phrases")).join(common, "least", "left")
            .withColumn("block", F.pmod(F.xxhash64("least", part), F.lit(n_blocks)).cast("int")).drop("least", "total"))


def phrase_automata(passages: list[tuple[int, list[bytes], np.ndarray]],
                    phrase_words: int) -> Iterator[tuple[ahocorasick.Automaton, dict[bytes, str]]]:
    """Automata over passages ``(place, words, wanted)`` that tell where each phrase comes from whose first word is ``wanted``.

    An automaton reads words as single characters, and comes with the character of each word it knows.
    """
    characters: dict[bytes, str] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    held = 0
    for place, words, wanted in passages:
        for start in range(0, len(wanted), AUTOMATON_PHRASES):
            chosen = np.flatnonzero(wanted[start:start + AUTOMATON_PHRASES]).tolist()
            if not chosen:
                continue
            part = "".join([characters.setdefault(w, chr(len(characters) + 1)) for w in words[start:start + AUTOMATON_PHRASES + phrase_words - 1]])
            for at in chosen:
                automaton.add_word(part[at:at + phrase_words], place)
            held += len(part)
            if held >= AUTOMATON_PHRASES:
                automaton.make_automaton()
                yield automaton, characters
                characters, automaton, held = {}, ahocorasick.Automaton(ahocorasick.STORE_INTS), 0
    if held:
        automaton.make_automaton()
        yield automaton, characters


def _stretches(chosen: np.ndarray, phrase_words: int) -> list[tuple[int, int]]:
    """First word of each run of ``chosen`` phrases that follow one another, and the word after its last phrase."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], chosen, [False]))))
    return list(zip(edges[::2].tolist(), (edges[1::2] + phrase_words - 1).tolist()))


def _locate(texts: pa.Table, sources: pa.Table, phrase_words: int) -> pa.Table:
    """Number of words that repeat an earlier document, and digest of the others, for the documents of a block.

    Names tell which phrases of the block have an earlier source.  Only these are compiled, each from its first source, and
    only the stretches that hold them are streamed: elsewhere an automaton would search all first words again at every word.
    """
    passages = [(p, RunNames(t)) for p, own in zip(sources.column("source").to_pylist(), sources.column("passages").to_pylist()) for t in own]
    names = [r.of(phrase_words) for _, r in passages]
    known, origin = np.concatenate([np.zeros(0, np.uint64), *names]), np.repeat([p for p, _ in passages], [len(n) for n in names]).astype(np.int64)
    order = np.lexsort((origin, known))
    known, least = np.unique(known[order], return_index=True)
    origin = origin[order][least]
    used = np.zeros(len(known), bool)

    places, split, stretches = texts.column("place").to_pylist(), [], []
    for place, text in zip(places, texts.column("text")):
        runs = RunNames(text.as_py())
        split.append(runs.joined.split(b" "))
        own = runs.of(phrase_words) if runs.n_words >= phrase_words and len(known) else np.zeros(0, np.uint64)
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        repeated = (known[at] == own) & (origin[at] < place) if len(own) else np.zeros(0, bool)
        used[at[repeated]] = True
        stretches.append(_stretches(repeated, phrase_words))

    compiled = []
    for (place, runs), own in zip(passages, names):
        at = np.searchsorted(known, own)
        compiled.append((place, runs.joined.split(b" "), used[at] & (origin[at] == place)))
    ends: list[list[int]] = [[] for _ in places]
    for automaton, characters in phrase_automata(compiled, phrase_words):
        for place, words, parts, found in zip(places, split, stretches, ends):
            for start, stop in parts:
                text = "".join([characters.get(w, "\0") for w in words[start:stop]])
                found += [start + end for end, first in automaton.iter(text) if first < place]
    removed, digests = [], []
    for words, found in zip(split, ends):
        if not found:
            removed.append(0)
            digests.append(None)
            continue
        after, n = np.array(found, np.int64) + 1, len(words) + 1
        covered = np.cumsum(np.bincount(after - phrase_words, minlength=n) - np.bincount(after, minlength=n))[:-1] > 0
        removed.append(int(covered.sum()))
        digests.append(sha256(b" ".join(compress(words, (~covered).tolist()))).hexdigest())
    return pa.table({"place": texts.column("place"), "text_name": texts.column("text_name"),
                     "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())})


def remove_earlier_phrases(docs: DataFrame, phrase_words: int = 13) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)``: what is left of each text without the phrases of earlier documents.

    A word goes if it lies in a run of ``phrase_words`` words that also occurs in a document with a smaller ``doc_id``; all
    texts are judged as given.  Words are runs without ASCII white space, compared exactly.  ``kept_sha256`` is the digest
    of the words that stay, joined by single spaces.

    Null texts have no words.  Rows without a ``doc_id`` come after all others and don't change each other, nor do rows that
    share an id.  Other columns are ignored, and an empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("place"), "text")
    with stored_for_now(_anchors(texts, phrase_words), "anchors") as anchored:
        marked = stored(anchored.drop("anchors"), "digests")
        anchors = anchored.select("place", F.explode("anchors").alias("name"))
        met = stored(anchors.groupBy("name").count().where("count > 1").select("name"), "shared-anchors")
        # Stored, so that neither the anchors nor their shuffle take space while texts are shuffled.
        shared = stored(anchors.join(met, "name").groupBy("place").agg(F.collect_set("name").alias("shared")), "common-anchors")
    found = stored(_candidates(texts.select("place", "text").where("text is not null").join(shared, "place"), phrase_words), "phrases")

    dealt = _blocks(found)
    phrases = dealt.select("block", "place", F.explode("phrases").alias("name"))
    first = stored(phrases.groupBy("name").agg(F.min("place").alias("source"), F.max("place").alias("last")).where("source < last")
                   .select("name", "source"), "first-phrases")
    needed = stored(phrases.join(first, "name").where("place > source").select(F.col("block").alias("source_block"), "source").distinct(),
                    "needed-sources")
    sources = needed.join(found.select(F.col("place").alias("source"), "passages"), "source")

    def locate(own: pa.Table, other: pa.Table) -> pa.Table:
        return _locate(own, other, phrase_words)

    changed = (dealt.select("block", "place", "text_name", "text").groupBy("block")
               .cogroup(sources.groupBy("source_block")).applyInArrow(locate, "place long, text_name long, n_removed long, kept_sha256 string")
               .where("n_removed > 0").distinct())
    return (marked.join(changed, ["place", "text_name"], "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256")))
