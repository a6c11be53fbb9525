"""Removal of earlier documents' phrases against a plain look at every run of words."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from starmart.llm import phrase_automata
from starmart.llm.phrase_automata import remove_earlier_phrases
from starmart.session import shared_root
from starmart.sources.storage import subfolders

DOCS = "doc_id long, text string, place string, name int, source string"


def made_up_rows() -> list[tuple]:
    """Texts invented for the test: copies, near copies, a phrase that many share, passages one word short, odd white space."""
    rng = random.Random(4)

    def words(n: int) -> str:
        return " ".join(rng.choices([f"w{i}" for i in range(300)], k=n))

    shared, copied = words(13), words(90)
    texts = [copied + " " + words(40), None, "", " \n ", words(12), copied, copied.replace(" ", "\n\t", 7), copied + " changed",
             " ".join(copied.split()[:40] + ["changed"] + copied.split()[41:]), " ".join(copied.split()[30:42]), shared, "é " * 30,
             "é " * 14 + "ü", *(words(rng.randrange(0, 30)) + " " + shared + " " + words(rng.randrange(0, 30)) for _ in range(25)),
             words(9) + " " + " ".join(shared.split()[:12]), words(20_000) + " " + copied]
    ids = rng.sample(range(1000), len(texts))
    rows = [*zip(ids, texts), (None, copied), (None, words(5) + " " + shared), (9_007_199_254_740_993, shared), (ids[5], copied), (ids[5], shared)]
    return [(*row, "x", 1, None) for row in rows]


def plain_result(rows: list[tuple], n: int) -> list[tuple]:
    first, result = {}, []
    order = [(1 << 63) - 1 if row[0] is None else row[0] for row in rows]
    split = [(row[1] or "").encode().split() for row in rows]
    for place, words in zip(order, split):
        for at in range(len(words) - n + 1):
            phrase = tuple(words[at:at + n])
            first[phrase] = min(place, first.get(phrase, place))
    for row, place, words in zip(rows, order, split):
        gone = {i for at in range(len(words) - n + 1) if first[tuple(words[at:at + n])] < place for i in range(at, at + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        result.append((row[0], len(words), len(gone), sha256(kept).hexdigest()))
    return result


@pytest.mark.parametrize("phrase_words", [13, 8])
def test_removal_equals_a_look_at_every_phrase(spark, phrase_words):
    rows = made_up_rows()
    found = remove_earlier_phrases(spark.createDataFrame(rows, DOCS), phrase_words).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_result(rows, phrase_words), key=repr)


def test_empty_table(spark):
    assert remove_earlier_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_anchors_take_no_space_while_texts_are_shuffled(spark, monkeypatch):
    store, kept = phrase_automata.stored, []

    def watched(df, label):
        if label == "phrases":
            kept.extend(f for f in subfolders(spark, shared_root(spark)) if f.startswith("starmart-anchors-"))
        return store(df, label)

    monkeypatch.setattr(phrase_automata, "stored", watched)
    remove_earlier_phrases(spark.createDataFrame(made_up_rows(), DOCS))
    assert kept == []


def test_a_phrase_is_compiled_once_and_only_if_a_later_text_repeats_it(monkeypatch):
    known, common = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(15))
    texts = pa.table({"place": [1, 2, 3], "text_name": [1, 2, 3], "text": [f"{known} {common}", f"{common} c", f"d {common}"]})
    sources = pa.table({"source": [2, 1], "passages": [[f"{common} c"], [known, common]]})
    compiled, build = [], phrase_automata.phrase_automata

    def watched(passages, phrase_words):
        compiled.extend((place, int(wanted.sum())) for place, _, wanted in passages)
        return build(passages, phrase_words)

    monkeypatch.setattr(phrase_automata, "phrase_automata", watched)
    assert phrase_automata._locate(texts, sources, 13).column("n_removed").to_pylist() == [0, 15, 15]
    assert sorted(compiled) == [(1, 0), (1, 3), (2, 0)]
