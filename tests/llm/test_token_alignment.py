"""Token alignment against a plain walk over both token lists, and the fast encoder against the library that owns the file."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from starmart.llm.queries import vocabulary
from starmart.llm.token_alignment import ByteLevel, Pieces, align_tokens

#: Made-up texts: other scripts, emoji, control strings, odd white space, runs of one letter.
ODD = ["", None, " ", "word", "  two  spaces ", "tab\tand\r\nlines\n\n\n end", "naïve café über straße", "日本語のテキスト and English", "🙂🙃 🧑‍🚀",
       "<|endoftext|> <s> </s> <unk> <0x41>", "don't we'll I'M", "a" * 3000, " " * 500 + "x", "▁ lower block", "x y　z", "é � \x00 \x7f",
       "1234567890 3.14", "    ", "the the the the", "‮right‬"]


@pytest.fixture(scope="module")
def sides():
    return ByteLevel(vocabulary("byte_bpe_50k.json")), Pieces(vocabulary("piece_bpe_32k.model"))


def texts() -> list:
    rng = random.Random(11)
    letters = "abc deé \n\t日🙂1.'s  "
    return [*ODD, *("".join(rng.choices(letters, k=rng.randrange(1, 80))) for _ in range(60)), "the the the the"]


def test_ids_are_those_of_the_tokenizer_file(sides):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for text in filter(None, texts()):
        assert sides[0].encode(text) == tokenizer.encode(" " + text, add_special_tokens=False).ids


def plain_alignment(sides, documents: list[str | None]) -> list[tuple]:
    grouped = []
    for text in documents:
        ids = [v.encode(text) for v in sides] if text else [[], []]
        joined = {b"".join(v.pieces[i] for i in own) for v, own in zip(sides, ids)}
        if not text or joined != {(" " + text).encode()}:
            grouped.append(([], [], []))
            continue
        ends = []
        for v, own in zip(sides, ids):
            at, found = 0, []
            for i in own:
                at += len(v.pieces[i])
                found.append(at)
            ends.append(found)
        groups, a, b = [], [], []
        own, other = list(zip(ends[0], ids[0])), list(zip(ends[1], ids[1]))
        for end in sorted({*ends[0], *ends[1]}):
            a += [i for e, i in own if e == end]
            b += [i for e, i in other if e == end]
            if end in ends[0] and end in ends[1]:
                groups.append((a, b))
                a, b = [], []
        grouped.append((*ids, groups))
    links = [[(x, y) for a, b in groups for x in a for y in b] for _, _, groups in grouped]
    count = Counter(pair for own in links for pair in set(own))
    most = {}
    for (x, _), n in count.items():
        most[x] = max(most.get(x, 0), n)
    rows = []
    for (a, b, groups), own in zip(grouped, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a), len(b), len(groups), len(own), sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own),
                     sha256(text.encode()).hexdigest() if groups else ""))
    return rows


@pytest.mark.parametrize("block_tokens", [50, 2_000_000])
def test_alignment_equals_a_plain_walk(spark, sides, block_tokens):
    documents = texts()
    ids = [None, 9_007_199_254_740_993, *range(2, len(documents))]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, documents)], "doc_id long, text string, codes string, n int")
    found = align_tokens(df.repartition(3), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), block_tokens).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(((i, *row) for i, row in zip(ids, plain_alignment(sides, documents))), key=repr)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(df, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).count() == 0
