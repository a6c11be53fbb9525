"""The trie of conversation turns against a plain count of all beginnings."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from starmart.llm.prefix_trie import gather_turns, prefix_trie

CONVERSATIONS = "conv_id long, turn long, role string, text string, depth string, heads int"


def plain_trie(conversations: dict) -> dict:
    """Beginning -> (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv_id)
    rows = {}
    for top, convs in members.items():
        below = [n for n in members if n[:len(top)] == top]
        children = [n for n in below if len(n) == len(top) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if conversations[c] == top)))
        rows[top] = (min(convs), len(top), min(members[top[:-1]]) if top else None, len(convs), len(children),
                     len(leaves), saved, sha256(ends.encode()).hexdigest())
    return rows


def made_up(n: int) -> dict:
    """Conversations invented for the test: a third are copies of one, others share their beginnings, one has no turns."""
    rng = random.Random(5)
    turns = [(role, " ".join(["word"] * k) + tail) for role in ("user", "", "assistant") for k in range(3) for tail in ("", " é")]
    return {c: tuple(turns[:4]) if c % 3 == 0 else tuple(rng.choices(turns[:6], k=rng.randrange(1, 6))) for c in range(1, n)} | {
        9_007_199_254_740_993: (), -5: tuple(turns[:4])}


@pytest.mark.parametrize("container_rows", [1, 7, 1024])
def test_trie_equals_a_count_of_all_beginnings(spark, container_rows):
    conversations = made_up(120)
    df = spark.createDataFrame([(c, [*t]) for c, t in conversations.items()], "conv_id long, turns array<struct<role:string,text:string>>")
    found = sorted(map(tuple, prefix_trie(df, container_rows).collect()), key=repr)
    assert found == sorted(plain_trie(conversations).values(), key=repr)


def test_turns_are_gathered_in_order_with_nulls_and_ties(spark):
    rows = [(1, 2, "user", "b", "x", 1), (1, None, None, None, "x", 1), (1, 2, "user", "a", "x", 1), (1, 2, "user", "a", "x", 1),
            (None, 1, "user", "lost", "x", 1), (2, 1, "user", "", None, None)]
    gathered = gather_turns(spark.createDataFrame(rows, CONVERSATIONS))
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gathered.collect()}
    assert found == {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("user", "")]}
    assert prefix_trie(gathered).where("depth = 0").first()["n_convs"] == 2


def test_null_turns_and_empty_tables(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    rows = prefix_trie(spark.createDataFrame([(4, None), (None, None)], schema)).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_children"], r["n_leaves"]) for r in rows] == [(4, 0, 1, 0, 1)]
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
