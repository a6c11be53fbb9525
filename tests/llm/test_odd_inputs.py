"""Corpus operators on odd inputs that the tests make up: ids beside nulls, clashing names, foreign archives, few labels."""

import base64
import hashlib
import random
import struct
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import language_id, mixing, packing, quality_classifier, quality_rules, repeated_passages, simhash, warc
from starmart.llm.queries import vocabulary

BIG = (1 << 53) + 1


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=n))


@pytest.fixture(scope="module")
def half_named(spark):
    """Rows without an id beside one whose id no float can hold; all but one share 80 words."""
    shared = words(1, 80)
    rows = [(None, words(2, 60) + " " + shared, "en"), (BIG, words(3, 60) + " " + shared, "en"),
            (None, shared + " " + words(4, 60), None), (7, words(5, 70), "en"), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)


def test_ids_stay_exact_beside_missing_ones(spark, half_named):
    want = sorted([BIG, 7, 0, 0, 0])

    def ids(df):
        return sorted(r["doc_id"] or 0 for r in df.collect())

    assert ids(packing.pack_documents(half_named, vocabulary("word_bpe_49k.json"))) == want
    assert ids(simhash.near_duplicates(half_named)) == want
    assert ids(quality_rules.apply_quality_rules(half_named, vocabulary("piece_bpe_32k.model"))) == want
    assert ids(quality_classifier.score_quality(half_named, np.zeros((1 << quality_classifier.BUCKET_BITS) + 1))) == want
    found = {tuple(r) for r in repeated_passages.repeated_passages(half_named).collect()}
    assert found == {(BIG, 60, 80, True), (None, 60, 80, False), (None, 0, 80, False)}


def test_columns_named_like_the_helpers_own_are_kept(spark):
    text = words(10, 60)
    rows = [(1, text + " " + words(11, 60), "a", "b", "c", "d"), (2, words(12, 60) + " " + text, "e", "f", "g", "h"),
            (2, words(13, 70), "i", "j", "k", "l"), (3, text + " " + words(11, 60), "m", "n", "o", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, OWN_row_id string, several_texts string, repeats_to_cut string, "
                                       "text_after_cuts string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == set(rows[:3])
    left = repeated_passages.without_repeats(kept)
    assert left.columns == docs.columns
    assert {(r[0], r[1].strip(), *r[2:]) for r in left.collect()} == {rows[0], (2, words(12, 60), *rows[1][2:]), rows[2]}


def record(fields: dict, block: bytes) -> bytes:
    fields = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:5b3f1f2e-0000-4000-8000-000000000001>",
              "WARC-Date": "2020-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response", **fields}
    return (b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
            + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


def test_records_as_other_crawlers_write_them():
    """Made-up records: other digests, chunks, no stated length, requests, bare revisits, cut-off payloads."""
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"hello world").digest()).decode()
    chunks = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n6;x=y\r\nhello \r\n5\r\nworld\r\n0\r\n\r\n"
    raw_sha1 = "sha1:" + hashlib.sha1(chunks.partition(b"\r\n\r\n")[2]).hexdigest()
    good = [
        (record({"WARC-Payload-Digest": sha1}, b"HTTP/1.1 200 OK\r\n\r\nhello world"), b"hello world"),
        (record({"WARC-Payload-Digest": sha1}, chunks), b"hello world"),
        (record({"WARC-Payload-Digest": raw_sha1}, chunks), b"hello world"),
        (record({"WARC-Payload-Digest": sha1}, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nhello world"), b"hello world"),
        (record({"WARC-Payload-Digest": "blake9:xyz"}, b"HTTP/1.1 200 OK\nContent-Length: 2\n\nhi"), b"hi"),
        (record({"WARC-Type": "request", "Content-Type": "application/http;msgtype=request"}, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"), b""),
        (record({"WARC-Truncated": "length"}, b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\nhi"), b"hi"),
        (record({"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}, b"software: x\r\n"), b"software: x\r\n"),
        (record({"WARC-Type": "revisit", "WARC-Payload-Digest": sha1}, b""), None)]
    bad = [record({"WARC-Payload-Digest": sha1}, b"HTTP/1.1 200 OK\r\n\r\nhello w0rld"),
           record({"WARC-Block-Digest": sha1}, b"HTTP/1.1 200 OK\r\n\r\nhello world"),
           record({}, b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\nhi"), record({}, b"HTTP/1.1 200 OK")]
    pack = zstandard.ZstdCompressor().compress  # without a dictionary
    found = list(warc.read_archive(b"".join(pack(r) for r in [*(r for r, _ in good), *bad])))
    assert [r.get("error") for r in found[:len(good)]] == [None] * len(good)
    assert [r["payload"] for r in found[:len(good)]] == [payload for _, payload in good]
    assert [r["payload_bytes"] for r in found[:len(good)]] == [None if p is None else len(p) for _, p in good]
    assert all(r["error"] for r in found[len(good):]) and len(found) == len(good) + len(bad)


def test_archived_pages_match_a_plain_count(spark):
    page = "ä" * 60
    rows = [(BIG, "u", page), (None, "u", page), (4, None, page), (4, None, page), (None, "u", "short"), (9, "u", "x" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = warc.read_archives(warc.archive_pages(pages)).select(
        warc.record_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.record_number(F.col("refers_to")).alias("refers_to"), "error")
    want = []
    for page_id, _, html in rows:
        again = html == page and page_id != 4
        want.append((page_id, len(html.encode()), hashlib.sha256(html.encode()).hexdigest(), "revisit" if again else "response",
                     4 if again else None, None))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_each_pass_of_a_mixture_has_its_own_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 20)
    rows = [(i, words(i, 1 + i % 30), "big" if i < 1500 else "small") for i in range(1700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, max_repeats=2.5).toPandas().sort_values(["mix_pass", "mix_block", "mix_doc"])
    own = {s: sum(1 + i % 30 for i, _, source in rows if source == s) for s in ("big", "small")}
    shares = [own[s] / sum(own.values()) for s in own]
    weights = dict(zip(own, mixing.mixture_weights(shares, mixing.solve_exponent(shares, max_repeats=2.5))))
    size = max(own[s] / weights[s] for s in own)
    for source, used in mixed.groupby("source"):
        assert 0 <= size * weights[source] - used["mix_tokens"].sum() < 30 + 1e-3
    orders = [used["doc_id"].tolist() for _, used in mixed[mixed["source"] == "small"].groupby("mix_pass")]
    assert len(orders) == 3 and set(orders[0]) == set(orders[1]) > set(orders[2])
    assert all(a[:len(b)] != b for a, b in pairwise(orders))
    blocks = mixed[mixed["mix_pass"] == 1].groupby("mix_block")["doc_id"].count()
    assert len(blocks) > 50 and blocks.max() < 60


def test_few_labels_are_learned_in_full(spark):
    docs = spark.createDataFrame([(i, ("good fine clear text " if i % 2 else "junk $$ %% spam ") * 20) for i in range(4)],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    alone = quality_classifier.train_quality(docs, labels, shards=1)
    spread = quality_classifier.train_quality(docs, labels, shards=1000)
    for weights in (alone, spread):
        found = {r["doc_id"]: r["predicted"] for r in quality_classifier.score_quality(docs, weights).collect()}
        assert found == {0: 0, 1: 1, 2: 0, 3: 1}


def test_pieces_match_the_tokenizer(spark):
    texts = [None, "", "It's  ONE\ttext, été!", words(30, 700), "ΑΣ 漢字 <|endoftext|> \n" * 40]
    path = vocabulary("word_bpe_49k.json")
    got = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, tokens=64)
    tokenizer, want = Tokenizer.from_file(path), set()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at:at + 64]
            want.add((i, piece, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert {tuple(r) for r in got.collect()} == want


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(12)
    texts = [rng.normal(size=(n, 3)) for n in (5, 0, 1, 6, 3)]
    for scores, labels in zip(texts, language_id.viterbi(texts, 0.7)):
        def value(path):
            return sum(scores[i, s] for i, s in enumerate(path)) - 0.7 * sum(a != b for a, b in pairwise(path))
        assert tuple(labels) == max(product(range(3), repeat=len(scores)), key=value)
