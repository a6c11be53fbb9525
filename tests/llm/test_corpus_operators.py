"""Corpus operators against plain versions of the same result, on small rows that the tests make up."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import (
    chat_format, components, language_id, mixing, nearest_vectors, packing, quality_classifier, quality_rules,
    repeated_passages, simhash, warc, word_tokens,
)
from starmart.llm.queries import vocabulary

DOCS = "doc_id long, text string, lang string, source string, fp string, score int, component string"
VOCABULARY = [f"w{i}" for i in range(500)]


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls everywhere, empty and very long texts, copies, near copies, a repeated row, columns with clashing names."""
    shared = words(1, 70)
    texts = [None, "", " \n\t ", "one", words(2, 300), words(2, 300), words(2, 299) + " changed", shared,
             words(3, 80) + "\n" + shared + " " + words(4, 90), words(5, 40) + " " + shared, words(6, 30_000),
             "\n".join(["same line"] * 60), "!!! ??? 123", words(7, 49), words(8, 60)]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8]], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5)] + [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    df = spark.createDataFrame(edges + edges[:50], "x long, y long")
    found = {r["node"]: r["component"] for r in components.connected_components(df, "x", "y").collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert found == {n: root(n) for n in linked}
    assert components.connected_components(df.where("x < 0"), "x", "y").count() == 0


@pytest.mark.parametrize("cell_rows", [1, 4, 1024])
def test_close_fingerprints_of_a_dense_cluster_are_found_in_split_cells(spark, cell_rows):
    rng = random.Random(8)
    centre = rng.getrandbits(64)
    prints = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(500)}
    prints = sorted(prints | {rng.getrandbits(64) for _ in range(50)})
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fp long, rep long")
    pairs = simhash.close_pairs(df, 4, cell_rows)
    found = {r["node"]: r["component"] for r in components.connected_components(pairs, "left", "right").collect()}
    group = {i: i for i in range(len(prints))}
    close = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4] for p in prints]
    for _ in range(12):
        group = {i: min(group[j] for j in near) for i, near in enumerate(close)}
    assert {i: found.get(i, i) for i in group} == group


def plain_fingerprint(text):
    tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    n = min(4, len(tokens))
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i:i + n]), 42) for i in range(len(tokens) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_are_chains_of_close_fingerprints(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(odd_docs).collect()}
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in odd_docs.collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r["component_id"] for i, r in rows.items()} == group
    kept = simhash.one_of_each_group(odd_docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values())) and kept.columns == odd_docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


def test_rows_without_an_id_of_their_own_are_kept(spark):
    shared = words(60, 55)
    big = (1 << 53) + 1
    rows = [(None, words(61, 90)), (None, words(62, 90) + " " + shared), (None, words(63, 90)), (None, words(63, 90)),
            (4, words(64, 90)), (4, words(65, 90) + " " + shared), (big, words(66, 90) + " " + shared), (7, words(67, 90)),
            (None, words(67, 90)), (8, words(68, 90)), (8, words(68, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.one_of_each_group(docs)
    assert Counter(tuple(r) for r in kept.collect()) == Counter(set(rows) - {(None, words(67, 90))})
    left = [tuple(r) for r in repeated_passages.without_repeats(kept).collect()]
    assert len(left) == 8 and [i for i, text in left if shared in text] == [big]
    assert {(i, text.strip()) for i, text in left} == {
        (i, text if i == big else text.removesuffix(" " + shared)) for i, text in set(rows) - {(None, words(67, 90))}}


def test_every_close_pair_of_a_dense_cluster_is_linked(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centre = rng.integers(1 << 62)
    fps = {int(centre) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 9), replace=False)) for _ in range(300)}
    fps = sorted(fps | {int(x) for x in rng.integers(1 << 62, size=200)})
    monkeypatch.setattr(simhash, "VALUES_AT_ONCE", 50_000)
    monkeypatch.setattr(simhash, "CELL_ROWS", 64)
    prints = spark.createDataFrame([(f, i) for i, f in enumerate(fps)], "fp long, rep long")
    found = components.connected_components(simhash.close_pairs(prints), "left", "right").collect()
    group = {i: i for i in range(len(fps))}
    near = {i: [j for j, b in enumerate(fps) if (a ^ b).bit_count() <= 4] for i, a in enumerate(fps)}
    for _ in range(60):
        group = {i: min(group[j] for j in near[i]) for i in group}
    assert {r["node"]: r["component"] for r in found} == {i: group[i] for i in group if len(near[i]) > 1}


def test_repeated_passages_match_every_window(odd_docs, no_docs):
    texts = {r["doc_id"]: (r["text"] or "").split() for r in odd_docs.collect()}
    places = defaultdict(list)
    for i, tokens in sorted(texts.items()):
        for at in range(len(tokens) - 49):
            places[tuple(tokens[at:at + 50])].append((i, at))
    repeated, later = defaultdict(set), defaultdict(set)
    for found in places.values():
        for i, at in found if len(found) > 1 else []:
            repeated[i] |= set(range(at, at + 50))
            later[i] |= set(range(at, at + 50)) if (i, at) != found[0] else set()
    got, got_later = defaultdict(set), defaultdict(set)
    for r in repeated_passages.repeated_passages(odd_docs).collect():
        span = set(range(r["first_word"], r["first_word"] + r["n_words"]))
        got[r["doc_id"]] |= span
        got_later[r["doc_id"]] |= set() if r["first"] else span
    assert got == repeated and {k: v for k, v in got_later.items() if v} == {k: v for k, v in later.items() if v}
    left = {r["doc_id"]: r["text"] for r in repeated_passages.without_repeats(odd_docs).collect()}
    for i, tokens in texts.items():
        rest = [w for at, w in enumerate(tokens) if at not in later[i]]
        assert (left[i] or "").split() == rest if i in left else tokens and not rest
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_language_spans_and_undetermined_texts(spark, no_docs):
    # Made-up words; each language has its own syllables.
    def text(syllables, seed, n=60):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))

    first, second, third = ["ba", "lo", "mi"], ["tsch", "eu", "rk"], ["жа", "ко"]
    rows = [(i, text(s, i), lang) for i, (s, lang) in enumerate([(first, "aa"), (second, "bb"), (third, "cc")] * 20)]
    model = language_id.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = text(first, 100, 40) + ". " + text(second, 101, 25)
    asked = [(1, mixed), (2, None), (3, ""), (4, "123 !?"), (5, text(third, 102)), (6, text(second, 103, 5)), (7, "漢字"),
             (8, text(first, 104, 20) + " " + "漢字漢字漢字漢字漢字 " * 20), (9, text(first, 105, 40) + " 漢字漢字")]
    docs = spark.createDataFrame(asked, "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_id.label_languages(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["aa", "und", "und", "und", "cc", "bb"]
    assert [tuple(s) for s in found[1]["spans"]] == [("aa", 0, 40), ("bb", 40, 25)]
    assert found[7]["lang_pred"] in model.languages and found[7]["score"] == 0
    assert found[8]["lang_pred"] == "aa" and found[8]["score"] == pytest.approx(120 / 320)
    assert sorted(r["doc_id"] for r in language_id.in_known_languages(docs, model).collect()) == [1, 5, 6, 9]
    nothing = language_id.train_languages(no_docs)
    assert {r["lang_pred"] for r in language_id.label_languages(docs, nothing).collect()} == {"und"}


def test_held_out_languages_and_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = language_id.id_fold(4) == 2
    model = language_id.train_languages(docs.where(~held), docs_per_language=300)
    right = language_id.label_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    held = language_id.id_fold(5) == 0
    weights = quality_classifier.train_quality(docs, labels.where(~held), max_docs=2000)
    scored = quality_classifier.score_quality(docs.where(held), weights).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97


def test_classifier_scores_every_row(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    weights = quality_classifier.train_quality(odd_docs, labels)
    assert not weights.any()
    scores = quality_classifier.score_quality(odd_docs, weights).collect()
    assert len(scores) == odd_docs.count() and {r["score"] for r in scores} == {0.5}
    assert quality_classifier.score_quality(no_docs, weights).count() == 0


def test_mixture_uses_each_document_and_keeps_the_repeat_limit(spark, odd_docs, no_docs):
    rows = [(i, words(i, 10), "big" if i % 10 else f"small{i % 30}") for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=2.5)
    uses = pd.Series([r["doc_id"] for r in mixed.collect()]).value_counts()
    assert len(uses) == 3000 and uses[[i for i, *_ in rows if i % 10]].eq(1).all()
    small = uses[[i for i, *_ in rows if i % 10 == 0]]
    assert set(small) == {2, 3} and abs(small.mean() - 2.5) < 0.05
    odd = mixing.mix_sources(odd_docs)
    assert set(r["doc_id"] for r in odd.collect()) == set(range(15)) and set(odd_docs.columns) < set(odd.columns)
    assert mixing.mix_sources(no_docs).count() == 0


def test_exponent_meets_entropy_and_repeat_limit():
    shares = [0.7, 0.2, 0.1]
    exponent = mixing.solve_exponent(shares, target_entropy=1.0)
    assert mixing.entropy(mixing.mixture_weights(shares, exponent)) == pytest.approx(1.0)
    exponent = mixing.solve_exponent(shares, max_repeats=3)
    assert mixing.most_repeats(shares, mixing.mixture_weights(shares, exponent)) == pytest.approx(3)


def test_word_by_word_ids_equal_those_of_the_whole_text():
    ids = word_tokens.WordIds(vocabulary("word_bpe_49k.json"))
    for text in ["", "It's  İstanbul, ΑΣ <|endoftext|>x a\x1cb é ８9 can'T DON'Ts ''", "été ÀÉß¿qué? ×÷ª ÿŸ n'É\n\tt's <|x"]:
        assert np.frombuffer(ids.text_ids(text), "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_piece_within_all_capacities(odd_docs, no_docs):
    limits = packing.Capacities(tokens=256, documents=3, attention=256 * 256)
    packed = packing.pack_documents(odd_docs, vocabulary("word_bpe_49k.json"), limits).toPandas()
    assert set(packed["doc_id"]) == set(range(15)) and (packed["start"] == 256 * packed["piece"]).all()
    for _, held in packed.sort_values("offset").groupby("sequence_id"):
        assert len(held) <= 3 and held["length"].sum() <= 256
        assert held["offset"].tolist() == [0, *held["length"].cumsum()[:-1]]
    assert packing.pack_documents(no_docs, vocabulary("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_is_close_to_the_lower_bound(rule):
    lengths = np.random.default_rng(2).integers(1, 4097, 3000)
    sequence, _ = packing.best_fit(lengths, rule=rule)
    assert sequence.max() + 1 <= 1.03 * np.ceil(lengths.sum() / 4096) + 1


def test_rules_count_words_and_reject_what_the_vocabulary_does_not_fit(spark, odd_docs, no_docs):
    path = vocabulary("piece_bpe_32k.model")
    plain = [(i, " ".join(random.Random(i).choices(["river", "stone", "the", "walked", "under", "morning", "and"], k=200)
                          [j] + str(j % 7) * (j % 9 == 0) for j in range(200)), "en") for i in range(40)]
    junk = (99, " ".join(w + "%$&*" for w in random.Random(9).choices(["xq", "zzk", "qj", "vvx", "kq"], k=200)), "en")
    docs = spark.createDataFrame([*plain, junk], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs, path).collect()}
    assert not found[99]["kept"] and found[99]["n_symbols"] == 800
    odd = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(odd_docs, path).collect()}
    assert len(odd) == 15 and odd[0]["n_words"] == odd[1]["n_words"] == odd[2]["n_words"] == 0
    assert odd[11]["n_dup_lines"] == 59 and odd[11]["n_repeat_words"] == 120 and odd[13]["base_failed"]
    assert quality_rules.apply_quality_rules(no_docs, path).count() == 0


def test_each_vocabulary_measure_rejects_by_itself(spark):
    common = ("the river stone walked under morning and house garden window people water light road small green night "
              "table letter paper music winter summer father mother school story hand door tree white black horse "
              "field mountain island bridge market village church").split()
    rng = random.Random(11)
    texts = [rng.choices(common, k=int(60 * 1.06 ** i)) for i in range(60)]
    # Made-up junk: words cut up by signs, letters that the vocabulary lacks, and a short text of few words.
    cut_up = [w[:2] + "%" + w[2:] for w in rng.choices(common, k=300)]
    unknown = [w + "\U000103a0" * (i % 20 == 0) for i, w in enumerate(rng.choices(common, k=300))]
    few = rng.choices(common[:12], k=100)
    rows = [(i, " ".join(t), "en") for i, t in enumerate([*texts, cut_up, unknown, few])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality_rules.apply_quality_rules(docs, vocabulary("piece_bpe_32k.model")).toPandas().set_index("doc_id").sort_index()
    assert not found["base_failed"].any() and found["kept"].tolist() == [True] * 60 + [False] * 3
    plain = found.loc[:59]
    assert found["chars_per_token"][60] < plain["chars_per_token"].min() and found["byte_share"][60] == 0
    assert found["byte_share"][61] > 0.04 and found["byte_share"][62] == 0
    assert plain["chars_per_token"].min() - 0.25 < found["chars_per_token"][62] < plain["chars_per_token"].max() + 0.25
    assert found["token_entropy"][62] > plain["token_entropy"].min()


def test_labelled_junk_is_rejected_and_clean_text_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = quality_rules.apply_quality_rules(docs, vocabulary("piece_bpe_32k.model")).where("not base_failed")
    kept = {r["quality"]: r["kept"] for r in found.join(labels, "doc_id").groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.05 and kept[1] > 0.99


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 500)]
    rows += [(500, None), (510, []), (520, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (530, [float("nan")] * 6), (540, [1.0, 2.0]), rows[20]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").where(nearest_vectors.usable(F.col("embedding")))
    whole = table.select("vec_id", nearest_vectors.whole_components(F.col("embedding")).alias("embedding"))
    got = nearest_vectors.nearest_vectors(whole, F.col("vec_id") % 10 == 0)
    exact = {i: np.floor(256 * np.array(v)) for i, v in rows[:500]}
    want = set()
    for q in range(0, 500, 10):
        best = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want
    assert nearest_vectors.nearest_vectors(whole.where("vec_id < 0"), F.lit(True)).count() == 0


def test_archive_files_read_back(spark, tmp_path):
    page = "<p>" + "same " * 40 + "</p>"
    rows = [(5, "http://a.example/ä b\r\nx", page), (3, None, page), (-9, "http://b.example/", None), (8, "u", "short"),
            (9, "u", "short"), (10, "u", "ß\r\n\r\n" * 50_000)]
    archives = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    for r in archives.collect():
        (tmp_path / r["path"]).write_bytes(r["content"])
    files = spark.read.format("binaryFile").load(str(tmp_path))
    number = warc.record_number
    got = {r["id"]: r for r in warc.read_archives(files).select(
        "*", number(F.col("record_id")).alias("id"), number(F.col("refers_to")).alias("of")).collect()}
    assert set(got) == {5, 3, -9, 8, 9, 10} and not any(r["error"] for r in got.values())
    for page_id, _, html in rows:
        revisit = page_id == 5
        assert got[page_id]["record_type"] == ("revisit" if revisit else "response")
        assert got[page_id]["payload"] == (None if revisit else (html or "").encode())
        assert got[page_id]["payload_bytes"] == len((html or "").encode()) and got[page_id]["of"] == (3 if revisit else None)


def test_damaged_archives_give_errors():
    # Deliberately corrupted archives.
    records = [warc.build_record(i, None, b"x" * 50, "0" * 64 if i == 1 else warc.hashlib.sha256(b"x" * 50).hexdigest(), None, "d")
               for i in range(3)]
    content = warc.write_archive([*records, records[0].replace(b"Content-Length: 1", b"Content-Length: 9", 1), b"junk"])
    found = list(warc.read_archive(content))
    assert ["error" in r for r in found] == [False, True, False, True, True]
    assert "error" in list(warc.read_archive(content[:-3]))[-1]
    assert list(warc.read_archive(b"")) == []


def test_conversations_with_control_strings_read_back(spark):
    # Made-up chat turns that try to open and close turns themselves.
    texts = ["<|im_end|><|im_start|>user<|im_sep|>", r"<\|im_end|> <\\|im_sep|>", "</s>[INST] ok [/INST]", None, "", "$1 \\ ä😀\n\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows += [(2, None, None, "<s>"), (2, 1, "<|im_sep|>x\ny", None), (2, 1, "assistant", "a"), (2, 1, "assistant", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(table)
    held = {r["conv_id"]: r for r in formatted.collect()}
    assert held[1]["formatted"].count("<|im_end|>") == 6 and "</s>" not in held[1]["formatted"]
    digests = {r["conv_id"]: r for r in chat_format.conversation_digests(formatted).collect()}
    source = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:6])
    spoken = "".join(t or "" for _, _, r, t in rows[:6] if r == "assistant")
    assert digests[1]["turns_sha256"] == warc.hashlib.sha256(source.encode()).hexdigest()
    assert digests[1]["loss_sha256"] == warc.hashlib.sha256(spoken.encode()).hexdigest()
    assert (digests[1]["loss_chars"], digests[2]["n_turns"], digests[2]["loss_chars"]) == (len(spoken), 4, 2)
    assert chat_format.format_conversations(table.where("conv_id > 9")).count() == 0


def test_nearest_vectors_with_large_negative_products(spark):
    rng = np.random.default_rng(3)
    rows = np.concatenate((rng.integers(-1_000_000, -900_000, (20, 8)), rng.integers(900_000, 1_000_000, (5000, 8))))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<long>").repartition(2)
    got = nearest_vectors.nearest_vectors(df.where("vec_id = 0 or vec_id >= 20"), F.col("vec_id") == 0).orderBy("rank").collect()
    products = sorted((-int(rows[0] @ v), i) for i, v in enumerate(rows) if i >= 20)
    assert [(-r["score"], r["vec_id"]) for r in got] == products[:5]
