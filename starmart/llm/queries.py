"""The corpus jobs over a folder of tables, each ``(spark, data_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    language_id, mixing, nearest_vectors, packing, phrase_automata, quality_classifier, quality_rules, repeated_passages,
    simhash, token_alignment, warc,
)
from starmart.sources.feeds import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record tells it: payload size and digest, and the page it repeats, if any."""
    records = warc.read_archives(warc.archive_pages(read_table(spark, data_dir, "pages")))
    return records.select(warc.record_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.record_number(F.col("refers_to")).alias("refers_to"), "url", "error")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed so that no source is repeated over 1.5 times: a row per use of a document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_block", "mix_doc", "mix_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, vocabulary measures and verdict of every document."""
    return quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fold of five takes no part in training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = language_id.id_fold(5) == 0
    scored = quality_classifier.score_quality(docs, quality_classifier.train_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that occurs more than once, by document."""
    return repeated_passages.repeated_passages(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and spans of every document; one fold of four takes no part in training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.id_fold(4) == 2
    labelled = language_id.label_languages(docs, language_id.train_languages(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one by integer inner product."""
    table = read_table(spark, data_dir, "embeddings").where(nearest_vectors.usable(F.col("embedding")))
    whole = table.select("vec_id", nearest_vectors.whole_components(F.col("embedding")).alias("embedding"))
    return nearest_vectors.nearest_vectors(whole, F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary line up in every document, and how common their token pairs are."""
    docs = read_table(spark, data_dir, "documents")
    return token_alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def without_earlier_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier document has."""
    return phrase_automata.remove_earlier_phrases(read_table(spark, data_dir, "documents"))
