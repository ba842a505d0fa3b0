"""The corpus operators applied to whole tables of a data folder.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns one
DataFrame. Tokenizer files are looked up in ``tokenizer_dir``, by default the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import (
    clustering, decontamination, packing, personal_data, quality, repeats, sharding, simhash, token_counts, url_filter, warc, whitening)
from riskflow.llm.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = (
    url_filter.UrlRule("block", "net"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many words, greedy word pieces and unknown words does each document have?"""
    vocabulary = token_counts.sentencepiece_vocabulary(_tokenizer_file(tokenizer_dir, COUNTING_VOCABULARY))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, *vocabulary).select("doc_id", "tokens.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document remains without strings of 50 bytes that an earlier one has?"""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"), with_kept=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by their address or by what their sites link to?"""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where does each piece of each document lie in training sequences of 2048 tokens?"""
    with open(_tokenizer_file(tokenizer_dir, PACKING_TOKENIZER), encoding="utf-8") as f:
        return packing.pack_documents(read_table(spark, data_dir, "documents"), f.read()).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document hold personal data, and of what kind?"""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda rank: F.size(F.filter("base", lambda x: x["rank"] == rank)).cast("long")
    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(personal_data.KINDS)]
    everything = F.sort_array(F.concat("base", "learned"))
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.format_spans(F.col("base")), 256).alias("base_sha256"),
        personal_data.format_spans(everything).alias("spans"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and where?"""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("passages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and by which counts?"""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    verdict = [f"quality.{c}" for c in (*quality.COUNTS[:5], "base_failed", "kept")]
    return quality.judge_quality(docs, model).select("doc_id", *verdict)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near duplicates of each other by SimHash?"""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """In which shard and slot does each document lie after a reproducible shuffle?

    Shards get equally many documents ("rows"), so a larger shard count moves most of
    them and ``grown_shard`` stays null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, "doc_id", shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each embedding lie along the eight directions in which they vary most, in deviations?"""
    return whitening.whiten_embeddings(read_table(spark, data_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """To which of 40 clusters does each embedding belong, and how far is it from the centre?"""
    return clustering.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What do the pages' WARC records hold, looked up by url and read back from the archives?"""
    return warc.archived_pages(spark, read_table(spark, data_dir, "pages"))
