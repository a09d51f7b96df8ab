"""Each operator applied to its whole table with production parameters: ``query(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.llm import byte_bpe, language_id, license_scan, line_dedup, near_dups, packing, pivot_search, quality, resampling, sharding, url_filter, warc
from restshred.sources.tables import read_table

#: Hosts and paths with a fixed verdict.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
#: Names under which spam is served, with any ending.
SPAM_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
SHARDS = 16


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    entries = [(e, v, True) for e, v in URL_RULES] + [(f"{site}.example.{end}/", "block", False) for site in SPAM_SITES for end in ("com", "net", "org")]
    listed = spark.createDataFrame(entries, "entry string, verdict string, is_rule boolean")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), listed)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_dups.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    profiles = language_id.learn_profiles(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text they decode to, as digests."""
    return byte_bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth, by inner product of the components in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = vectors.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"))
    return pivot_search.nearest(vectors, F.col("vec_id") % 50 == 0)


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that stand in a large share of their source's documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens in training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), sharding.balanced_tree(SHARDS))


def resembling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark's texts, and the tenth that is drawn."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What web archives hold of every page."""
    return warc.archived_pages(read_table(spark, tables_dir, "pages"))
