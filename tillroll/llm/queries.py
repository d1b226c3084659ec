"""The corpus operators applied to the tables of one folder, one function per report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, merkle, packing, personal, quality, ranking, repeats, secrets, sharding, simhash, suffix_tree, urls, warc
from tillroll.sources.warehouse import scratch_dir

#: Verdict, host and path of the url rules.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies of a text together."""
    placed = sharding.balanced_shards(_table(spark, folder, "documents"), 24)
    return placed.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, pages of equal content stored once."""
    archives = scratch_dir(spark, "archives")
    pages = _table(spark, folder, "pages")
    warc.write_archives(pages, archives)
    return warc.read_archives(spark, archives, key_type=pages.schema["page_id"].dataType.simpleString())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, or nearly one, and where."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a language model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return suffix_tree.scores(_table(spark, folder, "documents"), held_out)


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used."""
    return urls.judge(_table(spark, folder, "pages"), URL_RULES)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), length=100)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.scan(_table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is good enough to train on, and the figures behind it."""
    return quality.judge(_table(spark, folder, "documents"), _tokenizers())


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into training sequences of at most 2048."""
    return packing.pack(_table(spark, folder, "documents"), f"{_tokenizers()}/byte_bpe_50k.json", capacity=2048, end_id=1)


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A hash tree over all documents, each one's proof, and whether a third of them, altered as a trial, still pass."""
    docs = _table(spark, folder, "documents")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, merkle.row_hash(*columns[:4], F.translate("text", letters, letters.lower())))
    leaves = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), merkle.row_hash(*columns).alias("hash"), F.struct("doc_id", altered.alias("altered")).alias("row"))
    proved = merkle.proofs(leaves)
    found = merkle.folded(F.coalesce("row.altered", "hash"), F.col("path"))
    return proved.select(
        "row.doc_id", F.col("hash").alias("leaf"), "subroot", "root", merkle.siblings_hash(F.col("path")).alias("proof_sha256"), found.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that each benchmark item finds first by its words."""
    return ranking.top_texts(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, ip addresses, card and phone numbers in every document, and identifiers found where those usually stand."""
    found = personal.scan(_table(spark, folder, "documents"))
    counts = [personal.count_of(kind, F.col("base")).alias(f"n_{kind}") for kind in personal.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(personal.listed(F.col("base")), 256).alias("base_sha256"), personal.listed(F.col("spans")).alias("spans"))
