"""From raw documents to packed training sequences.

The stages run one after the other on what the stage before kept.  All but the
last return rows with the columns of ``documents``.  Any column may hold NULLs,
and ``documents`` may have further columns, repeated rows and repeated ids; every
stage decides on each text by itself, also where texts share an id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, packing, quality, secrets, simhash
from tillroll.llm.common import stored


#: Names a row by its id and text; rows without an id come last.
_ROW = "corpus_row"


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_ROW, F.struct(F.isnull("doc_id").alias("missing"), "doc_id", F.xxhash64("text").alias("hash")))


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; missing and empty texts do."""
    rows = _named(docs)
    kept = quality.judge(rows, os.environ["TOKENIZER_DIR"], key=_ROW).filter("kept").select(_ROW)
    return rows.join(kept, _ROW, "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies, that with the smallest id; repeated rows are copies too."""
    rows = _named(docs)
    kept = simhash.near_duplicates(rows, shingle=3, distance=2, key=_ROW).filter(F.col(_ROW) == F.col("component_id")).select(_ROW)
    return rows.join(kept, _ROW, "left_semi").dropDuplicates([_ROW]).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; missing and empty texts hold none."""
    rows = _named(docs)
    found = decontamination.leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), key=_ROW).select(_ROW)
    return rows.join(found, _ROW, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all rows stay."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in training sequences of at most 2048; missing and empty texts are only their end token."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality rules", drop_poor_text),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to what the one before has written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
