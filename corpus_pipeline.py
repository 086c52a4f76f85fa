"""From raw documents to packed training sequences, in five stages.

Documents that read unlike trusted text go first, then exact copies, then near
copies; what is left is mixed by source weight and packed.  Every stage works on
all that its predecessor kept, and its output is written before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkrec.llm import common, exact_dedup, mixing, packing, quality, queries, simhash


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that surprise a model of trusted text."""
    return quality.accepted_documents(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source to reach its weight."""
    return mixing.mix(docs, mixing.rotating_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near-duplicate removal", keep_one_version),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
