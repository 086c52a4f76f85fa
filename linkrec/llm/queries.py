"""The corpus jobs as functions of a session and a data folder.

Each reads its whole table, calls one operator with production settings and
derives checksums from what the operator returns.  Tokenizer files come from
the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec import session
from linkrec.llm import (
    chat,
    decontamination,
    exact_dedup,
    lm_scoring,
    mixing,
    neighbours,
    packing,
    phrases,
    quality,
    repeated_text,
    simhash,
    token_file,
    whitening,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into a token file and report each document as read back from it."""
    path = session.new_work_path(spark, "token-file")
    token_file.write_token_file(_table(spark, data_dir, "documents"), tokenizer_path(), path)
    return token_file.read_documents(spark, path)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens, a row per piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's loss under a model of trusted documents against a model of the whole corpus."""
    trusted = quality.trusted_ids(_table(spark, data_dir, "labels"))
    return lm_scoring.score_documents(_table(spark, data_dir, "documents"), trusted)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is good enough."""
    return quality.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without strings of 200 bytes that also stand elsewhere."""
    marked = repeated_text.repeated_spans(_table(spark, data_dir, "documents"))
    cut = repeated_text.remove_spans(marked)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, with sources weighing 1, 2 and 3 in turn."""
    docs = _table(spark, data_dir, "documents")
    taken = mixing.repetitions(docs, mixing.rotating_weights(docs))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every vector whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in items of the benchmark, and in which."""
    marked = decontamination.mark_test_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items, n_hit = F.col("found")["items"], decontamination.n_hit()
    return marked.select(
        "doc_id",
        F.col("found")["n_words"].cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 32 leading directions of all vectors, a row per component.

    ``deviation`` is null where it needs more than 64 bits; ``deviation_exact`` has all digits.
    """
    white = whitening.whiten(_table(spark, data_dir, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return white.select("*", each).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value.whitened").alias("whitened"),
        F.col("value.explained").alias("explained"),
        "identity_error",
        F.col("deviation").alias("deviation_exact"),
    )


def phrase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two or three words that belong together most closely, 2,000 for each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, and digest what is read back from the result.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_sha256`` the texts under the loss mask with nothing between.
    """
    formatted = chat.format_chats(chat.turns_by_conversation(turns))
    back = formatted.select(
        "conv_id",
        chat.read_turns("formatted").alias("turns"),
        F.array_join(chat.learned_texts("formatted", "loss_mask"), "").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
