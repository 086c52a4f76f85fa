"""A quality classifier: how surprising is a document to a language model of trusted text?

The model is an interpolated modified Kneser-Ney model of byte trigrams.  It is
trained on the whole texts of trusted documents, at most ``TRAINING_DOCUMENTS``
of them.  Every document then gets its perplexity, and is rejected if that lies
above a quantile of the perplexities of all trusted documents in its language.

A byte trigram model has at most 257^3 entries, so the finished model has a
proven size bound (68 MB; 3 MB for the 90 byte values of English text) and is
broadcast; counts, continuation counts and discounts come from sharded count
tables before that.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrec.llm import common
from linkrec.llm.ngram_model import SYMBOLS, add_counts, count_grams, count_levels, interpolated, text_blocks, text_sums

ORDER = 3
# The model learns from so many trusted documents; their ids are sent to all tasks (8 bytes each).
TRAINING_DOCUMENTS = 50_000
# A language's limit: this quantile of its trusted documents, times a margin.  On held-out documents a
# wider margin lets in many texts of repeated words, and a narrower one mostly costs good text.
QUANTILE = 0.99
MARGIN = 1.05
# Limits are exact to one such part of a nat, and the same in every run.
SCORE_STEPS = 10_000
# Short texts are judged as if so many bytes of average trusted text stood before them.
PRIOR_BYTES = 100


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not as toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()


def train(docs: DataFrame, trusted: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple:
    """Train on the trusted documents and return (number of each byte, losses).

    Bytes that the trusted text lacks share the number zero: they are equally
    surprising anywhere.  ``losses`` has a dimension for each byte of a trigram.
    If more than ``documents`` are trusted, those that a hash of the id puts
    first are used.
    """
    import numpy as np

    spark = common.prepare(docs)
    first = trusted.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    chosen = spark.sparkContext.broadcast(np.sort(first.toPandas()["doc_id"].to_numpy(np.int64)))

    def counted(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
            texts = batch.filter(pa.array(np.isin(ids, chosen.value))).column("text").to_pylist()
            found, counts = add_counts(found, counts, *count_grams(texts, ORDER))
        for at in range(0, len(found), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(found[part]), pa.array(counts[part])], ["gram", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(counted, "gram long, n long")
    levels = count_levels(common.stored(counts.groupBy("gram").agg(F.sum("n").alias("n")), "trigrams"), ORDER)
    number, p = None, np.full(1, 1 / SYMBOLS)
    for k in range(1, ORDER + 1):
        table = interpolated(levels[k]).toPandas()
        gram = table["gram"].to_numpy(np.int64)
        if number is None:
            number = np.zeros(SYMBOLS, np.int64)
            number[gram] = np.arange(1, len(gram) + 1)
            number[0] = number[0] or len(gram) + 1  # the padding before a text
            size = number.max() + 1
        places = tuple(number[gram >> (8 * back) & 255] for back in range(k - 1, -1, -1))
        own, rest = np.zeros((size,) * k), np.ones((size,) * (k - 1))
        own[places] = table["own"]
        rest[places[:-1]] = table["rest"] if k > 1 else table["rest"].max() if len(table) else 1.0
        p = own + rest[..., None] * p
    return number.astype(np.int32), -np.log(p).astype(np.float32)


def surprise(docs: DataFrame, model: tuple, kept: list[str]) -> DataFrame:
    """Per document: the columns ``kept``, its ``_bytes``, and the model's ``_loss`` on them in nats."""
    spark = common.prepare(docs)
    sent = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        number, loss = sent.value
        size = len(loss)
        for batch in batches:
            losses, sizes = [np.zeros(0)], [np.zeros(0, np.int64)]
            for _, grams, lengths in text_blocks(batch.column("text").to_pylist(), ORDER):
                at = (number[grams >> 16] * size + number[grams >> 8 & 255]) * size + number[grams & 255]
                losses.append(text_sums(loss.ravel()[at], lengths))
                sizes.append(lengths)
            columns = [*[batch.column(n) for n in kept], pa.array(np.concatenate(sizes)), pa.array(np.concatenate(losses))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "_bytes", "_loss"])

    added = [T.StructField("_bytes", T.LongType()), T.StructField("_loss", T.DoubleType())]
    schema = T.StructType([*docs.select(kept).schema, *added])
    return docs.select(list(dict.fromkeys([*kept, "text"]))).mapInArrow(scored, schema)


def limits_by_language(scored: DataFrame) -> DataFrame:
    """The quantile of ``_score`` for each ``lang``, and for all rows together under a null ``lang``.

    Scores are counted on a fixed grid, so neither the order nor the number of partitions matters.
    """
    counts = scored.groupBy("lang", F.ceil(F.col("_score") * SCORE_STEPS).alias("_step")).agg(F.count(F.lit(1)).alias("_n"))
    groups = F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    counts = counts.select(groups.alias("lang"), "_step", "_n").groupBy("lang", "_step").agg(F.sum("_n").alias("_n"))
    of_lang = Window.partitionBy("lang")
    reached = F.sum("_n").over(of_lang.orderBy("_step")) >= QUANTILE * F.sum("_n").over(of_lang)
    counts = counts.withColumn("_reached", reached).where("_reached")
    return counts.groupBy("lang").agg((F.min("_step") / SCORE_STEPS).alias("_limit"))


def _judged(docs: DataFrame, labels: DataFrame, kept: list[str]) -> DataFrame:
    """Per document: the columns ``kept``, which include doc_id and lang, and all that ``judge`` tells of it."""
    trusted = trusted_ids(labels)
    rows = common.stored(surprise(docs, train(docs, trusted), kept), "surprise")
    known = rows.select("doc_id", "lang", "_bytes", "_loss").join(trusted, "doc_id", "left_semi").where("_bytes > 0")
    # Whole thousandths add up alike in any order.
    per_byte = (F.sum(F.round(F.col("_loss") * 1000).cast("long")) / 1000 / F.sum("_bytes")).alias("_usual")
    overall = known.agg(per_byte).first()["_usual"] or 0.0
    usual = known.where("lang IS NOT NULL").groupBy("lang").agg(per_byte)

    def with_score(table: DataFrame) -> DataFrame:
        mean = F.coalesce("_usual", F.lit(float(overall)))
        score = (F.col("_loss") + PRIOR_BYTES * mean) / (F.col("_bytes") + PRIOR_BYTES)
        # A row per language: sent to the documents, which may hold whole texts and are not shuffled.
        return table.join(F.broadcast(usual), "lang", "left").withColumn("_score", score)

    limits = common.stored(limits_by_language(with_score(known)), "limits")
    overall_limit = limits.where("lang IS NULL").first()
    any_limit = overall_limit["_limit"] if overall_limit else None
    limit = F.coalesce("_limit", F.lit(any_limit).cast("double"))
    accepted = (F.col("_bytes") > 0) & F.coalesce(F.exp("_score") <= F.exp(limit) * MARGIN, F.lit(True))
    return with_score(rows).join(F.broadcast(limits), "lang", "left").select(
        *kept,
        F.when(F.col("_bytes") > 0, F.exp(F.col("_loss") / F.col("_bytes"))).alias("_perplexity"),
        (F.exp(limit) * MARGIN).alias("_limit"),
        accepted.alias("_accepted"),
        F.exp("_score").alias("_judged"),
    )


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, perplexity (per byte), its language's limit, and ``accepted``.

    A language with no trusted document, or a null one, takes the limit of all
    trusted documents together.  An empty or null text has no perplexity and is
    rejected.  Without any trusted document everything with text is accepted.
    Rows that repeat a ``doc_id`` are each judged.
    """
    rows = _judged(docs, labels, ["doc_id", "lang"])
    return rows.toDF("doc_id", "lang", "perplexity", "limit", "accepted", "judged")


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, all columns kept; rows that repeat a ``doc_id`` are each judged."""
    return _judged(docs, labels, docs.columns).where("_accepted").select(docs.columns)
