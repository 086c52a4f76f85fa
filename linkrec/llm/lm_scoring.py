"""Cross-entropy difference: does a document read more like target text or like the corpus as a whole?

Two interpolated modified Kneser-Ney models of byte 4-grams share one vocabulary
and one table of n-grams.  The target model counts the chosen documents, the
background model counts all of them.  Every byte of a document is scored by
both; the mean difference of the losses is the document's score, below zero for
text that the target model finds easier.

The tables grow with the corpus and stay sharded by n-gram.  Documents are dealt
into blocks.  A block asks for each of its distinct n-grams once, the count tables
answer by a join, and the answers meet the block's texts again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.llm import common
from linkrec.llm.ngram_model import count_grams, log_probabilities, text_blocks, text_sums

ORDER = 4
# Documents whose texts one task holds at a time.
BLOCK_DOCUMENTS = 4096


def score_documents(docs: DataFrame, target: DataFrame, order: int = ORDER) -> DataFrame:
    """Per document: doc_id, n_tokens (bytes), both mean losses in nats, and ``score``, their difference.

    ``target`` lists the ids of target documents.  A null or empty text has no
    tokens and null scores.  Without target documents the target model is
    uniform.  Rows that repeat a ``doc_id`` are each counted and scored.
    """
    common.prepare(docs)
    blocks = max(1, math.ceil(docs.count() / BLOCK_DOCUMENTS))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    texts = docs.select(block, "doc_id", "text")
    chosen = target.select(block, "doc_id").distinct()

    def counted(documents, wanted):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        here = pc.is_in(documents["doc_id"], value_set=wanted["doc_id"].combine_chunks())
        grams, n_all = count_grams(documents["text"].to_pylist(), order)
        some, many = count_grams(documents.filter(here)["text"].to_pylist(), order)
        n_target = np.zeros(len(grams), np.int64)
        n_target[np.searchsorted(grams, some)] = many
        number = documents["block"][0].as_py() if len(documents) else 0
        columns = [pa.array(np.full(len(grams), number, np.int32)), pa.array(grams), pa.array(n_target), pa.array(n_all)]
        return pa.table(columns, names=["block", "gram", "n_target", "n_all"])

    schema = "block int, gram long, n_target long, n_all long"
    asked = texts.groupBy("block").cogroup(chosen.groupBy("block")).applyInArrow(counted, schema)
    asked = common.stored(asked, "asked")
    grams = common.stored(asked.groupBy("gram").agg(F.sum("n_target").alias("t"), F.sum("n_all").alias("b")), "ngrams")
    by_target = log_probabilities(grams.select("gram", F.col("t").alias("n")), order)
    by_all = log_probabilities(grams.select("gram", F.col("b").alias("n")), order)
    both = by_target.withColumnRenamed("log_p", "t").join(by_all.withColumnRenamed("log_p", "b"), "gram")
    answers = asked.select("block", "gram").join(common.stored(both, "losses"), "gram")

    def scored(documents, known):
        import numpy as np
        import pyarrow as pa

        keys = known["gram"].to_numpy()
        order_of_keys = np.argsort(keys)
        keys = keys[order_of_keys]
        losses = [-known[c].to_numpy()[order_of_keys] for c in ("t", "b")]
        sums, sizes = [np.zeros((2, 0))], [np.zeros(0, np.int64)]
        for _, grams, lengths in text_blocks(documents["text"].to_pylist(), order):
            at = np.searchsorted(keys, grams)
            sums.append(np.stack([text_sums(loss[at], lengths) for loss in losses]))
            sizes.append(lengths)
        n, (t, b) = np.concatenate(sizes), np.concatenate(sums, axis=1)
        empty, per = n == 0, np.maximum(n, 1)
        columns = [documents["doc_id"], pa.array(n)]
        columns += [pa.array(x / per, mask=empty) for x in (t, b, t - b)]
        return pa.table(columns, names=["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    schema = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, schema)
