"""Interpolated modified Kneser-Ney models over the bytes of UTF-8 text.

The vocabulary is the 256 byte values, the same for every language and model.
An n-gram of bytes is a whole number, the last byte lowest.  Texts are padded in
front with zero bytes; a zero byte inside a text counts as one.

Counting reads texts in numpy, a block at a time.  Everything after it, from
continuation counts to probabilities, is joins and sums of count tables that
Spark shards by n-gram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19
SYMBOLS = 256


def text_sums(values, lengths):
    """Sum the values of each text; ``lengths`` says how many it has, which may be none."""
    import numpy as np

    ends = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    upto = np.cumsum(lengths)
    return ends[upto] - ends[upto - lengths]


def text_blocks(texts: list[str | None], order: int):
    """Yield (first row, n-grams, lengths): the n-gram ending at every byte of a run of texts, in order."""
    import numpy as np

    pad, at = b"\0" * (order - 1), 0
    while at < len(texts):
        first, parts, size = at, [], 0
        while at < len(texts) and (not parts or size < BLOCK_BYTES):
            parts.append((texts[at] or "").encode())
            size += len(parts[-1])
            at += 1
        raw = np.frombuffer(pad + pad.join(parts), np.uint8)
        grams = np.zeros(max(0, len(raw) - order + 1), np.int64)
        for back in range(order):
            grams |= raw[order - 1 - back : len(raw) - back].astype(np.int64) << (8 * back)
        lengths = np.array([len(p) for p in parts], np.int64)
        # Between two texts stand order-1 windows that end in the padding of the second.
        ends = np.cumsum(lengths + len(pad)) - len(pad)
        inside = np.ones(len(grams), bool)
        for step in range(len(pad)):
            inside[ends[:-1] + step] = False
        yield first, grams[inside], lengths


def count_grams(texts: list[str | None], order: int) -> tuple:
    """The distinct n-grams of some texts, in order, and how often each occurs."""
    import numpy as np

    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for _, block, _ in text_blocks(texts, order):
        grams, counts = add_counts(grams, counts, *np.unique(block, return_counts=True))
    return grams, counts


def add_counts(grams, counts, more_grams, more_counts) -> tuple:
    """The sum of two count tables."""
    import numpy as np

    both, places = np.unique(np.concatenate([grams, more_grams]), return_inverse=True)
    return both, np.bincount(places, np.concatenate([counts, more_counts]), len(both)).astype(np.int64)


def count_levels(grams: DataFrame, order: int) -> dict[int, DataFrame]:
    """Tables (gram, n) for every length up to ``order``, from the training counts of the longest.

    Shorter n-grams get continuation counts: how many different bytes stood
    before them.  An n-gram may have a count of zero.
    """
    levels = {order: grams.select("gram", F.col("n").cast("double").alias("n"))}
    for k in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << (8 * k)) - 1).alias("gram")
        levels[k] = levels[k + 1].groupBy(shorter).agg(F.sum((F.col("n") > 0).cast("double")).alias("n"))
    return levels


def interpolated(level: DataFrame) -> DataFrame:
    """Add ``own`` and ``rest`` to a level: p(n-gram) = own + rest * p(n-gram without its first byte).

    The level's discounts for counts of one, two and more come from its own
    counts of counts.  At most 256 rows share a context, one for each symbol.
    """
    ones = [F.coalesce(F.sum((F.col("n") == i).cast("double")), F.lit(0.0)).alias(f"n{i}") for i in range(1, 5)]
    d = _discounts(*level.agg(*ones).first())
    cut = F.when(F.col("n") >= 3, d[2]).when(F.col("n") == 2, d[1]).when(F.col("n") > 0, d[0]).otherwise(0.0)
    context = Window.partitionBy(F.shiftright("gram", 8))
    total, held = F.sum("n").over(context), F.sum(cut).over(context)
    own = F.when(total > 0, (F.col("n") - cut) / total).otherwise(0.0)
    rest = F.when(total > 0, held / total).otherwise(1.0)
    return level.select("gram", "n", own.alias("own"), rest.alias("rest"))


def log_probabilities(grams: DataFrame, order: int) -> DataFrame:
    """Natural log-probability of the last byte after the others: columns gram, log_p.

    ``grams`` holds every n-gram that is asked for, with its training count ``n``,
    which may be zero.
    """
    levels, lower = count_levels(grams, order), None
    for k in range(1, order + 1):
        table = interpolated(levels[k])
        if lower is None:
            lower = table.select("gram", (F.col("own") + F.col("rest") / SYMBOLS).alias("p"))
            continue
        below = lower.select(F.col("gram").alias("_below"), F.col("p").alias("_p"))
        suffix = F.col("gram").bitwiseAND((1 << (8 * (k - 1))) - 1)
        joined = table.join(below, suffix == F.col("_below"))
        lower = joined.select("gram", (F.col("own") + F.col("rest") * F.col("_p")).alias("p"))
    return lower.select("gram", F.log("p").alias("log_p"))


def _discounts(n1: float, n2: float, n3: float, n4: float) -> tuple[float, float, float]:
    """What counts of one, two and more give up; halves where a count is too rare to tell."""
    if min(n1, n2) <= 0:
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5)
    return tuple(min(max(d, 0.05), i - 0.05) for i, d in enumerate(found, 1))
