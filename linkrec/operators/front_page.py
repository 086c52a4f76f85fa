"""Which upcoming posts reach the front page?

A logistic regression learns it from how earlier posts looked when they were first stored:
their tags, author, points, comments and hour.  Later posts are judged by their own first
write, so a forecast never changes afterwards.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.operators.tables import reduce_log
from linkrec.session import written

# Slots that tags and authors are hashed into; the model has one weight for each.
WORD_SLOTS = 1 << 16
REGULARISATION = 0.01


def first_writes(log: DataFrame) -> DataFrame:
    """Each post as it was first stored, equal ``fetch_seq`` decided as for current posts."""
    return reduce_log(log.withColumn("fetch_seq", -F.col("fetch_seq")), "posts").drop("fetch_seq")


def _described(posts: DataFrame) -> DataFrame:
    """The columns that the model sees; missing values count as none, zero or midnight."""
    tags = F.transform(F.filter(F.coalesce("tags", F.array().cast("array<string>")), lambda t: t.isNotNull()), lambda t: F.concat(F.lit("#"), t))
    author = F.array(F.concat(F.lit("@"), F.coalesce("author", F.lit(""))))
    hour = F.coalesce(F.hour("published_at"), F.lit(0)) * F.lit(3.141592653589793 / 12)
    return posts.withColumns(
        {
            "_words": F.concat(tags, author),
            "_points": F.log1p(F.greatest(F.coalesce("points", F.lit(0)), F.lit(0))),
            "_comments": F.log1p(F.greatest(F.coalesce("comment_count", F.lit(0)), F.lit(0))),
            "_hour_sin": F.sin(hour),
            "_hour_cos": F.cos(hour),
        }
    )


def predict(log: DataFrame, cutoff: str) -> DataFrame:
    """``post_id, reached, probability`` for posts first stored as upcoming and published since ``cutoff``.

    Upcoming posts published before it, or at an unknown time, are learned from.  ``reached`` tells
    whether a post was ever on the front page.  ``probability`` is null if the earlier posts
    lack one of the two outcomes.
    """
    reached = log.groupBy("post_id").agg(F.coalesce(F.bool_or("is_on_main"), F.lit(False)).alias("reached"))
    upcoming = first_writes(log).where(~F.coalesce("is_on_main", F.lit(False))).join(reached, "post_id")
    is_later = F.coalesce(F.col("published_at") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    columns = ["post_id", "reached", "_words", "_points", "_comments", "_hour_sin", "_hour_cos"]
    posts = written(_described(upcoming).select(*columns, is_later.alias("_later")), "upcoming-posts")
    earlier, later = posts.where(~F.col("_later")), posts.where("_later")
    if earlier.select("reached").distinct().count() < 2:
        return later.select("post_id", "reached", F.lit(None).cast("double").alias("probability"))
    stages = [
        HashingTF(numFeatures=WORD_SLOTS, binary=True, inputCol="_words", outputCol="_slots"),
        VectorAssembler(inputCols=["_slots", "_points", "_comments", "_hour_sin", "_hour_cos"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_chances", regParam=REGULARISATION, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(earlier.withColumn("_label", F.col("reached").cast("double")))
    return model.transform(later).select("post_id", "reached", vector_to_array("_chances")[1].alias("probability"))
