"""Collaborative filtering on votes: fit, measure, search ranks, save, load, recommend.

Factorisation is Spark ML's alternating least squares.  Only rank and the
number of iterations vary between jobs; the regularisation is 0.01 and,
for implicit feedback, alpha is 1.0 (``pyspark.ml`` would otherwise default
to 0.1 and the models would differ).
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrec.operators import explanation, fold_in, scoring
from linkrec.operators.ratings import DOWN_WEIGHT, UP_WEIGHT, votes_to_ratings
from linkrec.operators.users import index_users
from linkrec.session import shared_dir, written

REG_PARAM = 0.01
IMPLICIT_ALPHA = 1.0
SEED = 42
DEFAULT_RANK = 90
DEFAULT_ITERATIONS = 15
SEARCH_ITERATIONS = 18
SEARCH_RANKS = tuple(range(10, 101, 10))
# Blocks that a fit has at least; a cluster with more cores gets more.
MIN_BLOCKS = 8
# Fits of a rank search that run at the same time.
FITS_AT_ONCE = 4


def _als(rank: int, iterations: int, implicit: bool, blocks: int) -> ALS:
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=REG_PARAM,
        implicitPrefs=implicit,
        alpha=IMPLICIT_ALPHA,
        userCol="user_id",
        itemCol="post_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=SEED,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=5,
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    )
    return als


def fit(
    ratings: DataFrame,
    rank: int = DEFAULT_RANK,
    iterations: int = DEFAULT_ITERATIONS,
    implicit: bool = False,
    blocks: int | None = None,
) -> ALSModel:
    """Fit one model.  Long factor lineages are checkpointed to the shared folder.

    ``blocks`` of users and of posts are solved at a time, by default one for each core of
    the cluster and no fewer than ``MIN_BLOCKS``.  Spark also seeds the factors by block:
    give a number to get the same model on clusters of any size.
    """
    spark = ratings.sparkSession
    shared_dir(spark)
    blocks = blocks or max(MIN_BLOCKS, spark.sparkContext.defaultParallelism)
    return _als(rank, iterations, implicit, blocks).fit(ratings)


def factor_table(model: ALSModel) -> DataFrame:
    """``side, id, features``: one row per user and per rated post."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def training_error(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """``n_scored, mse`` of the model over ``ratings`` (each rating once)."""
    return scoring.error_in_blocks(ratings, model.userFactors, model.itemFactors)


def train_explicit(
    ratings: DataFrame, rank: int = DEFAULT_RANK, iterations: int = DEFAULT_ITERATIONS, blocks: int | None = None
) -> ALSModel:
    return fit(ratings, rank, iterations, implicit=False, blocks=blocks)


def train_implicit(
    ratings: DataFrame, rank: int = DEFAULT_RANK, iterations: int = SEARCH_ITERATIONS, blocks: int | None = None
) -> ALSModel:
    return fit(ratings, rank, iterations, implicit=True, blocks=blocks)


def release(model: ALSModel) -> None:
    """Free the factors that Spark keeps in memory for a fitted model."""
    model.userFactors.unpersist()
    model.itemFactors.unpersist()


@dataclass
class Trial:
    trial: int
    rank: int
    mse: float | None
    elapsed_ms: int
    model: ALSModel


def _goodness(trial: Trial) -> tuple[bool, float, int]:
    """Less is better: the lowest error, then the smallest trial; one without an error comes last."""
    return trial.mse is None, trial.mse or 0.0, trial.trial


def search_rank(
    ratings: DataFrame,
    iterations: int = SEARCH_ITERATIONS,
    ranks=SEARCH_RANKS,
    implicit: bool = False,
    early_stop: bool = False,
    blocks: int | None = None,
    validation: DataFrame | None = None,
) -> tuple[list[Trial], Trial | None]:
    """Fit and time one model per rank over cached ratings; keep the best.

    The error is measured on ``validation`` where that is given, else on the
    training ratings.  Each fit is a distributed job.  A fit alone leaves cores idle
    whenever it waits for its largest block, so ``FITS_AT_ONCE`` run side by side,
    highest ranks first; a trial's time then includes waiting for the others.
    With ``early_stop`` they run one by one, and the sweep ends after the first rank
    whose error is not strictly lower than the best so far.  The best trial's factors
    stay in memory until ``release``.
    """
    ratings = ratings.persist(StorageLevel.MEMORY_AND_DISK)
    judged = ratings if validation is None else validation.persist(StorageLevel.MEMORY_AND_DISK)

    @inheritable_thread_target(ratings.sparkSession)
    def attempt(numbered: tuple[int, int]) -> Trial:
        number, rank = numbered
        start = time.monotonic()
        model = fit(ratings, rank, iterations, implicit, blocks)
        mse = training_error(model, judged).first()["mse"]
        return Trial(number, rank, mse, int((time.monotonic() - start) * 1000), model)

    trials: list[Trial] = []
    best: Trial | None = None
    try:
        # Counting fills the cache, which fits that start together would each do.
        planned = list(enumerate(ranks, start=1)) if ratings.count() else []
        with ThreadPool(FITS_AT_ONCE) as pool:
            side_by_side = sorted(planned, key=lambda p: p[1], reverse=True)
            for trial in map(attempt, planned) if early_stop else pool.imap_unordered(attempt, side_by_side):
                trials.append(trial)
                improved = best is None or _goodness(trial) < _goodness(best)
                loser, best = (best, trial) if improved else (trial, best)
                if loser is not None:  # only the best model's factors stay in memory
                    release(loser.model)
                if early_stop and not improved:
                    break
    finally:
        ratings.unpersist()
        judged.unpersist()
    return sorted(trials, key=lambda t: t.trial), best


def save_best_rank(votes: DataFrame, path: str, overwrite: bool = False, validation: DataFrame | None = None, **options) -> list[Trial]:
    """Search the ranks on current votes and save the winner with its dictionary, and all trials, under ``path``.

    ``validation`` holds later votes to choose by, instead of the training error; those
    of unknown voters do not count.  Without votes nothing is saved but empty trials.
    Options are those of ``search_rank``.
    """
    _refuse_existing(votes.sparkSession, path, overwrite)
    users = index_users(votes)
    if validation is not None:
        options["validation"] = votes_to_ratings(validation.join(users.select("username"), "username", "left_semi"), users)
    trials, best = search_rank(votes_to_ratings(votes, users), **options)
    if best is not None:
        save_model(best.model, users, path, overwrite)
        release(best.model)
    mode = "overwrite" if overwrite else "errorifexists"
    trial_table(votes.sparkSession, trials).coalesce(1).write.mode(mode).parquet(os.path.join(path, "trials"))
    return trials


def trial_table(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    rows = [(t.trial, t.rank, t.mse, t.elapsed_ms) for t in trials]
    return spark.createDataFrame(rows, "trial int, rank int, mse double, elapsed_ms bigint")


def best_trial(rank_trials: DataFrame, early_stop: bool = False) -> DataFrame:
    """The chosen trial from ``trial, rank, mse`` rows; no rows give no row.

    Without early stop: the lowest mse, the smallest trial on ties.  With it:
    trials are walked in order and the walk stops at the first trial that is
    not strictly better than the best before it, so the chosen trial is the
    last of the leading strictly decreasing run.
    """
    rows = rank_trials.select("trial", "rank", "mse")
    if early_stop:
        w = Window.orderBy("trial")
        prev_best = F.min("mse").over(w.rowsBetween(Window.unboundedPreceding, -1))
        flagged = rows.withColumn("stop", prev_best.isNotNull() & ~(F.col("mse") < prev_best))
        first_stop = flagged.filter("stop").agg(F.min("trial").alias("t")).first()["t"]
        if first_stop is not None:
            rows = rows.filter(F.col("trial") < first_stop)
    return rows.orderBy(F.col("mse").asc_nulls_last(), F.col("trial").asc()).limit(1)


# -- saving and loading ------------------------------------------------------------


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _refuse_existing(spark: SparkSession, path: str, overwrite: bool) -> None:
    if not overwrite and _path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; pass overwrite=True to replace it")


def model_of(user_factors: DataFrame, item_factors: DataFrame) -> ALSModel:
    """Spark ML's own model around two factor tables ``id, features``."""
    spark = item_factors.sparkSession
    rank = item_factors.select(F.max(F.size("features"))).first()[0] or 0
    tables = [t.select(F.col("id").cast("int").alias("id"), "features") for t in (user_factors, item_factors)]
    java_class = spark.sparkContext._jvm.org.apache.spark.ml.recommendation.ALSModel
    java_model = java_class("linkrec_als", int(rank), *[t._jdf for t in tables])
    for name, value in (("userCol", "user_id"), ("itemCol", "post_id"), ("coldStartStrategy", "drop")):
        java_model.set(java_model.getParam(name), value)
    return ALSModel(java_model)


def save_model(model: ALSModel, users: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a model to ``path/model`` and its dictionary to ``path/users``.

    An existing path is an error unless ``overwrite`` is set.
    """
    _refuse_existing(users.sparkSession, path, overwrite)
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(os.path.join(path, "model"))
    users.select("username", F.col("user_id").cast("int").alias("user_id")).write.mode(
        "overwrite" if overwrite else "errorifexists"
    ).parquet(os.path.join(path, "users"))


def save_recommender(
    user_factors: DataFrame, item_factors: DataFrame, users: DataFrame, path: str, overwrite: bool = False
) -> None:
    """``save_model`` for a model given as its two factor tables."""
    save_model(model_of(user_factors, item_factors), users, path, overwrite)


def load_recommender(spark: SparkSession, path: str) -> tuple[ALSModel, DataFrame]:
    """Read a saved model and its dictionary back."""
    return ALSModel.load(os.path.join(path, "model")), spark.read.parquet(os.path.join(path, "users"))


# -- recommendations ----------------------------------------------------------------


def recommend(
    user_factors: DataFrame, item_factors: DataFrame, users: DataFrame, username: str, k: int = 10
) -> DataFrame:
    """The k best posts for one name: ``username, position, post_id, score``.

    An unknown name is an error.  Posts the user voted on are not removed.
    """
    uid = users.filter(F.col("username") == F.lit(username)).select("user_id").limit(2).collect()
    if not uid:
        raise KeyError(f"user {username!r} is not in the dictionary")
    row = user_factors.filter(F.col("id") == F.lit(int(uid[0][0]))).select("features").first()
    if row is None:
        raise KeyError(f"user {username!r} has no factor vector")
    top = scoring.recommend_one(list(row[0]), item_factors, k)
    return top.select(F.lit(username).alias("username"), "position", "post_id", "score")


def recommend_for_users(
    user_factors: DataFrame, item_factors: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """The k best posts for every name in ``users`` that has a factor vector; only those are scored."""
    wanted = users.select(F.col("user_id").cast("int").alias("id")).distinct()
    top = scoring.recommend_all(user_factors.join(wanted, "id", "left_semi"), item_factors, k)
    named = users.select("username", F.col("user_id").cast("int").alias("user_id"))
    return top.join(named, "user_id").select(
        "username", "position", F.col("post_id").cast("long").alias("post_id"), "score"
    )


def recommend_for_new_voters(
    votes: DataFrame, users: DataFrame, item_factors: DataFrame, k: int = 10, part_ratings: int = fold_in.PART_RATINGS
) -> DataFrame:
    """The k best posts for voters the dictionary lacks: ``username, position, post_id, score, n_ratings``.

    ``votes`` are current votes, one per voter and post.  Each new voter gets a vector
    from their own votes on posts that the model knows; voters without any are left out.
    The saved model stays as it is.
    """
    new = votes.join(users.select("username"), "username", "left_anti")
    names = index_users(new)
    ratings = votes_to_ratings(new, names).select(F.col("user_id").alias("id"), F.col("post_id").alias("other"), "rating")
    vectors = written(fold_in.fold_in(ratings, item_factors, REG_PARAM, part_ratings), "new-voters")
    top = scoring.recommend_all(vectors, item_factors, k)
    about = vectors.select(F.col("id").alias("user_id"), "n_ratings").join(names, "user_id")
    return top.join(about, "user_id").select("username", "position", "post_id", "score", "n_ratings")


def recommend_new_posts(votes: DataFrame, users: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = 10) -> DataFrame:
    """The k best posts that the model lacks for every user it knows: ``username, position, post_id, score, n_ratings``.

    Each new post gets a vector from the votes of known users; posts without any are left out.
    """
    new = votes.join(item_factors.select(F.col("id").alias("post_id")), "post_id", "left_anti").join(users, "username")
    rating = F.when(F.col("is_up"), F.lit(UP_WEIGHT)).otherwise(F.lit(DOWN_WEIGHT)).alias("rating")
    ratings = new.select(F.col("post_id").alias("id"), F.col("user_id").alias("other"), rating)
    vectors = written(fold_in.fold_in(ratings, user_factors, REG_PARAM), "new-posts")
    top = recommend_for_users(user_factors, vectors, users, k)
    about = vectors.select(F.col("id").alias("post_id"), "n_ratings")
    return top.join(about, "post_id").select("username", "position", "post_id", "score", "n_ratings")


def explain_recommendations(
    votes: DataFrame,
    users: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 10,
    part_ratings: int = fold_in.PART_RATINGS,
) -> DataFrame:
    """Each user's k best posts, with the own vote that speaks most for each.

    Columns: ``username, position, post_id, because_post_id, is_up, contribution``; the last
    three are null if the user has no vote on another post that the model knows.
    """
    lists = written(recommend_for_users(user_factors, item_factors, users, k), "recommended").drop("score")
    lists = lists.join(users, "username")
    rating = F.when(F.col("is_up"), F.lit(UP_WEIGHT)).otherwise(F.lit(DOWN_WEIGHT)).alias("rating")
    ratings = votes.join(users, "username").select(F.col("user_id").alias("id"), F.col("post_id").alias("other"), rating)
    wanted = lists.select(F.col("user_id").alias("id"), "position", F.col("post_id").alias("item"))
    reasons = explanation.strongest_ratings(ratings, wanted, item_factors, REG_PARAM, part_ratings)
    reasons = reasons.select(
        F.col("id").alias("user_id"),
        "position",
        F.col("other").alias("because_post_id"),
        (F.col("rating") > 0).alias("is_up"),
        "contribution",
    )
    return lists.join(reasons, ["user_id", "position"], "left").select(
        "username", "position", "post_id", "because_post_id", "is_up", "contribution"
    )


def backtest(votes: DataFrame, cutoff: str, k: int = 10, blocks: int | None = None, **fit_options) -> DataFrame:
    """Train on votes before ``cutoff`` and count recommended posts that users up-voted afterwards.

    Votes without a time are for training.  Judged are users with a training vote and a
    later up vote; posts they voted on in training are not recommended to them.  One row:
    ``n_train, n_later, n_users, n_recommended, hits, precision``.
    """
    spark = votes.sparkSession
    later = F.coalesce(F.col("voted_at") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    votes = written(votes.withColumn("later", later), "dated-votes")
    before, after = votes.where(~F.col("later")), votes.where("later")
    n_train, n_later = before.count(), after.count()
    n_users = n_recommended = hits = 0
    if n_train:
        users = index_users(before)
        ratings = written(votes_to_ratings(before, users), "ratings")
        liked = written(after.where("is_up").join(users, "username").select("user_id", "post_id"), "later-likes")
        judged = liked.select("user_id").distinct()
        n_users = judged.count()
        if n_users:
            model = train_explicit(ratings, blocks=blocks, **fit_options)
            vectors = model.userFactors.join(judged.withColumnRenamed("user_id", "id"), "id", "left_semi")
            known = ratings.join(judged, "user_id", "left_semi")
            top = written(scoring.recommend_all(vectors, model.itemFactors, k, known=known), "backtest")
            n_recommended, hits = top.count(), top.join(liked, ["user_id", "post_id"], "left_semi").count()
            release(model)
    row = (n_train, n_later, n_users, n_recommended, hits, hits / n_recommended if n_recommended else None)
    return spark.createDataFrame(
        [row], "n_train bigint, n_later bigint, n_users bigint, n_recommended bigint, hits bigint, precision double"
    )


# -- the training job --------------------------------------------------------------


def train_from_votes(
    votes: DataFrame,
    path: str,
    rank: int = DEFAULT_RANK,
    iterations: int = DEFAULT_ITERATIONS,
    overwrite: bool = False,
    blocks: int | None = None,
) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Current votes to a saved model: dictionary, ratings, fit, training error, save.

    Returns the model, the dictionary and one summary row
    ``rank, iterations, n_users, n_ratings, mse``.
    """
    spark = votes.sparkSession
    _refuse_existing(spark, path, overwrite)  # before the fit, which would be lost
    users = index_users(votes)
    ratings = votes_to_ratings(votes, users).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = train_explicit(ratings, rank, iterations, blocks)
        err = training_error(model, ratings).first()
        n_ratings = ratings.count()
        n_users = users.count()
        save_model(model, users, path, overwrite)
    finally:
        ratings.unpersist()
    summary = spark.createDataFrame(
        [(rank, iterations, n_users, n_ratings, err["mse"])],
        "rank int, iterations int, n_users bigint, n_ratings bigint, mse double",
    )
    return model, users, summary
