"""Jobs of the recommender: dictionary, ratings, fits, scoring, saving and lists."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.operators import ratings as rt
from linkrec.operators import front_page, scoring, similarity, tables, users
from linkrec.plans import recommender as rec
from linkrec.session import new_work_path
from linkrec.sources.read import read_table

DEFAULT_USERNAME = "kurier_newsow"


def _votes(spark, data_dir):
    return tables.scan_votes(read_table(spark, data_dir, "vote_log"))


def _model(spark, data_dir):
    return (
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "item_factors"),
        read_table(spark, data_dir, "model_users"),
    )


def _ratings(spark, data_dir) -> DataFrame:
    votes = _votes(spark, data_dir)
    return rt.votes_to_ratings(votes, users.index_users(votes))


# -- dictionary and ratings -------------------------------------------------------


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.distinct_users(read_table(spark, data_dir, "vote_log"))


def index_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.index_users(read_table(spark, data_dir, "vote_log"))


def votes_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ratings(spark, data_dir)


def encode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = _votes(spark, data_dir)
    encoded = users.encode_users(votes, users.index_users(votes))
    return encoded.select("post_id", "username", "user_id", "is_up", "voted_at")


def decode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    user_factors, _, dictionary = _model(spark, data_dir)
    return users.decode_users(user_factors.select(F.col("id").cast("int").alias("id")), dictionary)


# -- scoring with the saved model -------------------------------------------------


def _vote_pairs(spark, data_dir) -> DataFrame:
    """Current votes as (user_id, post_id, rating) through the saved dictionary."""
    dictionary = read_table(spark, data_dir, "model_users")
    return _votes(spark, data_dir).join(dictionary, "username").select(
        F.col("user_id").cast("int").alias("user_id"),
        "post_id",
        F.when(F.col("is_up"), F.lit(rt.UP_WEIGHT)).otherwise(F.lit(rt.DOWN_WEIGHT)).alias("rating"),
    )


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    user_factors, item_factors, _ = _model(spark, data_dir)
    scored = scoring.predict_pairs(_vote_pairs(spark, data_dir), user_factors, item_factors)
    return scored.select("user_id", F.col("post_id").cast("long"), "prediction")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    user_factors, item_factors, _ = _model(spark, data_dir)
    return scoring.residuals(_vote_pairs(spark, data_dir), user_factors, item_factors)


def model_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.mean_squared_error(residuals(spark, data_dir))


def recommend_for_user(spark: SparkSession, data_dir: str, username: str = DEFAULT_USERNAME) -> DataFrame:
    """The ten best posts for one name, from the saved model; unknown names fail."""
    user_factors, item_factors, dictionary = _model(spark, data_dir)
    return rec.recommend(user_factors, item_factors, dictionary, username, 10)


def recommend_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    user_factors, item_factors, dictionary = _model(spark, data_dir)
    return rec.recommend_for_users(user_factors, item_factors, dictionary, k)


def recommend_for_users(spark: SparkSession, data_dir: str, names: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The k best posts for each of some names: a table ``username``, or by default all known submitters of posts.

    A given name that the dictionary lacks is an error that says where all missing names are listed.
    """
    user_factors, item_factors, dictionary = _model(spark, data_dir)
    if names is None:
        authors = tables.scan_posts(read_table(spark, data_dir, "post_log")).select(F.col("author").alias("username"))
        names = authors.join(dictionary.select("username"), "username", "left_semi")
    chosen = users.encode_users(names.select("username").distinct(), dictionary)
    return rec.recommend_for_users(user_factors, item_factors, chosen, k)


def recommend_for_new_voters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten best posts for voters who came after the saved model, from their own votes."""
    _, item_factors, dictionary = _model(spark, data_dir)
    return rec.recommend_for_new_voters(_votes(spark, data_dir), dictionary, item_factors, k)


def similar_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten posts most alike to each post of the saved model, by the cosine of their vectors."""
    alike = similarity.most_similar(read_table(spark, data_dir, "item_factors"), k)
    return alike.select(F.col("id").alias("post_id"), "position", F.col("other").alias("similar_post_id"), "similarity")


def explain_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each recommended post the user's own vote behind it, to show as "because you voted on"."""
    user_factors, item_factors, dictionary = _model(spark, data_dir)
    return rec.explain_recommendations(_votes(spark, data_dir), dictionary, user_factors, item_factors, k)


def predict_front_page(spark: SparkSession, data_dir: str, cutoff: str = "2016-05-01 00:00:00") -> DataFrame:
    """How likely is each post published since a date to reach the front page, judged by its first write?"""
    return front_page.predict(read_table(spark, data_dir, "post_log"), cutoff)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the catalogue the top-ten lists reach, and the most recommended post."""
    _, item_factors, _ = _model(spark, data_dir)
    lists = recommend_top_k(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    per_post = lists.groupBy("post_id").agg(F.countDistinct("username").alias("n"))
    top = per_post.orderBy(F.col("n").desc(), F.col("post_id").asc()).limit(1)
    totals = lists.agg(F.countDistinct("username").alias("users"), F.countDistinct("post_id").alias("posts")).first()
    catalogue = item_factors.count()
    best = top.first()
    lists.unpersist()
    row = (
        totals["users"],
        totals["posts"],
        catalogue,
        float(totals["posts"]) / catalogue if catalogue else None,
        best["post_id"] if best else None,
        best["n"] if best else None,
    )
    return spark.createDataFrame(
        [row],
        "users bigint, distinct_posts bigint, catalogue bigint, coverage double, top_post bigint, top_post_users bigint",
    )


def save_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model and dictionary under a new path and read the dictionary back."""
    user_factors, item_factors, dictionary = _model(spark, data_dir)
    path = new_work_path(spark, "recommender")
    rec.save_recommender(user_factors, item_factors, dictionary, path)
    return spark.read.parquet(os.path.join(path, "users")).select("username", "user_id")


def load_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip the saved model, then list each name with its id and factor vector."""
    user_factors, item_factors, dictionary = _model(spark, data_dir)
    path = new_work_path(spark, "recommender")
    rec.save_recommender(user_factors, item_factors, dictionary, path)
    model, loaded_users = rec.load_recommender(spark, path)
    n_items = model.itemFactors.count()
    joined = loaded_users.join(model.userFactors.select(F.col("id").alias("user_id"), "features"), "user_id", "left")
    return joined.select("username", F.col("user_id").cast("int"), "features", F.lit(n_items).cast("long").alias("n_items"))


# -- fitting ------------------------------------------------------------------------


def train_explicit(spark: SparkSession, data_dir: str, rank: int = rec.DEFAULT_RANK, iterations: int = rec.DEFAULT_ITERATIONS, blocks: int | None = None) -> DataFrame:
    ratings = _ratings(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = rec.train_explicit(ratings, rank, iterations, blocks)
    return _persisted_factors(model, ratings)


def train_implicit(spark: SparkSession, data_dir: str, rank: int = rec.DEFAULT_RANK, iterations: int = rec.SEARCH_ITERATIONS, blocks: int | None = None) -> DataFrame:
    ratings = _ratings(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = rec.train_implicit(ratings, rank, iterations, blocks)
    return _persisted_factors(model, ratings)


def _persisted_factors(model, ratings: DataFrame) -> DataFrame:
    """Factor rows written to shared storage, so the result no longer needs the ratings."""
    spark = ratings.sparkSession
    path = new_work_path(spark, "factors")
    rec.factor_table(model).select("side", F.col("id").cast("int"), "features").write.parquet(path)
    ratings.unpersist()
    return spark.read.parquet(path)


def _searched(spark, data_dir, **options) -> DataFrame:
    """All trials of a rank search, whose winner is saved with its dictionary."""
    path = new_work_path(spark, "best-rank")
    rec.save_best_rank(_votes(spark, data_dir), path, **options)
    return spark.read.parquet(os.path.join(path, "trials"))


def search_rank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """One explicit fit per rank with its training error; options are those of the search."""
    return _searched(spark, data_dir, **options)


def implicit_rank_search(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return _searched(spark, data_dir, implicit=True, **options)


def saved_factors(spark: SparkSession, path: str) -> DataFrame:
    """Both sides of a saved recommender with voter names: ``side, id, username, rank, features``."""
    model, names = rec.load_recommender(spark, path)
    named = rec.factor_table(model).join(
        names.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "username"), ["side", "id"], "left"
    )
    return named.select("side", F.col("id").cast("int").alias("id"), "username", F.lit(model.rank).alias("rank"), "features")


def best_rank_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Search the ranks, save the winner with its dictionary, and read its factors back."""
    path = new_work_path(spark, "best-rank")
    if not rec.save_best_rank(_votes(spark, data_dir), path, **options):
        return spark.createDataFrame([], "side string, id int, username string, rank int, features array<float>")
    return saved_factors(spark, path)


def best_trial(spark: SparkSession, data_dir: str, early_stop: bool = False) -> DataFrame:
    return rec.best_trial(search_rank(spark, data_dir), early_stop)


def train_from_votes(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Stored votes to a saved rank-90 model; one summary row."""
    _, _, summary = rec.train_from_votes(_votes(spark, data_dir), new_work_path(spark, "recommender"), blocks=blocks)
    return summary


def backtest_recommendations(spark: SparkSession, data_dir: str, cutoff: str = "2016-06-01 00:00:00", **options) -> DataFrame:
    """How many posts recommended from the votes before a date did users up-vote afterwards?"""
    return rec.backtest(_votes(spark, data_dir), cutoff, **options)


def holdout_mse(spark: SparkSession, data_dir: str, rank: int = 10) -> DataFrame:
    """Fit on about 80% of the ratings and measure on the other 20%."""
    ratings = _ratings(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train, validation = ratings.randomSplit([0.8, 0.2], seed=rec.SEED)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    model = rec.train_explicit(train, rank, rec.DEFAULT_ITERATIONS)
    err = scoring.mean_squared_error(scoring.residuals(validation, model.userFactors, model.itemFactors)).first()
    n_train, n_val = train.count(), validation.count()
    train.unpersist()
    ratings.unpersist()
    return spark.createDataFrame(
        [(n_train, n_val, err["n_scored"], err["mse"])], "n_train bigint, n_validation bigint, n_scored bigint, mse double"
    )
