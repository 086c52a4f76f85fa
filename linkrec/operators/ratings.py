"""Votes to weighted ratings for the recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.operators.users import encode_users

# Rating weights: an up vote counts +1, a down vote -3.
UP_WEIGHT = 1.0
DOWN_WEIGHT = -3.0


def votes_to_ratings(votes: DataFrame, users: DataFrame, up: float = UP_WEIGHT, down: float = DOWN_WEIGHT) -> DataFrame:
    """One rating per current vote: ``user_id INT, post_id INT, rating DOUBLE``; vote time is ignored."""
    return encode_users(votes, users).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("post_id").cast("int").alias("post_id"),
        F.when(F.col("is_up"), F.lit(float(up))).otherwise(F.lit(float(down))).alias("rating"),
    )
