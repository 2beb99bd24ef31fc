"""Scorers that turn neighbour lists and histories into (user, movie) scores.

The three scorers join on different ends of their neighbour table, which is
what distinguishes them:

* implicit item-based: neighbours of the *candidate* movie,
* weighted item-based: neighbours of each *history* movie,
* user-based: neighbours of the *user*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_item_implicit(ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``score(u,j) = Σ W(j,i)`` over history movies ``i`` among the neighbours of ``j``."""
    history = ratings.select("user_id", F.col("movie_id").alias("dst_id")).distinct()
    return (neighbors.select("src_id", "dst_id", "sim").join(history, "dst_id")
            .groupBy("user_id", F.col("src_id").alias("movie_id"))
            .agg(F.sum("sim").alias("score")))


def score_item_weighted(rated: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``score(u,j) = Σ sim(i,j)·r(u,i) / Σ sim(i,j)`` over history ``i`` with ``j`` in S(i).

    A predicted rating; rows whose similarity sum is 0 are dropped, and the
    denominator is not made absolute.
    """
    history = rated.select("user_id", F.col("movie_id").alias("src_id"), "rating")
    sums = (neighbors.select("src_id", "dst_id", "sim").join(history, "src_id")
            .groupBy("user_id", F.col("dst_id").alias("movie_id"))
            .agg(F.sum(F.col("sim") * F.col("rating")).alias("_num"),
                 F.sum("sim").alias("_den")))
    return (sums.where(F.col("_den") != 0)
            .select("user_id", "movie_id", (F.col("_num") / F.col("_den")).alias("score")))


def score_user_based(rated: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``score(u,j) = Σ sim(u,v)·r(v,j)`` over neighbours ``v`` of ``u`` who rated ``j``."""
    ratings_of_neighbors = rated.select(F.col("user_id").alias("dst_id"), "movie_id", "rating")
    return (neighbors.select("src_id", "dst_id", "sim").join(ratings_of_neighbors, "dst_id")
            .groupBy(F.col("src_id").alias("user_id"), "movie_id")
            .agg(F.sum(F.col("sim") * F.col("rating")).alias("score")))
