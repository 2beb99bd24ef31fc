"""Item-item and user-user similarity edges and nearest-neighbour lists.

All similarities are symmetric, so each is summed once per unordered pair
(``src_id < dst_id``) and mirrored at the end.  What a pair needs of its two
ids (norm, popularity) is divided out of the interactions before these are
multiplied, so the edges, the largest table of all, are neither shuffled nor
joined to anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import rank_top
from reelrank.functions.vectors import truncated_cosine
from reelrank.operators.blocked_neighbors import TILE_MEMBERS, linked_members
from reelrank.operators.interactions import item_popularity
from reelrank.operators.pairs import group_sizes, mirror


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or 0.0 when the denominator is 0."""
    return F.coalesce(F.when(denominator != 0, F.try_divide(numerator, denominator)),
                      F.lit(0.0))


def interaction_values(ratings: DataFrame) -> DataFrame:
    """Distinct interactions; the product of two values of a user is the user's weight over the root of both popularities."""
    held = ratings.select("user_id", "movie_id").distinct()
    scaled = held.join(group_sizes(held, "user_id"), "user_id").join(item_popularity(held), "movie_id")
    value = F.lit(1.0) / F.sqrt(F.log1p(F.col("group_size").cast("double")) * F.col("n_users"))
    return scaled.select("user_id", "movie_id", value.alias("value"))


def item_similarity_iuf(ratings: DataFrame, block_rows: int = TILE_MEMBERS) -> DataFrame:
    """Implicit similarity ``W(i,j) = C(i,j) / sqrt(n(i)·n(j))`` with exact counts."""
    return mirror(linked_members(interaction_values(ratings), "movie_id", "user_id", F.col("value"), block_members=block_rows))


def item_similarity_corated(rated: DataFrame, block_rows: int = TILE_MEMBERS) -> DataFrame:
    """Cosine over co-raters only: ``Σxy / (sqrt(Σx²)·sqrt(Σy²))``, 0.0 on a zero denominator.

    All three sums range over the users who rated both movies; ``support``
    is their number.  A single co-rater with positive ratings gives 1.0.
    """
    return mirror(linked_members(rated, "movie_id", "user_id", F.col("rating"), corated=True, block_members=block_rows))


def unit_ratings(rated: DataFrame, key: str) -> DataFrame:
    """``rated`` with each rating divided by the norm of all ratings of its ``key``; 0.0 where that is 0."""
    norms = rated.groupBy(key).agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    return rated.join(norms, key).select("user_id", "movie_id", _safe_ratio(F.col("rating"), F.col("norm")).alias("rating"))


def user_similarity_cosine(rated: DataFrame, block_rows: int = TILE_MEMBERS) -> DataFrame:
    """User-user cosine of zero-filled rating rows (norms over each user's full history)."""
    return mirror(linked_members(unit_ratings(rated, "user_id"), "user_id", "movie_id", F.col("rating"), block_members=block_rows))


def item_similarity_cosine(rated: DataFrame, block_rows: int = TILE_MEMBERS) -> DataFrame:
    """Item-item cosine of zero-filled rating columns (norms over each movie's raters)."""
    return mirror(linked_members(unit_ratings(rated, "movie_id"), "movie_id", "user_id", F.col("rating"), block_members=block_rows))


def top_k_neighbors(similarity: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar ``dst_id`` of every ``src_id``, ranked from 1.

    Ranking uses the similarity rounded to 9 decimals, descending, with the
    lower ``dst_id`` first on ties; self-pairs are never neighbours.
    """
    edges = similarity.where(F.col("src_id") != F.col("dst_id"))
    return rank_top(edges, "src_id", "sim", "dst_id", k)


def vector_pair_cosine(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Truncated cosine for every distinct requested ``(src_id, dst_id)`` pair.

    Pairs whose ids lack a non-null vector are dropped.  The vector table
    has one row per id, so each lookup join produces at most one row per
    pair whatever the skew of the request table.
    """
    present = vectors.where(F.col("embedding").isNotNull())
    src = present.select(F.col("movie_id").alias("src_id"), F.col("embedding").alias("a"))
    dst = present.select(F.col("movie_id").alias("dst_id"), F.col("embedding").alias("b"))
    return (pairs.select("src_id", "dst_id").distinct()
            .join(src, "src_id").join(dst, "dst_id")
            .select("src_id", "dst_id", truncated_cosine("a", "b").alias("sim")))
