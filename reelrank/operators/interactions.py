"""Per-user and per-movie views of interactions, and the pair tables built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import rank_top
from reelrank.operators.blocked_neighbors import TILE_MEMBERS, linked_members
from reelrank.operators.pairs import DEFAULT_BLOCK_ROWS, group_sizes, mirror, within_group_pairs


def user_histories(ratings: DataFrame) -> DataFrame:
    """Per user the ascending array of distinct movies and its length."""
    return (ratings.select("user_id", "movie_id").distinct()
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_list("movie_id")).alias("movies"))
            .withColumn("n_movies", F.size("movies").cast("long")))


def item_popularity(ratings: DataFrame) -> DataFrame:
    """``n(i)``: distinct users per movie present in the rows (rating ignored)."""
    return (ratings.select("user_id", "movie_id").distinct()
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users")))


def approx_item_popularity(ratings: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """HyperLogLog estimate of distinct users per movie.

    One aggregation with a sketch per movie and map task, instead of shuffling
    every distinct (movie, user) pair.  A sketch starts small and grows with
    its movie's audience up to ``2^log2_buckets`` buckets; 13 keep the standard
    error near 1%.
    """
    sketch = F.hll_sketch_agg("user_id", log2_buckets)
    return ratings.groupBy("movie_id").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("n_users_est"))


def filter_min_history(rated: DataFrame, min_items: int = 2) -> DataFrame:
    """Rows of users with at least ``min_items`` rows (one row per movie in ``rated``).

    Users are counted with a map-side combined aggregation and the rows
    kept with a semi-join, so a very active user is never gathered into one
    task.
    """
    active = group_sizes(rated, "user_id").where(F.col("group_size") >= min_items)
    return rated.join(active.select("user_id"), "user_id", "left_semi").select(*rated.columns)


def item_pairs(rated: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every pair of movies one user rated, ``src_id < dst_id``, with both ratings."""
    pairs = within_group_pairs(rated.select("user_id", "movie_id", "rating"),
                               "user_id", "movie_id", ["rating"], block_rows)
    return pairs.select("user_id", F.col("src").alias("src_id"), F.col("dst").alias("dst_id"),
                        "src_rating", "dst_rating")


def user_pairs(rated: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every pair of users who rated one movie, ``src_id < dst_id``, with both ratings."""
    pairs = within_group_pairs(rated.select("user_id", "movie_id", "rating"),
                               "movie_id", "user_id", ["rating"], block_rows)
    return pairs.select("movie_id", F.col("src").alias("src_id"), F.col("dst").alias("dst_id"),
                        "src_rating", "dst_rating")


def weighted_half(held: DataFrame, n_movies: str, block_members: int = TILE_MEMBERS) -> DataFrame:
    """Unordered co-occurrence edges (``src_id < dst_id``) of ``held``, whose column ``n_movies`` is ``d(u)``."""
    # The product of two such values is the user's weight.
    value = F.lit(1.0) / F.sqrt(F.log1p(F.col(n_movies).cast("double")))
    return linked_members(held, "movie_id", "user_id", value, block_members=block_members).withColumnRenamed("sim", "weight")


def cooccurrence_half(ratings: DataFrame, block_rows: int = TILE_MEMBERS) -> DataFrame:
    """Unordered co-occurrence edges (``src_id < dst_id``) over distinct interactions.

    ``weight`` sums ``1 / ln(1 + d(u))`` over the users holding both movies,
    so heavy users count less (inverse user frequency); ``support`` counts
    them.
    """
    held = ratings.select("user_id", "movie_id").distinct()
    return weighted_half(held.join(group_sizes(held, "user_id"), "user_id"), "group_size", block_rows)


def item_cooccurrence(ratings: DataFrame, block_rows: int = TILE_MEMBERS) -> DataFrame:
    """The weighted co-occurrence graph in both directions: ``src_id, dst_id, weight, support``."""
    return mirror(cooccurrence_half(ratings, block_rows))


def capped_item_cooccurrence(ratings: DataFrame, max_history: int | None = None,
                             block_rows: int = TILE_MEMBERS) -> DataFrame:
    """Co-occurrence graph in which each user contributes at most ``max_history`` movies.

    A user with ``d`` movies adds ``d²/2`` pairs, so a few heavy users can
    dominate both the cost and the graph.  With a cap, only each user's
    ``max_history`` most recently rated movies (latest ``rated_at`` of the
    pair, lower movie id on ties) form pairs.  Their weight still uses the
    user's full distinct count ``d(u)``, so every capped edge weight is at
    most its uncapped weight.  ``max_history=None`` is the plain graph.

    The per-user top list is a window limit, which Spark evaluates partially
    on each map task before the shuffle, so a heavy user sends at most
    ``max_history`` rows per task rather than their whole history.
    """
    if max_history is None:
        return item_cooccurrence(ratings, block_rows)
    latest = (ratings.groupBy("user_id", "movie_id")
              .agg(F.max("rated_at").alias("last_rated_at")))
    full_counts = group_sizes(latest, "user_id").withColumnRenamed("group_size", "d")
    kept = (rank_top(latest, "user_id", "last_rated_at", "movie_id", max_history, decimals=None)
            .join(full_counts, "user_id")
            .select("user_id", "movie_id", "d"))
    return mirror(weighted_half(kept, "d", block_rows))


def rating_matrix_wide(rated: DataFrame, movie_ids: list[int]) -> DataFrame:
    """Dense rows ``user_id, r<id>...`` for the given movies, 0.0 where unrated.

    Every user with a rated cell on any movie gets a row.  Conditional
    aggregation reads the long table once, with one column per listed movie.
    """
    cells = [F.coalesce(F.max(F.when(F.col("movie_id") == m, F.col("rating"))), F.lit(0.0))
             .alias(f"r{m}") for m in movie_ids]
    return rated.groupBy("user_id").agg(*cells)


def candidate_items(ratings: DataFrame, block_rows: int = TILE_MEMBERS) -> DataFrame:
    """Per user every movie that co-occurs with one of the user's movies.

    A movie the user has stays in when it co-occurs with another of the
    user's movies.  Each co-occurrence edge is joined to the histories once; the (user, movie) result is deduplicated with
    map-side partial aggregation.
    """
    history = ratings.select("user_id", "movie_id").distinct()
    edges = mirror(cooccurrence_half(history, block_rows).select("src_id", "dst_id"))
    return (history.join(edges, history["movie_id"] == edges["src_id"])
            .select("user_id", F.col("dst_id").alias("movie_id"))
            .distinct())
