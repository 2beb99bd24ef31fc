"""Ranked recommendation lists and their presentation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import SCORE_DECIMALS, rank_top
from reelrank.operators.blocked_neighbors import nearest_members
from reelrank.operators.cleaning import interactions, rating_matrix
from reelrank.operators.interactions import filter_min_history
from reelrank.operators.scoring import score_item_implicit, score_item_weighted, score_user_based
from reelrank.operators.similarity import interaction_values, unit_ratings

REC_COLUMNS = ["user_id", "movie_id", "score", "rank"]


def exclude_seen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose ``(user_id, movie_id)`` does not occur in ``seen`` (anti-join)."""
    return rows.join(seen.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")


def top_n_items(scores: DataFrame, n: int) -> DataFrame:
    """The ``n`` best-scored movies per user; ties go to the lower movie id."""
    return rank_top(scores, "user_id", "score", "movie_id", n).select(*REC_COLUMNS)


def item_neighbors_iuf(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` implicit co-occurrence neighbours of every movie."""
    found = nearest_members(interaction_values(ratings), "movie_id", "user_id", F.col("value"), k)
    return found.select("src_id", "dst_id", "sim", "rank")


def item_neighbors_corated(ratings: DataFrame, k: int = 3, min_items: int = 2) -> DataFrame:
    """Top-``k`` co-rated cosine neighbours, from users with at least ``min_items`` movies."""
    history = filter_min_history(rating_matrix(ratings), min_items)
    return nearest_members(history, "movie_id", "user_id", F.col("rating"), k, corated=True)


def user_neighbors_cosine(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` zero-filled cosine neighbours of every user."""
    rated = unit_ratings(rating_matrix(ratings), "user_id")
    return nearest_members(rated, "user_id", "movie_id", F.col("rating"), k).select("src_id", "dst_id", "sim", "rank")


def recommend_item_implicit(ratings: DataFrame, k: int = 10, n: int = 10,
                            neighbors: DataFrame | None = None) -> DataFrame:
    """Top-``n`` unseen movies per user from implicit item-based filtering.

    Every row of ``ratings`` is an interaction (the rating is ignored).
    Similarities are pruned to ``k`` neighbours before scoring, seen movies
    are removed, and lists may be shorter than ``n``.
    """
    if neighbors is None:
        neighbors = item_neighbors_iuf(ratings, k)
    scores = score_item_implicit(ratings, neighbors)
    return top_n_items(exclude_seen(scores, interactions(ratings)), n)


def recommendation_reasons(ratings: DataFrame, catalog: DataFrame, k: int = 10, n: int = 10) -> DataFrame:
    """The implicit item-based lists, each movie with the watched movie that speaks most for it.

    The reason is the history movie of the greatest similarity (rounded as in
    rankings, ties by lower id), ``share`` its part of the score and
    ``n_reasons`` the number of history movies in the score.  It is picked in
    the aggregation that sums the score.  Recommendations without a title are
    dropped; a reason without one stays.
    """
    neighbors = item_neighbors_iuf(ratings, k).select("src_id", "dst_id", "sim")
    history = interactions(ratings).select("user_id", F.col("movie_id").alias("dst_id"))
    best = F.max(F.struct(F.round("sim", SCORE_DECIMALS), -F.col("dst_id"), F.col("dst_id").alias("reason_id"), "sim"))
    scores = (neighbors.join(history, "dst_id").groupBy("user_id", F.col("src_id").alias("movie_id"))
              .agg(F.sum("sim").alias("score"), best.alias("best"), F.count(F.lit(1)).alias("n_reasons")))
    recs = rank_top(exclude_seen(scores, interactions(ratings)), "user_id", "score", "movie_id", n)
    explained = attach_titles(recs.select("user_id", "rank", "movie_id", "best.reason_id",
                                          (F.col("best.sim") / F.col("score")).alias("share"), "n_reasons"), catalog)
    reasons = titled(catalog).select(F.col("movie_id").alias("reason_id"), F.col("title").alias("reason_title"))
    return explained.join(reasons, "reason_id", "left").select(
        "user_id", "rank", "movie_id", "title", "reason_id", "reason_title", "share", "n_reasons")


def recommend_item_weighted(ratings: DataFrame, k: int = 3, n: int = 3,
                            exclude_rated: bool = False) -> DataFrame:
    """Top-``n`` movies per user by weighted-average predicted rating.

    With ``exclude_rated`` the movies the user has any row for are removed
    before ranking; by default they may be recommended.
    """
    scores = score_item_weighted(rating_matrix(ratings), item_neighbors_corated(ratings, k))
    if exclude_rated:
        scores = exclude_seen(scores, interactions(ratings))
    return top_n_items(scores, n)


def recommend_user_based(ratings: DataFrame, k: int = 10, n: int = 10) -> DataFrame:
    """Top-``n`` unseen movies per user from user-based filtering."""
    scores = score_user_based(rating_matrix(ratings), user_neighbors_cosine(ratings, k))
    return top_n_items(exclude_seen(scores, interactions(ratings)), n)


def top_rated_per_user(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` highest averaged ratings, ties by lower movie id."""
    ranked = rank_top(rating_matrix(ratings), "user_id", "rating", "movie_id", n, decimals=None)
    return ranked.select("user_id", "movie_id", "rating", "rank")


def last_recommendations(recs: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` rows in (user_id, rank) order, greatest user and rank first."""
    return recs.orderBy(F.col("user_id").desc(), F.col("rank").desc()).limit(n)


def titled(catalog: DataFrame) -> DataFrame:
    """Catalog rows that carry a title."""
    return catalog.where(F.col("title").isNotNull()).select("movie_id", "title")


def attach_titles(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``title``; rows whose movie has no catalog title are dropped."""
    return rows.join(titled(catalog), "movie_id").select(*rows.columns, "title")


def recommendation_title_lists(rec_lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """One ordered title list per served list ``(user_id, algo, served_at)``.

    Titles follow ``position`` (nulls last), ties by movie id; movies without
    a title are left out, so a list may be empty.  Lists hold a bounded
    number of rows, so collecting one list per group is cheap.
    """
    joined = rec_lists.join(titled(catalog), "movie_id", "left")
    entry = F.struct(F.col("position").isNull().alias("_no_pos"), F.col("position"),
                     F.col("movie_id"), F.col("title"))
    lists = (joined.groupBy("user_id", "algo", "served_at")
             .agg(F.array_sort(F.collect_list(entry)).alias("_entries")))
    titles = F.transform(F.filter("_entries", lambda e: e["title"].isNotNull()),
                         lambda e: e["title"])
    return lists.select("user_id", "algo", "served_at", titles.alias("titles"))


def recommendation_lists(recs: DataFrame, catalog: DataFrame, users: DataFrame) -> DataFrame:
    """Per user the recommended titles in rank order; an empty list without any.

    Recommended movies without a title are left out.
    """
    entries = (attach_titles(recs, catalog)
               .groupBy("user_id")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "movie_id", "title"))).alias("_e")))
    everyone = users.select("user_id").distinct()
    return (everyone.join(entries, "user_id", "left")
            .select("user_id", F.coalesce(F.transform("_e", lambda e: e["title"]),
                                          F.array().cast("array<string>")).alias("titles")))


def related_movies_with_titles(neighbors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Neighbour rows whose related movie has a title, for a catalog page."""
    related = titled(catalog).select(F.col("movie_id").alias("dst_id"),
                                     F.col("title").alias("related_title"))
    return (neighbors.join(related, "dst_id")
            .select(F.col("src_id").alias("movie_id"), "rank", F.col("dst_id").alias("related_id"),
                    "related_title", "sim"))
