"""Edge cases: ties, large ids, repeats, zero denominators and empty sides."""

import pytest

from reelrank.operators.cleaning import rating_matrix
from reelrank.operators.interactions import item_cooccurrence
from reelrank.operators.recommend import (
    attach_titles,
    recommend_item_implicit,
    recommend_user_based,
    recommendation_lists,
    top_n_items,
)
from reelrank.operators.scoring import score_item_weighted
from reelrank.operators.similarity import item_similarity_iuf, vector_pair_cosine
from tests.conftest import rows
from tests.fixtures import pairs_df, ratings_df


def test_pairs_in_opposite_order_aggregate_once(spark):
    df = ratings_df(spark, [(1, 7, 1.0), (1, 3, 1.0), (2, 3, 1.0), (2, 7, 1.0)])
    got = rows(item_cooccurrence(df), "src_id", "dst_id", "support")
    assert got == [(3, 7, 2), (7, 3, 2)]


def test_user_with_every_item_gets_nothing(spark):
    df = ratings_df(spark, [(1, 1, 5.0), (1, 2, 4.0), (2, 1, 3.0), (2, 2, 5.0)])
    assert recommend_item_implicit(df, 2, 2).count() == 0
    assert recommend_user_based(df, 2, 2).count() == 0
    users = pairs_df(spark, [(1, 1), (2, 1)])
    catalog = spark.createDataFrame([(1, "A"), (2, "B")], "movie_id long, title string")
    lists = rows(recommendation_lists(recommend_user_based(df, 2, 2), catalog, users))
    assert lists == [(1, []), (2, [])]


def test_popular_pair_keeps_positive_similarity(spark):
    df = ratings_df(spark, [(u, m, 1.0) for u in range(300) for m in (1, 2)])
    sims = rows(item_similarity_iuf(df), "sim")
    assert sims[0][0] == pytest.approx(0.910239, abs=1e-6)


def test_extreme_ids_and_ties(spark):
    big = 10 ** 12
    df = ratings_df(spark, [(0, 0, 1.0), (0, big, 1.0), (1, 0, 1.0), (1, 9, 1.0), (1, 10, 1.0),
                            (2, big, 1.0), (2, 9, 1.0), (2, 10, 1.0)])
    recs = rows(recommend_item_implicit(df, 10, 10), "user_id", "movie_id", "rank")
    assert (0, 9, 1) in recs and (0, 10, 2) in recs
    scores = spark.createDataFrame([(5, 10, 1.0), (5, 9, 1.0)], "user_id long, movie_id long, score double")
    assert rows(top_n_items(scores, 1), "movie_id") == [(9,)]


def test_repeated_ratings_are_averaged(spark):
    df = ratings_df(spark, [(1, 1, 2.0), (1, 1, 4.0), (1, 2, None)])
    assert rows(rating_matrix(df)) == [(1, 1, 3.0)]


def test_vector_cosine_zero_and_truncation(spark):
    vectors = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0, 5.0]), (3, [1.0, 0.0]), (4, None)],
                                    "movie_id long, embedding array<double>")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (2, 3), (2, 4), (3, 3)], "src_id long, dst_id long")
    got = rows(vector_pair_cosine(vectors, pairs))
    assert got == [(1, 2, 0.0), (2, 3, 1.0), (3, 3, 1.0)]


def test_weighted_score_with_zero_similarity_sum_is_dropped(spark):
    rated = ratings_df(spark, [(1, 1, 4.0), (1, 2, 2.0)])
    neighbors = spark.createDataFrame([(1, 3, 0.5), (2, 3, -0.5)], "src_id long, dst_id long, sim double")
    assert score_item_weighted(rated, neighbors).count() == 0


def test_attach_titles_drops_unknown_movies(spark):
    recs = spark.createDataFrame([(1, 5, 1), (1, 6, 2), (1, 5, 1)], "user_id long, movie_id long, rank long")
    catalog = spark.createDataFrame([(5, "Five"), (6, None)], "movie_id long, title string")
    assert rows(attach_titles(recs, catalog)) == [(1, 5, 1, "Five"), (1, 5, 1, "Five")]
