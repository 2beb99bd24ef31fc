"""Exact-size holdout, explained recommendations, and vector neighbours among many ties."""

import math

import numpy as np
import pytest

from reelrank.operators.recommend import item_neighbors_iuf, recommend_item_implicit, recommendation_reasons
from reelrank.operators.vector_neighbors import _best, movie_vector_neighbors
from reelrank.plans import jobs
from tests.fixtures import TRAIN, ratings_df


def test_reasons_match_a_plain_recomputation(spark):
    ratings = ratings_df(spark)
    titles = {10: "A", 20: "B", 40: "D", 50: "E"}
    catalog = spark.createDataFrame(list(titles.items()), "movie_id long, title string")
    sims = {(r.src_id, r.dst_id): r.sim for r in item_neighbors_iuf(ratings, 10).collect()}
    expected = {}
    for r in recommend_item_implicit(ratings, 10, 10).collect():
        parts = [(-round(sims[r.movie_id, m], 9), m) for u, m, _ in TRAIN if u == r.user_id and (r.movie_id, m) in sims]
        reason = min(parts)[1]
        if r.movie_id in titles:
            expected[r.user_id, r.movie_id] = (r["rank"], titles[r.movie_id], reason, titles.get(reason), len(parts),
                                               pytest.approx(sims[r.movie_id, reason] / r.score))
    found = {(r.user_id, r.movie_id): (r["rank"], r.title, r.reason_id, r.reason_title, r.n_reasons, r.share)
             for r in recommendation_reasons(ratings, catalog).collect()}
    assert expected and found == expected


def test_zero_vectors_add_no_candidates_beyond_k(spark):
    ids = np.arange(50)[::-1].copy()
    assert len(_best(ids, ids, np.zeros((50, 50)), 3)) == 150
    vectors = spark.createDataFrame([(i, [0.0, 0.0]) for i in range(40)], "movie_id long, embedding array<double>")
    found = {}
    for r in movie_vector_neighbors(vectors, 3, block_rows=7).collect():
        found.setdefault(r.src_id, []).append((r["rank"], r.dst_id))
    assert all(sorted(found[i]) == list(enumerate([j for j in range(40) if j != i][:3], 1)) for i in range(40))


def test_fresh_model_is_accurate_and_calibrated(spark, data_dir):
    report = jobs.fm_holdout_log_loss(spark, str(data_dir / "sf0.01")).first()
    assert report.n_rows >= 200
    assert report.accuracy >= 0.75
    assert (1 - report.accuracy) * math.log(2) <= report.log_loss <= 0.45
