"""The collaborative-filtering worked example: every formula pinned by hand-computed values."""

import pytest

from reelrank.operators.interactions import (
    candidate_items,
    filter_min_history,
    item_cooccurrence,
    item_pairs,
    item_popularity,
    user_pairs,
)
from reelrank.operators.recommend import (
    item_neighbors_corated,
    item_neighbors_iuf,
    recommend_item_implicit,
    recommend_item_weighted,
    recommend_user_based,
    user_neighbors_cosine,
)
from reelrank.operators.similarity import (
    item_similarity_corated,
    item_similarity_cosine,
    item_similarity_iuf,
    user_similarity_cosine,
)
from tests.conftest import rows
from tests.fixtures import  ratings_df

K = 2
N = 2


def _edges(df, value):
    return {(r["src_id"], r["dst_id"]): r[value] for r in df.collect()}


def test_popularity_pairs_and_history_filter(spark):
    train = ratings_df(spark)
    assert rows(item_popularity(train)) == [(10, 3), (20, 3), (30, 3), (40, 2), (50, 1)]
    assert item_pairs(train).count() == 10
    assert user_pairs(train).count() == 10
    kept = {r["user_id"] for r in filter_min_history(train, 2).collect()}
    assert kept == {1, 2, 3, 4}


def test_candidate_items(spark):
    got = {}
    for user, movie in rows(candidate_items(ratings_df(spark))):
        got.setdefault(user, set()).add(movie)
    assert got[2] == {10, 20, 30, 40}
    assert got[5] == {20, 30}
    assert got[1] == got[3] == got[4] == {10, 20, 30, 40, 50}


EXPECTED_ITEM = {
    # (src, dst): (support, weight, iuf, corated, full-norm cosine)
    (10, 20): (2, 1.631587, 0.543862, 0.996241, 0.527656),
    (10, 30): (1, 0.721348, 0.240449, 1.000000, 0.617213),
    (20, 30): (2, 1.442695, 0.480898, 0.707107, 0.601793),
    (20, 40): (1, 0.721348, 0.294489, 1.000000, 0.506695),
    (30, 40): (2, 1.442695, 0.588978, 0.977802, 0.477119),
    (30, 50): (1, 0.721348, 0.416470, 1.000000, 0.436436),
    (40, 50): (1, 0.721348, 0.510070, 1.000000, 0.780869),
}


@pytest.mark.parametrize("column,index", [("weight", 1), ("iuf", 2), ("corated", 3), ("cosine", 4)])
def test_item_similarities(spark, column, index):
    train = ratings_df(spark)
    if column == "weight":
        got = _edges(item_cooccurrence(train), "weight")
    elif column == "iuf":
        got = _edges(item_similarity_iuf(train), "sim")
    elif column == "corated":
        got = _edges(item_similarity_corated(train), "sim")
    else:
        got = _edges(item_similarity_cosine(train), "sim")
    assert len(got) == 2 * len(EXPECTED_ITEM)
    for (a, b), expected in EXPECTED_ITEM.items():
        assert got[(a, b)] == pytest.approx(expected[index], abs=1e-6)
        assert got[(b, a)] == pytest.approx(expected[index], abs=1e-6)
    supports = _edges(item_cooccurrence(train), "support")
    assert all(supports[pair] == exp[0] for pair, exp in EXPECTED_ITEM.items())


def test_user_similarity(spark):
    got = _edges(user_similarity_cosine(ratings_df(spark)), "sim")
    expected = {(1, 2): 0.822192, (1, 3): 0.414614, (1, 4): 0.183533, (1, 5): 0.707107,
                (2, 3): 0.345033, (2, 5): 0.894427, (3, 4): 0.550689}
    assert len(got) == 2 * len(expected)
    for (a, b), value in expected.items():
        assert got[(a, b)] == pytest.approx(value, abs=1e-6)
        assert got[(b, a)] == pytest.approx(value, abs=1e-6)


def _lists(df, key="src_id", value="dst_id"):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r[key], r["rank"])):
        out.setdefault(r[key], []).append(r[value])
    return out


def test_neighbor_lists(spark):
    train = ratings_df(spark)
    assert _lists(item_neighbors_iuf(train, K)) == {
        10: [20, 30], 20: [10, 30], 30: [40, 20], 40: [30, 50], 50: [40, 30]}
    assert _lists(item_neighbors_corated(train, K)) == {
        10: [30, 20], 20: [40, 10], 30: [10, 50], 40: [20, 50], 50: [30, 40]}
    assert _lists(user_neighbors_cosine(train, K)) == {
        1: [2, 5], 2: [5, 1], 3: [4, 1], 4: [3, 1], 5: [2, 1]}


def _recs(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["user_id"], r["rank"])):
        out.setdefault(r["user_id"], []).append((r["movie_id"], round(r["score"], 6)))
    return out


def test_implicit_item_recommendations(spark):
    got = _recs(recommend_item_implicit(ratings_df(spark), K, N))
    assert got == {1: [(40, 0.588978), (50, 0.41647)], 2: [(30, 0.480898)],
                   3: [(50, 0.92654), (10, 0.784311)], 4: [(20, 0.480898), (10, 0.240449)],
                   5: [(20, 0.543862)]}


def test_weighted_item_recommendations_keep_seen(spark):
    got = _recs(recommend_item_weighted(ratings_df(spark), K, N))
    assert got == {1: [(20, 5.0), (30, 5.0)], 2: [(20, 4.0), (30, 4.0)], 3: [(40, 5.0), (20, 4.0)],
                   4: [(20, 5.0), (50, 3.5)], 5: [(20, 3.0), (30, 3.0)]}


def test_user_based_recommendations(spark):
    got = _recs(recommend_user_based(ratings_df(spark), K, N))
    assert got == {2: [(30, 3.288769)], 3: [(10, 2.07307), (50, 1.652066)],
                   4: [(20, 3.304042), (10, 0.917663)], 5: [(20, 3.910175), (30, 2.828427)]}
