"""Skew-safe pair enumeration and deterministic splits."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators.pairs import within_group_pairs
from reelrank.operators.similarity import item_similarity_iuf
from tests.conftest import rows
from tests.fixtures import pairs_df, ratings_df


def _brute_pairs(data):
    groups = {}
    for g, m in data:
        groups.setdefault(g, set()).add(m)
    return sorted((g, a, b) for g, ms in groups.items() for a, b in itertools.combinations(sorted(ms), 2))


def test_hot_group_is_split_into_blocks(spark):
    # One account holds most rows; small blocks force many join keys for it.
    data = [(1, m) for m in range(300)] + [(u, m) for u in range(2, 40) for m in range(u, u + 5)]
    df = pairs_df(spark, data)
    got = within_group_pairs(df, "user_id", "movie_id", None, block_rows=16)
    assert rows(got, "user_id", "src", "dst") == _brute_pairs(data)
    assert got.where(F.col("user_id") == 1).select("group_size").distinct().first()[0] == 300


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 12)), min_size=1, max_size=60, unique=True),
       st.sampled_from([1, 2, 3, 1024]))
def test_pairs_match_brute_force(spark, data, block):
    got = within_group_pairs(pairs_df(spark, data), "user_id", "movie_id", None, block_rows=block)
    assert rows(got, "user_id", "src", "dst") == _brute_pairs(data)


def test_payload_follows_its_member_across_blocks(spark):
    data = [(u, m, float(m * 10 + u)) for u in range(4) for m in range(u, u + 9)]
    df = ratings_df(spark, data)
    for block in (2, 3, 100):
        got = within_group_pairs(df, "user_id", "movie_id", ["rating"], block_rows=block).collect()
        assert len(got) == len(_brute_pairs([(u, m) for u, m, _ in data]))
        for r in got:
            assert r["src"] < r["dst"]
            assert r["src_rating"] == r["src"] * 10 + r["user_id"]
            assert r["dst_rating"] == r["dst"] * 10 + r["user_id"]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 8), st.integers(0, 10)), min_size=2, max_size=50, unique=True))
def test_similarity_is_symmetric_and_partition_independent(spark, data):
    df = ratings_df(spark, [(u, m, 1.0) for u, m in data])
    sims = {(r["src_id"], r["dst_id"]): r["sim"] for r in item_similarity_iuf(df).collect()}
    assert all(abs(sims[(b, a)] - s) < 1e-12 for (a, b), s in sims.items())
    again = {(r["src_id"], r["dst_id"]): r["sim"]
             for r in item_similarity_iuf(df.repartition(5)).collect()}
    assert again.keys() == sims.keys()
