"""Approximate and capped operators against brute-force and exact versions."""

import datetime
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from reelrank.operators.interactions import capped_item_cooccurrence, item_cooccurrence
from reelrank.plans import jobs
from reelrank.sources.tables import read_table
from tests.conftest import rows


def _cos(a, b):
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    return 0.0 if na == 0 or nb == 0 else sum(x * y for x, y in zip(a, b)) / (na * nb)


def _vectors():
    """Clustered vectors of two lengths, plus a zero vector, a null and copies."""
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    vectors = []
    for movie in range(240):
        centre = centres[movie % 6]
        length = 8 if movie % 3 else 4
        vectors.append((movie, [round(c + rng.gauss(0, 0.4), 4) for c in centre[:length]]))
    vectors += [(1000, [0.0] * 8), (1001, None)]
    # Twenty identical vectors form one hot bucket in every table.
    vectors += [(2000 + i, list(vectors[1][1])) for i in range(20)]
    return vectors


def _ratings(spark, data):
    return spark.createDataFrame(data, "user_id long, movie_id long, rating double")


def _timed(spark, data):
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    stamped = [(u, m, r, base + datetime.timedelta(days=d)) for u, m, r, d in data]
    return spark.createDataFrame(stamped, "user_id long, movie_id long, rating double, "
                                          "rated_at timestamp")


def _brute_capped(data, cap):
    latest, movies = {}, {}
    for u, m, _, d in data:
        latest[(u, m)] = max(latest.get((u, m), d), d)
        movies.setdefault(u, set()).add(m)
    edges = {}
    for u, ms in movies.items():
        kept = sorted(ms, key=lambda m: (-latest[(u, m)], m))[:cap] if cap else sorted(ms)
        weight = 1.0 / math.log(1 + len(ms))
        for a, b in itertools.permutations(kept, 2):
            w, s = edges.get((a, b), (0.0, 0))
            edges[(a, b)] = (w + weight, s + 1)
    return edges


def test_capped_cooccurrence_against_brute_force(spark):
    # User 1 is heavy; user 2 has equal rating times (ties go to the lower id);
    # user 3 rates one movie twice, the later copy counting as its time.
    data = [(1, m, 3.0, m % 17) for m in range(40)]
    data += [(2, m, 4.0, 5) for m in (9, 3, 7, 1)]
    data += [(3, 3, 5.0, 1), (3, 3, 2.0, 9), (3, 8, 1.0, 4), (3, 1, 1.0, 2)]
    data += [(4, 7, None, 0)]
    df = _timed(spark, data)
    for cap in (2, 3, 10):
        want = _brute_capped(data, cap)
        got = {(r[0], r[1]): (r[2], r[3])
               for r in capped_item_cooccurrence(df, cap, block_rows=4).collect()}
        assert set(got) == set(want)
        for key, (w, s) in want.items():
            assert got[key][0] == pytest.approx(w, rel=1e-12)
            assert got[key][1] == s


def test_uncapped_cooccurrence_is_the_plain_graph(spark):
    data = [(u, m, 3.0, (u * m) % 7) for u in range(1, 8) for m in range(u, u + 6)]
    df = _timed(spark, data)
    plain = rows(item_cooccurrence(df), "src_id", "dst_id", "support")
    assert rows(capped_item_cooccurrence(df, None), "src_id", "dst_id", "support") == plain
    assert rows(capped_item_cooccurrence(df, 100), "src_id", "dst_id", "support") == plain


def test_histories_are_capped_only_on_request(spark, tmp_path):
    rated = F.timestamp_seconds(F.col("id"))
    (spark.range(1, 1003).select(F.lit(1).cast("long").alias("user_id"), F.col("id").alias("movie_id"),
                                 F.lit(4.0).alias("rating"), rated.alias("rated_at"), rated.alias("ingested_at"))
     .write.parquet(str(tmp_path / "ratings.parquet")))
    movies = lambda: jobs.capped_item_cooccurrence_job(spark, str(tmp_path)).select("src_id").distinct().count()
    assert movies() == 1002
    spark.conf.set(jobs.HISTORY_CAP_SETTING, "5")
    try:
        assert movies() == 5
    finally:
        spark.conf.unset(jobs.HISTORY_CAP_SETTING)
