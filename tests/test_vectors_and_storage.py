"""Blocked vector neighbours against brute force; versioned and append-only tables."""

import math
import random

import pytest

from reelrank.operators.vector_neighbors import movie_vector_neighbors
from reelrank.storage import AppendLog, TableStore


def _cos(a, b):
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    return 0.0 if na == 0 or nb == 0 else sum(x * y for x, y in zip(a, b)) / (na * nb)


def test_blocked_neighbors_equal_brute_force(spark):
    rng = random.Random(7)
    vectors = []
    for movie in range(60):
        length = 4 if movie % 5 else 2
        vectors.append((movie * 1000, [round(rng.uniform(-1, 1), 3) for _ in range(length)]))
    vectors += [(7, [0.0, 0.0, 0.0, 0.0]), (8, None), (9, list(vectors[0][1]))]
    df = spark.createDataFrame(vectors, "movie_id long, embedding array<double>")
    got = {}
    for r in movie_vector_neighbors(df, k=5, block_rows=8).collect():
        got.setdefault(r["src_id"], []).append((r["rank"], r["dst_id"], r["sim"]))
    present = [(m, v) for m, v in vectors if v is not None]
    for src, a in present:
        expected = sorted(((-round(_cos(a, b), 9), dst) for dst, b in present if dst != src))[:5]
        ranked = sorted(got[src])
        assert [d for _, d, _ in ranked] == [d for _, d in expected]
        for _, dst, sim in ranked:
            assert sim == pytest.approx(_cos(a, dict(present)[dst]), abs=1e-9)


def test_table_store_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    assert store.latest_version("t") is None
    store.write("t", spark.createDataFrame([(1,)], "x int"))
    store.write("t", spark.createDataFrame([(2,)], "x int"))
    assert store.versions("t") == [0, 1]
    assert [r.x for r in store.read("t").collect()] == [2]
    assert [r.x for r in store.read("t", 0).collect()] == [1]
    assert store.write("t", spark.createDataFrame([(3,)], "x int"), version=1) == 1
    assert [r.x for r in store.read("t").collect()] == [2]


def test_append_log_skips_replayed_batches(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"))
    assert log.read("rows", "x int").count() == 0
    assert log.append("rows", 0, spark.createDataFrame([(1,), (2,)], "x int"))
    assert not log.append("rows", 0, spark.createDataFrame([(9,)], "x int"))
    assert log.append("rows", 1, spark.createDataFrame([(3,)], "x int"))
    assert sorted(r.x for r in log.read("rows", "x int").collect()) == [1, 2, 3]


def test_writes_that_broke_off_are_replaced(spark, tmp_path):
    store, log = TableStore(spark, str(tmp_path)), AppendLog(spark, str(tmp_path))
    for folder in ("t/v=00000003", "l/batch=0000000003"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "part-00000.parquet").write_bytes(b"cut off")
    assert store.versions("t") == log.batches("l") == []
    assert store.write("t", spark.range(3), version=3) == 3
    assert log.append("l", 3, spark.range(4))
    assert not log.append("l", 3, spark.range(5))
    assert store.read("t").count() == 3
    assert log.read("l", "id long").count() == 4
