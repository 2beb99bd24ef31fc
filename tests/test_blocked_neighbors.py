"""Nearest neighbours by blocks against ranking the whole table of similarities."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import blocked_neighbors
from reelrank.operators.blocked_neighbors import BlockProduct, nearest_members
from reelrank.operators.cleaning import rating_matrix
from reelrank.operators.interactions import filter_min_history
from reelrank.operators.recommend import item_neighbors_corated, item_neighbors_iuf, user_neighbors_cosine
from reelrank.operators.similarity import (
    item_similarity_corated,
    item_similarity_cosine,
    item_similarity_iuf,
    top_k_neighbors,
    user_similarity_cosine,
)
from tests.conftest import rows


@pytest.fixture(scope="module")
def ratings(spark):
    """One dominant account, two large ones and many small ones; some ratings are 0, negative or null."""
    rng = random.Random(5)
    pairs = {(1, m) for m in range(200)} | {(2, m) for m in range(100, 260)} | {(3, m) for m in range(0, 260, 3)}
    pairs |= {(u, int(250 * rng.random() ** 2)) for u in range(4, 60) for _ in range(8)} | {(10 ** 12, 0), (99, 999)}
    data = [(u, m, rng.choice([0.0, -1.0, None, 2.5, 3.0, 4.0, 5.0])) for u, m in sorted(pairs)]
    return spark.createDataFrame(data + data[:9] + [(1, 5, 1.0)], "user_id long, movie_id long, rating double")


@pytest.mark.parametrize("nearest, similarity", [
    (item_neighbors_iuf, item_similarity_iuf),
    (item_neighbors_corated, lambda r: item_similarity_corated(filter_min_history(rating_matrix(r), 2))),
    (user_neighbors_cosine, lambda r: user_similarity_cosine(rating_matrix(r)))])
def test_same_rows_as_ranking_all_similarities(ratings, nearest, similarity):
    expected = rows(top_k_neighbors(similarity(ratings), 5), "src_id", "rank", "dst_id", "sim")
    found = rows(nearest(ratings, 5), "src_id", "rank", "dst_id", "sim")
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(found, expected))
    assert nearest(ratings.where("false"), 5).count() == 0


def test_support_counts_common_ids(ratings):
    matrix = rating_matrix(ratings)
    similar = {(r.src_id, r.dst_id): r.support for r in item_similarity_corated(matrix).collect()}
    found = nearest_members(matrix, "movie_id", "user_id", matrix["rating"], 3, corated=True, block_members=16).collect()
    assert found and all(similar[r.src_id, r.dst_id] == r.support for r in found)


@pytest.mark.parametrize("same", [True, False])
def test_block_product_equals_a_matrix_product(monkeypatch, same):
    monkeypatch.setattr(blocked_neighbors, "PRODUCTS_AT_ONCE", 7)
    monkeypatch.setattr(blocked_neighbors, "ROWS_AT_ONCE", 40)
    rng = np.random.default_rng(3)
    values = rng.random((2, 12, 30)) * (rng.random((2, 12, 30)) < 0.4)
    cells = [(k, side, at, values[side, at, k]) for k in range(30) for side in range(1 if same else 2)
             for at in range(12) if values[side, at, k]]
    key, side, at, value = map(np.array, zip(*cells))
    columns = [np.zeros(len(key), np.int32), key, side == 1, at, at + 100 * side, value]
    batches = [pa.RecordBatch.from_arrays([pa.array(c[i:i + 9]) for c in columns], list("abcdef")) for i in range(0, len(key), 9)]
    product, keys = BlockProduct(12, same, corated=False), []
    for _, *some in blocked_neighbors._whole_keys(iter(batches)):
        keys.append(set(some[0]))
        product.add(*some)
    assert len(keys) > 1 and sum(map(len, keys)) == len(set(key))
    assert np.allclose(product.sums[0].reshape(12, 12), values[0] @ values[0 if same else 1].T)


@pytest.mark.parametrize("sparse_cells", [0, 10 ** 9])
@pytest.mark.parametrize("same, corated", [(True, False), (False, False), (True, True), (False, True)])
def test_sorted_and_tiled_products_find_the_same(monkeypatch, sparse_cells, same, corated):
    monkeypatch.setattr(blocked_neighbors, "SPARSE_CELLS", sparse_cells)
    monkeypatch.setattr(blocked_neighbors, "PRODUCTS_AT_ONCE", 50)
    monkeypatch.setattr(blocked_neighbors, "ROWS_AT_ONCE", 40)
    rng = np.random.default_rng(8)
    values = rng.integers(-1, 3, (2, 23, 30)) / 2 * (held := rng.random((2, 23, 30)) < 0.3)
    cells = [(k, side, at, values[side, at, k]) for k in range(30) for side in range(1 if same else 2)
             for at in rng.permutation(23) if held[side, at, k]]
    key, side, at, value = map(np.array, zip(*cells))
    columns = [np.zeros(len(key), np.int32), key, np.full(len(key), same), side == 1, at + 100 * side, value]
    batches = [pa.RecordBatch.from_arrays([pa.array(c[i:i + 9]) for c in columns], list("abcdef")) for i in range(0, len(key), 9)]
    found = sorted((r["src_id"], -r["score"], r["dst_id"], r["support"])
                   for batch in blocked_neighbors.search_pieces(4, corated, 5)(iter(batches)) for r in batch.to_pylist())
    expected, other = [], 0 if same else 1
    for s in range(1 if same else 2):
        a, b = (0, other) if s == 0 else (other, 0)
        support = held[a].astype(int) @ held[b].T
        sums = values[a] @ values[b].T
        if corated:
            norms = np.sqrt(values[a] ** 2 @ held[b].T) * np.sqrt(held[a] @ values[b].T ** 2)
            sums = np.divide(sums, norms, out=np.zeros_like(sums), where=norms != 0)
        for i in range(23):
            pairs = [(-(round(sums[i, j], 9) + 0.0), j + 100 * b, support[i, j]) for j in range(23)
                     if support[i, j] and not (same and i == j)]
            expected += [(i + 100 * a, *pair) for pair in sorted(pairs)[:4]]
    assert found == sorted(expected)


def test_copies_of_an_interaction_do_not_grow_with_the_members(spark, monkeypatch):
    blocks = []
    monkeypatch.setattr(blocked_neighbors, "block_count",
                        lambda *args, count=blocked_neighbors.block_count: blocks.append(count(*args)) or blocks[-1])
    entries = spark.range(3000).selectExpr("id AS movie_id", "id DIV 2 AS user_id")
    found = nearest_members(entries, "movie_id", "user_id", entries["user_id"] * 0 + 1.0, 3, block_members=16)
    assert found.where("dst_id = src_id + 1 - 2 * (src_id % 2) AND sim = 1.0 AND rank = 1").count() == 3000
    assert blocks[0] < 20


@pytest.mark.parametrize("sparse_cells", [0, 10 ** 9])
@pytest.mark.parametrize("corated", [False, True])
def test_links_are_complete_and_come_once(monkeypatch, sparse_cells, corated):
    monkeypatch.setattr(blocked_neighbors, "SPARSE_CELLS", sparse_cells)
    monkeypatch.setattr(blocked_neighbors, "PRODUCTS_AT_ONCE", 50)
    monkeypatch.setattr(blocked_neighbors, "ROWS_AT_ONCE", 7)
    rng = np.random.default_rng(4)
    held = rng.random((46, 30)) < 0.2
    values = rng.integers(-1, 3, (46, 30)) / 2 * held
    found = []
    # Members 0 to 22 are one block and 23 to 45 the other: each with itself, then both with each other.
    for same, members in ((True, range(23)), (True, range(23, 46)), (False, range(46))):
        cells = [(k, at, values[at, k]) for at in members for k in rng.permutation(30) if held[at, k]]
        key, at, value = map(np.array, zip(*cells))
        columns = [np.zeros(len(key), np.int32), key, np.full(len(key), same), (at >= 23) & (not same), at, value]
        batches = [pa.RecordBatch.from_arrays([pa.array(c[i:i + 9]) for c in columns], list("abcdef")) for i in range(0, len(key), 9)]
        found += [tuple(r.values()) for batch in blocked_neighbors.link_pieces(corated, 5)(iter(batches)) for r in batch.to_pylist()]
    expected = []
    for i in range(46):
        for j in range(i + 1, 46):
            both = held[i] & held[j]
            norms = np.sqrt((values[i, both] ** 2).sum() * (values[j, both] ** 2).sum()) if corated else 1.0
            if both.any():
                expected.append((i, j, values[i] @ values[j] / norms if norms else 0.0, both.sum()))
    assert [(a, b, n) for a, b, _, n in sorted(found)] == [(a, b, n) for a, b, _, n in expected]
    assert np.allclose([r[2] for r in sorted(found)], [r[2] for r in expected])


def test_nearest_neighbours_are_not_sorted_on_disk(ratings):
    plan = nearest_members(ratings, "movie_id", "user_id", ratings["rating"], 3)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.split("MapInArrow")[1]


@pytest.mark.parametrize("query", [item_neighbors_iuf, lambda r: item_similarity_cosine(rating_matrix(r))])
def test_interactions_are_not_copied_for_every_block(ratings, query):
    plan = query(ratings)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan.split("MapInArrow")[1]
