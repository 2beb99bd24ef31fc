"""Exact k-nearest movies by truncated cosine of embedding vectors.

All-pairs similarity is computed as a blocked matrix product: vectors are
hashed into ``B`` blocks of about ``block_rows`` rows, every block pair
``(a, b)`` with ``a <= b`` becomes one group, and a vectorised NumPy kernel
inside ``applyInPandas`` multiplies the two blocks and keeps each source's
best ``k`` candidates from that block.  The global top
``k`` is then ranked in Spark.  No pair table is ever materialised: each
task emits at most ``2·block_rows·k`` rows, and the union of per-block top
lists provably contains every global top-``k`` neighbour.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import SCORE_DECIMALS, rank_top

DEFAULT_VECTOR_BLOCK_ROWS = 2048
#: ``score`` is ``sim`` rounded for ranking, so that blocks and the final ranking agree on ties.
CANDIDATE_SCHEMA = "src_id long, dst_id long, sim double, score double"


def _matrix(vectors) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(v) for v in vectors], dtype=np.int64)
    width = int(lengths.max()) if len(lengths) else 0
    out = np.zeros((len(vectors), width), dtype=np.float64)
    for row, v in enumerate(vectors):
        out[row, :len(v)] = v
    return out, lengths


def truncated_cosine_matrix(a: np.ndarray, la: np.ndarray, b: np.ndarray,
                            lb: np.ndarray) -> np.ndarray:
    """Cosine of every row pair after cutting both rows to the shorter length.

    Norms are taken over the cut rows; a zero cut norm gives 0.0.
    """
    sims = np.zeros((a.shape[0], b.shape[0]), dtype=np.float64)
    cut = np.minimum.outer(la, lb)
    for length in np.unique(cut):
        mask = cut == length
        if length == 0:
            continue
        ap, bp = a[:, :length], b[:, :length]
        na = np.linalg.norm(ap, axis=1)
        nb = np.linalg.norm(bp, axis=1)
        an = np.divide(ap, na[:, None], out=np.zeros_like(ap), where=na[:, None] > 0)
        bn = np.divide(bp, nb[:, None], out=np.zeros_like(bp), where=nb[:, None] > 0)
        sims[mask] = (an @ bn.T)[mask]
    return sims


def _best(src_ids: np.ndarray, dst_ids: np.ndarray, sims: np.ndarray, k: int) -> pd.DataFrame:
    """Per source row its ``k`` best columns, by rounded score and then lower id."""
    by_id = np.argsort(dst_ids, kind="stable")
    dst_ids, sims = dst_ids[by_id], sims[:, by_id]
    scores = np.round(sims, SCORE_DECIMALS) + 0.0
    scores[src_ids[:, None] == dst_ids] = -np.inf
    columns = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    found = pd.DataFrame({"src_id": np.repeat(src_ids, columns.shape[1]), "dst_id": dst_ids[columns].ravel(),
                          "sim": np.take_along_axis(sims, columns, axis=1).ravel(),
                          "score": np.take_along_axis(scores, columns, axis=1).ravel()})
    return found[found["score"] != -np.inf]


def block_top_k_kernel(k: int):
    """``applyInPandas`` kernel for one block pair ``(_lo, _hi)``: per-source best ``k``.

    Rows carry ``movie_id, embedding, _block, _lo, _hi``; rows of block
    ``_lo`` are compared with rows of block ``_hi`` (or with each other when
    the two are equal).
    """
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
        a_rows = pdf[pdf["_block"] == lo]
        a, la = _matrix(list(a_rows["embedding"]))
        a_ids = a_rows["movie_id"].to_numpy(dtype=np.int64)
        if lo == hi:
            return _best(a_ids, a_ids, truncated_cosine_matrix(a, la, a, la), k)
        b_rows = pdf[pdf["_block"] == hi]
        b, lb = _matrix(list(b_rows["embedding"]))
        b_ids = b_rows["movie_id"].to_numpy(dtype=np.int64)
        sims = truncated_cosine_matrix(a, la, b, lb)
        return pd.concat([_best(a_ids, b_ids, sims, k), _best(b_ids, a_ids, sims.T, k)],
                         ignore_index=True)
    return kernel


def block_count(n_rows: int, block_rows: int, parallelism: int) -> int:
    """Blocks of at most ``block_rows`` vectors, and enough of them to keep every core busy.

    ``B`` blocks make ``B(B+1)/2`` block pairs, the units of work; a small
    catalog is cut finer so that there are at least two per core.
    """
    blocks = max(1, math.ceil(n_rows / block_rows))
    while blocks * (blocks + 1) // 2 < 2 * parallelism and blocks < n_rows:
        blocks += 1
    return blocks


def movie_vector_neighbors(vectors: DataFrame, k: int = 10,
                           block_rows: int = DEFAULT_VECTOR_BLOCK_ROWS) -> DataFrame:
    """The ``k`` most similar other movies of every movie with a vector, ranked from 1."""
    present = vectors.where(F.col("embedding").isNotNull()).select("movie_id", "embedding")
    n_blocks = block_count(present.count(), block_rows,
                            present.sparkSession.sparkContext.defaultParallelism)
    blocks = (present
              .withColumn("_block", F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks)).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
              .select("movie_id", "embedding", "_block",
                      F.least("_block", "_other").alias("_lo"),
                      F.greatest("_block", "_other").alias("_hi")))
    candidates = blocks.groupBy("_lo", "_hi").applyInPandas(block_top_k_kernel(k), CANDIDATE_SCHEMA)
    return rank_top(candidates, "src_id", "score", "dst_id", k, decimals=None).select("src_id", "dst_id", "sim", "rank")
