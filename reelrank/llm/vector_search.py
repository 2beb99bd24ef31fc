"""Exact nearest vectors by inner product, through approximation files.

The approximation is a table of its own: one byte for every component, naming
the cell that holds it.  The scan reads only this table.  For a query, the
cells give an upper and a lower bound on each score, and vectors whose upper
bound lies below the k-th lower bound of their block are ruled out.

Exact vectors are then read in the order of their bounds.  The k best-bounded
ones of each query come first; their k-th score tells which of the others can
still be among the k best, and only these are read as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import written

#: Components are scaled by this and rounded down before scores are taken.
SCALE = 64
#: Cells that the range of a component is cut into, in each block; at most 256.
CELLS = 64
BLOCK_VECTORS, BLOCK_QUERIES = 32768, 256


def _exact(width: int):
    """Scaled and rounded vectors as 64-bit integers, filled up with zeros."""
    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.zeros((len(batch), width), np.int64)
            for row, vector in enumerate(batch["embedding"]):
                matrix[row, :len(vector)] = np.floor(np.asarray(vector, np.float64) * SCALE)
            yield pd.DataFrame({"row": batch["row"], "vec_id": batch["vec_id"], "exact": [row.tobytes() for row in matrix]})
    return exact


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int64).reshape(-1, width)


def to_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of every component, and the lowest value and the cell size of every dimension."""
    lowest = vectors.min(axis=0)
    step = -(-(np.ptp(vectors, axis=0) + 1) // CELLS)
    return ((vectors - lowest) // step).astype(np.uint8), lowest, step


def scan_cells(cells: np.ndarray, lowest: np.ndarray, step: np.ndarray, queries: np.ndarray,
               own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and upper bound of the pairs that can be among a query's ``k`` best of the block.

    ``own`` marks the pairs that are no candidates.
    """
    middle = queries @ (lowest + (step - 1) / 2)
    estimate = queries.astype(float) @ (cells * step.astype(float)).T + middle[:, None]
    slack = np.abs(queries) @ ((step - 1) / 2)
    slack += 1e-9 * (np.abs(estimate).max(axis=1, initial=0) + slack) + 1e-6
    estimate[own] = -np.inf
    at = max(len(cells) - k, 0)
    least = np.partition(estimate, at, axis=1)[:, at] - 2 * slack
    query, vector = np.nonzero((estimate >= least[:, None]) & (estimate > -np.inf))
    return query, vector, estimate[query, vector] + slack[query]


def _packed(size: int, width: int, approximate: bool):
    """Blocks of up to ``size`` vectors: their cells, or for queries the exact values."""
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        parts = to_cells(_matrix(rows["exact"], width)) if approximate else [_matrix(rows["exact"], width)]
        return pd.DataFrame({"rows": [rows["row"].to_numpy().tobytes()], "ids": [rows["vec_id"].to_numpy().tobytes()],
                             "parts": [[part.tobytes() for part in parts]]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            while n >= size:
                rows = pd.concat(held)
                yield block(rows[:size])
                held, n = [rows[size:]], n - size
        if n:
            yield block(pd.concat(held))
    return pack


def _scan(width: int, k: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = lambda data: np.frombuffer(data, np.int64)
        for batch in batches:
            for block in batch.itertuples():
                cells = np.frombuffer(block.parts[0], np.uint8).reshape(-1, width)
                queries = numbers(block.query_parts[0]).reshape(-1, width)
                own = numbers(block.query_ids)[:, None] == numbers(block.ids)
                query, vector, upper = scan_cells(cells, *map(numbers, block.parts[1:]), queries, own, k)
                yield pd.DataFrame({"query": numbers(block.query_rows)[query], "row": numbers(block.rows)[vector], "upper": upper})
    return scan


def _scores(width: int):
    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = np.einsum("ij,ij->i", _matrix(batch["exact"], width), _matrix(batch["asked"], width))
            yield batch[["query", "query_id", "vec_id"]].assign(score=score)
    return scores


def _place(score: str, tie: str) -> Column:
    """The place of a row among those of its query, the highest score first."""
    return F.row_number().over(Window.partitionBy("query").orderBy(F.desc(score), tie))


def candidates(exact: DataFrame, asked: DataFrame, width: int, k: int) -> DataFrame:
    """``query, row, upper, place``: what the scan of the cells leaves, by falling bound."""
    packed = "rows binary, ids binary, parts array<binary>"
    cells = written(exact.mapInPandas(_packed(BLOCK_VECTORS, width, True), packed), "vector-cells")
    queries = (asked.mapInPandas(_packed(BLOCK_QUERIES, width, False), packed)
               .select(*[F.col(c).alias(f"query_{c}") for c in ("rows", "ids", "parts")]))
    found = cells.crossJoin(queries).mapInPandas(_scan(width, k), "query long, row long, upper double")
    return found.withColumn("place", _place("upper", "row"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best vectors for every query.

    Both tables have ``vec_id`` and ``embedding``.  The score is the inner
    product of the scaled and rounded components.  Vectors that are null,
    empty, or hold a null or non-finite component take no part, nor do rows
    without an id; a shorter vector counts as filled up with zeros.  Vectors
    that bear the query's id are not its neighbours.  Rows that repeat an id
    are vectors, or queries, of their own.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = [df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad).select("vec_id", "embedding")
              for df in (vectors, queries)]
    width = max(df.agg(F.max(F.size("embedding"))).first()[0] or 1 for df in usable)
    exact, asked = [written(df.withColumn("row", F.monotonically_increasing_id())
                            .mapInPandas(_exact(width), "row long, vec_id long, exact binary"), name)
                    for df, name in zip(usable, ("exact-vectors", "query-vectors"))]
    bounded = written(candidates(exact, asked, width, k), "vector-bounds")
    asked = asked.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("exact").alias("asked"))

    def scored(pairs: DataFrame) -> DataFrame:
        return (pairs.select("query", "row").join(exact, "row").join(asked, "query")
                .mapInPandas(_scores(width), "query long, query_id long, vec_id long, score long"))

    first = written(scored(bounded.where(F.col("place") <= k)), "first-scores")
    least = first.groupBy("query").agg(F.min("score").alias("least"))
    others = bounded.where(F.col("place") > k).join(least, "query").where("upper >= least")
    return (first.union(scored(others)).withColumn("rank", _place("score", "vec_id")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
