"""Per-group top-k ranking with stable, engine-independent tie breaking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimals, so values that
# differ only by floating-point summation order rank the same everywhere.
SCORE_DECIMALS = 9


def rank_top(df: DataFrame, group: str, score: str, tie: str, k: int | None,
             rank_col: str = "rank", decimals: int | None = SCORE_DECIMALS) -> DataFrame:
    """Keep the ``k`` best rows per ``group``, numbered from 1 in ``rank_col``.

    Rows are ordered by ``score`` (rounded to ``decimals``) descending, then
    by ``tie`` ascending.  Spark plans ``row_number() <= k`` as a
    ``WindowGroupLimit``, so each map task keeps only its local top ``k``
    before the shuffle.
    """
    key = F.round(F.col(score), decimals) if decimals is not None else F.col(score)
    window = Window.partitionBy(group).orderBy(key.desc_nulls_last(), F.col(tie).asc())
    ranked = df.withColumn(rank_col, F.row_number().over(window).cast("long"))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked
