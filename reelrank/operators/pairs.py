"""Skew-safe enumeration of the unordered member pairs inside each group.

Pair counts grow with the square of a group's size, and one account may hold
a large share of all rows.  A plain self-join on the group key would send all
of that group's pairs through one task.  Instead each group of ``n`` rows is
cut into ``s = ceil(n / block_rows)`` hash chunks and the pairs are produced
block by block: block ``(a, b)`` with ``a <= b`` joins chunk ``a`` with chunk
``b``.  A row of chunk ``c`` is copied ``s + 1`` times (as the low end of
``s − c`` blocks and the high end of ``c + 1``), so a block joins at most
``block_rows`` rows with ``block_rows`` rows, and the blocks of one hot group
spread over many tasks.  A small group (``s = 1``) is a single block, an
ordinary self-join.  The equi-join key is
``(group, a, b)``; no cross join is involved and every pair comes out once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per hash chunk; bounds the pairs one join key can produce to about 1M.
DEFAULT_BLOCK_ROWS = 1024
# Target pairs produced per task of the pairing stage.
PAIRS_PER_PARTITION = 4_000_000


def group_sizes(df: DataFrame, group: str) -> DataFrame:
    """``group, group_size``: rows per group.

    A grouped count combines map-side, so even a group holding a third of
    all rows costs one small partial count per map task, unlike a window
    count, which would pull the whole group into one task.
    """
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("group_size"))


def pair_partitions(sizes: DataFrame, size_col: str = "group_size") -> int:
    """Tasks for a pairing stage: the configured shuffle width, more when pairs demand it.

    Adaptive execution sizes partitions by the bytes a stage reads, but the
    pairs a stage emits grow with the square of group sizes, so a small
    input can hide a large stage.  The expected pair count is one scalar
    aggregate over the group-size table.
    """
    n = F.col(size_col).cast("double")
    expected = sizes.agg(F.sum(n * (n - F.lit(1.0)) / F.lit(2.0))).first()[0] or 0.0
    configured = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, math.ceil(expected / PAIRS_PER_PARTITION))


def within_group_pairs(df: DataFrame, group: str, member: str, payload: list[str] | None = None,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All pairs ``src < dst`` of distinct members sharing a ``group``.

    ``df`` must hold one row per (group, member).  The result has columns
    ``group``, ``src``, ``dst``, ``src_<p>`` and ``dst_<p>`` for every
    payload column ``p``, and ``group_size`` (the group's row count).

    In block ``(a, b)`` the left side holds only chunk ``a`` and the right
    side only chunk ``b``, so an off-diagonal block joins exactly the pairs
    it owns; each is then ordered as (smaller, larger) member.  A diagonal
    block keeps the pairs with the left member smaller.
    """
    payload = list(payload or [])
    # The size table has one row per group; joining it back to a hot group
    # is split across tasks by adaptive skew-join handling.
    sizes = group_sizes(df, group)
    sized = df.join(sizes, group)
    # An explicit partition count keeps the pairing stage as wide as its
    # output needs; adaptive execution does not coalesce it.
    width = pair_partitions(sizes)
    n_chunks = F.greatest(F.lit(1), F.ceil(F.col("group_size") / F.lit(block_rows))).cast("int")
    chunked = (sized.withColumn("_chunks", n_chunks)
               .withColumn("_chunk", F.pmod(F.xxhash64(F.col(member)),
                                            F.col("_chunks").cast("long")).cast("int")))
    # Chunk c is the low end of blocks (c, c..s-1) and the high end of (0..c, c).
    left = (chunked
            .withColumn("_hi", F.explode(F.sequence(F.col("_chunk"), F.col("_chunks") - 1)))
            .select(group, F.col("_chunk").alias("_lo"), "_hi", "group_size",
                    F.col(member).alias("_x"), *[F.col(p).alias(f"_x_{p}") for p in payload])
            .repartition(width, group, "_lo", "_hi"))
    right = (chunked
             .withColumn("_lo", F.explode(F.sequence(F.lit(0), F.col("_chunk"))))
             .select(group, "_lo", F.col("_chunk").alias("_hi"),
                     F.col(member).alias("_y"), *[F.col(p).alias(f"_y_{p}") for p in payload]))
    joined = left.join(right, [group, "_lo", "_hi"])
    owned = (F.col("_lo") < F.col("_hi")) | (F.col("_x") < F.col("_y"))
    x_first = F.col("_x") < F.col("_y")

    def ordered(first: str, second: str):
        return F.when(x_first, F.col(first)).otherwise(F.col(second))

    return joined.where(owned).select(
        group,
        ordered("_x", "_y").alias("src"), ordered("_y", "_x").alias("dst"),
        *[ordered(f"_x_{p}", f"_y_{p}").alias(f"src_{p}") for p in payload],
        *[ordered(f"_y_{p}", f"_x_{p}").alias(f"dst_{p}") for p in payload],
        "group_size")


def mirror(df: DataFrame, src: str = "src_id", dst: str = "dst_id") -> DataFrame:
    """Emit every symmetric edge in both directions (no shuffle)."""
    others = [c for c in df.columns if c not in (src, dst)]
    both = F.explode(F.array(
        F.struct(F.col(src).alias("a"), F.col(dst).alias("b")),
        F.struct(F.col(dst).alias("a"), F.col(src).alias("b"))))
    return (df.select(both.alias("_edge"), *others)
            .select(F.col("_edge.a").alias(src), F.col("_edge.b").alias(dst), *others))
