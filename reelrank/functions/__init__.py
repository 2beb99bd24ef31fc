"""Reusable column expressions.

Everything here builds a :class:`pyspark.sql.Column` from built-in Spark
functions, so it runs inside whole-stage code generation and never calls
back into Python.
"""

from reelrank.functions.ranking import rank_top
from reelrank.functions.vectors import array_dot, array_norm, truncated_cosine

__all__ = [
    "array_dot", "array_norm",
    "rank_top", "truncated_cosine",
]
