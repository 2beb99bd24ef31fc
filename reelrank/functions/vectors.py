"""Dense-vector algebra on ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_dot(a, b) -> Column:
    """Sum of element-wise products; arrays must have equal length."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def array_norm(a) -> Column:
    """Euclidean norm of an array."""
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x * x))


def truncated_cosine(a, b) -> Column:
    """Cosine of two vectors after cutting both to the shorter length.

    The norms are taken over the cut vectors as well.  A zero norm (or an
    empty cut) gives 0.0 instead of a division error.
    """
    a, b = _col(a), _col(b)
    n = F.least(F.size(a), F.size(b))
    a_cut = F.slice(a, 1, n)
    b_cut = F.slice(b, 1, n)
    denominator = array_norm(a_cut) * array_norm(b_cut)
    return F.coalesce(
        F.when(denominator != 0, F.try_divide(array_dot(a_cut, b_cut), denominator)),
        F.lit(0.0))
