"""Second-order factorization-machine algebra on array columns.

With k factors, ``q_f = Σ_i v[i][f]·x_i`` and

    raw(x) = w0 + Σ_i w_i·x_i + ½·Σ_f (q_f² − Σ_i v[i][f]²·x_i²)

(Rendle, *Factorization Machines*, ICDM 2010), which costs O(n·k) per row
instead of O(n²·k).  The expressions use Spark's higher-order array
functions, so scoring stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def factor_indices(v) -> Column:
    """``[0, 1, ..., k-1]`` where k is the length of the first factor list."""
    k = F.size(F.element_at(_col(v), 1))
    return F.when(k > 0, F.sequence(F.lit(0), k - 1)).otherwise(
        F.array().cast("array<int>"))


def factor_sums(x, v) -> Column:
    """``q`` as an array: ``q_f = Σ_i v[i][f]·x_i`` for every factor f."""
    x, v = _col(x), _col(v)
    return F.transform(
        factor_indices(v),
        lambda f: _sum(F.zip_with(v, x, lambda vi, xi: vi[f] * xi)))


def fm_raw(x, w0, w, v, q: Column | None = None) -> Column:
    """The raw (pre-sigmoid) output of the model for feature array ``x``."""
    x, w0, w, v = _col(x), _col(w0), _col(w), _col(v)
    if q is None:
        q = factor_sums(x, v)
    squares = F.transform(
        factor_indices(v),
        lambda f: _sum(F.zip_with(v, x, lambda vi, xi: vi[f] * vi[f] * xi * xi)))
    linear = _sum(F.zip_with(w, x, lambda wi, xi: wi * xi))
    pairwise = _sum(F.zip_with(q, squares, lambda qf, sf: qf * qf - sf))
    return w0 + linear + F.lit(0.5) * pairwise


def sigmoid(z) -> Column:
    """``1 / (1 + e^(−z))``; saturates to 0 or 1 instead of overflowing."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def softplus(z) -> Column:
    """``ln(1 + e^z)`` computed without overflow for large ``|z|``."""
    z = _col(z)
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def logistic_loss(y, raw) -> Column:
    """``ln(1 + e^(−y·raw))`` for labels ``y`` in {−1, +1}."""
    return softplus(-_col(y) * _col(raw))


def positive_class(probability) -> Column:
    """1.0 when the probability is at least one half (so exactly 0.5 is positive)."""
    return F.when(_col(probability) >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
