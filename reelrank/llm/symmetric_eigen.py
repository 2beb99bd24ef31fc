"""Leading eigenpairs of a symmetric matrix of moderate size.

Householder reflections bring the matrix to tridiagonal form.  There, counting
the sign changes of a Sturm sequence tells how many eigenvalues lie below a
number, so bisection finds just the leading ones, each to working precision.
Inverse iteration gives their vectors.  Those of close eigenvalues are made
orthogonal to each other in every step, or they would all converge to the same one.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix norm belong to a cluster.
CLUSTER = 1e-3
#: Steps of inverse iteration; two reach working precision, the others are for clusters.
STEPS = 5
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, beside, q`` with ``matrix = q @ T @ q.T`` and T tridiagonal."""
    a, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each bound."""
    tiny = max(np.abs(beside).max(initial=0.0), np.abs(diagonal).max(initial=0.0), 1e-300) * _EPS ** 2
    pivot = np.ones(len(bounds))
    count = np.zeros(len(bounds), int)
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - bounds - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues of the tridiagonal matrix, falling."""
    n = len(diagonal)
    around = np.concatenate([[0.0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0.0]])
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    below = n - 1 - np.arange(k)
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        less = count_below(diagonal, beside, middle) <= below
        low, high = np.where(less, middle, low), np.where(less, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve the tridiagonal system by elimination, swapping rows where the lower one has the greater pivot."""
    n = len(diagonal)
    u0, u1, u2 = diagonal.copy(), np.append(beside, 0.0), np.zeros(n)
    x = right.copy()
    for i in range(n - 1):
        lower = [beside[i], u0[i + 1], u1[i + 1]]
        if abs(lower[0]) > abs(u0[i]):
            upper = [u0[i], u1[i], u2[i]]
            u0[i], u1[i], u2[i] = lower
            x[i], x[i + 1] = x[i + 1], x[i]
            lower = upper
        if u0[i] == 0:
            u0[i] = tiny
        factor = lower[0] / u0[i]
        u0[i + 1], u1[i + 1] = lower[1] - factor * u1[i], lower[2] - factor * u2[i]
        x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        later = (u1[i] * x[i + 1] if i + 1 < n else 0.0) + (u2[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - later) / (u0[i] if abs(u0[i]) > tiny else np.copysign(tiny, u0[i]))
    return x


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues, falling, and their unit vectors as columns.

    The greatest entry of each vector is positive, so results don't change sign between runs.
    """
    n = len(matrix)
    k = min(k, n)
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_values(diagonal, beside, k)
    norm = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0)) or 1.0
    vectors = np.zeros((n, k))
    start = np.random.default_rng(1)
    first = 0
    for j in range(k):
        if j and values[j - 1] - values[j] > CLUSTER * norm:
            first = j
        # Equal shifts would bring equal vectors, so they are set a little apart.
        shifted = diagonal - (values[j] - (j - first) * 4 * _EPS * norm)
        x = start.normal(size=n)
        for _ in range(STEPS):
            x = _solve(shifted, beside, x / np.linalg.norm(x), _EPS * norm)
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= vectors[:, first:j] @ (vectors[:, first:j].T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    vectors = q @ vectors
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])
