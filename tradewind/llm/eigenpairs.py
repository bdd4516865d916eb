"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration (FEAST).

The eigenvalue range is cut into intervals that hold a few eigenvalues each.  For
every interval, a quadrature of ``(z I - A)^-1`` over the points ``z`` of a circle
around it projects random vectors onto its eigenvectors, and Rayleigh-Ritz reads the
pairs off the projected space.  The inertia of ``A - s I`` tells how many eigenvalues
lie below ``s``, so an interval is only left once all of its pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(8)
_PER_INTERVAL = 8
_ROUNDS = 60
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size == 0:
            continue
        block = a[k + 1:, k + 1:]
        p = block @ v * (2 / size)
        w = p - v * (v @ p / size)
        block -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= v * (2 / size * (v @ a[k + 1:, k]))
        a[k, k + 1:] = a[k + 1:, k]
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_below(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Eigenvalues under ``shift``: the negative pivots of the shifted tridiagonal matrix."""
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    below, pivot = 0, 1.0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(off * off).tolist()]):
        pivot = entry - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def _intervals(count, low: float, high: float, least: float) -> Iterator[tuple[float, float, int]]:
    """Intervals with their numbers of eigenvalues, from the top; borders keep clear of eigenvalues."""
    inside = count(high) - count(low)
    if inside <= _PER_INTERVAL or high - low < 4 * least:
        if inside:
            yield low, high, inside
        return
    tries = [low + (high - low) * part for part in (0.5, 0.4, 0.6, 0.3, 0.7, 0.45, 0.55, 0.35, 0.65)]
    margin = (high - low) / 20
    while not (free := [s for s in tries if count(s - margin) == count(s + margin)]) and margin > least / 100:
        margin /= 4
    border = (free or tries)[0]
    yield from _intervals(count, border, high, least)
    yield from _intervals(count, low, border, least)


def _pairs_in(matrix: np.ndarray, low: float, high: float, inside: int, scale: float) -> np.ndarray:
    """Eigenvectors of the ``inside`` eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    space = np.random.default_rng(0).standard_normal((size, min(size, inside + inside // 2 + 4)))
    turns = np.exp(0.5j * np.pi * (1 + _NODES)) * (high - low) / 2
    best, found = np.inf, None
    for _ in range(_ROUNDS):
        projected = sum(
            0.5 * weight * (turn * np.linalg.solve(((low + high) / 2 + turn) * np.eye(size) - matrix, space)).real
            for turn, weight in zip(turns, _WEIGHTS))
        basis = np.linalg.qr(projected)[0]
        values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ mixes
        here = (values > low) & (values < high)
        if here.sum() != inside:
            continue
        vectors = space[:, here]
        error = np.abs(matrix @ vectors - vectors * values[here]).max()
        if error < best:
            best, found = error, vectors
        if error <= 4 * _EPS * scale or (error > best / 2 and best < 1e-12 * scale):
            return found
    if best < 1e-9 * scale:
        return found
    raise ArithmeticError(f"{inside} eigenvalues between {low} and {high} were not all found")


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues, largest first, and unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if scale == 0 or most < 1:
        return np.empty(0), np.empty((size, 0))
    matrix = matrix / scale
    diagonal, off = tridiagonal(matrix)
    found: list[np.ndarray] = []
    for low, high, inside in _intervals(lambda s: count_below(diagonal, off, s), 4 * size * _EPS, 1 + 1e-6, 1e-8):
        found.append(_pairs_in(matrix, low, high, inside, 1.0))
        if sum(v.shape[1] for v in found) >= most:
            break
    if not found:
        return np.empty(0), np.empty((size, 0))
    # together once more, so that vectors from both sides of a border are orthogonal
    basis = np.linalg.qr(np.hstack(found))[0]
    values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
    largest = np.argsort(-values)[:most]
    return values[largest] * scale, basis @ mixes[:, largest]
