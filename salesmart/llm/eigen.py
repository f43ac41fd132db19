"""Eigenvectors of a symmetric matrix by contour integration.

An integral of shifted inverses around an interval of the real line projects onto the eigenvectors
whose eigenvalues lie in it.  Quadrature turns the integral into a few solves with complex shifts, the
Rayleigh-Ritz method extracts the eigenvectors from the projected subspace, and repeating both sharpens
them.  The inertia of a shifted matrix tells how many eigenvalues lie above the shift, so none is missed.
"""

from __future__ import annotations

import numpy as np

# Points of the quadrature on the upper half of the contour; the lower half mirrors it.
POINTS = 8


def count_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``v`` are above ``shift``: the positive pivots of its symmetric elimination."""
    a = v - shift * np.eye(len(v))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        k = int(np.argmax(diagonal))
        off = np.abs(a - np.diag(np.diag(a)))
        i, j = np.unravel_index(np.argmax(off), off.shape)
        if diagonal[k] == off[i, j] == 0:
            return above
        # A large entry beside a small diagonal is eliminated with its mirror image: one pivot of either sign.
        pivots = [k] if diagonal[k] >= 0.6 * off[i, j] else [i, j]
        above += 1 if len(pivots) == 2 else int(a[k, k] > 0)
        rest = np.delete(np.arange(len(a)), pivots)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, pivots)] @ np.linalg.solve(a[np.ix_(pivots, pivots)], a[np.ix_(pivots, rest)])
    return above


def eigenvectors_between(v: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between ``low`` and ``high``, largest first, and their unit eigenvectors as columns."""
    count = count_above(v, low) - count_above(v, high)
    centre, radius, scale = (low + high) / 2, (high - low) / 2, max(abs(low), abs(high))
    at, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(0.5j * np.pi * (at + 1))
    size = min(len(v), 2 * count + 8)
    while True:
        basis = np.random.default_rng(0).standard_normal((len(v), size))
        last = np.inf
        while True:
            projected = sum(w / 2 * (turn * np.linalg.solve((centre + turn) * np.eye(len(v)) - v, basis)).real
                            for turn, w in zip(turns, weights))
            q = np.linalg.qr(projected)[0]
            values, small = np.linalg.eigh(q.T @ v @ q)
            basis = q @ small
            inside = np.flatnonzero((values > low) & (values <= high))[::-1]
            error = np.abs(v @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
            # As good as it gets: the error is that of rounding, or no longer falls.
            if error <= 1e-15 * scale or error > last / 2:
                break
            last = error
        if len(inside) == count and error <= 1e-10 * scale:
            return values[inside], basis[:, inside]
        if size == len(v):
            raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues, with an error of {error}")
        size = min(len(v), 2 * size)


def largest_eigenvectors(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues of a positive semidefinite matrix and their eigenvectors.

    Eigenvalues that are zero but for rounding are left out.  The interval is found by halving, so that it
    holds as many eigenvalues as are wanted, or more where they are equal.
    """
    top = float(np.abs(v).sum(axis=0).max(initial=0)) * (1 + 1e-9)
    least = top * len(v) * 1e-15
    low, beyond = least, top
    if count_above(v, low) > count:
        while beyond - low > 1e-12 * top:
            middle = (low + beyond) / 2
            above = count_above(v, middle)
            if above >= count:
                low = middle
            else:
                beyond = middle
            if above == count:
                break
    if top == 0 or count_above(v, low) == 0:
        return np.zeros(0), np.zeros((len(v), 0))
    values, vectors = eigenvectors_between(v, low, top)
    return values[:count], vectors[:, :count]
