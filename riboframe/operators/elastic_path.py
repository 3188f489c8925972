"""Elastic-net paths over wide, collinear features, from a Gram matrix.

For each penalty the solver guesses which coefficients are not zero and with which sign, and solves
the linear system that then holds. The solution and its gradient give the next guess. Along a path
of falling penalties the first guess is nearly right, so a few small systems replace thousands of
coordinate steps. Where guesses do not settle, coordinate descent takes over. A penalty is
finished when the optimality conditions hold.

On a thousand features that outnumber the rows, guesses often fail and a path takes long.
"""

from __future__ import annotations

import numpy as np

GUESSES = 20
SWEEPS = 10_000
TOLERANCE = 1e-7     # of the largest correlation, in the optimality conditions
LEAST_RIDGE = 1e-11  # of the row count: keeps exact copies of a feature apart


def violation(gram: np.ndarray, corr: np.ndarray, w: np.ndarray, l1: float, l2: float) -> float:
    """How far ``w`` is from the optimality conditions of
    ``w'Gw / 2 - c'w + l1 |w|_1 + l2 |w|^2 / 2``."""
    gradient = corr - gram @ w - l2 * w
    return float(np.where(w != 0, np.abs(gradient - l1 * np.sign(w)), np.maximum(np.abs(gradient) - l1, 0)).max(initial=0.0))


def _solve(gram: np.ndarray, corr: np.ndarray, active: np.ndarray, signs: np.ndarray, l1: float, l2: float) -> np.ndarray:
    system = gram[np.ix_(active, active)]
    system[np.diag_indices(len(active))] += l2
    return np.linalg.solve(system, corr[active] - l1 * signs)


def _by_guesses(gram, corr, w, l1, l2, accuracy):
    """Guess the whole active set again after each solution; None if that does not settle."""
    size = np.diag(gram) + l2
    size = np.where(size > 0, size, 1.0)
    for _ in range(GUESSES):
        support = np.flatnonzero(w)
        gradient = corr - gram[:, support] @ w[support] - l2 * w
        reach = size * w + gradient
        active = np.flatnonzero(np.abs(reach) > l1)
        signs = np.sign(reach[active])
        w = np.zeros_like(w)
        if len(active) == 0:
            return w
        w[active] = _solve(gram, corr, active, signs, l1, l2)
        if (np.sign(w[active]) == signs).all() and violation(gram, corr, w, l1, l2) <= accuracy:
            return w
    return None


def _by_coordinates(gram, corr, w, l1, l2, accuracy):
    """Coordinate descent until the optimality conditions hold."""
    w = w.copy()
    gradient = corr - gram @ w
    size = np.diag(gram)
    usable = np.flatnonzero(size > 0)
    for _ in range(SWEEPS):
        for j in usable:
            reach = gradient[j] + size[j] * w[j]
            new = np.sign(reach) * max(abs(reach) - l1, 0.0) / (size[j] + l2)
            if new != w[j]:
                gradient -= gram[:, j] * (new - w[j])
                w[j] = new
        if violation(gram, corr, w, l1, l2) <= accuracy:
            break
    return w


def elastic_path(gram: np.ndarray, corr: np.ndarray, n: float, alphas: np.ndarray, l1_ratio: float) -> np.ndarray:
    """Coefficients that minimise ``|y - Zw|^2 / (2n) + a r |w|_1 + a (1 - r) |w|^2 / 2`` for falling
    penalties ``a``, one row each. ``gram`` is ``Z'Z`` and ``corr`` is ``Z'y`` on centred data."""
    accuracy = TOLERANCE * np.abs(corr).max(initial=0.0)
    w, out = np.zeros(len(corr)), np.zeros((len(alphas), len(corr)))
    for i, alpha in enumerate(alphas):
        l1, l2 = alpha * l1_ratio * n, max(alpha * (1 - l1_ratio), LEAST_RIDGE) * n
        found = _by_guesses(gram, corr, w, l1, l2, accuracy)
        w = _by_coordinates(gram, corr, w, l1, l2, accuracy) if found is None else found
        out[i] = w
    return out
