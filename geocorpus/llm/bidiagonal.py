"""Singular values and right singular vectors of a small square matrix, to full relative accuracy.

Householder reflections make the matrix upper bidiagonal.  The differential qd
algorithm with shifts finds the singular values of that form, small ones as accurately as large ones,
and twisted factorisations give the vector that belongs to each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-3  # squared singular values nearer than this, relatively, get vectors that are made orthogonal


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B = U' A V for orthogonal U and V, and V."""
    a, size = matrix.astype(float).copy(), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < size:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential qd transform; also returns its d values, whose reciprocals sum to the trace of the inverse."""
    new_q, new_e, ds = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for k in range(len(e)):
        ds[k], new_q[k] = d, d + e[k]
        ratio = q[k + 1] / new_q[k]
        new_e[k] = e[k] * ratio
        d = d * ratio - shift
    ds[-1] = new_q[-1] = d
    return new_q, new_e, ds


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    blocks = [(diagonal**2, above**2, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            cuts = np.flatnonzero(e <= EPS**2 * (q[1:] + q[:-1] + shifted))
            if len(cuts):
                at = int(cuts[-1]) + 1
                blocks.append((q[:at], e[:at - 1], shifted))
                q, e = q[at:], e[at:]
                continue
            q, e, ds = _qd_step(q, e, 0.0)
            # A lower bound of the least eigenvalue, so that the shifted transform stays positive.
            shift = 0.0 if ds.min() <= 0 else (1 - 8 * EPS * len(q)) / float(np.sum(1 / ds))
            if shift > EPS * shifted:
                tried = _qd_step(q, e, shift)
                if tried[2].min() > 0:
                    q, e, shifted = tried[0], tried[1], shifted + shift
        found.append(float(q[0]) + shifted)
    return np.sort(found)[::-1]


class Twisted:
    """B'B - value * I as a product twisted at the row where it is nearest to singular."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        size, tiny = len(diagonal), EPS * EPS * max(float(np.max(diagonal**2)), 1e-290)
        main = diagonal**2 + np.concatenate([[0.0], above**2])
        side = diagonal[:-1] * above
        self.down, self.up = np.empty(size), np.empty(size)  # pivots from the top and from the bottom
        s = -value
        for k in range(size):
            self.down[k] = diagonal[k]**2 + s or tiny
            if k < size - 1:
                s = above[k]**2 * s / self.down[k] - value
        p = diagonal[-1]**2 - value
        for k in range(size - 1, 0, -1):
            self.up[k] = p + above[k - 1]**2 or tiny
            p = diagonal[k - 1]**2 * (p / self.up[k] if above[k - 1] else 1.0) - value
        self.up[0] = p or tiny
        self.side = side
        gammas = self.down + self.up - (main - value)
        self.twist = int(np.argmin(np.abs(gammas)))
        self.gamma = gammas[self.twist] or tiny

    def solve(self, right: np.ndarray) -> np.ndarray:
        """Solve for a right-hand side: inwards to the twist, then outwards from it."""
        x, at, side = right.astype(float).copy(), self.twist, self.side
        for k in range(at):
            x[k + 1] -= side[k] / self.down[k] * x[k]
        for k in range(len(x) - 1, at, -1):
            x[k - 1] -= side[k - 1] / self.up[k] * x[k]
        x[at] /= self.gamma
        for k in range(at - 1, -1, -1):
            x[k] = (x[k] - side[k] * x[k + 1]) / self.down[k]
        for k in range(at + 1, len(x)):
            x[k] = (x[k] - side[k - 1] * x[k - 1]) / self.up[k]
        return x / np.linalg.norm(x)


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of all singular values, and unit right singular vectors (columns) of the ``count`` largest that aren't 0."""
    scale = float(np.abs(matrix).max()) if matrix.size else 0.0
    if not scale:
        return np.zeros(len(matrix)), np.zeros((len(matrix), 0))
    diagonal, above, right = bidiagonalise(matrix / scale)
    values = squared_singular_values(diagonal, above)
    real = values[:count][values[:count] > (len(matrix) * EPS)**2 * values[0]]
    vectors = np.zeros((len(matrix), len(real)))
    random = np.random.default_rng(0)
    for k, value in enumerate(real):
        near = [j for j in range(k) if real[j] - value <= CLOSE * real[j]]
        factors = Twisted(diagonal, above, value)
        start = np.zeros(len(matrix))
        start[factors.twist] = 1.0
        if near:
            start += random.normal(size=len(start))
        for _ in range(8 if near else 2):
            start = factors.solve(start)
            for _ in range(2 if near else 0):
                start -= vectors[:, near] @ (vectors[:, near].T @ start)
                start /= np.linalg.norm(start)
        vectors[:, k] = start
    return values * scale**2, right @ vectors
