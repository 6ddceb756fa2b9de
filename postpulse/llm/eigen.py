"""The largest eigenpairs of a symmetric matrix by contour integration (the FEAST method).

Intervals of the spectrum are solved on their own.  Around each, a quadrature of shifted inverses projects onto the
eigenvectors inside, and Rayleigh-Ritz reads them off the projected space.  The signs of elimination pivots (Sylvester's inertia)
tell how many eigenvalues an interval holds, so a missing one is noticed.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues that one contour encloses at most, unless they lie too close to be parted.
_PER_CONTOUR = 12
_NODES = 16


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    positive = 0
    while len(rest):
        # The largest pivot first keeps the elimination stable for all but contrived matrices.
        at = int(np.abs(rest.diagonal()).argmax())
        pivot = rest[at, at]
        if abs(pivot) <= tiny and len(rest) > 1 and np.abs(rest).max() > tiny:
            # No usable diagonal: a pair of rows has one eigenvalue on either side.
            i, j = np.unravel_index(np.abs(rest).argmax(), rest.shape)
            pair, positive = [i, j], positive + 1
        else:
            pair, positive = [at], positive + int(pivot > 0)
        others = np.delete(np.arange(len(rest)), pair)
        block = rest[np.ix_(pair, pair)]
        if np.abs(block).max() == 0:
            return positive
        cross = rest[np.ix_(others, pair)]
        rest = rest[np.ix_(others, others)] - cross @ np.linalg.solve(block, cross.T)
    return positive


def _intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals ``low, high, count`` that together hold the ``wanted`` largest eigenvalues or a few more."""
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    found, open_ = [], [(-bound, bound, size, 0)]
    while open_:
        low, high, above_low, above_high = open_.pop()
        count = above_low - above_high
        if count == 0 or above_high >= wanted:
            continue
        if count <= _PER_CONTOUR and above_low <= wanted + _PER_CONTOUR or high - low < 1e-10 * bound:
            found.append((low, high, count))
            continue
        # Not quite the middle, where a symmetric spectrum would have an eigenvalue.
        middle = low + 0.5137 * (high - low)
        above = count_above(matrix, middle)
        open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _inside(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """Orthonormal vectors of the ``count`` eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(_NODES) + 0.5) / _NODES
    space = rng.standard_normal((size, min(size, 2 * count + 8)))
    scale = np.abs(matrix).sum(axis=1).max()
    for _ in range(60):
        # The lower half of the circle gives the conjugate of the upper.
        turned = np.exp(1j * angles)
        projected = sum(
            (radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, space.astype(complex))).real for t in turned) / _NODES
        basis, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ small
        mine = np.argsort(np.abs(values - centre), kind="stable")[:count]
        residual = np.linalg.norm(matrix @ space[:, mine] - space[:, mine] * values[mine], axis=0).max(initial=0.0)
        slack = 1e-12 * scale
        if residual <= 1e-13 * scale * np.sqrt(size) and np.all((values[mine] >= low - slack) & (values[mine] <= high + slack)):
            return space[:, mine]
    raise ArithmeticError(f"eigenvalues between {low} and {high} not found: {count} expected")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    rng = np.random.default_rng(7)
    if not matrix.any():
        return np.zeros(min(wanted, len(matrix))), np.eye(len(matrix))[:, :wanted]
    parts = [_inside(matrix, low, high, count, rng) for low, high, count in _intervals(matrix, wanted)]
    # One more Rayleigh-Ritz step makes vectors of neighbouring intervals orthogonal to the last digit.
    basis, _ = np.linalg.qr(np.concatenate(parts, axis=1))
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], basis @ small[:, order]
