"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

Inertia counts tell how many eigenvalues lie above any bound. They cut the top
of the spectrum into intervals. For each interval, solves with complex shifts
on a circle around it project random vectors onto its eigenvectors, and a small
Rayleigh-Ritz problem extracts them. The counts then verify that none is missing.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues of one interval, shifts on its half circle, and repetitions before giving up.
INTERVAL_SIZE, SHIFTS, ROUNDS = 6, 8, 40
# Eigenvalues below this share of the matrix's size are rounding errors.
SMALLEST = 1e-13


class Inertia:
    """Counts eigenvalues above a bound from the signs of the pivots of the shifted matrix.

    The matrix is first reduced to three diagonals by reflections, which keeps its eigenvalues.
    """

    def __init__(self, matrix: np.ndarray):
        a = np.array(matrix, float)
        for k in range(len(a) - 2):
            u = a[k + 1:, k].copy()
            u[0] += np.copysign(np.linalg.norm(u), u[0])
            size = np.linalg.norm(u)
            if size:
                u /= size
                a[k + 1:] -= 2 * np.outer(u, u @ a[k + 1:])
                a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ u, u)
        self._diagonal = np.diag(a).tolist()
        self._squares = [0.0, *(np.diag(a, -1) ** 2).tolist()]

    def above(self, bound: float) -> int:
        count, pivot = 0, 1.0
        for d, square in zip(self._diagonal, self._squares):
            pivot = d - bound - square / pivot
            pivot = pivot or -np.finfo(float).tiny ** 0.5
            count += pivot > 0
        return count

    def place(self, number: int, low: float, high: float) -> float:
        """About where the ``number``-th largest eigenvalue lies, by halving ``low`` to ``high``."""
        for _ in range(48):
            middle = (low + high) / 2
            if self.above(middle) >= number:
                low = middle
            else:
                high = middle
        return low


def _project(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """The part of ``vectors`` that eigenvectors between ``low`` and ``high`` span, by quadrature on a circle."""
    nodes, weights = np.polynomial.legendre.leggauss(SHIFTS)
    turn = np.exp(1j * np.pi * (nodes + 1) / 2)
    radius, unit = (high - low) / 2, np.eye(len(matrix))
    out = np.zeros_like(vectors)
    for weight, at in zip(weights, turn):  # the lower half circle adds the complex conjugate
        out += (weight / 2 * radius * at * np.linalg.solve(((low + high) / 2 + radius * at) * unit - matrix,
                                                           vectors)).real
    return out


def _ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best eigenpairs within the space of ``vectors``, largest value first."""
    basis = np.linalg.qr(vectors)[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], basis @ turned[:, ::-1]


def _interval(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors with values between ``low`` and ``high``."""
    size = np.linalg.norm(matrix)
    vectors = np.random.default_rng(1).standard_normal((len(matrix), min(len(matrix), 2 * count + 8)))
    best, found = np.inf, vectors[:, :0]
    for _ in range(ROUNDS):
        values, vectors = _ritz(matrix, _project(matrix, vectors, low, high))
        inside = (values > low) & (values < high)
        if inside.sum() == count:
            part = vectors[:, inside]
            error = np.abs(matrix @ part - part * values[inside]).max() / size
            if error > best / 2 and best < 1e-12:  # no longer improving
                return found
            if error < best:
                best, found = error, part
    if best > 1e-10:
        raise ArithmeticError(f"eigenvectors between {low} and {high} did not settle")
    return found


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    For matrices without negative eigenvalues, such as covariances. Values that
    are zero but for rounding are left out.
    """
    top = float(np.trace(matrix))
    none = np.zeros(0), np.zeros((len(matrix), 0))
    if not top > 0:
        return none
    inertia = Inertia(matrix)
    high, zero = top * 1.01, top * SMALLEST * len(matrix)
    rank = inertia.above(zero)
    # All places down to the first clear gap at or after the last one wanted: equal values stay together.
    places = [high]
    while len(places) <= rank:
        places.append(inertia.place(len(places), zero, high))
        if len(places) > count + 1 and places[-2] - places[-1] > 1e-9 * top:
            break
    else:
        places.append(-high if rank == len(matrix) else zero / 2)
    gaps = -np.diff(places)

    parts, todo = [], [(1, len(places) - 1)]
    while todo:  # intervals of a few values each, wide only where the next lower value is far away
        first, last = todo.pop()
        width = places[first] - places[last - 1]
        if last - first > INTERVAL_SIZE or width > 50 * gaps[last - 1]:
            cut = first + 1 + int(np.argmax(gaps[first:last - 1]))
            if gaps[cut - 1] > 1e-9 * top:
                todo += [(first, cut), (cut, last)]
                continue
        around = gaps[first - 1] / 2, gaps[last - 1] / 2
        low = places[last - 1] - min(around[1], max(width, around[0]))
        upper = places[first] + min(around[0], max(width, around[1]))
        inside = inertia.above(low) - inertia.above(upper)
        if inside != last - first:
            raise ArithmeticError(f"{inside} eigenvalues between {low} and {upper}, expected {last - first}")
        parts.append(_interval(matrix, low, upper, inside))
    values, vectors = _ritz(matrix, np.hstack(parts))
    return values[:count], vectors[:, :count]
