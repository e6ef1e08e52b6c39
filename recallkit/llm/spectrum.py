"""The greatest eigenvalues of a symmetric matrix with their eigenvectors, by contour integration.

The spectrum is cut into intervals. A circle around an interval is integrated by quadrature
over solves with the complex shifted matrix, which projects vectors onto the interval's
eigenspace; Rayleigh-Ritz takes the eigenpairs from the projected vectors. The inertia of the
shifted matrix says how many eigenvalues lie in an interval, so that none is missed.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature on the upper half of a circle.
NODES = 8
#: Eigenvalues below this part of the matrix's size count as 0.
NEGLIGIBLE = 1e-12
MOST_PASSES = 200
#: Bound of Bunch and Parlett for taking a single pivot.
PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix.

    A pivot of two rows and columns, taken where the diagonal is small, has one of each sign.
    """
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        diagonal = np.diagonal(left)
        one = int(np.abs(diagonal).argmax())
        off = np.abs(left)
        np.fill_diagonal(off, 0)
        two = np.unravel_index(off.argmax(), off.shape)
        if diagonal[one] == 0 and off[two] == 0:
            break
        if abs(diagonal[one]) >= PIVOT * off[two]:
            pivot, above = [one], above + int(diagonal[one] > 0)
        else:
            pivot, above = list(two), above + 1
        rest = np.delete(np.arange(len(left)), pivot)
        beside = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - beside @ np.linalg.solve(left[np.ix_(pivot, pivot)], beside.T)
    return above


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Orthonormal eigenvectors, as columns, of the ``count`` eigenvalues between two bounds."""
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 + points))
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    before = np.inf
    for _ in range(MOST_PASSES):
        projected = sum(
            (0.5 * w * radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)).real
            for w, turn in zip(weights, turns, strict=True)
        )
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        inside = (values > low) & (values <= high)
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == count and error < 1e-10 * scale and (error < 1e-15 * scale or error > before / 2):
            return basis[:, inside]
        before = error
    raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")


def greatest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` positive eigenvalues, greatest first, and unit eigenvectors as columns.

    Eigenvalues that are negligible beside the matrix's size are left out.
    """
    high = np.abs(matrix).sum(axis=1).max(initial=0) * 1.01
    least = high * NEGLIGIBLE
    count = min(count, eigenvalues_above(matrix, least))
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # The lowest bound has the wanted eigenvalues above it and, unless many are equal, few others.
    low, above, top = least, eigenvalues_above(matrix, least), high
    while above > count and top - low > 1e-12 * high:
        middle = (low + top) / 2
        found = eigenvalues_above(matrix, middle)
        if found >= count:
            low, above = middle, found
        else:
            top = middle
    found, beyond = [], 0
    while above > beyond:
        # Narrow intervals keep the circle close to their own eigenvalues.
        bound = max(low, high / 2)
        inside = eigenvalues_above(matrix, bound) - beyond
        if inside:
            found.append(eigenvectors_between(matrix, bound, high, inside))
        beyond, high = beyond + inside, bound
    # Eigenvectors of close eigenvalues can come from two intervals: make all orthogonal.
    basis = np.linalg.qr(np.hstack(found))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:count]
    return values[order], basis @ turned[:, order]
