"""Compute the leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

The integral of (zI - V)^-1 around a circular contour projects onto the eigenvectors whose eigenvalues lie inside it.
Quadrature reduces it to a few complex shifted solves, and Rayleigh-Ritz extracts the eigenpairs from the projected
vectors. By Sylvester's law of inertia, the number of positive pivots of V - sI equals the number of eigenvalues above
s. These counts are used to choose the contours and to verify that every eigenvalue inside each one has been found.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Components with less than this fraction of the total variance are rounding noise and cannot be safely rescaled.
MIN_EIGENVALUE_RATIO = 1e-10

_QUADRATURE_NODES = 8
_MAX_ITERATIONS = 40
_TINY = 1e-100


def compute_top_eigenpairs(
    covariance: np.ndarray, k: int, max_per_interval: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues, descending, and their unit eigenvectors as columns; fewer if rank < `k`.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary but deterministic
    orthonormal basis of their eigenspace. Each contour encloses at most `max_per_interval` eigenvalues, unless they
    are too close to separate.
    """
    total_variance = np.trace(covariance)
    eigenvectors = np.zeros((len(covariance), 0))
    if total_variance <= 0 or k < 1:
        return np.zeros(0), eigenvectors
    solver = TridiagonalEigensolver(covariance / total_variance)
    for low, high in solver.intervals(
        MIN_EIGENVALUE_RATIO, 1.1 * solver.norm, max_per_interval
    ):
        eigenvectors = np.column_stack(
            [eigenvectors, solver.eigenvectors_between(low, high)]
        )
        if eigenvectors.shape[1] >= k:
            break
    values, vectors = (
        array[..., ::-1][..., :k] for array in _rayleigh_ritz(covariance, eigenvectors)
    )
    return values, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )


class TridiagonalEigensolver:
    """Eigensolver that tridiagonalizes a symmetric matrix once, so each shift can be factored in linear time."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        self._basis, self._diagonal, self._below = _tridiagonalize(matrix)
        self.norm = np.abs(self._diagonal).max() + 2 * np.abs(self._below).max()

    def count_above(self, shifts: Sequence[float] | np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues greater than each shift."""
        return np.count_nonzero(self._pivots(np.asarray(shifts, float)) > 0, axis=0)

    def count_between(self, low: float, high: float) -> int:
        return int(np.subtract(*self.count_above([low, high])))

    def intervals(
        self, low: float, high: float, max_per_interval: int
    ) -> Iterator[tuple[float, float]]:
        """Yield narrow intervals covering all eigenvalues in a range, highest first, split at spectral gaps."""
        num_eigenvalues = self.count_between(low, high)
        if not num_eigenvalues:
            return
        edges = np.linspace(low, high, 65)
        nonempty_bins = np.flatnonzero(np.diff(self.count_above(edges)))
        low, high = edges.take(
            [nonempty_bins[0] - 1, nonempty_bins[-1] + 2], mode="clip"
        )
        if num_eigenvalues <= max_per_interval or high - low < MIN_EIGENVALUE_RATIO:
            yield low, high
            return
        # Divide the middle half into more bins than there are eigenvalues, so at least one bin is empty.
        edges = np.linspace(
            (3 * low + high) / 4, (low + 3 * high) / 4, num_eigenvalues + 2
        )
        empty_bins = np.flatnonzero(np.diff(self.count_above(edges)) == 0)
        split_point = edges[empty_bins[len(empty_bins) // 2] :][:2].mean()
        yield from self.intervals(split_point, high, max_per_interval)
        yield from self.intervals(low, split_point, max_per_interval)

    def project(self, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
        """Damp components outside an interval, using Gauss-Legendre quadrature over the upper half of its contour."""
        nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
        contour_offsets = (high - low) / 2 * np.exp(0.5j * np.pi * (nodes + 1))
        solutions = self._solve(
            (low + high) / 2 + contour_offsets, self._basis.T @ vectors
        )
        return (
            self._basis
            @ np.einsum("n,dnv->dv", -weights * contour_offsets / 2, solutions).real
        )

    def eigenvectors_between(self, low: float, high: float) -> np.ndarray:
        """Run subspace iteration until the number of converged pairs matches the inertia count twice in a row."""
        size, margin = len(self.matrix), (high - low) / 4
        expected_count = self.count_between(low, high)
        tolerance = 16 * size * np.finfo(float).eps * self.norm
        # Eigenvalues just outside the contour are only weakly damped, so size the subspace to include them.
        subspace_dim = min(size, self.count_between(low - margin, high + margin) + 2)
        vectors = np.random.default_rng(0).normal(size=(size, subspace_dim))
        was_complete = False
        for _ in range(_MAX_ITERATIONS):
            values, vectors = _rayleigh_ritz(
                self.matrix, self.project(vectors, low, high)
            )
            residuals = np.linalg.norm(self.matrix @ vectors - vectors * values, axis=0)
            converged = (low < values) & (values <= high) & (residuals <= tolerance)
            if was_complete and converged.sum() == expected_count:
                return vectors[:, converged]
            was_complete = converged.sum() == expected_count
        raise ArithmeticError(
            f"Only {converged.sum()} of the {expected_count} eigenvalues in ({low}, {high}] were found"
        )

    def _pivots(self, shifts: np.ndarray) -> np.ndarray:
        """Return the diagonal of D in T - sI = LDL', with one column per shift."""
        pivots = self._diagonal[:, None] - shifts
        previous = 1
        for row, subdiagonal in zip(pivots, self._below):
            row -= subdiagonal**2 / previous
            row[np.abs(row) < _TINY] = -_TINY
            previous = row
        return pivots

    def _solve(self, shifts: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve (T - sI)X = `rhs` for each shift. The result is indexed by row, shift and right-hand side."""
        pivots = self._pivots(shifts)[:, :, None]
        factors = self._below[1:, None, None] / pivots[:-1]
        solutions = rhs[:, None, :] * np.ones_like(pivots)
        for row, factor in enumerate(factors):
            solutions[row + 1] -= factor * solutions[row]
        solutions /= pivots
        for row in reversed(range(len(factors))):
            solutions[row] -= factors[row] * solutions[row + 1]
        return solutions


def _rayleigh_ritz(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best approximate eigenpairs within the span of `vectors`, in ascending order of eigenvalue."""
    basis = np.linalg.qr(vectors)[0]
    values, coefficients = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ coefficients


def _tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor matrix = QTQ' by Householder reflections. Return Q, T's diagonal and its subdiagonal with a leading 0."""
    reduced = matrix.copy()
    basis = np.eye(len(matrix))
    for column in range(len(matrix) - 2):
        trailing = slice(column + 1, None)
        reflector = reduced[column + 1 :, column].copy()
        if (norm := np.linalg.norm(reflector)) > _TINY:
            reflector[0] += np.copysign(norm, reflector[0])
            reflector *= np.sqrt(2) / np.linalg.norm(reflector)
            reduced[trailing, column:] -= np.outer(
                reflector, reflector @ reduced[trailing, column:]
            )
            reduced[column:, trailing] -= np.outer(
                reduced[column:, trailing] @ reflector, reflector
            )
            basis[:, trailing] -= np.outer(basis[:, trailing] @ reflector, reflector)
    return basis, np.diag(reduced), np.concatenate([[0], np.diag(reduced, -1)])
