"""Eigendecomposition of a positive semi-definite matrix using pivoted Cholesky and one-sided Jacobi.

The matrix is factored as ``L @ L.T``, and pairs of columns of ``L`` are rotated until all are orthogonal.
Rotations preserve that product, so the columns converge to the eigenvectors scaled by the square roots of
their eigenvalues. Working on the factor preserves the relative accuracy of small eigenvalues, which
matters when they are used as divisors (Veselić and Hari, Numerische Mathematik 56, 1989).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_SWEEPS = 60


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above rounding error in descending order, and their unit eigenvectors as rows.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    columns = orthogonalize(pivoted_cholesky(matrix)).T
    norms = np.linalg.norm(columns, axis=1)
    order = np.argsort(-norms, kind="stable")
    vectors = columns[order] / norms[order, None]
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors]
    return norms[order] ** 2, vectors * np.reshape(signs, (-1, 1))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Compute a Cholesky factor ``L`` of shape ``(size, rank)``, triangular when its rows are in pivot order.

    Each step pivots on the dimension with the largest residual variance, until only rounding error remains.
    """
    size = len(matrix)
    columns = np.zeros((size, size))
    residual_diag = matrix.diagonal().copy()
    is_candidate = np.ones(size, bool)
    tolerance = 8 * size * _EPSILON * residual_diag.max(initial=0)
    for rank in range(size):
        pivot = np.where(is_candidate, residual_diag, -np.inf).argmax()
        if residual_diag[pivot] <= tolerance:
            return columns[:rank].T
        residual = matrix[pivot] - columns[:rank, pivot] @ columns[:rank]
        columns[rank] = np.where(is_candidate, residual, 0) / np.sqrt(
            residual_diag[pivot]
        )
        residual_diag -= columns[rank] ** 2
        is_candidate[pivot] = False
    return columns.T


def orthogonalize(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to the factor's columns until they are pairwise orthogonal to working precision."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, left_idx, right_idx, tolerance)
            for left_idx, right_idx in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(
        f"The Jacobi rotations didn't converge in {_MAX_SWEEPS} sweeps."
    )


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of indices below ``count`` once, in rounds of disjoint pairs that can be rotated together."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        left_idx = indices[: len(indices) // 2]
        right_idx = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(left_idx, right_idx) < count
        yield left_idx[in_bounds], right_idx[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def _apply_jacobi_rotations(
    columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize row pairs of ``columns`` in place using the smaller angle; return the number of pairs rotated."""
    left = columns[left_idx]
    right = columns[right_idx]
    left_sq_norm = np.vecdot(left, left)
    right_sq_norm = np.vecdot(right, right)
    dot_product = np.vecdot(left, right)
    needs_rotation = np.abs(dot_product) > tolerance * np.sqrt(left_sq_norm) * np.sqrt(
        right_sq_norm
    )
    cotangent = (right_sq_norm - left_sq_norm)[needs_rotation] / (
        2 * dot_product[needs_rotation]
    )
    tangent = (
        np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    )[:, None]
    cosine = 1 / np.hypot(1, tangent)
    left = left[needs_rotation]
    right = right[needs_rotation]
    columns[left_idx[needs_rotation]] = cosine * (left - tangent * right)
    columns[right_idx[needs_rotation]] = cosine * (right + tangent * left)
    return int(needs_rotation.sum())
