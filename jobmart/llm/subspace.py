"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements Chebyshev-filtered subspace iteration (Zhou and Saad, 2007). A block of vectors is multiplied
by a matrix polynomial that stays small on the unwanted part of the spectrum and grows steeply beyond
it. The block is then orthonormalized by QR and rotated to its Ritz vectors, and this repeats until the
residuals are within tolerance. Only block-sized arrays are held in memory.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

_MAX_DEGREE = 12
_MAX_FILTERS = 300
# If the filter amplified one direction by more than this, the others would be lost to rounding error.
_MAX_GAIN = 1e10
# End the damped interval below the wanted eigenvalues, even when they tie with all others in the block.
_DAMPED_SHARE = 0.98


class Eigenpairs(NamedTuple):
    """Descending ``values``, unit ``vectors`` as columns, and the maximum residual relative to the largest value."""

    values: np.ndarray
    vectors: np.ndarray
    residual: float


def _estimate_spectrum_lower_bound(
    matmul: MatrixProduct, basis: np.ndarray, product: np.ndarray
) -> float:
    """Estimate the spectrum's lower bound as the smallest Ritz value after one Krylov step, minus its residual."""
    extension = np.linalg.qr(np.hstack([basis, product])).Q[:, basis.shape[1] :]
    krylov_basis = np.hstack([basis, extension])
    krylov_product = np.hstack([product, matmul(extension)])
    values, vectors = np.linalg.eigh(krylov_basis.T @ krylov_product)
    return max(
        values[0]
        - np.linalg.norm((krylov_product - values[0] * krylov_basis) @ vectors[:, 0]),
        0.0,
    )


def _apply_chebyshev_filter(
    matmul: MatrixProduct,
    block: np.ndarray,
    product: np.ndarray,
    locked: np.ndarray,
    damped_interval: tuple[float, float],
    degree: int,
) -> np.ndarray:
    """Compute ``T(A) @ block`` by the three-term recurrence, for the matrix ``A`` and Chebyshev polynomial ``T``.

    ``T`` is scaled to ``damped_interval``, given as (centre, half-width). ``locked`` directions are projected out.
    """
    centre, half_width = damped_interval
    previous = block
    current = (product - centre * block) / half_width
    for _ in range(degree - 1):
        current = current - locked @ (locked.T @ current)
        previous, current = (
            current,
            2 * (matmul(current) - centre * current) / half_width - previous,
        )
    return current


def compute_leading_eigenpairs(
    matmul: MatrixProduct,
    dimensions: int,
    n_eigenpairs: int,
    guard: int = 32,
    tolerance: float = 1e-13,
    seed: int = 0,
) -> Eigenpairs:
    """Compute the ``n_eigenpairs`` largest eigenvalues of a positive semidefinite matrix and their eigenvectors.

    ``guard`` extra vectors are added to the block to speed up convergence. A pair has converged once
    ``|Av - lambda * v|`` is at most ``tolerance`` times the largest eigenvalue. Each vector's
    largest-magnitude entry is made positive. Raises ``ArithmeticError`` if any pair fails to converge.
    """
    n_eigenpairs = min(n_eigenpairs, dimensions)
    initial_block = np.random.default_rng(seed).normal(
        size=(dimensions, min(n_eigenpairs + guard, dimensions))
    )
    basis, lower_bound = np.linalg.qr(initial_block).Q, None
    for _ in range(_MAX_FILTERS):
        product = matmul(basis)
        values, rotation = (
            array[..., ::-1] for array in np.linalg.eigh(basis.T @ product)
        )
        basis, product = basis @ rotation, product @ rotation
        residuals = np.linalg.norm(product - basis * values, axis=0)[:n_eigenpairs] / (
            abs(values[0]) or 1.0
        )
        if residuals.max() <= tolerance:
            vectors = basis[:, :n_eigenpairs]
            signs = np.sign(
                vectors[np.abs(vectors).argmax(axis=0), np.arange(n_eigenpairs)]
            )
            return Eigenpairs(
                values[:n_eigenpairs], vectors * signs, float(residuals.max())
            )

        if lower_bound is None:
            lower_bound = _estimate_spectrum_lower_bound(matmul, basis, product)
        elif values[-1] < lower_bound:
            lower_bound = 0.0
        cutoff = min(
            values[-1],
            lower_bound + _DAMPED_SHARE * (values[n_eigenpairs - 1] - lower_bound),
        )
        centre = (lower_bound + cutoff) / 2
        half_width = max((cutoff - lower_bound) / 2, tolerance * values[0])
        first_active, last_active = np.flatnonzero(residuals > tolerance)[[0, -1]]
        max_growth_rate, min_growth_rate = np.arccosh(
            np.maximum(
                (values[[first_active, last_active]] - centre) / half_width, 1 + 1e-9
            )
        )
        required_degree = math.ceil(
            math.acosh(residuals.max() / tolerance) / min_growth_rate
        )
        degree = max(
            min(
                required_degree,
                int(math.acosh(_MAX_GAIN) / max_growth_rate),
                _MAX_DEGREE,
            ),
            1,
        )
        locked = basis[:, :first_active]
        active = _apply_chebyshev_filter(
            matmul,
            basis[:, first_active:],
            product[:, first_active:],
            locked,
            (centre, half_width),
            degree,
        )
        basis = np.linalg.qr(np.hstack([locked, active])).Q
    raise ArithmeticError(
        f"The residual is still {residuals.max():.1e}; raise guard or tolerance"
    )
