"""Truncated singular value decomposition of a sparse matrix that may be large in both dimensions.

Uses block Lanczos on X^T X with full reorthogonalization and thick restarts (Wu and Simon, 2000).
Each pass over the data processes a whole block of vectors, so it converges in a few passes where
a single-vector solver needs hundreds of Spark jobs.
"""

import logging
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.operators.svd_basis import Basis, create_initial_basis

log = logging.getLogger(__name__)

# Singular values at or below this fraction of the largest are treated as zero.
NEGLIGIBLE_THRESHOLD = 1e-6

_OVERSAMPLING_VECTORS = 20
_BLOCKS_BEFORE_RESTART = 5
_BLOCKS_AFTER_RESTART = 2
# Norms below this fraction of the largest are indistinguishable from rounding error in a Gram matrix.
_RESOLUTION = 3e-7
_EQUAL_VALUE_TOLERANCE = 1e-6


class NotConverged(RuntimeError):
    """The decomposition did not reach the requested accuracy in the allowed number of passes."""


@dataclass(frozen=True)
class Decomposition:
    """Singular values in descending order, and the `factors` of each column (V) and each row (X V)."""

    singular_values: list[float]
    loadings: DataFrame
    projections: DataFrame

    @property
    def rank(self) -> int:
        """The number of components."""
        return len(self.singular_values)


def _orthonormalize(
    basis: Basis, first: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormalize the columns from `first` onward against all others, dropping numerically dependent ones.

    Returns the coefficients of the original columns with respect to the preceding columns and the new ones.
    The first sweep amplifies low-norm directions, the second drops those still negligible relative to `scale`,
    and a third, if needed, recovers the precision lost in the process.
    """
    prev_coeffs = None
    new_coeffs = np.eye(basis.width - first)
    for sweep in range(3):
        products = basis.products(first)
        overlap, gram = products[:first], products[first:]
        squared_norms, directions = np.linalg.eigh(gram - overlap.T @ overlap)
        norms = np.sqrt(squared_norms.clip(min=0.0))
        if sweep == 0:
            prev_coeffs = overlap
            norms = norms.clip(min=_RESOLUTION * max(scale, np.sqrt(gram.trace())))
        is_significant = norms > (_RESOLUTION if sweep else 0.0)
        norms = norms[is_significant]
        directions = directions[:, is_significant]
        basis.rewrite(first, np.vstack([-overlap @ directions, directions]) / norms)
        new_coeffs = (directions * norms).T @ new_coeffs
        if not is_significant.any() or (sweep and norms.min() > 0.1):
            break
    return prev_coeffs, new_coeffs


def _lanczos(
    basis: Basis, rank: int, tolerance: float, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negligible eigenvalues of X^T X and their eigenvectors in basis coordinates."""
    block_width = rank + _OVERSAMPLING_VECTORS
    basis.append_probes(block_width - basis.width)
    _orthonormalize(basis, 0, 0.0)
    projected = np.zeros((0, 0))
    eigenvalues = np.zeros(block_width)
    for num_passes in range(1, max_passes + 1):
        num_processed, width = len(projected), basis.width
        basis.append_image(num_processed)
        prev_coeffs, new_coeffs = _orthonormalize(basis, width, eigenvalues[0])
        projected = np.hstack(
            [np.vstack([projected, prev_coeffs[:num_processed].T]), prev_coeffs]
        )
        prev_eigenvalues = eigenvalues
        eigenvalues, eigenvectors = (
            array[..., ::-1] for array in np.linalg.eigh(projected)
        )
        num_significant = int(
            (eigenvalues > NEGLIGIBLE_THRESHOLD**2 * eigenvalues[0]).sum()
        )
        leading = slice(0, min(rank, num_significant))
        residuals = np.linalg.norm(
            new_coeffs @ eigenvectors[num_processed:, leading], axis=0
        )
        # A small residual only shows that an estimate is near some eigenvalue. Stability between passes
        # shows that it is a leading one.
        errors = np.maximum(residuals, eigenvalues[leading] - prev_eigenvalues[leading])
        num_new = basis.width - width
        if (
            not num_new
            or (
                errors <= tolerance * eigenvalues[leading] + 1e-15 * eigenvalues[0]
            ).all()
        ):
            log.info("The decomposition converged in %d passes", num_passes)
            return eigenvalues[:num_significant], np.pad(
                eigenvectors[:, :num_significant], ((0, num_new), (0, 0))
            )
        if basis.width > _BLOCKS_BEFORE_RESTART * block_width:
            restart_width = _BLOCKS_AFTER_RESTART * block_width
            transform = np.pad(eigenvectors[:, :restart_width], (0, num_new))
            transform[width:, restart_width:] = np.eye(num_new)
            basis.rewrite(0, transform)
            projected = np.diag(eigenvalues[:restart_width])
    raise NotConverged(
        f"{rank} singular values did not converge to {tolerance:g} in {max_passes} passes"
    )


def _canonicalize_eigenvectors(
    basis: Basis, eigenvalues: np.ndarray, rank: int
) -> None:
    """Truncate an eigenvector basis to `rank` and resolve its sign and rotation ambiguity.

    Eigenvectors are unique only up to sign and, for repeated eigenvalues, rotation. Aligning them with
    the probe vectors gives the same model regardless of the summation order on the cluster.
    """
    width = basis.width
    basis.append_probes(width)
    alignment = basis.products(width)[:width]
    transform = np.zeros((basis.width, width))
    boundaries = (
        np.flatnonzero(
            eigenvalues[1:] < eigenvalues[:-1] * (1.0 - _EQUAL_VALUE_TOLERANCE)
        )
        + 1
    )
    for group in np.split(np.arange(width), boundaries):
        q, r = np.linalg.qr(alignment[group, : len(group)])
        transform[np.ix_(group, group)] = q * np.copysign(1.0, r.diagonal())
    basis.rewrite(0, transform[:, :rank])


def truncated_svd(
    cells: DataFrame,
    row: str,
    column: str,
    value: str,
    rank: int,
    tolerance: float = 0.02,
    max_passes: int = 60,
    start: DataFrame | None = None,
) -> Decomposition:
    """Compute the `rank` leading components of an uncentred matrix, or fewer if the matrix has lower rank.

    `cells` has one row per non-zero cell and is read several times, so it should be materialized.
    Iteration stops when every squared singular value has converged to the relative `tolerance`, and
    raises `NotConverged` if that takes more than `max_passes` over the data. Pass the loadings of a
    similar matrix as `start` to warm-start the solver and reduce the number of passes.
    """
    if rank < 1:
        raise ValueError(f"The rank must be at least 1, not {rank}")
    matrix = cells.select(
        F.col(row).alias("row"),
        F.col(column).alias("column"),
        F.col(value).cast("double").alias("value"),
    )
    if start is not None:
        start = start.select(
            F.col(column).alias("column"), F.slice("factors", 1, rank).alias("factors")
        )
    basis = create_initial_basis(
        matrix, rank + _OVERSAMPLING_VECTORS, _BLOCKS_BEFORE_RESTART + 1, start
    )
    if basis is None:
        empty_factors = vectors.zeros(0).alias("factors")
        return Decomposition(
            [], cells.select(column, empty_factors), cells.select(row, empty_factors)
        )
    with closing(basis):
        eigenvalues, eigenvectors = _lanczos(basis, rank, tolerance, max_passes)
        eigenvalues = eigenvalues[: rank + _OVERSAMPLING_VECTORS]
        basis.rewrite(0, eigenvectors[:, : len(eigenvalues)])
        if len(eigenvalues):
            _canonicalize_eigenvectors(basis, eigenvalues, rank)
        return Decomposition(
            np.sqrt(eigenvalues[:rank]).tolist(),
            basis.table().withColumnRenamed("column", column),
            basis.projections().withColumnRenamed("row", row),
        )
