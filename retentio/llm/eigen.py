"""Leading eigenpairs of a large symmetric operator by the Jacobi-Davidson method.

The operator is only ever multiplied with a block of columns, so it may be a sum
over the rows of a distributed table. Each round solves the operator within a
small search space (Rayleigh-Ritz), locks the pairs that are exact to double
precision, and widens the space by corrections of the others. A correction solves
the operator, shifted by the pair's eigenvalue and projected away from the pairs
found so far, by a few steps of MINRES; all corrections of a round share products.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

#: Where an exact solution leaves nothing to divide by.
TINY = np.finfo(float).tiny


def corrections(product: Product, found: np.ndarray, shifts: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """For each column, what MINRES makes of (I - FF')(A - shift)(I - FF') t = -residual."""

    def outside(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    right = -outside(residuals)
    size = np.linalg.norm(right, axis=0)
    v, before = right / np.maximum(size, TINY), np.zeros_like(right)
    w, w_before, result = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left_over, beta = size.copy(), size
    cosine = cosine_before = np.ones_like(size)
    sine = sine_before = np.zeros_like(size)
    for _ in range(steps):
        image = outside(product(v) - v * shifts)
        alpha = (v * image).sum(0)
        following = image - v * alpha - before * beta
        next_beta = np.linalg.norm(following, axis=0)
        # The tridiagonal matrix gets a new column; a rotation makes it triangular.
        corner = cosine * alpha - cosine_before * sine * beta
        diagonal = np.maximum(np.hypot(corner, next_beta), TINY)
        above, two_above = sine * alpha + cosine_before * cosine * beta, sine_before * beta
        w, w_before = (v - w_before * two_above - w * above) / diagonal, w
        cosine_before, cosine = cosine, corner / diagonal
        sine_before, sine = sine, next_beta / diagonal
        result += w * (cosine * left_over)
        left_over = -sine * left_over
        before, v, beta = v, following / np.maximum(next_beta, TINY), next_beta
    return result


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), TINY)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def leading_eigenpairs(
    product: Product, size: int, count: int, steps: int = 4, max_space: int | None = None, max_rounds: int = 200, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors as columns.

    ``product`` multiplies a symmetric positive semidefinite operator on ``size``
    dimensions with columns. A pair counts as exact once its residual is down to
    the rounding errors of a product. ``steps`` are MINRES steps for each correction.
    """
    count = min(count, size)
    max_space = min(size, max_space or 4 * count + 8)
    tolerance = 4 * np.finfo(float).eps * np.sqrt(size)
    basis = np.linalg.qr(np.random.Generator(np.random.PCG64(seed)).normal(size=(size, min(size, count + 2))))[0]
    images = product(basis)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    scale = 0.0
    for _ in range(max_rounds):
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        vectors, residuals = basis @ turn, images @ turn - basis @ turn * ritz
        scale = max(scale, ritz[0], *values[:1])
        # Residuals against locked pairs belong to those pairs.
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= tolerance * scale
        done = int(np.argmin(np.append(exact[: count - len(values)], False)))
        locked, values = np.hstack([locked, vectors[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        keep = slice(done, None if basis.shape[1] < max_space else done + 2 * (count - len(values)))
        basis, images = basis @ turn[:, keep], images @ turn[:, keep]
        wanted = slice(done, done + count - len(values))
        new = corrections(product, np.hstack([locked, vectors[:, wanted]]), ritz[wanted], residuals[:, wanted], steps)
        new = _orthonormal(new, np.hstack([locked, basis]))
        if not new.shape[1]:
            new = _orthonormal(residuals[:, wanted], np.hstack([locked, basis]))
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)]) if new.shape[1] else images
    raise RuntimeError(f"{count - len(values)} of {count} eigenpairs did not reach double precision in {max_rounds} rounds")
