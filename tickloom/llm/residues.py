"""Exact integer matrix multiplication using float32 arithmetic and a residue number system.

Modulo a prime below 256, entries are small enough that float32 represents every partial sum exactly,
regardless of the BLAS library's summation order. One matrix product per prime gives the residues of the
exact result, which is reconstructed with the Chinese remainder theorem (Garner's mixed-radix algorithm).
"""

from __future__ import annotations

from math import prod

import numpy as np

# The largest primes that fit in a byte. Their product exceeds four times ``MAX_INNER_PRODUCT``.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
MAX_INNER_PRODUCT = 2**61

# Residues lie in [-125, 125], so the sum of this many pairwise products stays below 2**23.
_TERMS_PER_BATCH = 512


class ResidueMatrix:
    """An integer matrix with lazily computed, cached residues.

    The squared norm of each row must not exceed ``MAX_INNER_PRODUCT``.
    """

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        self.longest = float(np.linalg.norm(rows.astype(float), axis=1).max(initial=0))
        self._residues: dict[int, np.ndarray] = {}

    def modulo(self, prime: int) -> np.ndarray:
        """Return the zero-centered residues modulo ``prime``."""
        if prime not in self._residues:
            self._residues[prime] = (
                self.rows - (self.rows + prime // 2) // prime * prime
            ).astype(np.float32)
        return self._residues[prime]


def inner_product_bound(left: ResidueMatrix, right: ResidueMatrix) -> int:
    """Return a strict Cauchy-Schwarz bound on the absolute inner product of any ``left`` and ``right`` rows."""
    return int(left.longest * right.longest * (1 + 1e-9)) + 1


def select_primes(bound: int) -> tuple[int, ...]:
    """Return the fewest primes that cover magnitudes up to ``2 * bound``. The margin absorbs rounding error."""
    return next(
        PRIMES[:count]
        for count in range(1, len(PRIMES) + 1)
        if prod(PRIMES[:count]) > 4 * bound
    )


def inner_products(left: ResidueMatrix, right: ResidueMatrix) -> np.ndarray:
    """Compute the exact, signed inner product of every row of ``left`` with every row of ``right``."""
    primes = select_primes(inner_product_bound(left, right))
    digits = []
    for prime in primes:
        digit = _matmul_mod(left.modulo(prime), right.modulo(prime), prime)
        for prev_prime, prev_digit in zip(primes, digits):
            digit -= prev_digit
            digit *= pow(prev_prime, -1, prime)
            _reduce_mod_in_place(digit, prime)
        digits.append(digit)
    products = digits.pop().astype(np.int64)
    for prime, digit in reversed(list(zip(primes, digits))):
        products *= prime
        products += digit.astype(np.int64)
    return products


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], _TERMS_PER_BATCH):
        total += (
            left[:, start : start + _TERMS_PER_BATCH]
            @ right[:, start : start + _TERMS_PER_BATCH].T
        )
        _reduce_mod_in_place(total, prime)
    return total


def _reduce_mod_in_place(values: np.ndarray, prime: int) -> None:
    """Subtract the nearest multiple of ``prime``, in place."""
    multiples = values * np.float32(1 / prime)
    np.rint(multiples, out=multiples)
    multiples *= prime
    values -= multiples
