"""Exact cross-correlation of integer sequences modulo a prime, using the number-theoretic transform (Pollard 1971).

Residues are stored as doubles between -PRIME / 2 and PRIME / 2. Each step of the transform (NTT) multiplies by a small
matrix of roots of unity. All sums stay below 2**53, so there is no floating-point rounding error.
"""

from functools import cache

import numpy as np

# The prime 11 * 2**21 + 1, a generator of its multiplicative group, and the maximum transform length it supports.
PRIME = 23_068_673
GENERATOR = 3
LONGEST = 1 << 21
RADIX = 64


def reduce_mod_prime(values: np.ndarray) -> np.ndarray:
    """Reduce integer-valued doubles modulo ``PRIME`` in place, using the residues nearest to 0."""
    multiples = values * (1 / PRIME)
    np.rint(multiples, out=multiples)
    multiples *= PRIME
    values -= multiples
    return values


@cache
def _twiddle_factors(length: int, rows: int, columns: int, sign: int) -> np.ndarray:
    """Return the matrix of ``w ** (sign * i * j)``, where ``w`` is a primitive root of unity of order ``length``."""
    root = pow(GENERATOR, sign * (PRIME - 1) // length, PRIME)
    powers = np.ones(1, np.int64)
    while len(powers) < length:
        powers = np.append(powers, powers * pow(root, len(powers), PRIME) % PRIME)
    return reduce_mod_prime(
        powers[np.outer(np.arange(rows), np.arange(columns)) % length].astype(
            np.float64
        )
    )


def _first_factor(length: int) -> int:
    return min(RADIX, 1 << (length.bit_length() - 1) // 2)


def transform(columns: np.ndarray) -> np.ndarray:
    """Compute each column's NTT, in the order ``inverse_transform`` expects. The length must be a power of two."""
    *batch_shape, length, num_columns = columns.shape
    if length <= RADIX:
        return reduce_mod_prime(_twiddle_factors(length, length, length, 1) @ columns)
    radix = _first_factor(length)
    parts = transform(columns.reshape(*batch_shape, radix, -1)).reshape(
        *batch_shape, radix, length // radix, num_columns
    )
    parts *= _twiddle_factors(length, radix, length // radix, 1)[:, :, None]
    return transform(reduce_mod_prime(parts)).reshape(columns.shape)


def inverse_transform(spectra: np.ndarray) -> np.ndarray:
    """Compute the unnormalized inverse NTT: the input columns of ``transform``, scaled by their length."""
    *batch_shape, length, num_columns = spectra.shape
    if length <= RADIX:
        return reduce_mod_prime(_twiddle_factors(length, length, length, -1) @ spectra)
    radix = _first_factor(length)
    parts = inverse_transform(
        spectra.reshape(*batch_shape, radix, length // radix, num_columns)
    )
    parts *= _twiddle_factors(length, radix, length // radix, -1)[:, :, None]
    return inverse_transform(
        reduce_mod_prime(parts).reshape(*batch_shape, radix, -1)
    ).reshape(spectra.shape)


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the sum of ``(block[i] - window[shift + i]) ** 2`` modulo ``PRIME`` for each column and valid shift.

    This equals both sides' sums of squares minus twice their cross-correlation (Clifford and Clifford 2007). It is 0
    wherever a block matches its window. Other shifts give a false positive with probability about ``1 / PRIME``.
    """
    block_size = len(blocks)
    window_size = len(windows)
    kernel = np.zeros_like(windows)
    kernel[:block_size] = reduce_mod_prime(
        blocks[::-1] * (2 * pow(window_size, -1, PRIME) % PRIME)
    )
    cross_terms = inverse_transform(
        reduce_mod_prime(transform(kernel) * transform(windows))
    )[block_size - 1 :]

    prefix_sums = np.cumsum(reduce_mod_prime(np.square(windows)), axis=0)
    sums = (
        prefix_sums[block_size - 1 :]
        + reduce_mod_prime(np.square(blocks)).sum(axis=0)
        - cross_terms
    )
    sums[1:] -= prefix_sums[: window_size - block_size]
    return reduce_mod_prime(sums)
