"""Eigenvalues and eigenvectors of a symmetric integer matrix without negative
eigenvalues, from its exact characteristic polynomial.

The polynomial is found modulo many primes, each by a Hessenberg reduction,
and put together by the Chinese remainder theorem.  All of its roots are real,
so the signs of its coefficients after a shift tell how many lie beyond a
point, repeated ones included.  That isolates each root, and halving its
interval gives any number of digits.  Matrices are lists of rows of ints.
"""

from __future__ import annotations

from fractions import Fraction
from math import comb

import numpy as np

#: Roots are found to this many binary places.
PLACES = 96


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Primes below 2**31 whose product exceeds twice any coefficient of the polynomial."""
    size = len(matrix)
    trace = sum(matrix[k][k] for k in range(size))
    # Of roots with a given sum, equal ones have the largest elementary symmetric functions.
    needed = 2 * max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    found, product, candidate = [], 1, 2 ** 31 - 1
    while product <= needed:
        if _is_prime(candidate):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``prime``, from that of x**0 up."""
    size = len(matrix)
    h = np.array([[value % prime for value in row] for row in matrix], np.int64)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1:, k])
        if not len(pivots):
            continue
        pivot = k + 1 + pivots[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    # The polynomial of each leading block follows from those of the smaller ones.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    below = np.ones(0, np.int64)  # products of the entries under the diagonal, from each row to row k
    for k in range(size):
        weights = h[:k, k] * below % prime
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - h[k, k] * leading[k] - (weights[:, None] * leading[:k] % prime).sum(axis=0)) % prime
        if k + 1 < size:
            below = np.append(below, 1) * h[k + 1, k] % prime
    return leading[size]


def combine(residues: dict[int, list[int]]) -> list[int]:
    """The integers, positive or negative, with the given remainders for each prime."""
    product = 1
    for prime in residues:
        product *= prime
    totals = [0] * len(next(iter(residues.values())))
    for prime, values in residues.items():
        rest = product // prime
        unit = rest * pow(rest, -1, prime)
        totals = [total + unit * int(value) for total, value in zip(totals, values)]
    return [total % product - (product if total % product > product // 2 else 0) for total in totals]


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The ``count`` largest roots above zero (fewer if there are fewer), repeated
    ones repeated, from the largest down, to ``PLACES`` binary places."""
    size = len(polynomial) - 1
    scaled = [value << PLACES * (size - k) for k, value in enumerate(polynomial)]
    top = (-polynomial[-2] << PLACES) + 1  # no root exceeds the sum of all
    found, positive = [], _roots_beyond(scaled, 0)
    for rank in range(1, min(count, positive) + 1):
        low, high, beyond_low, beyond_high = 0, top, positive, 0
        while high - low > 1:
            middle = (low + high) // 2
            if (beyond_low, beyond_high) == (rank, rank - 1):  # one root: the sign tells its side
                value = _value(scaled, middle)
                beyond = rank if value and (value > 0) == (rank % 2 == 0) else rank - 1
            else:
                beyond = _roots_beyond(scaled, middle)
            if beyond >= rank:
                low, beyond_low = middle, beyond
            else:
                high, beyond_high = middle, beyond
        found.append(Fraction(high, 1 << PLACES))
    return found


def eigenvectors(matrix: list[list[int]], roots: list[Fraction]) -> np.ndarray:
    """A unit eigenvector for each root, one a column, at right angles to each other.

    Each solves ``(matrix - root) v = start`` again and again, which leaves only
    the null space of the left side.  Extended precision keeps close
    eigenvalues apart.  The largest entry of each vector is positive.
    """
    size = len(matrix)
    found = np.zeros((size, 0), np.longdouble)
    for root in roots:
        shifted = np.array([[_extended(value - root if i == j else Fraction(value)) for j, value in enumerate(row)]
                            for i, row in enumerate(matrix)])
        solve = _solver(shifted / np.abs(shifted).max() if shifted.any() else shifted)
        vector = np.random.default_rng(len(found.T)).standard_normal(size).astype(np.longdouble)
        for _ in range(4):
            vector = solve(vector)
            for _ in range(2):  # once more for what rounding leaves
                vector = vector - found @ (found.T @ vector)
                vector = vector / np.sqrt((vector * vector).sum())
        found = np.column_stack([found, vector * np.sign(vector[np.abs(vector).argmax()])])
    return found.astype(np.float64)


def _solver(matrix: np.ndarray):
    """Solves systems with ``matrix``; pivots of zero count as the smallest there can be."""
    size, upper = len(matrix), matrix.copy()
    least = np.finfo(np.longdouble).eps
    steps = []
    for k in range(size):
        pivot = k + int(np.abs(upper[k:, k]).argmax())
        upper[[k, pivot]] = upper[[pivot, k]]
        if abs(upper[k, k]) < least:
            upper[k, k] = least
        factors = upper[k + 1:, k] / upper[k, k]
        upper[k + 1:, k:] -= factors[:, None] * upper[k, k:]
        steps.append((pivot, factors))

    def solve(right: np.ndarray) -> np.ndarray:
        right = right.copy()
        for k, (pivot, factors) in enumerate(steps):
            right[[k, pivot]] = right[[pivot, k]]
            right[k + 1:] -= factors * right[k]
        for k in reversed(range(size)):
            right[k] = (right[k] - (upper[k, k + 1:] * right[k + 1:]).sum()) / upper[k, k]
        return right / np.abs(right).max()

    return solve


def _extended(value: Fraction) -> np.longdouble:
    high = float(value)
    return np.longdouble(high) + np.longdouble(float(value - Fraction(high)))


def _roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots are greater than ``point``: the changes of sign among the
    coefficients of the polynomial moved there, which is exact for real roots."""
    moved = list(polynomial)
    if point:
        for first in range(len(moved) - 1):
            for k in range(len(moved) - 2, first - 1, -1):
                moved[k] += point * moved[k + 1]
    signs = [value > 0 for value in moved if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], point: int) -> int:
    total = 0
    for coefficient in reversed(polynomial):
        total = total * point + coefficient
    return total


def _is_prime(number: int) -> bool:
    """Exact below 2**32."""
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(_passes(pow(base, odd, number), twos, number) for base in (2, 7, 61))


def _passes(power: int, twos: int, number: int) -> bool:
    if power in (1, number - 1):
        return True
    for _ in range(twos - 1):
        power = power * power % number
        if power == number - 1:
            return True
    return False
