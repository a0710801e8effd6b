"""Largest eigenvalues and eigenvectors of a symmetric matrix of integers, without rounding.

The matrix must have no negative eigenvalue, as is true of every scatter matrix.

1. The characteristic polynomial is computed modulo many primes: the matrix is
   brought to Hessenberg form, from which the coefficients follow.  Each prime
   is a row of a Spark table, so the primes are spread over the executors.
2. Chinese remaindering gives the integer coefficients.
3. All roots are real, so the sign changes of the shifted polynomial count the
   roots above a point exactly.  Bisection by this count separates the roots,
   and bisection by sign narrows each one down.
4. Inverse iteration on the matrix minus a root, in integers, gives the vectors.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Bits to which the smallest root above zero is known; larger roots are known better.
ROOT_BITS = 120


def _primes() -> Iterator[int]:
    """Primes below 2**31, from the largest down, by Miller-Rabin tests that are exact in this range."""
    for n in range(2**31 - 1, 2**30, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        powers = ([pow(base, odd << i, n) for i in range(twos)] for base in (2, 3, 5, 7))
        if all(found[0] == 1 or n - 1 in found for found in powers):
            yield n


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, the constant first."""
    h = (matrix % prime).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        swap = [k + 1, k + 1 + below[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1]) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((d + 1, d + 1), dtype=np.int64)  # one polynomial for each leading block
    leading[0, 0] = 1
    reach = np.ones(d, dtype=np.int64)  # products of the entries below the diagonal
    for k in range(d):
        if k:
            reach[:k] = reach[:k] * h[k, k - 1] % prime
        weights = h[: k + 1, k] * reach[: k + 1] % prime
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % prime).sum(axis=0)) % prime
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of ``det(t - matrix)``, the constant first."""
    d, trace = len(matrix), int(np.trace(matrix))
    # Without negative eigenvalues no coefficient exceeds (1 + trace / d) ** d.
    needed = (2 * (1 + trace // d + 1) ** d).bit_length()
    primes = [p for p, _ in zip(_primes(), range(needed // 30 + 1))]

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rest = [polynomial_modulo(matrix, int(p)).tolist() for p in frame["prime"]]
            yield pd.DataFrame({"prime": frame["prime"], "rest": rest})

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    modulus, coefficients = 1, [0] * (d + 1)
    for prime, rest in table.mapInPandas(reduce, "prime long, rest array<long>").collect():
        inverse = pow(modulus, -1, prime)
        coefficients = [c + modulus * ((r - c) * inverse % prime) for c, r in zip(coefficients, rest)]
        modulus *= prime
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above a point, if all roots are real."""
    falling, signs = polynomial[::-1], []
    while falling:  # repeated division by t - point leaves the coefficients in t - point
        falling = list(accumulate(falling, lambda sum_, c: sum_ * point + c))
        if value := falling.pop():
            signs.append(value > 0)
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[Fraction, int]]:
    """The largest roots above zero with their multiplicities, ``count`` in all or a few more."""
    polynomial = polynomial[next(i for i, c in enumerate(polynomial) if c) :]
    degree = len(polynomial) - 1
    if not degree:
        return []
    # The smallest root is at least |c0 / c1|; the scale makes it a number of ROOT_BITS bits.
    bits = max(0, ROOT_BITS + 1 + polynomial[1].bit_length() - polynomial[0].bit_length())
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    top = -scaled[-2] + 1
    found, waiting = [], [(0, top, degree, 0)]  # intervals (low, high] with the roots above each end
    while waiting and sum(times for _, times in found) < count:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high:
            continue
        if high - low > 1 and above_low - above_high > 1:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
            continue
        while high - low > 1:
            middle = (low + high) // 2
            value = 0
            for c in reversed(scaled):
                value = value * middle + c
            # Above all roots the polynomial is positive, and each root changes its sign.
            if value and (value > 0) != (above_high % 2 == 0):
                low = middle
            else:
                high = middle
        found.append((Fraction(high, 1 << bits), above_low - above_high))
    return found


def null_vectors(matrix: np.ndarray, root: Fraction, count: int) -> np.ndarray:
    """``count`` orthogonal unit vectors that the matrix stretches by ``root``, one per row."""
    d = len(matrix)
    a = matrix * root.denominator
    a[np.diag_indices(d)] -= root.numerator
    a = a << max(0, ROOT_BITS - root.denominator.bit_length())
    draw = random.Random(1)
    sides = np.array([[draw.randrange(1, 1 << 20) for _ in range(count)] for _ in range(d)], dtype=object)
    vectors = np.zeros((count, d))
    for _ in range(2):
        left, right = a.copy(), sides << ROOT_BITS
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(left[k:, k])))
            left[[k, pivot]], right[[k, pivot]] = left[[pivot, k]], right[[pivot, k]]
            left[k, k] = left[k, k] or 1  # a root known to the last bit leaves an exact zero
            factors = left[k + 1 :, k]
            right[k + 1 :] -= factors[:, None] * right[k] // left[k, k]
            left[k + 1 :, k:] -= factors[:, None] * left[k, k:] // left[k, k]
        for k in range(d - 1, -1, -1):
            right[k] = (right[k] - left[k, k + 1 :] @ right[k + 1 :]) // left[k, k] if k < d - 1 else right[k] // left[k, k]
        largest = [max(1, int(np.abs(column).max())) for column in right.T]
        sides = np.array([[(v << 2 * ROOT_BITS) // m for v, m in zip(row, largest)] for row in right], dtype=object)
    for i, column in enumerate(sides.T):
        vector = np.array([v / (1 << 2 * ROOT_BITS) for v in column], dtype=np.float64)
        for _ in range(2):
            vector -= vectors[:i].T @ (vectors[:i] @ vector)
            vector /= np.linalg.norm(vector)
        vectors[i] = vector
    return vectors


def principal_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[Fraction], np.ndarray]:
    """The ``count`` largest eigenvalues above zero, falling, and their unit vectors, one per row."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    if not roots:
        return [], np.zeros((0, len(matrix)))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number in frame["number"]:
                yield pd.DataFrame({"number": number, "vector": null_vectors(matrix, *roots[number]).tolist()})

    numbers = spark.range(len(roots)).withColumnRenamed("id", "number").repartition(len(roots), "number")
    solved = sorted(numbers.mapInPandas(solve, "number long, vector array<double>").collect(), key=lambda row: row["number"])
    values = [root for root, times in roots for _ in range(times)]
    return values[:count], np.array([row["vector"] for row in solved])[:count]
