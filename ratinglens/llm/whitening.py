"""Whitening of embeddings along exact principal components.

Entries are put on a grid of whole numbers, so that the scatter matrix of all
vectors is exact, whatever the order in which it is summed. Its characteristic
polynomial is found modulo many primes, each by a Hessenberg reduction, and put
together by the Chinese remainder theorem. All roots of that polynomial are
real, so the signs of its coefficients count the roots above any number, which
isolates the largest ones. Inverse iteration in high precision gives the
component of each root.

Spark sums the scatter matrix, deals the primes and the roots to tasks, and
transforms the vectors. The main program holds a few matrices of the
embeddings' dimension, and nothing that grows with the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.session import materialize

#: Grid points per unit, and the grid point of zero.
GRID, ZERO = 64, 1_000_000

#: Components that vectors are projected on.
COMPONENTS = 16

#: Vectors with a greater entry are left out: their scatter would not be exact.
MAX_ENTRY = 2.0**20

#: Bits to which a root is known, relative to the largest, and digits of the arithmetic that finds its component.
ROOT_BITS, DIGITS = 160, 110

_EXACT = float(1 << 53)
_RESULT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def on_grid(vector: Column) -> Column:
    """A vector of whole numbers, or null if the vector or an entry is null, not finite or greater than `MAX_ENTRY`."""
    fits = F.forall(vector, lambda entry: F.coalesce(F.abs(entry) <= MAX_ENTRY, F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(vector, lambda entry: F.floor(entry.cast("double") * GRID) + ZERO))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def scatter(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and sums of products of the vectors `x` of `fit`, as exact whole numbers, with `ZERO` taken off."""
    row, column = np.triu_indices(size + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            vectors = np.column_stack([np.ones(len(batch)), _matrix(batch["x"]) - float(ZERO)])
            step = int(_EXACT / max(1.0, np.abs(vectors).max(initial=0)) ** 2) or 1  # so many products are summed exactly
            for at in range(0, len(vectors), step):
                part = vectors[at : at + step]
                total += (part.T @ part).astype(np.int64).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(total[row, column], pa.decimal128(38, 0))], ["i", "j", "value"])

    parts = fit.mapInArrow(add_up, "i int, j int, value decimal(38, 0)")
    total = np.zeros((size + 1, size + 1), object)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = total[j, i] = int(value)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def primes(count: int) -> list[int]:
    """The largest primes below 2**31."""
    found, number = [], (1 << 31) - 1
    while len(found) < count:
        if all(_passes(number, base) for base in (2, 3, 5, 7)):  # no composite number of this size passes all four
            found.append(number)
        number -= 2
    return found


def _passes(number: int, base: int) -> bool:
    """Miller and Rabin's test."""
    twos = ((number - 1) & (1 - number)).bit_length() - 1
    power = pow(base, (number - 1) >> twos, number)
    return power == 1 or any(pow(power, 1 << k, number) == number - 1 for k in range(twos))


def characteristic_residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, constant first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):  # similar matrices, until all below the first subdiagonal is zero
        rest = np.flatnonzero(h[k + 1 :, k])
        if not len(rest):
            continue
        pivot = k + 1 + rest[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :, k:] = (h[k + 2 :, k:] - factor[:, None] * h[k + 1, k:] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % prime).sum(axis=1)) % prime
    minors = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    minors[0, 0] = 1
    below = np.zeros(0, np.int64)  # products of the subdiagonal from each row on
    for k in range(size):
        if k:
            below = np.append(below * h[k, k - 1] % prime, h[k, k - 1])
        minors[k + 1, 1:] = minors[k, :-1]
        factor = np.append(h[:k, k] * below % prime, h[k, k])
        minors[k + 1] = (minors[k + 1] - (factor[:, None] * minors[: k + 1] % prime).sum(axis=0)) % prime
    return minors[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of the characteristic polynomial of a scatter matrix, constant first."""
    size, trace = len(matrix), max(int(np.trace(matrix)), 1)
    bits = max(k * math.log2(trace) - math.lgamma(k + 1) / math.log(2) for k in range(size + 1))  # no root is negative
    moduli = primes(int(bits) // 30 + 2)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [characteristic_residues(matrix, prime).tolist() for prime in batch["prime"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(found, pa.list_(pa.int64()))], ["prime", "residues"])

    dealt = spark.createDataFrame([(prime,) for prime in moduli], "prime long").repartition(spark.sparkContext.defaultParallelism)
    product = math.prod(moduli)
    total = np.zeros(size + 1, object)
    for prime, found in dealt.mapInArrow(residues, "prime long, residues array<long>").collect():
        others = product // prime
        total += np.array(found, object) * (others * pow(others, -1, prime))
    total %= product
    return [int(value - product if 2 * value > product else value) for value in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are greater than `point`, for a polynomial that has real roots only.

    The roots less `point` are those of the shifted polynomial, and by
    Descartes' rule as many are positive as its coefficients change sign.
    """
    shifted = np.array(polynomial[::-1], object)
    for end in range(len(shifted), 1, -1):  # Horner's scheme, once for each coefficient
        shifted[:end] = _horner(shifted[:end], point)
    signs = [value > 0 for value in shifted if value]
    return sum(one != other for one, other in zip(signs, signs[1:]))


def _horner(values: np.ndarray, point: int) -> list[int]:
    carried, result = 0, []
    for value in values:
        carried = carried * point + value
        result.append(carried)
    return result


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """Lower bounds of the `count` largest roots, in units of 2**-`ROOT_BITS` of the largest, in falling order.

    The first value of the result is that unit's exponent. A root is above its
    bound by one unit at most. Roots that are equal, or nearer than a unit,
    have the same bound.
    """
    high = 1
    while roots_above(polynomial, high):
        high *= 2
    scale = max(ROOT_BITS - high.bit_length(), 0)
    scaled = [value << scale * (len(polynomial) - 1 - power) for power, value in enumerate(polynomial)]
    found: list[int] = []
    waiting = [(0, high << scale, roots_above(polynomial, 0), 0)]  # from, to, roots above each
    while waiting and len(found) < count:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found += [low] * (above_low - above_high)
            continue
        if above_low - above_high == 1:
            found.append(_only_root(scaled, low, high))
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return [scale, *found[:count]]


def _only_root(polynomial: list[int], low: int, high: int) -> int:
    """The lower bound of the only root above `low` and up to `high`."""
    sign_above = _horner(np.array(polynomial[::-1], object), high)[-1]
    if not sign_above:
        return high - 1
    while high - low > 1:
        middle = (low + high) // 2
        value = _horner(np.array(polynomial[::-1], object), middle)[-1]
        if not value:
            return middle - 1
        low, high = (low, middle) if (value > 0) == (sign_above > 0) else (middle, high)
    return low


def null_vector(matrix: np.ndarray, root: Decimal, seed: int) -> np.ndarray:
    """A unit vector that `matrix` scales by the root just above `root`, by inverse iteration from a random start."""
    with localcontext() as context:
        context.prec = DIGITS
        left = np.vectorize(Decimal, otypes=[object])(matrix)
        size = len(left)
        left[np.arange(size), np.arange(size)] -= root
        order = np.arange(size)
        for k in range(size - 1):
            pivot = k + int(np.abs(left[k:, k]).argmax())
            left[[k, pivot]], order[[k, pivot]] = left[[pivot, k]], order[[pivot, k]]
            if left[k, k]:
                left[k + 1 :, k] /= left[k, k]
                left[k + 1 :, k + 1 :] -= left[k + 1 :, k, None] * left[k, k + 1 :]
        vector = np.array([Decimal(int(value)) for value in np.random.default_rng(seed).integers(1, 1000, size)], object)
        tiny = Decimal(10) ** -DIGITS * (1 + abs(root))
        for _ in range(3):
            vector = vector[order]
            for k in range(size):
                vector[k] -= (left[k, :k] * vector[:k]).sum()
            for k in reversed(range(size)):
                vector[k] = (vector[k] - (left[k, k + 1 :] * vector[k + 1 :]).sum()) / (left[k, k] or tiny)
            vector /= (vector * vector).sum().sqrt()
        return vector.astype(float)


class Components(NamedTuple):
    """Principal components: `n` vectors with the sums `sums` on the grid, unit columns `vectors`, variances, and their shares."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector less the sums, exactly."""
        return vectors * self.n - self.sums

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.n @ self.vectors / np.sqrt(self.variances)


def principal_components(fit: DataFrame, size: int, count: int = COMPONENTS) -> Components:
    """Components with a variance above zero, of distinct vectors `x` on the grid, by falling variance."""
    n, sums, products = scatter(fit, size)
    matrix = n * products - np.outer(sums, sums)  # n * n times the covariance
    scale, *roots = largest_roots(characteristic_polynomial(fit.sparkSession, matrix), count)
    with localcontext() as context:
        context.prec = DIGITS
        exact = [Decimal(root) / (1 << scale) for root in roots]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [null_vector(matrix, exact[k], k).tolist() for k in batch["k"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["k"], pa.array(found, pa.list_(pa.float64()))], ["k", "vector"])

    vectors = np.zeros((size, len(roots)))
    if roots:
        dealt = fit.sparkSession.createDataFrame([(k,) for k in range(len(roots))], "k int").repartition(len(roots))
        for k, vector in dealt.mapInArrow(solve, "k int, vector array<double>").collect():
            vectors[:, k] = vector
    for root in {root for root in roots if roots.count(root) > 1}:  # any basis will do, as long as it is orthogonal
        same = [k for k, other in enumerate(roots) if other == root]
        vectors[:, same] = np.linalg.qr(vectors[:, same])[0]
    values = np.array([float(value) for value in exact])
    return Components(n, (sums + n * ZERO).astype(np.int64), vectors, values / float(n) ** 2, values / float(max(np.trace(matrix), 1)))


def identity_error(fit: DataFrame, components: Components) -> float:
    """The largest entry of the covariance of the whitened `fit` vectors, less the identity."""
    size = len(components.variances)
    row, column = np.divmod(np.arange((size + 1) ** 2), size + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                whitened = np.column_stack([np.ones(len(batch)), components.whiten(_matrix(batch["x"]))])
                total += whitened.T @ whitened
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(total.ravel())], ["i", "j", "value"])

    total = np.zeros((size + 1, size + 1))
    for i, j, value in fit.mapInArrow(add_up, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value / components.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", count: int = COMPONENTS) -> DataFrame:
    """Every vector's place along each principal component, in standard deviations.

    Returns `key` and, per component up to `count`: `component`, the number `n`
    of distinct vectors that the components were fitted to, `deviation`, the
    sum of squares of n times the vector less the sum of all (null beyond 64
    bits), `whitened`, `explained`, the component's share of the variance, and
    `identity_error`, how far the result is from being white.

    Rows without a vector, and those with an entry that is null, not finite or
    greater than `MAX_ENTRY`, are left out, and so are vectors of another
    length than most. Repeated vectors count once in the fit, and each row has
    its result. Components without variance are left out, so there is no row
    if all vectors are equal.
    """
    placed = rows.select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x")).filter("x is not null")
    fit = materialize(placed.select("x").distinct())
    usual = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    components = usual and principal_components(fit.filter(F.size("x") == usual["size"]), usual["size"], count)
    if not components or not len(components.variances):
        return placed.filter("false").select(F.col("key").alias(key), F.from_json(F.lit("{}"), _RESULT).alias("r")).select(key, "r.*")
    fit = fit.filter(F.size("x") == usual["size"])
    error = identity_error(fit, components)

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        found = _matrix(vectors)
        away = components.deviations(found)
        fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 2.0**-40)
        whitened = components.whiten(found)
        ends = np.arange(len(found) + 1, dtype=np.int32) * whitened.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array((away * away).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))],
            ["deviation", "whitened"])

    projected = placed.filter(F.size("x") == usual["size"]).select("key", project("x").alias("p"))
    each = projected.select("key", F.col("p.deviation").alias("deviation"), F.posexplode("p.whitened").alias("k", "whitened"))
    return each.select(
        F.col("key").alias(key), (F.col("k") + 1).cast("int").alias("component"), F.lit(components.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(components.explained.tolist()), "k").alias("explained"), F.lit(error).alias("identity_error"))
