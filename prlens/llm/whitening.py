"""Whiten embedding vectors by the exact characteristic polynomial of their scatter.

Vectors become integers, so their scatter matrix is exact. Its characteristic
polynomial is found modulo many primes, each by a reduction to Hessenberg form
in a Spark task, and put together by the Chinese remainder theorem. Its roots,
all real, are isolated by counting sign changes (Descartes' rule is exact for
such polynomials) and refined in whole numbers. Each root's component comes from
one step of inverse iteration with 256 bits after the point. Nothing depends
on the order of rows or the number of tasks.

The polynomial has as many coefficients as the vectors have entries. Its
work grows with the fourth power of that number, not with the rows, so the method
fits vectors of up to a few hundred entries.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
COMPONENTS = 32
ROOT_BITS = 128            # bits of a root after the point
VECTOR_BITS = 256          # bits of the elimination after the point
_EXACT = 1 << 53


def is_prime(n: int) -> bool:
    """Whether an odd number below 3.2 * 10**9 is prime."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial of an integer matrix modulo a prime below 2**31, the constant term first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        rows = np.flatnonzero(h[k:, k - 1])
        if not len(rows):
            continue
        pivot = k + rows[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - h[k, k] * leading[k] % p) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            leading[k + 1] = (leading[k + 1] - below * int(h[i, k]) % p * leading[i] % p) % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix) for a positive semidefinite integer matrix, the constant term first."""
    size = len(matrix)
    # a coefficient is largest when all roots are equal
    bits = size * math.log2(2 + sum(int(x) for x in matrix.diagonal()) // size) + 2
    primes, n = [], (1 << 31) - 1
    while 30.9 * len(primes) < bits:
        if is_prime(n):
            primes.append(n)
        n -= 2

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], ["p", "found"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rest = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(
        reduce, "p long, found array<long>").collect()
    product = math.prod(primes)
    total = [0] * (size + 1)
    for p, found in rest:
        others = product // p
        weight = others * pow(others, -1, p)
        total = [t + c * weight for t, c in zip(total, found)]
    return [t - product if 2 * t > product else t for t in (t % product for t in total)]


class RealRoots:
    """The positive roots of a monic integer polynomial whose roots are all real and not negative.

    Points are whole multiples of ``2**-ROOT_BITS``.
    """

    def __init__(self, polynomial: list[int]):
        size = len(polynomial) - 1
        self.terms = [c << ROOT_BITS * (size - i) for i, c in enumerate(polynomial)]
        self.top = 1 << max(1, (-self.terms[-2]).bit_length())

    def above(self, point: int) -> int:
        """Number of roots above a point: the sign changes of the polynomial moved there."""
        terms = self.terms[:]
        for start in range(len(terms) - 1):
            for i in range(len(terms) - 2, start - 1, -1):
                terms[i] += point * terms[i + 1]
        signs = [t > 0 for t in terms if t]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def is_above(self, point: int, higher: int) -> bool:
        """Whether the one root between two points, with ``higher`` roots beyond, is above this one."""
        value = 0
        for term in reversed(self.terms):
            value = value * point + term
        return value != 0 and (value > 0) == (higher % 2 == 1)

    def largest(self, wanted: int) -> list[tuple[int, int]]:
        """The largest roots, falling, each with the number of roots that can't be told apart from it."""
        found = []
        left = [(0, self.top, self.above(0), 0)]
        while left and sum(n for _, n in found) < wanted:
            low, high, above_low, above_high = left.pop()
            count = above_low - above_high
            if not count:
                continue
            if high - low <= max(1, high >> 100):
                found.append((high, count))
                continue
            middle = (low + high) // 2
            if count == 1:
                inside = self.is_above(middle, above_high)
                left.append((middle, high, above_low, above_high) if inside else (low, middle, above_low, above_high))
                continue
            above = self.above(middle)
            left += [(low, middle, above_low, above), (middle, high, above, above_high)]
        return found


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthonormal vectors, as rows, that ``matrix`` multiplies by a root, by inverse iteration."""
    size, bits = len(matrix), VECTOR_BITS
    rng = random.Random(size)
    start = [[rng.getrandbits(bits) - (1 << bits - 1) for _ in range(count)] for _ in range(size)]
    m = np.concatenate([matrix.astype(object) * (1 << bits), np.array(start, object)], axis=1)
    m[range(size), range(size)] -= root << bits - ROOT_BITS
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(m[k + i, k]))
        if pivot != k:
            m[[k, pivot]] = m[[pivot, k]]
        m[k, k] = m[k, k] or 1
        if k + 1 < size:
            factor = m[k + 1:, k] * (1 << bits) // m[k, k]
            m[k + 1:, k + 1:] -= factor[:, None] * m[k, k + 1:] >> bits
    x = np.zeros((size, count), object)
    for k in range(size - 1, -1, -1):
        rest = m[k, size:] * (1 << bits) - (m[k, k + 1:size, None] * x[k + 1:]).sum(axis=0)
        x[k] = rest // m[k, k]
    out = []
    for vector in x.T:
        vector = vector * (1 << bits)
        for other in out:
            vector = vector - other * int((vector * other).sum()) // int((other * other).sum())
        out.append(vector)
    return np.array([[float((int(v) << 80) // math.isqrt(int((vector * vector).sum()))) / 2.0**80 for v in vector]
                     for vector in out])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_products(x: np.ndarray) -> np.ndarray:
    """x'x of whole numbers, as Python integers if it can't be had otherwise."""
    largest = int(np.abs(x).max(initial=0))
    if largest * largest * len(x) < _EXACT:
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def scatter(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors ``x``, their sums, and n times the sum of products less the product of sums, all exact."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                total = total + _exact_products(np.concatenate([np.ones((len(x), 1), np.int64), x], axis=1))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "v"])

    sums = rows.mapInArrow(add, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    size = max((i for i, _, _ in sums), default=-1) + 1
    table = np.zeros((size, size), object)
    for i, j, v in sums:
        table[i, j] = table[j, i] = int(v)
    if not size:
        return 0, np.zeros(0, object), table
    n, total = table[0, 0], table[0, 1:]
    return n, total, n * table[1:, 1:] - np.outer(total, total)


def components(spark: SparkSession, matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest roots of a scatter matrix, falling, and their unit vectors as rows; roots of 0 have none."""
    roots = RealRoots(characteristic_polynomial(spark, matrix)).largest(wanted)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, root, count in zip(*(batch.column(c).to_pylist() for c in ("place", "root", "n"))):
                vectors = null_vectors(matrix, int(root), count)
                yield pa.RecordBatch.from_arrays([pa.array([place] * count, pa.int32()), pa.array(
                    vectors.tolist(), pa.list_(pa.float64()))], ["place", "vector"])

    table = spark.createDataFrame([(i, str(root), n) for i, (root, n) in enumerate(roots)], "place int, root string, n int")
    tasks = max(1, min(len(roots), spark.sparkContext.defaultParallelism))
    found = table.repartition(tasks).mapInArrow(solve, "place int, vector array<double>").collect()
    found = sorted(found, key=lambda row: row["place"])[:wanted]
    values = np.array([roots[row["place"]][0] / 2**ROOT_BITS for row in found])
    return values, np.array([row["vector"] for row in found]).reshape(len(found), len(matrix))


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", wanted: int = COMPONENTS) -> DataFrame:
    """Each vector on the first principal components, scaled to unit variance.

    One row per vector and component: the key, ``component`` (from 1, by falling
    variance), ``n`` vectors, ``deviation`` (sum over entries of the squared difference
    of n times the entry and the entries' sum; NULL beyond 64 bits), ``whitened``, ``explained`` (share of
    all variance) and ``identity_error`` (largest difference of the results' covariance
    from the identity). Entries are taken as ``floor(64 * entry)``.

    Null vectors and those with a null or non-finite entry are left out, as are vectors
    whose length is not the most frequent one. Repeated rows count each time. Components
    without variance don't exist, so equal vectors, a single one or none give no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.filter(F.col(vector).isNotNull() & finite & (F.size(vector) > 0)).select(
        F.col(key).alias("key"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.filter(F.size("x") == (lengths[0] if lengths else 0))
    n, total, matrix = scatter(rows)
    values, axes = components(spark, matrix, wanted) if n and any(matrix.diagonal()) else (np.zeros(0), np.zeros((0, 0)))
    scaled = (axes.T * n / np.sqrt(values)) if len(values) else axes.T
    explained = values / float(sum(matrix.diagonal())) if len(values) else values

    def centred(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = _matrix(batch.column("x"))
        if int(np.abs(x).max()) * n < 1 << 60 and max(map(abs, total)) < 1 << 60:
            moved = x * int(n) - total.astype(np.int64)
        else:
            moved = x.astype(object) * n - total
        return moved, (moved.astype(float) / float(n)) @ scaled

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(values) + 1
        table = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows and len(values):
                found = np.concatenate([np.ones((batch.num_rows, 1)), centred(batch)[1]], axis=1)
                table += found.T @ found
        i, j = np.indices(table.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, table)], ["i", "j", "v"])

    error = 0.0
    if len(values):
        sums = rows.mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v")).collect()
        table = np.zeros((len(values) + 1,) * 2)
        for i, j, v in sums:
            table[i, j] = v / n
        error = float(np.abs(table[1:, 1:] - np.outer(table[0, 1:], table[0, 1:]) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(values):
                continue
            moved, found = centred(batch)
            if float(np.abs(moved).max()) ** 2 * moved.shape[1] < 2.0**62:
                deviation = pa.array((moved * moved).sum(axis=1).astype(np.int64))
            else:
                sums = (moved.astype(object) ** 2).sum(axis=1)
                deviation = pa.array([v if v < 1 << 63 else None for v in sums], pa.int64())
            times = np.repeat(np.arange(batch.num_rows), len(values))
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(times)), pa.array(np.tile(np.arange(1, len(values) + 1), batch.num_rows), pa.int32()),
                pa.array(np.full(len(times), int(n))), deviation.take(pa.array(times)), pa.array(found.ravel()),
                pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(len(times), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(project, f"`{key}` {kind}, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")
