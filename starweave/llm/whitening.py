"""Whitening of embeddings by exactly computed principal components.

Vectors are rounded down to steps of 1/64, so their scatter matrix is a matrix of
integers that Spark sums without any error. Its characteristic polynomial is found
modulo many primes, one reduction to Hessenberg form each, and put together by the
Chinese remainder theorem. All its roots are real, so sign changes of the shifted
polynomial count the roots beyond a point; bisection isolates and narrows each root.
Inverse iteration in 80-digit decimals then gives the component.

The work at the end depends on the length of the vectors alone, not on their number.
It suits vectors of up to a few hundred entries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

STEPS = 64
DIGIT = 20
ROWS_AT_ONCE = 1 << 13
LARGEST_PRIME = (1 << 31) - 1
ROOT_BITS = 64
DIGITS = 80
LARGEST = 2.0**62


def usable(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the vectors that have ``size`` finite entries, and these in whole steps."""
    values = vectors.flatten().cast(pa.float64())
    full = vectors.is_valid().to_numpy(zero_copy_only=False)
    length = np.where(full, vectors.value_lengths().fill_null(0).to_numpy(), 0)
    start = np.cumsum(length) - length
    rows = np.flatnonzero(full & (length == size))
    matrix = values.to_numpy(zero_copy_only=False)[start[rows][:, None] + np.arange(size)] * STEPS
    good = (np.abs(matrix) < LARGEST).all(axis=1)  # false for null, which reads as NaN
    return rows[good], np.floor(matrix[good]).astype(np.int64)


def exact_products(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Matrices P with exponents e such that x'x is the sum of P * 2**e; every product is exact."""
    digits = []
    while x.any() or not digits:
        low = ((x + (1 << DIGIT - 1)) & ((1 << DIGIT) - 1)) - (1 << DIGIT - 1)
        digits.append(low.astype(float))
        x = (x - low) >> DIGIT
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            yield DIGIT * (i + j), (a.T @ b).astype(np.int64)


_PART = pa.schema([("exponent", pa.int32()), ("place", pa.int32()), ("part", pa.int64())])


def _products(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entries of this task's product matrix of vectors with a one at their end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            _, x = usable(batch.column(0), size)
            for i in range(0, len(x), ROWS_AT_ONCE):
                part = x[i : i + ROWS_AT_ONCE]
                for exponent, p in exact_products(np.hstack([part, np.ones((len(part), 1), np.int64)])):
                    held[exponent] = held.get(exponent, 0) + p
        for exponent, p in held.items():
            columns = [np.full(p.size, exponent), np.arange(p.size), p.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PART)], schema=_PART)

    return run


def primes(product: int) -> list[int]:
    """The greatest primes below 2**31 whose product exceeds ``product``."""
    small = [n for n in range(2, 46342) if all(n % d for d in range(2, math.isqrt(n) + 1))]
    small, found, have, n = np.array(small), [], 1, LARGEST_PRIME
    while have <= product:
        if (n % small).all():
            found.append(n)
            have *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo a prime below 2**31, lowest power first."""
    h, size = matrix % p, len(matrix)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        swap = [k + 1 + pivots[0], k + 1]
        h[[k + 1, swap[0]]] = h[swap]
        h[:, [k + 1, swap[0]]] = h[:, swap]
        times = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - times[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * times % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        times = np.ones(k + 1, np.int64)
        for i in range(k, 0, -1):
            times[i - 1] = int(times[i]) * int(h[i, i - 1]) % p
        times = times * h[: k + 1, k] % p
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (times[:, None] * found[: k + 1] % p).sum(axis=0)) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients for a positive semidefinite matrix of integers, lowest power first.

    Each prime is a row of a Spark job.
    """
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    moduli = primes(2 * (trace // size + 2) ** size)  # no coefficient exceeds half of this
    whole = np.array(matrix, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                residues = polynomial_modulo((whole % p).astype(np.int64), p)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([residues.tolist()])], ["p", "residues"])

    tasks = min(len(moduli), 4 * spark.sparkContext.defaultParallelism)
    jobs = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(tasks)
    product = math.prod(moduli)
    total = [0] * (size + 1)
    for p, residues in jobs.mapInArrow(run, "p long, residues array<long>").collect():
        others = product // p
        unit = others * pow(others, -1, p)
        total = [t + unit * r for t, r in zip(total, residues)]
    return [c - product if 2 * c > product else c for c in (t % product for t in total)]


def roots_beyond(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with real roots only are greater than ``x``, repeats counted."""
    shifted = np.array(polynomial, object)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += x * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def greatest_roots(polynomial: list[int], most: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The ``most`` greatest roots in units of 2**-bits with their numbers of repeats.

    The polynomial has leading coefficient one and no root below zero.
    """
    size = len(polynomial) - 1
    fine = [c << bits * (size - i) for i, c in enumerate(polynomial)]

    def sign(x: int) -> int:
        value = 0
        for c in reversed(fine):
            value = value * x + c
        return (value > 0) - (value < 0)

    top = (-polynomial[-2] << bits) + 1
    spans, found, taken = [(-1, top, size, 0)], [], 0  # roots in (low, high], roots beyond low and beyond high
    while spans and taken < most:
        low, high, beyond_low, beyond_high = spans.pop()
        inside = beyond_low - beyond_high
        if inside == 1 and sign(high):
            above = sign(high)
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if sign(middle) in (0, above) else (middle, high)
        if high - low == 1:
            found.append((high, inside))
            taken += inside
            continue
        middle = (low + high) // 2
        beyond = roots_beyond(fine, middle)
        spans += [s for s in ((low, middle, beyond_low, beyond), (middle, high, beyond, beyond_high)) if s[2] > s[3]]
    return found


def null_space(matrix: list[list[int]], root: Decimal, repeats: int) -> list[list[Decimal]]:
    """Orthogonal unit vectors that the matrix stretches by ``root``, by inverse iteration."""
    size = len(matrix)
    with localcontext(prec=DIGITS) as context:
        number = np.vectorize(Decimal, otypes=[object])
        a = number(np.array(matrix, object))
        a[np.diag_indices(size)] -= root
        tiny = max(abs(a).max(), Decimal(1)) * Decimal(10) ** (5 - context.prec)
        order = np.arange(size)
        for k in range(size):
            swap = k + int(np.argmax(abs(a[k:, k])))
            a[[k, swap]], order[[k, swap]] = a[[swap, k]], order[[swap, k]]
            a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])

        def solve(x: np.ndarray) -> np.ndarray:
            x = x[order]
            for k in range(size):
                x[k + 1 :] -= a[k + 1 :, k] * x[k]
            for k in range(size - 1, -1, -1):
                x[k] /= a[k, k]
                x[:k] -= a[:k, k] * x[k]
            return x

        found: list[np.ndarray] = []
        for i in range(repeats):
            x = number(np.arange(size) ** (i + 1) % 17 + np.arange(size) % (i + 2) + 1)
            for _ in range(4):
                x = solve(x)
                for other in found * 2:
                    x = x - other * (x @ other)
                x = x / (x @ x).sqrt()
            found.append(x)
        return [x.tolist() for x in found]


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors' sums in steps, variance shares and unit components as rows, with n * deviation."""

    n: int
    sums: list[int]
    spread: np.ndarray
    explained: np.ndarray
    components: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors in steps; NaN for components without any variance."""
        centred = (x * float(self.n) - np.array(self.sums, float)) if self.large else (x * self.n - np.array(self.sums)).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.spread > 0, centred @ self.components.T / self.spread, np.nan)

    @property
    def large(self) -> bool:
        return max(map(abs, self.sums), default=0) * 4 + self.n * (1 << 40) >= 1 << 63


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening | None:
    """Components of all usable vectors of the column; None without any."""
    spark = vectors.sparkSession
    parts = vectors.mapInArrow(_products(size), "exponent int, place int, part long")
    total = [0] * (size + 1) ** 2
    for exponent, place, part in parts.groupBy("exponent", "place").agg(F.sum(F.col("part").cast("decimal(38,0)"))).collect():
        total[place] += int(part) << exponent
    n, width = total[-1], size + 1
    if not n:
        return None
    sums = total[size * width : -1]
    scatter = [[n * total[i * width + j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    polynomial = characteristic_polynomial(spark, scatter)
    roots = greatest_roots(polynomial, min(components, size))
    trace = -polynomial[-2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, root, repeats in zip(*[c.to_pylist() for c in batch.columns]):
                with localcontext(prec=DIGITS):
                    value = Decimal(int(root)) / (1 << ROOT_BITS)
                found = [[float(c) for c in v] for v in null_space(scatter, value, repeats)]
                yield pa.RecordBatch.from_arrays([pa.array([place]), pa.array([found])], ["place", "vectors"])

    jobs = spark.createDataFrame([(i, str(r), k) for i, (r, k) in enumerate(roots)], "place long, root string, repeats long")
    jobs = jobs.repartition(min(len(roots), 4 * spark.sparkContext.defaultParallelism))
    found = sorted(jobs.mapInArrow(run, "place long, vectors array<array<double>>").collect())
    matrix = np.array([v for _, vectors in found for v in vectors])[:components]
    values = [r if r > 1 else 0 for r, k in roots for _ in range(k)][:components]
    spread = np.array([math.sqrt(v / (1 << ROOT_BITS)) for v in values])
    explained = np.array([v / (trace << ROOT_BITS) if trace else 0.0 for v in values])
    return Whitening(n, sums, spread, explained, matrix)


def identity_error(vectors: DataFrame, size: int, how: Whitening) -> float:
    """Largest difference between the covariance of all whitened vectors and the identity."""
    able = how.spread > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((able.sum(), able.sum()))
        for batch in batches:
            white = how.apply(usable(batch.column(0), size)[1])[:, able]
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    total = np.zeros(int(able.sum()) ** 2)
    for place, part in vectors.mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part")).collect():
        total[place] = part / how.n
    return float(np.abs(total - np.eye(int(able.sum())).ravel()).max(initial=0))


def whiten(vectors: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whitened coordinates: a row per vector and component, greatest variance first.

    Vectors that are null, hold null or non-finite entries or ones beyond 2**56, or have
    another length than most are left out. ``deviation`` is the exact sum of
    (n * entry - sum)**2 in steps, null beyond 64 bits. A component along which all
    vectors agree has null coordinates. Repeated rows count each time.
    """
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(id_column), F.col(vector_column))
    schema = schema.format(rows.schema[0].dataType.simpleString())
    column = rows.select(F.col(vector_column))
    sizes = column.where(F.size(vector_column) > 0).groupBy(F.size(vector_column).alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").first()
    how = fit_whitening(column, usual["size"], components) if usual else None
    if how is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, error = usual["size"], identity_error(column, usual["size"], how)
    fields = [("vec_id", to_arrow_type(rows.schema[0].dataType)), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64())]
    fields = pa.schema([*fields, *[(c, pa.float64()) for c in ("whitened", "explained", "identity_error")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(how.spread)
        for batch in batches:
            held, x = usable(batch.column(1), size)
            centred = x.astype(object) * how.n - np.array(how.sums, object)
            deviation = [d if d < 1 << 63 else None for d in (centred * centred).sum(axis=1).tolist()] if len(x) else []
            at = np.repeat(np.arange(len(x)), k)
            white = how.apply(x).ravel()
            columns = [
                batch.column(0).take(pa.array(held[at])),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(at), how.n)),
                pa.array(deviation, pa.int64()).take(pa.array(at)),
                pa.array(white, mask=np.isnan(white)),
                pa.array(np.tile(how.explained, len(x))),
                pa.array(np.full(len(at), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    return rows.mapInArrow(run, schema)
