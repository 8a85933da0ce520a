"""Whitening: embeddings on few uncorrelated components of unit variance.

Vectors are rounded down to multiples of 1/256, so all their sums are exact
integers, however the rows are spread.  Each different vector counts once.
``spectrum`` finds the components of the integer scatter matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirestats.llm import spectrum
from wirestats.session import stored

STEPS = 256
#: Rows of one exact matrix product.
BLOCK = 16_384


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: the number of different vectors, the sum of their
    entries by dimension, and per component its unit vector (a column of
    ``axes``), its variance and its share of the whole variance."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    shares: np.ndarray


def rounded(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` of ``vectors`` (vec_id, embedding), with x in whole steps of 1/256.

    Left out are vectors that are null or empty, hold null or non-finite
    numbers, or differ in length from most others (of equally many, the longest stay).
    Numbers too large for 64 bits become the largest that fit.
    """
    numbers = F.col("embedding")
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(numbers.isNotNull() & (F.size(numbers) > 0) & finite).select(
        "vec_id", F.transform(numbers, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    usual = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size("x") == (usual.length if usual else 0))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each different x of ``rounded`` vectors once, stored."""
    return stored(vectors.select("x").distinct(), "distinct-vectors")


def fit(distinct: DataFrame, components: int = 4) -> Whitening | None:
    """The components with the largest variance over ``distinct`` vectors.

    Components without any variance are left out, so there may be fewer than
    asked for.  None without vectors.
    """
    products = (distinct.mapInArrow(_product_sums, "i int, j int, total decimal(38,0)")
                .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())  # one row for each two dimensions
    if not products:
        return None
    size = max(row.i for row in products)
    sums = {(row.i, row.j): int(row.total) for row in products}
    count, totals = sums[0, 0], [sums[0, j] for j in range(1, size + 1)]
    scatter = [[count * sums[min(i, j), max(i, j)] - sums[0, i] * sums[0, j] for j in range(1, size + 1)] for i in range(1, size + 1)]
    roots = spectrum.largest_roots(_polynomial(distinct, scatter), components)
    trace = sum(scatter[k][k] for k in range(size))
    return Whitening(count, totals, spectrum.eigenvectors(scatter, roots),
                     np.array([float(root / count ** 2) for root in roots]), np.array([float(root / trace) for root in roots]))


def whiten(vectors: DataFrame, learned: Whitening | None) -> DataFrame:
    """Add to each row with a rounded vector ``x`` its ``whitened`` place on each
    component, and ``deviation``: the sum over all dimensions of (n*x - S)**2, for
    n vectors with the sums S, or null if that takes more than 64 bits."""
    keys = [field for field in vectors.schema if field.name != "x"]
    shared = vectors.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        mean = np.array([total / found.count for total in found.sums]) if found else None
        for batch in batches:
            x = _matrix(batch.column(batch.schema.get_field_index("x"))) if found else np.empty((0, 0), np.int64)
            places = (x - mean) @ found.axes / np.sqrt(found.variances) if len(x) else np.empty((len(batch), 0))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * places.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(key.name)) for key in keys),
                 pa.array(_deviations(x, found), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel()))],
                names=[*(key.name for key in keys), "deviation", "whitened"])

    added = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return vectors.mapInArrow(run, T.StructType(keys + added))


def identity_error(distinct: DataFrame, learned: Whitening) -> float:
    """How far the covariance of the whitened ``distinct`` vectors is from that of
    uncorrelated components with unit variance: the largest difference of any entry."""
    size = len(learned.variances)
    if not size:
        return 0.0
    places = [F.col("whitened")[k] for k in range(size)]
    errors = [F.abs(F.covar_pop(places[i], places[j]) - float(i == j)) for i in range(size) for j in range(i, size)]
    return whiten(distinct, learned).agg(F.array_max(F.array(*errors))).first()[0]


def _polynomial(distinct: DataFrame, scatter: list[list[int]]) -> list[int]:
    """The characteristic polynomial; tasks share the primes."""
    spark = distinct.sparkSession
    primes, shared = spectrum.primes_for(scatter), spark.sparkContext.broadcast(scatter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([spectrum.polynomial_modulo(shared.value, prime) for prime in own], pa.list_(pa.int64()))],
                names=["prime", "remainders"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(prime,) for prime in primes], "prime long").repartition(tasks)
    return spectrum.combine({row.prime: row.remainders for row in table.mapInArrow(run, "prime long, remainders array<long>").collect()})


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _product_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of x_i * x_j over all rows of a task, with x_0 = 1, so that they hold the count and the sums too."""
    total = None
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            x = _matrix(batch.column(0).slice(first, BLOCK))
            x = np.column_stack([np.ones(len(x), np.int64), x])
            # Doubles hold these sums exactly below 2**53; rare larger numbers are summed as Python's.
            small = float(np.abs(x.astype(np.float64)).max()) ** 2 * len(x) < 2 ** 53
            exact = (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64) if small else x.T.astype(object) @ x.astype(object)
            total = exact.astype(object) if total is None else total + exact
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array([Decimal(int(value)) for value in total[i, j]], pa.decimal128(38, 0))], names=["i", "j", "total"])


def _deviations(x: np.ndarray, learned: Whitening | None) -> list[int | None]:
    if not len(x):
        return []
    largest = learned.count * float(np.abs(x.astype(np.float64)).max()) + max(abs(total) for total in learned.sums)
    if largest ** 2 * x.shape[1] < 2 ** 62:
        return ((learned.count * x - np.array(learned.sums)) ** 2).sum(axis=1)
    exact = ((learned.count * x.astype(object) - np.array(learned.sums, object)) ** 2).sum(axis=1)
    return [value if value < 2 ** 63 else None for value in exact]
