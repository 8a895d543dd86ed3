"""Whitening of embeddings: their main components, each scaled to variance one.

Spark sums the vectors, then the products of their centred entries; what comes
to the driver is one covariance matrix, as large as the vectors are long.  Its
leading eigenvectors are found by contour integration:

* the number of eigenvalues above a shift is the number of positive pivots of
  the shifted matrix, which gives intervals that hold few eigenvalues each;
* solving the matrix at complex shifts on a circle around an interval, and
  adding up the solutions by quadrature, keeps of any block of vectors what
  lies in the eigenvectors of that interval;
* a Rayleigh-Ritz step takes the eigenvectors out of this block, and their
  number must be the one counted before, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import checkpointed

#: Entries become whole numbers, so that sums over all vectors are exact in any order.
SCALE, OFFSET = 1024, 100_000
#: Larger entries don't fit exact sums.
LARGEST_ENTRY = 2.0**40
COMPONENTS = 8
#: Eigenvalues sought at once, quadrature points on the half circle, and rounds until they must have converged.
PER_INTERVAL, POINTS, ROUNDS = 16, 8, 40


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its symmetric elimination."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        beside = np.abs(rest - np.diag(rest.diagonal()))
        row, column = np.unravel_index(beside.argmax(), beside.shape)
        if not max(diagonal.max(), beside[row, column]):
            break
        if diagonal.max() >= 0.64 * beside[row, column]:
            pivot = [int(diagonal.argmax())]
            above += int(rest[pivot[0], pivot[0]] > 0)
        else:  # a block of two with one positive and one negative eigenvalue
            pivot = [int(row), int(column)]
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        rest = rest[np.ix_(others, others)] - rest[np.ix_(others, pivot)] @ np.linalg.solve(rest[np.ix_(pivot, pivot)], rest[np.ix_(pivot, others)])
    return above


def leading_intervals(matrix: np.ndarray, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Intervals from the top that hold the ``wanted`` largest eigenvalues, with the number in each."""
    high, above = 1.01 * np.abs(matrix).sum(axis=0).max(), 0
    while above < wanted:
        low = high / 2
        reached = count_above(matrix, low)
        while reached - above > PER_INTERVAL and high - low > 1e-9 * high:
            low = (low + high) / 2
            reached = count_above(matrix, low)
        if reached > above:
            yield low, high, reached - above
        high, above = low, reached


def rayleigh_ritz(matrix: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate eigenvalues and eigenvectors of ``matrix`` within the span of ``block``."""
    basis = np.linalg.qr(block)[0]
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ mix


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    block = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    error = np.inf
    for _ in range(ROUNDS):
        solved = (np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, block.astype(complex)) * turn for turn in turns)
        values, vectors = rayleigh_ritz(matrix, sum(weight * part.real for weight, part in zip(weights, solved)))
        inside = (values > low) & (values <= high)
        block, before = vectors, error
        if inside.sum() == count:
            found = vectors[:, inside]
            error = np.abs(matrix @ found - found * values[inside]).max()
            # Rounding sets the end: stop once another round no longer helps.
            if error <= 1e-10 * high and error >= before / 4:
                return found
    raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; those that are zero but for rounding are left out."""
    rounding = len(matrix) * np.finfo(float).eps * np.abs(matrix).sum(axis=0).max(initial=0)
    wanted = min(wanted, count_above(matrix, 4 * rounding))
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))
    found = [eigenvectors_between(matrix, *interval) for interval in leading_intervals(matrix, wanted)]
    values, vectors = rayleigh_ritz(matrix, np.concatenate(found, axis=1))
    return values[::-1][:wanted], vectors[:, ::-1][:, :wanted]


@dataclass
class Whitening:
    """What whitens vectors of one length."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - S/n, rounded once."""
        mean = self.sums // self.n
        return (x - mean) - (self.sums - self.n * mean) / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Per vector, the sum of (n*x - S)^2, exact; None where it doesn't fit 64 bits."""
        mean = self.sums // self.n
        near = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2
        fits = near < 9.2e18
        exact = ((self.n * (x - mean)[fits] - (self.sums - self.n * mean)) ** 2).sum(axis=1)
        result = np.full(len(x), None, object)
        result[fits] = exact.tolist()
        return result.tolist()


def whole_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id, x and size of every usable vector, its entries as whole numbers."""
    entries = F.transform(F.col(vector_column), lambda c: c.cast("double"))
    usable = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY))
    x = F.transform("v", lambda c: F.floor(c * SCALE).cast("long") + OFFSET)
    return table.select(F.col(id_column).alias("id"), entries.alias("v")).where(usable).select("id", x.alias("x"), F.size("v").alias("size"))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Per length of vectors, their sums, covariance and leading components."""
    entries = vectors.select("size", F.posexplode("x").alias("place", "entry"))
    totals = entries.groupBy("size", "place").agg(F.sum("entry").alias("total"), F.count("*").alias("n")).toPandas()
    fitted = {}
    for size, rows in totals.groupby("size"):
        sums = rows.sort_values("place").total.to_numpy(np.int64)
        fitted[int(size)] = Whitening(int(rows.n.iloc[0]), sums, np.zeros(0), np.zeros((int(size), 0)), 0.0)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Products of centred entries, added up over a whole task."""
        added: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch.groupby("size"):
                if size:
                    centred = fitted[size].centred(np.stack(rows.x))
                    added[size] = added.get(size, 0) + centred.T @ centred
        for size, matrix in added.items():
            yield pd.DataFrame({"size": size, "place": np.arange(matrix.size), "product": matrix.ravel()})

    shared = vectors.select("size", "x").mapInPandas(products, "size int, place long, product double")
    sums = shared.groupBy("size", "place").agg(F.sum("product").alias("product")).toPandas()
    for size, rows in sums.groupby("size"):
        one = fitted[int(size)]
        covariance = rows.sort_values("place")["product"].to_numpy().reshape(size, size) / one.n
        covariance = (covariance + covariance.T) / 2
        one.trace = float(covariance.trace())
        one.values, one.components = leading_eigenpairs(covariance, components)
    return fitted


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: id, component, n, deviation, whitened, explained, identity_error.

    ``whitened`` is the vector's place along the component in standard
    deviations, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the covariance of the whitened values is from
    the identity, measured on all of them.  ``deviation`` is exact, and null
    where it exceeds 64 bits.

    Left out are vectors that are null or hold null, non-finite or huge
    (2^40 or more) entries.  Repeated and null ids are rows of their own.
    Vectors of different lengths are whitened apart.  Components without
    variance don't exist: a table of equal vectors gives no rows.
    """
    vectors = checkpointed(whole_vectors(table, id_column, vector_column))
    fitted = fit(vectors, components)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                if size:
                    one, x = fitted[size], np.stack(rows.x)
                    values = one.centred(x) @ one.components / np.sqrt(one.values)
                    yield pd.DataFrame(
                        {"id": rows.id.array, "size": size, "n": one.n, "deviation": pd.array(one.deviation(x), "Int64"), "whitened": list(values)}
                    )

    id_type = vectors.schema["id"].dataType.simpleString()
    whitened = checkpointed(vectors.mapInPandas(project, f"id {id_type}, size int, n long, deviation long, whitened array<double>"))
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - int(i == j)) for i, j in pairs]
    errors = whitened.groupBy("size").agg(F.array_max(F.array(*errors)).alias("error")).collect()
    shares = [(size, (one.values / one.trace).tolist()) for size, one in fitted.items() if len(one.values)]
    facts = {row["size"]: row["error"] for row in errors}
    known = table.sparkSession.createDataFrame(
        [(size, share, facts[size]) for size, share in shares], "size int, shares array<double>, identity_error double"
    )
    rows = whitened.join(F.broadcast(known), "size").select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("shares", F.col("place")).alias("explained"), "identity_error",
    )
