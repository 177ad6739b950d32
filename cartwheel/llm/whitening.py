"""Whitening of embeddings: uncorrelated components with a variance of one.

Entries are put on a grid of integers, so equal vectors are found exactly and
sums are exact. Vectors that are equal on the grid are grouped: the covariance
weights each different vector by its number of copies, or by one, and each is
whitened once and joined back to its rows.

Each pass over the different vectors returns one sum from every task: that of
the entries, then the products of the centred vectors (one matrix product a
batch), then the same for the whitened vectors as a check. Only these sums,
a vector or a square of its length in size, come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.stages import SUMS, stored, sum_parts, summed

STEPS, SHIFT = 1024, 100_000
#: Vectors with an entry beyond this size have no place on the grid.
LARGEST = 2.0**39
#: Components with less of the largest variance than this are taken as constant.
_FLAT = 1e-13
#: Integers are summed in pieces of so many bits, which keeps the sums exact for up to 2**40 vectors.
_PIECE, _PIECES = 13, 4


@dataclass
class Whitening:
    """The exact mean, as sums over n vectors, and the components by falling variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly: as 64-bit integers where these suffice, else as Python's."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if most < 2**62 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x).astype(np.float64) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))


def _grid_place(entry: Column) -> Column:
    return F.floor(entry * STEPS) + SHIFT


def on_grid(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, x): each usable vector as the integers floor(1024 * entry) + 100000."""
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.forall("v", lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) <= LARGEST))
    return rows.where(F.col("v").isNotNull() & (F.size("v") > 0) & usable).select("id", F.transform("v", _grid_place).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, width)


def _sum_over(vectors: DataFrame, width: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part(x, weights)`` over all batches of ``vectors`` (x, weight)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch["x"], width), batch["weight"].to_numpy()).ravel()
        yield pa.RecordBatch.from_pandas(sum_parts(total).astype({"slot": np.int64}), preserve_index=False)

    return summed(vectors.select("x", "weight").mapInArrow(add, SUMS), size)


def fit_whitening(vectors: DataFrame, width: int, components: int = 8) -> Whitening:
    """Principal components of ``vectors`` (x, weight), all of the length ``width``."""

    def entry_sums(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        pieces = [x >> (_PIECE * k) & (2**_PIECE - 1) for k in range(_PIECES - 1)]
        pieces.append(x >> (_PIECE * (_PIECES - 1)))
        return np.concatenate([[weight.sum()], *(weight @ piece for piece in pieces)])

    found = _sum_over(vectors, width, entry_sums, 1 + _PIECES * width)
    sums = [sum(int(piece) << (_PIECE * k) for k, piece in enumerate(entry)) for entry in found[1:].reshape(_PIECES, width).T]
    mean = Whitening(int(found[0]), sums, np.zeros((width, 0)), np.zeros(0), 0.0)

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = mean.centred(x)
        return (centred * weight[:, None]).T @ centred

    covariance = _sum_over(vectors, width, products, width**2).reshape(width, width) / mean.n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    most = min(components, int((variances > _FLAT * variances[-1]).sum()))
    return Whitening(mean.n, sums, axes[:, ::-1][:, :most], variances[::-1][:most], float(np.trace(covariance)))


def _identity_error(vectors: DataFrame, width: int, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    k = len(model.variances)
    mean = _sum_over(vectors, width, lambda x, weight: weight @ model.apply(x), k) / model.n

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = model.apply(x) - mean
        return (centred * weight[:, None]).T @ centred

    return float(np.abs(_sum_over(vectors, width, products, k**2).reshape(k, k) / model.n - np.eye(k)).max())


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 8, by_copies: bool = True) -> DataFrame:
    """The leading ``components`` of every usable vector, uncorrelated and with a variance of one.

    Returns a row for each vector and component: the id, component (from 1, by
    falling variance), n (vectors that the model was fitted on), deviation
    (the exact sum of (n * x - sum of all x)**2 over the entries x), whitened,
    explained (the component's share of all variance) and identity_error.
    With ``by_copies`` every row counts in the fit, otherwise every different vector once.

    Vectors that are null or hold a null, non-finite or very large (over 2**39)
    entry take no part. Repeated rows and null ids are whitened like others.
    Vectors of several lengths are whitened apart, each length among its own.
    Components without variance are constant and whitened to null.
    """
    rows = stored(on_grid(vectors, vec_id, vector))
    copies = F.count(F.lit(1)) if by_copies else F.lit(1).cast("long")
    different = stored(rows.groupBy("x").agg(copies.alias("weight")))
    lengths = sorted(r[0] for r in different.select(F.size("x")).distinct().collect())
    parts = [_whitened(rows, different, width, components) for width in lengths]
    if not parts:
        parts = [_whitened_rows(rows, different.select("x", F.lit(None).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("z")), 0, None, [])]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("id", vec_id)


def _whitened(rows: DataFrame, different: DataFrame, width: int, components: int) -> DataFrame:
    own = F.size("x") == width
    model = fit_whitening(different.where(own), width, components)
    shown, k = min(components, width), len(model.variances)
    error = _identity_error(different.where(own), width, model) if k else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            squares = (model.offsets(x).astype(object) ** 2).sum(axis=1)
            deviation = [Decimal(int(s)) if s < 10**38 else None for s in squares]
            z = [[*row, *[None] * (shown - k)] for row in model.apply(x).tolist()]
            columns = [batch["x"], pa.array(deviation, pa.decimal128(38, 0)), pa.array(z, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["x", "deviation", "z"])

    found = stored(different.where(own).select("x").mapInArrow(project, "x array<long>, deviation decimal(38,0), z array<double>"))
    shares = [*(model.variances / model.total if k else []), *[0.0 if k else None] * (shown - k)]
    return _whitened_rows(rows.where(own), found, model.n, error, shares)


def _whitened_rows(rows: DataFrame, found: DataFrame, n: int, error: float | None, shares: list) -> DataFrame:
    """Every row with the components of its vector."""
    each = rows.join(found, "x").select("id", "deviation", F.posexplode("z").alias("at", "whitened"))
    explained = F.array(*(F.lit(None if s is None else float(s)).cast("double") for s in shares)).cast("array<double>")
    return each.select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
