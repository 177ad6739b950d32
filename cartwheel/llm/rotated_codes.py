"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random and kept as the signs
of its components, one bit each, with one correction number: its inner product
with the vector that the signs stand for. From these follows an estimate of
the cosine to any query, with a bound of its error. Only vectors whose bound
reaches a query's fifth best so far are compared exactly. Vectors are compared
with those of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.stages import stored

#: Width of the error bound in standard deviations.
ERROR_WIDTH = 3.0
#: Queries that are searched for in one pass over the index.
BLOCK_QUERIES = 4096
_ROWS = 2048
_INDEX = "id long, at long, vector array<double>, code binary, correction double"
_HITS = "query_at long, query_id long, vec_id long, at long, score double"


@lru_cache(maxsize=16)
def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation on every machine."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(dimensions, dimensions)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of each rotated vector, and its inner product with the unit vector of these signs."""
    turned = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True)) @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(codes: np.ndarray, correction: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (vector, query) to rotated unit ``queries``, and each vector's error bound."""
    d = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    cosines = signs @ queries.T.astype(np.float32) / (np.sqrt(d) * correction[:, None])
    spread = np.sqrt(np.maximum(0, 1 - correction**2)) / correction / np.sqrt(max(1, d - 1))
    return cosines, ERROR_WIDTH * spread + 1e-5


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row in double precision; equal rows give equal results."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _best(hits: np.ndarray, k: int) -> np.ndarray:
    """The k nearest of each query among records (query, score, id, at, ...), ties to the smaller id."""
    hits = hits[np.lexsort((hits["at"], hits["id"], -hits["score"], hits["query"]))]
    first = np.searchsorted(hits["query"], hits["query"])
    return hits[np.arange(len(hits)) - first < k]


def build_index(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Codes and correction numbers for every vector that can be compared.

    Vectors that are null, zero or hold a null or non-finite component take no
    part. Vectors of several lengths may be mixed. The index holds each vector
    divided by a power of two.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"),
        F.monotonically_increasing_id().alias("at"),
        F.col(vector).cast("array<double>").alias("vector"),
    ).where(
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for d, batch in _by_length(whole):
                vectors = _scaled(_matrix(batch["vector"], d))
                codes, correction = encode(vectors, rotation(d))
                lists = pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, d, dtype=np.int32), vectors.ravel())
                columns = [batch["id"], batch["at"], lists, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(correction)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "at", "vector", "code", "correction"])

    return stored(rows.mapInArrow(add_codes, _INDEX))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector divided by a power of two, so that no square overflows or vanishes. Angles stay exactly the same."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(length, rows) for each length of vectors in ``batch``."""
    lengths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
    found = np.unique(lengths).tolist()
    for d in found:
        yield d, batch if len(found) == 1 else batch.filter(pa.array(lengths == d))


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, d)


def search(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest rows of ``index`` to each row of ``queries``, some of the index's rows.

    Candidates are the vectors as long as the query's.

    Returns query_id, rank (from 1), vec_id and score (the exact cosine),
    nearest first, ties to the smaller vec_id. A query's own row is no
    candidate; another row with its id is. Repeated queries are each answered.
    """
    spark, found = index.sparkSession, None
    block: list[tuple[int, int, list[float]]] = []

    def answer() -> DataFrame:
        held = spark.sparkContext.broadcast(block)
        return stored(index.mapInArrow(lambda batches: _search_block(batches, held.value, k), _HITS))

    for row in queries.select("at", "id", "vector").toLocalIterator():
        block.append((row["at"], row["id"], row["vector"]))
        if len(block) == BLOCK_QUERIES:
            found = answer() if found is None else found.unionByName(answer())
            block = []
    if block or found is None:
        found = answer() if found is None else found.unionByName(answer())
    order = Window.partitionBy("query_at").orderBy(F.desc("score"), "vec_id", "at")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_block(batches: Iterator[pa.RecordBatch], block: list, k: int) -> Iterator[pa.RecordBatch]:
    """The k nearest rows of one task to each query; the task keeps no more than these."""
    queries: dict[int, list] = {}
    for query in block:
        queries.setdefault(len(query[2]), []).append(query)
    searches = {d: _Nearest(own, k) for d, own in queries.items()}
    for whole in batches:
        for d, rows in _by_length(whole):
            if d in searches:
                for start in range(0, rows.num_rows, _ROWS):
                    searches[d].read(rows.slice(start, _ROWS))
    for nearest in searches.values():
        yield nearest.found()


class _Nearest:
    """The k nearest of all rows read so far to each of some queries, all of one length."""

    def __init__(self, queries: list, k: int):
        self.k = k
        self.ats, self.ids, self.vectors = (np.array(x) for x in zip(*queries))
        self.turned = self.vectors / np.sqrt((self.vectors**2).sum(axis=1, keepdims=True)) @ rotation(self.vectors.shape[1])
        self.best = np.zeros(0, [("query", np.int64), ("score", np.float64), ("id", np.int64), ("at", np.int64)])
        self.least = np.full(len(queries), -np.inf)

    def read(self, batch: pa.RecordBatch) -> None:
        own, ats = _matrix(batch["vector"], self.vectors.shape[1]), batch["at"].to_numpy()
        codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(own), -1)
        cosines, error = estimate(codes, batch["correction"].to_numpy(), self.turned)
        if not np.isfinite(self.least).all():
            # The best by estimate give the first thresholds; they come again below, so they are not kept.
            top = np.argpartition(-cosines, min(self.k, len(own) - 1), axis=0)[: self.k + 1]
            sample = cosine(own[top.T.ravel()], np.repeat(self.vectors, len(top), axis=0)).reshape(len(self.ats), -1)
            sample[ats[top.T] == self.ats[:, None]] = -np.inf
            sample.sort(axis=1)
            if sample.shape[1] > self.k:
                self.least = np.maximum(self.least, sample[:, -self.k])
        rows, numbers = np.nonzero(cosines + error[:, None] >= self.least - 1e-12)
        other = ats[rows] != self.ats[numbers]
        rows, numbers = rows[other], numbers[other]
        new = np.zeros(len(rows), self.best.dtype)
        new["query"], new["id"], new["at"] = numbers, batch["id"].to_numpy(zero_copy_only=False)[rows], ats[rows]
        for a in range(0, len(rows), 65_536):
            part = slice(a, a + 65_536)
            new["score"][part] = cosine(own[rows[part]], self.vectors[numbers[part]])
        self.best = _best(np.concatenate([self.best, new]), self.k)
        full = np.flatnonzero(np.bincount(self.best["query"], minlength=len(self.ats)) == self.k)
        self.least[full] = self.best["score"][np.searchsorted(self.best["query"], full, "right") - 1]

    def found(self) -> pa.RecordBatch:
        numbers = self.best["query"]
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.ats[numbers], self.ids[numbers], self.best["id"], self.best["at"], self.best["score"])],
            ["query_at", "query_id", "vec_id", "at", "score"],
        )
