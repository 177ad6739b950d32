"""Nearest vectors of any finite size against a brute-force search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import rotated_codes


def test_very_large_and_small_vectors_have_neighbours(spark):
    rng = np.random.default_rng(12)
    plain = rng.normal(size=(60, 8))
    sizes = np.array([1.0, 1e200, 1e-200, 1e300, 1e-290])[np.arange(60) % 5]
    rows = [(i, v.tolist()) for i, v in enumerate(plain * sizes[:, None])]
    index = rotated_codes.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3))
    found = {(r["query_id"], r["rank"]): r for r in rotated_codes.search(index, index.where(F.col("id") < 10)).collect()}
    units = plain / np.linalg.norm(plain, axis=1, keepdims=True)
    cosines = units[:10] @ units.T
    cosines[np.arange(10), np.arange(10)] = -2
    for query in range(10):
        for rank, other in enumerate(np.argsort(-cosines[query])[:5], start=1):
            assert found[query, rank]["vec_id"] == other and abs(found[query, rank]["score"] - cosines[query, other]) < 1e-9
