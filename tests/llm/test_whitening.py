"""Whitened vectors against NumPy on the plain list of all vectors, odd rows included."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from cartwheel.llm import whitening


def _frame(spark, vectors: list):
    return spark.createDataFrame([(i, v, 0.5) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, deviation double").repartition(3)


def _check(found: list, vectors: dict[int, list[float]], by_copies: bool = True) -> None:
    """``found`` against a direct computation over ``vectors``, all of one length."""
    x = {i: [math.floor(1024 * c) + 100_000 for c in v] for i, v in vectors.items()}
    fit = list(x.values()) if by_copies else [list(v) for v in {tuple(v) for v in x.values()}]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[n * c - s for c, s in zip(v, sums)] for v in fit], float) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == len(vectors) * min(8, len(sums))
    rows = {(r["vec_id"], r["component"]): r for r in found}
    signs = {}
    for (i, component), r in rows.items():
        assert (r["n"], int(r["deviation"])) == (n, sum((n * c - s) ** 2 for c, s in zip(x[i], sums)))
        value, axis = values[-component], axes[:, -component]
        assert r["explained"] == pytest.approx(value / np.trace(covariance), rel=1e-6)
        wanted = (np.array([n * c - s for c, s in zip(x[i], sums)], float) / n) @ axis / math.sqrt(value)
        sign = signs.setdefault(component, 1.0 if wanted * r["whitened"] >= 0 else -1.0) if abs(wanted) > 1e-3 else signs.get(component, 1.0)
        assert r["whitened"] * sign == pytest.approx(wanted, abs=1e-3 if abs(wanted) <= 1e-3 else 1e-7)
        assert r["identity_error"] < 1e-6


@pytest.mark.parametrize("by_copies", [True, False])
def test_equals_direct_computation(spark, by_copies):
    rng = np.random.default_rng(5)
    base = (rng.normal(size=(60, 10)) * np.arange(1, 11)).tolist()
    vectors = [*base, *[base[3]] * 40, None, [float("nan")] * 10, [1.0] * 9 + [None], [float("inf")] * 10, [1e200] * 10, []]
    found = whitening.whiten(_frame(spark, vectors), by_copies=by_copies)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    _check(found.collect(), dict(enumerate(vectors[:100])), by_copies)


def test_lengths_are_whitened_apart_and_large_entries_stay_exact(spark):
    rng = np.random.default_rng(6)
    short, long = rng.normal(size=(20, 3)).tolist(), (rng.normal(size=(30, 9)) * 1e9).tolist()
    by_id = defaultdict(list)
    for r in whitening.whiten(_frame(spark, short + long)).collect():
        by_id[r["vec_id"] < 20].append(r)
    _check(by_id[True], dict(enumerate(short)))
    _check(by_id[False], {i + 20: v for i, v in enumerate(long)})


def test_components_without_variance_are_null(spark):
    rows = whitening.whiten(_frame(spark, [[1.0, 2.0, 3.0], [5.0, 2.0, 3.0], [1.0, 2.0, 3.0]])).collect()
    assert {(r["component"], r["whitened"] is None, r["explained"]) for r in rows} == {(1, False, 1.0), (2, True, 0.0), (3, True, 0.0)}
    alone = whitening.whiten(_frame(spark, [[1.0, 2.0]])).collect()
    assert [(r["n"], int(r["deviation"]), r["whitened"], r["explained"], r["identity_error"]) for r in alone] == [(1, 0, None, None, None)] * 2


def test_no_vectors(spark):
    assert whitening.whiten(_frame(spark, [None]).limit(0)).collect() == []
    assert whitening.whiten(_frame(spark, [None, None])).collect() == []
