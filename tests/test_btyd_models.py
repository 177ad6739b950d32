"""BG/NBD and Gamma-Gamma pieces against direct Python computations on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cartwheel.plans import btyd


def lb(p, q):
    return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)


def bgnbd_ll_python(x, tx, T, r, alpha, a, b):
    base = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
    a1 = lb(a, b + x) - lb(a, b) - (r + x) * math.log(alpha + T)
    if x == 0:
        return base + a1
    a2 = lb(a + 1, b + x - 1) - lb(a, b) - (r + x) * math.log(alpha + tx)
    m = max(a1, a2)
    return base + m + math.log(math.exp(a1 - m) + math.exp(a2 - m))


def test_log_gamma():
    zs = np.array([0.05, 0.3, 1.0, 2.5, 10.0, 157.3, 1500.0])
    for z, g in zip(zs, btyd.log_gamma(zs)):
        assert abs(g - math.lgamma(z)) < 1e-9 * max(1.0, abs(math.lgamma(z)))


def test_bgnbd_likelihood():
    cases = [(0, 0, 30), (1, 10, 40), (5, 200, 365), (40, 900, 1000)]
    params = (0.25, 4.0, 0.8, 2.5)
    x, tx, T = (np.array(c) for c in zip(*cases))
    got = btyd.bgnbd_log_likelihood(x, tx, T, *params)
    for (xi, txi, Ti), g in zip(cases, got):
        assert abs(g - bgnbd_ll_python(xi, txi, Ti, *params)) < 1e-8 * max(1.0, abs(g))


def simulate_bgnbd(n: int, r: float, alpha: float, a: float, b: float, seed: int = 7):
    """Purchase summaries drawn from the BG/NBD process itself (made up for the test)."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        T = float(rng.integers(60, 700))
        lam = rng.gamma(r, 1.0 / alpha)
        p = rng.beta(a, b)
        t, x, tx = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam)
            if t > T:
                break
            x, tx = x + 1, t
            if rng.random() < p:
                break
        rows.append((x, int(tx), int(T), 1))
    return rows


def test_fit_reaches_a_maximum(spark):
    rows = simulate_bgnbd(600, 0.3, 20.0, 1.5, 4.0)
    patterns = spark.createDataFrame(rows, "x int, tx int, T int, w int")
    fit = btyd.fit_bgnbd(patterns)
    best = sum(bgnbd_ll_python(x, tx, T, fit["r"], fit["alpha"], fit["a"], fit["b"]) for x, tx, T, _ in rows)
    assert abs(best - fit["log_likelihood"]) < 1e-6 * abs(best)
    # No nearby point does better.
    for k in ("r", "alpha", "a", "b"):
        for f in (0.98, 1.02):
            p = dict(fit)
            p[k] *= f
            other = sum(bgnbd_ll_python(x, tx, T, p["r"], p["alpha"], p["a"], p["b"]) for x, tx, T, _ in rows)
            assert other <= best + 1e-6 * abs(best)


def test_conditional_expectation_against_direct_series():
    r, alpha, a, b, t = 0.3, 5.0, 1.7, 3.2, 91.0
    pdf = pd.DataFrame({"x": [0, 2, 7], "tx": [0, 30, 200], "T": [100, 150, 400],
                        "r": r, "alpha": alpha, "a": a, "b": b})
    got = btyd.conditional_expected(pdf, t)
    for i, (x, tx, T) in enumerate(zip(pdf.x, pdf.tx, pdf["T"])):
        z = t / (alpha + T + t)
        aa, bb, cc = r + x, b + x, a + b + x - 1
        term, total = 1.0, 1.0
        for n in range(5000):
            term *= (aa + n) * (bb + n) / ((cc + n) * (n + 1)) * z
            total += term
        head = (a + b + x - 1) / (a - 1) * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * total)
        odds = a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x) if x > 0 else 0.0
        assert abs(got[i] - head / (1 + odds)) < 1e-9 * max(1.0, abs(got[i]))


def test_gamma_gamma_expected_value(spark):
    df = spark.createDataFrame([(0, None), (3, 50.0)], "x int, m double").crossJoin(
        spark.createDataFrame([(2.0, 3.0, 10.0)], "p double, q double, gamma double")
    )
    got = [r[0] for r in df.select(btyd.expected_order_value(F.col("x"), F.col("m"))).collect()]
    assert abs(got[0] - 2.0 * 10.0 / 2.0) < 1e-12
    assert abs(got[1] - 2.0 * (10.0 + 150.0) / (6.0 + 3.0 - 1.0)) < 1e-12


def test_gamma_functions_are_taken_once_per_number_of_purchases(monkeypatch):
    """The work per customer stays small, and the sums are those of the single rows (values made up for the test)."""
    rng, sizes, log_gamma = np.random.default_rng(3), [], btyd.log_gamma
    x, m, w = rng.integers(1, 5, 1000).astype(float), rng.gamma(3.0, 100.0, 1000) + 1, rng.integers(1, 3, 1000).astype(float)
    points = [(2.0, 3.0, 100.0), (2.1, 3.0, 100.0), (1.5, 4.0, 80.0)]
    expected = [np.sum(w * btyd.gamma_gamma_log_likelihood(x, m, *p)) for p in points]
    monkeypatch.setattr(btyd, "log_gamma", lambda z: sizes.append(np.size(z)) or log_gamma(z))
    np.testing.assert_allclose(btyd.gamma_gamma_totals(x, m, w, points), expected, rtol=1e-11)
    btyd.bgnbd_log_likelihood(x, 10 * x, 90 + x, 0.3, 20.0, 1.5, 4.0)
    assert max(sizes) <= 4 * len(points)
