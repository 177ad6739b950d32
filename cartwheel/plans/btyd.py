"""Buy-till-you-die inputs and models: calibration and holdout summaries, BG/NBD and Gamma-Gamma.

Model fitting keeps the data on the executors: customers are compressed to
distinct (x, t_x, T) patterns with weights, and each optimiser step is one
Spark aggregate that evaluates the log-likelihood at a stencil of parameter
points. Only the four parameters and a handful of sums reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import divide
from cartwheel.operators.selection import equal_count_tiles
from cartwheel.plans.orders import customer_risk
from cartwheel.plans.sales import order_lines
from cartwheel.plans.silver import Silver
from cartwheel.session import work_dir

HOLDOUT_DAYS = 90
#: Where the fits begin: r, alpha, a, b and p, q, gamma.
BGNBD_START, GAMMA_GAMMA_START = [0.5, 10.0, 0.8, 2.0], [2.0, 3.0, 100.0]


def cutoff_dates(silver: Silver, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """One row: observation date D and cutoff c = D − holdout days."""
    return silver.observation_date.select(
        "observation_date", F.date_sub("observation_date", holdout_days).alias("cutoff")
    )


def btyd_calibration(silver: Silver, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Repeat purchase days, recency, age T and mean order value before the cutoff."""
    c = cutoff_dates(silver, holdout_days)
    lines = order_lines(silver, ["customer_id", "orderdate"]).crossJoin(F.broadcast(c)).filter(
        F.to_date("orderdate") < F.col("cutoff")
    )
    per_order = lines.groupBy("customer_id", "salesorder_id", "cutoff").agg(
        F.to_date(F.first("orderdate")).alias("d"), F.sum("L").alias("rev")
    )
    per_customer = per_order.groupBy("customer_id", "cutoff").agg(
        F.countDistinct("d").alias("days"),
        F.min("d").alias("first"),
        F.max("d").alias("last"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("rev").alias("rev"),
    )
    return per_customer.join(silver.customer.select("customer_id"), "customer_id").select(
        "customer_id",
        (F.col("days") - 1).cast("int").alias("frequency"),
        F.datediff("last", "first").alias("recency"),
        F.datediff("cutoff", "first").alias("T"),
        divide("rev", "orders", 2).alias("monetary_value"),
    )


def btyd_holdout(silver: Silver, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Distinct purchase days per known customer from the cutoff to the observation date."""
    c = cutoff_dates(silver, holdout_days).select(
        F.col("cutoff").cast("timestamp_ntz").alias("lo"),
        F.col("observation_date").cast("timestamp_ntz").alias("hi"),
    )
    held = (
        silver.order_header.select("customer_id", "orderdate")
        .crossJoin(F.broadcast(c))
        .filter((F.col("orderdate") >= F.col("lo")) & (F.col("orderdate") <= F.col("hi")))
        .groupBy("customer_id")
        .agg(F.countDistinct(F.to_date("orderdate")).cast("int").alias("frequency_holdout"))
    )
    return held.join(silver.customer.select("customer_id"), "customer_id")


# Lanczos approximation (g = 7, n = 9) of the gamma function: published coefficients.
_LANCZOS_G = 7.0
_LANCZOS_COEF = (
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
)


def log_gamma(z: np.ndarray) -> np.ndarray:
    """ln Γ(z) for z > 0, vectorised: ln Γ(z) = ln Γ(z + 1) − ln z, with Lanczos at z + 1 ≥ 1."""
    z = np.asarray(z, dtype=float)
    acc = np.full_like(z, _LANCZOS_COEF[0])
    for i, c in enumerate(_LANCZOS_COEF[1:], start=1):
        acc = acc + c / (z + i)
    t = z + _LANCZOS_G + 0.5
    return 0.5 * math.log(2 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(acc) - np.log(z)


def log_beta(a, b):
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def bgnbd_log_likelihood(x, tx, T, r, alpha, a, b) -> np.ndarray:
    """Per-customer BG/NBD log-likelihood (Fader, Hardie and Lee, 2005), vectorised over customers."""
    x = np.asarray(x, dtype=float)
    tx = np.asarray(tx, dtype=float)
    T = np.asarray(T, dtype=float)
    # Many customers share few numbers of purchases, so the gamma functions are taken once per number.
    k, at = np.unique(x, return_inverse=True)
    base = (log_gamma(r + k) - log_gamma(r) + r * np.log(alpha))[at]
    a1 = (log_beta(a, b + k) - log_beta(a, b))[at] - (r + x) * np.log(alpha + T)
    a2 = (log_beta(a + 1, np.maximum(b + k - 1, 1e-300)) - log_beta(a, b))[at] - (r + x) * np.log(alpha + tx)
    both = np.logaddexp(a1, a2)
    return base + np.where(x > 0, both, a1)


def calibration_patterns(calibration: DataFrame) -> DataFrame:
    """Distinct (x, t_x, T) with their customer counts: the model's sufficient statistics."""
    return calibration.groupBy(
        F.col("frequency").alias("x"), F.col("recency").alias("tx"), F.col("T")
    ).agg(F.count(F.lit(1)).alias("w"))


class _Ascent:
    """Damped Newton ascent in log-parameter space for one likelihood, fed with its values at the points it asks for."""

    def __init__(self, start: list[float]):
        self.theta, self.h, self.best = np.log(np.array(start, dtype=float)), 1e-4, -math.inf
        self.flat, self.finished = 0, False
        self.steps: list[np.ndarray] = []

    def stencil(self) -> list[np.ndarray]:
        """The current point and its neighbours, for the gradient and the Hessian by finite differences."""
        n, eye = len(self.theta), np.eye(len(self.theta)) * self.h
        pairs = [eye[i] + eye[j] for i in range(n) for j in range(i + 1, n)]
        return [self.theta, *(self.theta + sign * d for d in [*eye, *pairs] for sign in (1, -1))]

    def ladder(self, values: np.ndarray) -> list[np.ndarray]:
        """Points along the Newton and the gradient direction, at halving lengths."""
        n, h, self.best = len(self.theta), self.h, values[0]
        up, down = values[1::2], values[2::2]
        self.gradient = grad = (up[:n] - down[:n]) / (2 * h)
        hess = np.diag((up[:n] - 2 * self.best + down[:n]) / h**2)
        for k, (i, j) in enumerate([(i, j) for i in range(n) for j in range(i + 1, n)], start=n):
            hess[i, j] = hess[j, i] = (up[k] + down[k] - 2 * self.best - h**2 * (hess[i, i] + hess[j, j])) / (2 * h**2)
        if not (np.isfinite(grad).all() and np.isfinite(hess).all()):
            self.gradient = grad = np.nan_to_num(grad)
            hess = -np.eye(n)
        directions, damping = [grad / (np.linalg.norm(grad) + 1e-300)], 0.0
        for _ in range(40):
            try:
                newton = np.linalg.solve(damping * np.eye(n) - hess, grad)
                if np.isfinite(newton).all() and newton @ grad > 0:
                    directions.insert(0, newton)
                    break
            except np.linalg.LinAlgError:
                pass
            damping = max(4 * damping, 1e-4 * (1 + np.abs(np.diag(hess)).max()))
        # No step changes a parameter by more than a factor of e**2.
        self.steps = [d * min(1.0, 2.0 / (np.abs(d).max() + 1e-300)) * 2.0**-k for d in directions for k in range(16)]
        return [self.theta + step for step in self.steps]

    def climb(self, values: np.ndarray, tol: float) -> None:
        """Go to the best point of the ladder. Ends at a maximum, or where a likelihood that rises towards a limit has reached it."""
        k, small = int(np.argmax(values)), np.abs(self.gradient).max() < 1e-3
        if values[k] <= self.best:
            self.finished = small or self.h < 1e-7
            self.h /= 10
            return
        gain = (values[k] - self.best) / max(1.0, abs(values[k]))
        self.theta, self.best = self.theta + self.steps[k], values[k]
        self.flat = self.flat + 1 if gain < 1e-7 else 0
        self.finished = (gain < tol and small) or self.flat >= 4


def _row_by_row(loglik):
    """Σ w × loglik at each of several parameter points, from the likelihood of single rows."""
    return lambda *cols, w, points: np.array([np.sum(w * loglik(*cols, *prm)) for prm in points])


def _evaluate(table: DataFrame, totals, columns: list[str], group: str | None, points: dict[object, list[np.ndarray]]) -> dict[object, np.ndarray]:
    """Σ w × LL of each group at each of its log-parameter points, all in one distributed job.

    Each task evaluates the points over its rows with NumPy and returns one
    partial sum per point; only those sums (a bounded number) are combined.
    """
    keys = list(points)
    params = [[tuple(float(v) for v in np.exp(p)) for p in points[key]] for key in keys]

    def partial(batches):
        acc, place = [np.zeros(len(own)) for own in params], {key: g for g, key in enumerate(keys)}
        for pdf in batches:
            for key, rows in [(None, pdf)] if group is None else pdf.groupby(group):
                if len(rows) and key in place:
                    cols = [rows[c].to_numpy(dtype=float) for c in columns]
                    with np.errstate(all="ignore"):
                        acc[place[key]] += totals(*cols, w=rows["w"].to_numpy(dtype=float), points=params[place[key]])
        sizes = [len(a) for a in acc]
        numbers = {"g": np.repeat(np.arange(len(acc), dtype=np.int32), sizes), "pid": np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])}
        yield pd.DataFrame(numbers | {"ll": np.concatenate(acc)})

    kept = [*columns, "w"] if group is None else [*columns, "w", group]
    sums = table.select(*kept).mapInPandas(partial, "g int, pid int, ll double").groupBy("g", "pid").agg(F.sum("ll").alias("ll")).collect()
    out = {key: np.full(len(points[key]), -np.inf) for key in keys}
    for row in sums:
        if row["ll"] is not None and math.isfinite(row["ll"]):
            out[keys[row["g"]]][row["pid"]] = row["ll"]
    return out


def maximize_log_likelihoods(table: DataFrame, loglik, columns: list[str], start: list[float], groups: list, group: str | None = None,
                             max_iter: int = 400, tol: float = 1e-11, totals=None) -> dict[object, tuple[np.ndarray, float]]:
    """Maximise Σ w × loglik(params) over positive parameters, for every group of rows on its own but all at once.

    ``groups`` lists the values of column ``group``. Each step takes two jobs
    for all groups together: one for gradients and Hessians, one for the
    lengths of the steps; the data never leaves the executors. A fit that
    doesn't end within ``max_iter`` steps is an error. ``totals`` may give the
    sums of many rows at several points faster than ``loglik`` row by row.
    """
    totals = totals or _row_by_row(loglik)
    fits = {key: _Ascent(start) for key in groups}
    for _ in range(max_iter):
        active = {key: fit for key, fit in fits.items() if not fit.finished}
        if not active:
            return {key: (np.exp(fit.theta), float(fit.best)) for key, fit in fits.items()}
        values = _evaluate(table, totals, columns, group, {key: fit.stencil() for key, fit in active.items()})
        values = _evaluate(table, totals, columns, group, {key: fit.ladder(values[key]) for key, fit in active.items()})
        for key, fit in active.items():
            fit.climb(values[key], tol)
    raise ArithmeticError(f"no maximum of the likelihood was found in {max_iter} steps")


def maximize_log_likelihood(table: DataFrame, loglik, columns: list[str], start: list[float], max_iter: int = 400,
                            tol: float = 1e-11, totals=None) -> tuple[np.ndarray, float]:
    """As ``maximize_log_likelihoods``, for all rows of ``table`` as one group."""
    return maximize_log_likelihoods(table, loglik, columns, start, [None], None, max_iter, tol, totals)[None]


def fit_bgnbd(patterns: DataFrame) -> dict[str, float]:
    """Maximum-likelihood BG/NBD parameters from (x, tx, T, w) patterns."""
    work_dir(patterns.sparkSession)
    # The optimiser reads the patterns many times: materialise them once.
    patterns = patterns.checkpoint(eager=True)

    (r, alpha, a, b), best = maximize_log_likelihood(patterns, bgnbd_log_likelihood, ["x", "tx", "T"], BGNBD_START)
    return {"r": float(r), "alpha": float(alpha), "a": float(a), "b": float(b), "log_likelihood": best}


def bgnbd_fit(silver: Silver, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    params = fit_bgnbd(calibration_patterns(btyd_calibration(silver, holdout_days)))
    return silver.spark.createDataFrame([params]).select("r", "alpha", "a", "b", "log_likelihood")


def conditional_expected(pdf, t: float):
    """Equation 10 of the BG/NBD paper, vectorised over a pandas batch.

    By Euler's transformation the hypergeometric term has two forms,
    (1 − z)^(r + x) · 2F1(r + x, b + x; c; z) = (1 − z)^(a − 1) · 2F1(a + b − 1 − r, a − 1; c; z)
    with c = a + b + x − 1. The terms of the first series grow with x, those of
    the second with a, so each customer gets the one with the smaller exponent.
    """
    x = pdf["x"].to_numpy(dtype=float)
    tx = pdf["tx"].to_numpy(dtype=float)
    T = pdf["T"].to_numpy(dtype=float)
    r, alpha, a, b = (pdf[k].to_numpy(dtype=float) for k in ("r", "alpha", "a", "b"))
    z = t / (alpha + T + t)
    c = a + b + x - 1
    plain = r + x < a - 1
    p1, p2 = np.where(plain, r + x, a + b - 1 - r), np.where(plain, b + x, a - 1)
    term = np.ones_like(z)
    total = np.ones_like(z)
    for n in range(20000):
        term = term * (p1 + n) * (p2 + n) / ((c + n) * (n + 1)) * z
        total = total + term
        if np.all(np.abs(term) <= 1e-15 * np.abs(total)):
            break
    else:
        raise ArithmeticError("the series for expected purchases did not converge")
    head = (a + b + x - 1) / (a - 1) * (1 - np.power(1 - z, np.where(plain, r + x, a - 1)) * total)
    odds = np.where(x > 0, a / np.maximum(b + x - 1, 1e-300) * np.power((alpha + T) / (alpha + tx), r + x), 0.0)
    return np.maximum(head / (1 + odds), 0.0)


def expected_purchases_frame(cal: DataFrame, params: DataFrame, t: float) -> DataFrame:
    """Add ``expected``: conditional expected purchases in the next ``t`` days per customer."""
    joined = cal.select(
        "customer_id", F.col("frequency").alias("x"), F.col("recency").alias("tx"), F.col("T")
    ).crossJoin(F.broadcast(params.select("r", "alpha", "a", "b")))

    def batches(it):
        for pdf in it:
            yield pd.DataFrame({"customer_id": pdf["customer_id"], "expected": conditional_expected(pdf, t)})

    return joined.mapInPandas(batches, "customer_id bigint, expected double")


def expected_holdout_purchases(silver: Silver, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Expected purchases over the holdout span (cutoff to D: holdout + 1 days) next to the observed count."""
    cal = btyd_calibration(silver, holdout_days)
    params = bgnbd_fit(silver, holdout_days)
    expected = expected_purchases_frame(cal, params, float(holdout_days + 1))
    actual = btyd_holdout(silver, holdout_days)
    return expected.join(actual, "customer_id", "left").select(
        "customer_id", "expected", F.coalesce("frequency_holdout", F.lit(0)).cast("int").alias("actual")
    )


def p_alive_expr(x: Column, tx: Column, T: Column) -> Column:
    """P(alive | x, t_x, T) given parameter columns r, alpha, a, b."""
    r, alpha, a, b = F.col("r"), F.col("alpha"), F.col("a"), F.col("b")
    xd = x.cast("double")
    ratio = F.exp((r + xd) * (F.log(alpha + T) - F.log(alpha + tx)))
    return F.when(xd == 0, F.lit(1.0)).otherwise(1 / (1 + a / (b + xd - 1) * ratio))


def probability_alive(silver: Silver) -> DataFrame:
    cal = btyd_calibration(silver)
    params = bgnbd_fit(silver)
    return cal.crossJoin(F.broadcast(params)).select(
        "customer_id", p_alive_expr(F.col("frequency"), F.col("recency"), F.col("T")).alias("p_alive")
    )


# Gamma-Gamma spend model ------------------------------------------------------------------------

def repeat_spend(silver: Silver, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Per calibration customer: repeat orders (after the first purchase day) and their mean value."""
    c = cutoff_dates(silver, holdout_days)
    lines = order_lines(silver, ["customer_id", "orderdate"]).crossJoin(F.broadcast(c)).filter(
        F.to_date("orderdate") < F.col("cutoff")
    )
    per_order = lines.groupBy("customer_id", "salesorder_id").agg(
        F.to_date(F.first("orderdate")).alias("d"), F.sum("L").alias("rev")
    )
    first = per_order.groupBy("customer_id").agg(F.min("d").alias("first"))
    repeats = (
        per_order.join(first, "customer_id")
        .filter(F.col("d") > F.col("first"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("repeat_orders"), F.avg(F.col("rev").cast("double")).alias("mean_repeat_value"))
    )
    return btyd_calibration(silver, holdout_days).select("customer_id").join(repeats, "customer_id", "left").select(
        "customer_id",
        F.coalesce("repeat_orders", F.lit(0)).cast("int").alias("repeat_orders"),
        "mean_repeat_value",
    )


def gamma_gamma_log_likelihood(x, m, p, q, gamma) -> np.ndarray:
    """Per-customer Gamma-Gamma log-likelihood of mean spend ``m`` over ``x`` repeat orders."""
    x = np.asarray(x, dtype=float)
    m = np.asarray(m, dtype=float)
    px = p * x
    return (
        log_gamma(px + q) - log_gamma(px) - log_gamma(q) + q * np.log(gamma)
        + (px - 1) * np.log(m) + px * np.log(x) - (px + q) * np.log(gamma + x * m)
    )


def gamma_gamma_totals(x, m, w, points) -> np.ndarray:
    """Σ w × Gamma-Gamma log-likelihood over all customers, at each point (p, q, gamma).

    Gamma functions are taken once per number of orders. Only ln(1 + x m / gamma)
    needs every customer, and neighbouring points share their gammas.
    """
    p, q, gamma = np.array(points, dtype=float).T
    k, at = np.unique(x, return_inverse=True)
    pk, q_col = p[:, None] * k, q[:, None]
    shapes = (log_gamma(pk + q_col) - log_gamma(pk) - log_gamma(q_col)) @ np.bincount(at, weights=w)
    scales, of_point = np.unique(gamma, return_inverse=True)
    spent, weights = x * m, np.column_stack([w * x, w])
    by_orders, once = np.array([np.log(1 + spent / scale) @ weights for scale in scales])[of_point].T
    return shapes + p * np.sum(w * x * np.log(spent)) - np.sum(w * np.log(m)) - p * np.log(gamma) * np.sum(w * x) - p * by_orders - q * once


def fit_gamma_gamma(spend: DataFrame) -> dict[str, float]:
    """Maximum-likelihood p, q, γ over customers with repeat orders and positive mean value."""
    work_dir(spend.sparkSession)
    rows = (
        spend.filter((F.col("repeat_orders") > 0) & (F.col("mean_repeat_value") > 0))
        .select(F.col("repeat_orders").alias("x"), F.col("mean_repeat_value").alias("m"), F.lit(1).alias("w"))
        .checkpoint(eager=True)
    )

    (p, q, gamma), best = maximize_log_likelihood(rows, gamma_gamma_log_likelihood, ["x", "m"], GAMMA_GAMMA_START, totals=gamma_gamma_totals)
    return {"p": float(p), "q": float(q), "gamma": float(gamma), "log_likelihood": best}


def expected_order_value(x: Column, m: Column) -> Column:
    """Conditional expected order value given parameter columns p, q, gamma.

    Customers without repeat orders get the population mean pγ / (q − 1).
    """
    p, q, gamma = F.col("p"), F.col("q"), F.col("gamma")
    xd = x.cast("double")
    population = F.when(q > 1, p * gamma / (q - 1))
    return F.when(xd > 0, p * (gamma + xd * m) / (p * xd + q - 1)).otherwise(population)


def gamma_gamma_spend(silver: Silver) -> DataFrame:
    """Fitted spend parameters and each customer's expected order value."""
    spend = repeat_spend(silver)
    params = silver.spark.createDataFrame([fit_gamma_gamma(spend)]).select("p", "q", "gamma")
    return spend.crossJoin(F.broadcast(params)).select(
        "customer_id", "repeat_orders", "mean_repeat_value",
        expected_order_value(F.col("repeat_orders"), F.col("mean_repeat_value")).alias("expected_order_value"),
        "p", "q", "gamma",
    )


def customer_lifetime_value_forecast(silver: Silver, horizon_days: int = 365) -> DataFrame:
    """Expected purchases, order value and value over the next ``horizon_days`` per customer.

    Both models are fitted on the calibration period. The forecast starts at
    the observation date, from each customer's whole purchase history
    (including the observation day); customer equity is the sum over all
    customers, repeated on every row next to each customer's share of it.
    """
    bg = bgnbd_fit(silver)
    gg = silver.spark.createDataFrame([fit_gamma_gamma(repeat_spend(silver))]).select("p", "q", "gamma")
    history = btyd_calibration(silver, holdout_days=-1)
    spend = repeat_spend(silver, holdout_days=-1)
    purchases = expected_purchases_frame(history, bg, float(horizon_days))
    alive = history.crossJoin(F.broadcast(bg)).select(
        "customer_id", p_alive_expr(F.col("frequency"), F.col("recency"), F.col("T")).alias("p_alive")
    )
    value = spend.crossJoin(F.broadcast(gg)).select(
        "customer_id", expected_order_value(F.col("repeat_orders"), F.col("mean_repeat_value")).alias("expected_order_value")
    )
    f = (
        purchases.join(alive, "customer_id").join(value, "customer_id")
        .withColumn("predicted_value", F.col("expected") * F.col("expected_order_value"))
    )
    equity = f.agg(F.sum("predicted_value").alias("customer_equity"))
    return f.crossJoin(F.broadcast(equity)).select(
        "customer_id",
        F.col("expected").alias("expected_purchases"),
        "expected_order_value",
        "predicted_value",
        "p_alive",
        "customer_equity",
        (F.col("predicted_value") / F.col("customer_equity")).alias("share_of_equity"),
    )


def churn_risk_scores(silver: Silver) -> DataFrame:
    """Churn risk from recency, frequency and discount dependence, each as an equal-count quintile.

    Long absence, few orders and a high share of discounted price each push
    the score up; the score is the mean of the three quintile positions,
    scaled to 0–1, banded Low, Medium or High.
    """
    base = customer_risk(silver).withColumn("dp", F.coalesce("discount_proxy", F.lit(0)).cast("decimal(10,6)"))
    s = equal_count_tiles(base, "customer_id", {"recency": "recency_tile", "order_count": "frequency_tile", "dp": "discount_tile"}, 5)
    score = ((F.col("recency_tile") - 1) + (5 - F.col("frequency_tile")) + (F.col("discount_tile") - 1)) / F.lit(12.0)
    return s.select(
        "customer_id", "recency", "order_count", "discount_proxy",
        "recency_tile", "frequency_tile", "discount_tile",
        F.round(score, 4).alias("churn_score"),
        F.when(score >= 2 / 3, "High").when(score >= 1 / 3, "Medium").otherwise("Low").alias("risk_band"),
    )
