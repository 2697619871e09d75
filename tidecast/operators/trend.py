"""Smooth log-link trends fitted per series: a penalized thin-plate regression spline.

The model is ``y ~ s(Year)`` with a Gaussian error and a log link, the
smoothing penalty chosen by generalized cross-validation. Each (policy,
region) series is one group of ``groupBy(...).applyInPandas``: Spark has
already reduced the facts to at most one row per year, so a group holds at
most a few hundred rows whatever the size of the input, and the fits of all
regions and policies run as parallel tasks of one job.

Basis (one dimension, second-order penalty): the radial function
``r**3 / 12`` centred on every training year, truncated to the ``k``
eigenvectors of largest eigenvalue magnitude, constrained orthogonal to the
linear null space, plus the constant and linear terms. The penalty is the
spline's integrated squared second derivative in that basis.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.masks import broadcast_if_bounded

# The grouped fit ships to the Python workers by value, so executors need
# numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIT_SCHEMA = (
    "policy string, region_key string, Year int, pred double, k int, edf double, n_fit int, status string"
)

# Log-spaced grid of relative smoothing parameters searched by GCV.
LAMBDA_GRID = np.logspace(-9, 9, 73)


def _eta(r: np.ndarray) -> np.ndarray:
    return np.abs(r) ** 3 / 12.0


class ThinPlate1D:
    """Rank-``k`` thin-plate regression spline basis over the training points ``u``."""

    def __init__(self, u: np.ndarray, k: int):
        self.u = u
        e = _eta(u[:, None] - u[None, :])
        vals, vecs = np.linalg.eigh(e)
        order = np.argsort(-np.abs(vals))[:k]
        self.uk = vecs[:, order]
        self.dk = vals[order]
        t = np.column_stack([np.ones_like(u), u])
        q, _ = np.linalg.qr(self.uk.T @ t, mode="complete")
        self.z = q[:, 2:]
        self.penalty_w = self.z.T @ (self.dk[:, None] * self.z)

    def design(self, x: np.ndarray) -> np.ndarray:
        wiggly = _eta(x[:, None] - self.u[None, :]) @ self.uk @ self.z
        return np.column_stack([wiggly, np.ones_like(x), x])

    def penalty(self) -> np.ndarray:
        p = self.penalty_w.shape[0]
        s = np.zeros((p + 2, p + 2))
        s[:p, :p] = (self.penalty_w + self.penalty_w.T) / 2
        return s


def _pirls(x: np.ndarray, y: np.ndarray, s: np.ndarray, lam: float, beta0: np.ndarray | None,
           max_iter: int = 200, tol: float = 1e-10):
    """Penalized iteratively re-weighted least squares for a Gaussian log-link model.

    Starts from ``beta0`` when given (a fit at a larger penalty), else from
    the log of the data; every step is halved until the penalized deviance
    does not grow. Returns (coefficients, deviance, effective degrees of
    freedom), the deviance infinite when no finite fit was reached.
    """

    def pen_dev_of(b):
        mu_b = np.exp(np.clip(x @ b, -700, 700))
        return float(np.sum((y - mu_b) ** 2) + lam * b @ s @ b)

    if beta0 is None:
        mu = np.maximum(y, max(float(np.mean(y)), 1e-300) * 0.05)
        eta = np.log(mu)
        beta, pen_dev_old = None, np.inf
    else:
        beta = beta0
        eta = np.clip(x @ beta, -700, 700)
        mu = np.exp(eta)
        pen_dev_old = pen_dev_of(beta)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            w = mu * mu
            z = eta + (y - mu) / mu
            xtw = x.T * w
            a = xtw @ x + lam * s
            try:
                new_beta = np.linalg.solve(a, xtw @ z)
            except np.linalg.LinAlgError:
                new_beta = np.linalg.lstsq(a, xtw @ z, rcond=None)[0]
            if not np.all(np.isfinite(new_beta)):
                break
            step = 1.0
            while True:
                cand = new_beta if beta is None else beta + step * (new_beta - beta)
                pen_dev = pen_dev_of(cand)
                if beta is None or (np.isfinite(pen_dev) and pen_dev <= pen_dev_old * (1 + 1e-12)):
                    break
                step /= 2
                if step < 1e-8:
                    cand, pen_dev = beta, pen_dev_old
                    break
            converged = abs(pen_dev_old - pen_dev) <= tol * (abs(pen_dev) + 1e-300)
            beta = cand
            eta = np.clip(x @ beta, -700, 700)
            mu = np.exp(eta)
            pen_dev_old = pen_dev
            if converged:
                break
        if beta is None:
            return None, np.inf, float(x.shape[1])
        dev = float(np.sum((y - mu) ** 2))
        w = mu * mu
        xtw = x.T * w
        a = xtw @ x + lam * s
        try:
            edf = float(np.trace(np.linalg.solve(a, xtw @ x)))
        except np.linalg.LinAlgError:
            edf = float(x.shape[1])
    if not np.isfinite(dev) or not np.isfinite(edf):
        return beta, np.inf, float(x.shape[1])
    return beta, dev, edf


# The smallest trend value, so that ratios to it stay finite.
LEAST_TREND = float(np.finfo(float).eps)

# A trend leads up to the largest value of its series; one that passes it many times over has run away.
RUNAWAY = 10.0


def _trend(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return np.maximum(np.exp(np.clip(x @ beta, -700, 700)), LEAST_TREND)


def fit_log_spline(years: np.ndarray, y: np.ndarray, k: int, wanted: np.ndarray | None = None):
    """Fit the smooth log-link trend; returns (predict function, k used, edf, status).

    Far outside the training years a wiggly fit can grow without bound on the
    log scale. Only smoothing levels whose trend over the ``wanted`` years stays
    below ``RUNAWAY`` times the largest training value are considered; if none
    does, the trend is missing and the status is ``diverged``.
    """
    n = len(years)
    lo, hi = float(years.min()), float(years.max())
    span = hi - lo if hi > lo else 1.0

    def scale(v):
        return (np.asarray(v, dtype=float) - lo) / span

    if not np.any(y > 0):
        return (lambda v: np.zeros(len(v))), 0, 0.0, "no positive values"
    u = scale(years)
    k_used = min(k, n)
    if k_used < 3:
        x = np.ones((n, 1)) if k_used < 2 else np.column_stack([np.ones(n), u])
        beta, _, edf = _pirls(x, y, np.zeros((x.shape[1], x.shape[1])), 0.0, None)
        cols = x.shape[1]

        def predict(v, beta=beta, cols=cols):
            uv = scale(v)
            xv = np.ones((len(uv), 1)) if cols == 1 else np.column_stack([np.ones(len(uv)), uv])
            return _trend(xv, beta)

        return predict, k_used, edf, "too few years for a smooth"
    basis = ThinPlate1D(u, k_used)
    x = basis.design(u)
    s = basis.penalty()
    xtx_scale = np.trace(x.T @ x) / max(np.trace(s), 1e-300)
    best = None
    beta = None
    diverged = False
    ahead = basis.design(scale(years if wanted is None else wanted))
    # From the most to the least penalized: each fit starts from the smoother one before it.
    for rel in LAMBDA_GRID[::-1]:
        lam = rel * xtx_scale
        beta_l, dev, edf = _pirls(x, y, s, lam, beta)
        if beta_l is None or not np.isfinite(dev):
            continue
        beta = beta_l
        if _trend(ahead, beta).max() > RUNAWAY * y.max():
            diverged = True
            continue
        denom = n - edf
        gcv = n * dev / denom**2 if denom > 1e-8 else np.inf
        if best is None or gcv < best[0]:
            best = (gcv, beta.copy(), edf)
    if best is None:
        return (lambda v: np.full(len(v), np.nan)), k_used, 0.0, "diverged" if diverged else "fit failed"
    _, beta_best, edf_best = best

    def predict(v, beta=beta_best):
        return _trend(basis.design(scale(v)), beta)

    return predict, k_used, edf_best, "ok"


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("Year")
    policy, region = pdf["policy"].iloc[0], pdf["region_key"].iloc[0]
    first, last = int(pdf["predict_from"].iloc[0]), int(pdf["peak_year"].iloc[0])
    years = pdf["Year"].to_numpy(dtype=float)
    y = pdf["value"].to_numpy(dtype=float)
    keep = np.isfinite(y)
    years, y = years[keep], y[keep]
    out_years = np.arange(first, last + 1)
    if len(years) == 0:
        pred, k_used, edf, status = np.full(len(out_years), np.nan), 0, 0.0, "no training years"
    else:
        predict, k_used, edf, status = fit_log_spline(years, y, int(pdf["k"].iloc[0]), out_years)
        pred = predict(out_years.astype(float))
    return pd.DataFrame({
        "policy": policy, "region_key": region, "Year": out_years.astype("int32"),
        "pred": pred.astype(float), "k": np.int32(k_used), "edf": float(edf),
        "n_fit": np.int32(len(years)), "status": status,
    })


def fit_trends(training: DataFrame, peaks: DataFrame, k_by_region: DataFrame, default_k: int = 6,
               predict_from: int = 1861, key: str = "region_key") -> DataFrame:
    """Fit every (policy, region) series of ``training`` and predict from ``predict_from``
    to the region's peak year.

    ``training`` holds (policy, key, Year, value); ``peaks`` (key, peak_year);
    ``k_by_region`` (key, k) overrides the basis size ``default_k``.
    """
    rows = (
        training.join(peaks.select(key, "peak_year"), key)
        .join(broadcast_if_bounded(k_by_region.select(key, "k")), key, "left")
        .select(
            "policy", F.col(key).alias("region_key"), "Year", F.col("value").cast("double").alias("value"),
            "peak_year", F.coalesce(F.col("k"), F.lit(default_k)).cast("int").alias("k"),
            F.lit(predict_from).alias("predict_from"),
        )
    )
    # The training rows are few, so adaptive execution would pack every group
    # into one task; the fits cost time per group, not per byte. One partition
    # per (policy, region), up to the parallelism of the cluster, spreads them
    # over the cores. The grouping reuses this partitioning, no second shuffle.
    n_groups = training.select("policy", key).distinct().count()
    parts = max(1, min(n_groups, training.sparkSession.sparkContext.defaultParallelism))
    fitted = (
        rows.repartition(parts, "policy", "region_key")
        .groupBy("policy", "region_key")
        .applyInPandas(_fit_group, FIT_SCHEMA)
    )
    return fitted.withColumnRenamed("region_key", key) if key != "region_key" else fitted
