"""The smooth log-link trend: recovery of known curves and behaviour on short series."""

from __future__ import annotations

import numpy as np

from tidecast.operators.trend import ThinPlate1D, fit_log_spline


def test_recovers_smooth_exponential_curve():
    rng = np.random.default_rng(7)
    years = np.arange(1900, 1996, dtype=float)
    truth = np.exp(2 + 3 * ((years - 1900) / 95) ** 2)
    y = truth * (1 + 0.02 * rng.standard_normal(len(years)))
    predict, k, edf, status = fit_log_spline(years, y, 6)
    assert status == "ok" and k == 6 and 2 <= edf <= 6
    assert np.max(np.abs(predict(years) / truth - 1)) < 0.05


def test_exact_log_linear_series_is_fitted_exactly():
    years = np.arange(1950, 1980, dtype=float)
    y = np.exp(1.0 + 0.05 * (years - 1950))
    predict, _, _, _ = fit_log_spline(years, y, 6)
    assert np.allclose(predict(years), y, rtol=1e-6)
    # Extrapolating a log-linear trend backwards stays log-linear.
    assert np.isclose(predict(np.array([1900.0]))[0], np.exp(1.0 - 2.5), rtol=1e-4)


def test_short_series_fall_back_without_failing():
    predict, k, _, status = fit_log_spline(np.array([1950.0, 1951.0]), np.array([10.0, 20.0]), 6)
    assert k == 2 and status == "too few years for a smooth"
    assert np.allclose(predict(np.array([1950.0, 1951.0])), [10.0, 20.0], rtol=1e-6)
    predict, _, _, status = fit_log_spline(np.array([1950.0, 1951.0]), np.array([0.0, 0.0]), 6)
    assert status == "no positive values" and predict(np.array([1900.0]))[0] == 0.0


def test_penalty_vanishes_on_linear_functions():
    u = np.linspace(0, 1, 30)
    basis = ThinPlate1D(u, 6)
    s = basis.penalty()
    x = basis.design(u)
    coef_linear = np.linalg.lstsq(x, 3 + 2 * u, rcond=None)[0]
    assert abs(coef_linear @ s @ coef_linear) < 1e-8
    assert np.all(np.linalg.eigvalsh(s) > -1e-9)


def test_trend_never_runs_away_before_the_training_years():
    # Made-up effort that dips and jumps to its peak: wiggly fits of such series explode when continued backwards.
    years = np.arange(1950, 1971, dtype=float)
    values = np.array([19941, 23716, 18310, 22259, 13725, 21637, 21903, 22302, 29291, 27476, 29064, 43153, 43477, 73007,
                       64679, 141125, 119162, 121894, 31273, 111399, 1135820], dtype=float)
    wanted = np.arange(1861, 1971, dtype=float)
    predict, _, _, status = fit_log_spline(years, values, 5, wanted)
    trend = predict(wanted)
    assert status == "ok" and np.isfinite(trend).all()
    assert trend.max() <= 10 * values.max() and trend.min() > 0
