"""Model-backed answers and forecasts recomputed row by row in plain Python."""

from __future__ import annotations

import math
import os

import pytest
from firedamp.plans import cleaning, forecasting, modeling


def _linear_ppm(facts, t, h, c, b):
    out = facts["intercept"]
    for name, x, coef in zip(("temperature", "humidity", "calibration_hours", "battery"), (t, h, c, b),
                             facts["coefficients"]):
        m, s = facts["means"][name], facts["stds"][name]
        out += coef * ((x - m) / s if s > 0 else x - m)
    return out


def test_forecast_linear_recomputed(spark, small_dir):
    data_dir = os.path.join(os.path.dirname(small_dir), "sf0.01")
    facts = modeling.current_model(spark, data_dir, "linear").facts
    trend = {r["sensor_id"]: r["trend"] for r in cleaning.historical_trend(spark, data_dir).collect()}
    rows = forecasting.forecast_linear(spark, data_dir).collect()
    assert rows
    for r in rows:
        p = _linear_ppm(facts, r["temperature"], r["humidity"], r["calibration_hours"], r["battery"])
        hour = r["step_ts"].hour
        f = 0.95 if hour <= 6 else 1.0
        tr = trend.get(r["sensor_id"]) or 0.0
        want = round(min(3.73, max(0.01, (p * f + tr * r["step"]) / 10000)), 5)
        assert r["gas_percent"] == pytest.approx(want, abs=1e-5)
        assert 0 <= r["reliability"] <= 100


def test_seasonal_forecast_bounds_and_decay(spark, small_dir):
    rows = forecasting.forecast_seasonal(spark, os.path.join(os.path.dirname(small_dir), "sf0.01")).collect()
    assert rows
    for r in rows:
        assert r["lower"] <= r["upper"]
        assert 0.01 <= r["gas_percent"] <= 1.5
        assert 0 <= r["reliability"] <= 100
        assert not math.isnan(r["gas_percent"])
