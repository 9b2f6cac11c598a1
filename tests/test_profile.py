"""Profiling jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest
from firedamp.plans import profiling

JOBS = [
    "load_readings", "battery_impact", "sensor_battery_impact", "temperature_impact", "basic_stats",
    "sensor_basic_stats", "missing_counts", "battery_gas_pairs", "battery_gas_ranges", "training_envelope",
    "correlation_matrix", "correlation_strength", "correlation_importance", "sensor_correlations",
    "degradation_profile", "degradation_trend", "sensor_degradation_trend",
]


def test_approx_quartiles_within_rank_bound(spark, small_dir):
    exact = {r["column_name"]: r for r in profiling.basic_stats(spark, small_dir).collect()}
    approx = {r["column_name"]: r for r in profiling.approx_basic_stats(spark, small_dir).collect()}
    values = {}
    rd = profiling.readings(spark, small_dir)
    for c in exact:
        values[c] = sorted(v[0] for v in rd.select(c).where(f"{c} is not null").collect())
    for c, row in approx.items():
        vs = values[c]
        n = len(vs)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = row[name]
            ranks = [i for i, x in enumerate(vs) if x == v]
            assert ranks, f"{c} {name} {v} not a column value"
            assert min(abs(r - q * (n - 1)) for r in ranks) <= 0.001 * n + 1
        assert row["count"] == exact[c]["count"]
        assert row["mean"] == pytest.approx(exact[c]["mean"])


def _rows(spark, temps, batteries=None, gas=None, cal=None):
    """Readings with chosen values, made up for the edge cases below."""
    import datetime as dt

    from firedamp.sources.readings import READINGS_SCHEMA

    out = []
    for i, t in enumerate(temps):
        b = batteries[i] if batteries else 50.0
        g = gas[i] if gas else 4000.0 + 10 * i
        c = cal[i] if cal else 24.0 * (i % 3)
        out.append((i, 1, 7, dt.datetime(2024, 1, 1, i % 24), t, 70.0, c, c / 24, b, g, None))
    return spark.createDataFrame(out, READINGS_SCHEMA)


def test_constant_and_missing_temperature(spark):
    from firedamp.operators import profile

    const = profile.temperature_impact(_rows(spark, [5.0, 5.0, 5.0])).collect()
    assert len(const) == 1 and const[0]["label"] == "5.0-5.0°C" and const[0]["gas_count"] == 3
    assert const[0]["temperature_gas_r"] is None and const[0]["strength"] is None
    assert profile.temperature_impact(_rows(spark, [None, None])).count() == 0
    zero = profile.temperature_impact(_rows(spark, [0.0, -0.0, 10.0])).orderBy("band_index").collect()
    assert zero[0]["label"] == "0.0-2.0°C" and len(zero) == 5


def test_battery_bands_always_five(spark):
    from firedamp.operators import profile

    rows = profile.battery_impact(_rows(spark, [20.0, 21.0], batteries=[None, 101.0])).collect()
    assert [r["gas_count"] for r in rows] == [0, 0, 0, 0, 0]
    assert all(r["gas_mean"] is None for r in rows)


def test_degradation_line_needs_two_days(spark):
    from firedamp.operators import profile

    one_day = profile.degradation_trend(_rows(spark, [1.0, 2.0, 3.0], cal=[24.0, 24.0, 24.0])).collect()
    assert len(one_day) == 1 and one_day[0]["slope"] is None and one_day[0]["trend_value"] is None
    line = profile.degradation_trend(_rows(spark, [1.0, 2.0, 3.0], gas=[10.0, 20.0, 30.0],
                                           cal=[0.0, 24.0, 48.0])).collect()
    assert line[0]["slope"] == pytest.approx(10.0) and line[0]["intercept"] == pytest.approx(10.0)
