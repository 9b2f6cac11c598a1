"""Sensor offsets against one least-squares fit with a column per sensor."""

from __future__ import annotations

import numpy as np
import pytest

from firedamp.operators.offsets import sensor_offsets
from firedamp.plans.profiling import readings
from firedamp.schema import PREDICTORS


@pytest.mark.parametrize("which", ["small", "odd"])
def test_offsets_equal_a_full_least_squares_fit(spark, small_dir, odd_dir, which):
    table = readings(spark, small_dir if which == "small" else odd_dir)
    rows = table.dropna(subset=[*PREDICTORS, "gas_ppm"]).select("sensor_id", *PREDICTORS, "gas_ppm").toPandas()
    sensors, at = np.unique(rows["sensor_id"], return_inverse=True)
    values = rows[PREDICTORS].to_numpy()
    design = np.hstack([np.eye(len(sensors))[at], (values - values.mean(axis=0)) / values.std(axis=0)])
    gas = rows["gas_ppm"].to_numpy()
    found, *_ = np.linalg.lstsq(design, gas, rcond=None)
    constant, left = found[: len(sensors)], gas - design @ found
    got = {r["sensor_id"]: r for r in sensor_offsets(table).collect()}
    assert sorted(got) == sensors.tolist()
    for i, s in enumerate(sensors.tolist()):
        mine = at == i
        assert got[s]["readings"] == mine.sum()
        assert got[s]["offset_ppm"] == pytest.approx(constant[i] - constant[at].mean(), abs=1e-4)
        assert got[s]["error_ppm"] == (pytest.approx(np.sqrt((left[mine] ** 2).mean()), abs=1e-3) if mine.sum() > 1 else None)
    assert sum(r["readings"] * r["offset_ppm"] for r in got.values()) == pytest.approx(0, abs=1e-2)


def test_offsets_without_unique_effects(spark, small_dir):
    table = readings(spark, small_dir)
    rows = sensor_offsets(table.withColumn("battery", table["humidity"] * 2)).collect()
    assert rows and all(r["offset_ppm"] is None and (r["error_ppm"] is None) == (r["readings"] == 1) for r in rows)
    assert sensor_offsets(table.where("false")).isEmpty()
