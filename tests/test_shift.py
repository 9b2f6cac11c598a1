"""Shift between old and new readings, by hand and against its reference statement."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck_for
from firedamp.operators.shift import data_shift
from firedamp.plans import profiling
from firedamp.plans.reference_sql import statement

SCHEMA = "batch_id long, reading_id long, sensor_id long, battery double"


def test_distance_and_values_outside(spark):
    old = spark.createDataFrame([(1, 1, 1, 10.0), (1, 1, 1, 10.0), (1, 2, 1, 20.0), (1, 3, 2, 30.0), (1, 4, 2, 40.0), (1, 5, 3, None)], SCHEMA)
    new = spark.createDataFrame([(2, 1, 1, 5.0), (2, 2, 1, 20.0), (2, 3, 1, 21.0), (2, 4, 2, 30.0), (2, 4, 2, 30.0), (2, 5, 2, 40.0), (2, 6, 4, 50.0)], SCHEMA)
    found = {r["sensor_id"]: tuple(r)[1:] for r in data_shift(old, new, ["battery"]).collect()}
    assert found == {1: ("battery", 2, 3, pytest.approx(1 / 3), 2), 2: ("battery", 2, 2, 0.0, 0), 3: ("battery", 0, 0, None, None), 4: ("battery", 0, 1, None, None),
                     None: ("battery", 4, 6, pytest.approx(1 / 6), 2)}
    back = {r["sensor_id"]: r["distance"] for r in data_shift(new, old, ["battery"]).collect()}
    assert back == {k: v[3] for k, v in found.items()}
    assert [tuple(r) for r in data_shift(old.where("false"), new.where("false"), ["battery"]).collect()] == [(None, "battery", 0, 0, None, None)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    ref = duck_for(data_dir).execute(statement("data_shift"))
    cols = [d[0] for d in ref.description]
    df = profiling.data_shift(spark, data_dir)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], ref.fetchall(), cols)
