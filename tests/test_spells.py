"""Balanced series blocks, calibration cycles and range alerts, in one block and in many."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from compare import assert_same_rows
from conftest import duck_for
from firedamp.operators import series, spells
from firedamp.plans import cleaning
from firedamp.plans.reference_sql import statement
from firedamp.sources.readings import READINGS_SCHEMA

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def readings(spark):
    """Two sensors, one of them long, with nulls, repeats, equal times, and one reading from years before."""
    draw = random.Random(8)
    rows, hours = [], 30.0
    for i in range(400):
        sensor = 1 if i % 10 else 2
        hours = draw.choice([0.0, 5.0]) if draw.random() < 0.08 else hours + draw.choice([0.0, 1.5])
        rows.append((i, 1, sensor, None if i % 41 == 5 else DAY + dt.timedelta(hours=i // 2), draw.choice([None, 10.0, 22.0, 25.0, 30.0, 31.0]),
                     draw.choice([60.0, 80.0]), None if i % 37 == 3 else hours, None if i % 37 == 3 else hours / 24, 90.0 if i < 200 else 20.0,
                     None if i % 13 == 1 else 4000.0 + 3 * hours + i, None))
    rows += [rows[17], rows[17], (999, 1, 1, dt.datetime(1999, 1, 1), 22.0, 50.0, 1.0, 1 / 24, 60.0, 1.0, None)]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_one_far_reading_leaves_the_blocks_balanced(readings):
    timed = readings.where("ts is not null")
    tagged = series.blocks(timed, rows_per_block=50)
    sizes = {(r["sensor_id"], r["_blk"]): r["count"] for r in tagged.groupBy("sensor_id", "_blk").count().collect()}
    assert sum(sizes.values()) == timed.count() and [n for (s, _), n in sizes.items() if s == 2] == [sum(n for (s, _), n in sizes.items() if s == 2)]
    long = [n for (s, _), n in sorted(sizes.items()) if s == 1]
    assert len(long) == 8 and max(long) <= 55 and min(long) >= 35
    edges = tagged.where("sensor_id = 1").groupBy("_blk").agg({"ts": "min"}).orderBy("_blk").collect()
    assert [r[1] for r in edges] == sorted(r[1] for r in edges)


def in_order(readings):
    rows = sorted((r for r in readings.collect() if r["ts"]), key=lambda r: (r["sensor_id"], r["ts"], r["reading_id"], r["batch_id"]))
    return {s: [r for r in rows if r["sensor_id"] == s] for s in {r["sensor_id"] for r in rows}}


def plain_cycles(readings):
    for sensor, rows in in_order(readings).items():
        cycles, last = [], None
        for r in rows:
            if r["calibration_hours"] is None:
                continue
            if last is None or r["calibration_hours"] < last:
                cycles.append([])
            cycles[-1].append(r)
            last = r["calibration_hours"]
        for n, c in enumerate(cycles, 1):
            x, y = (np.array([r[k] for r in c if r["gas_ppm"] is not None]) for k in ("calibration_days", "gas_ppm"))
            slope = float(np.polyfit(x, y, 1)[0]) if len(set(x)) > 1 else None
            yield sensor, n, c[0]["ts"], c[-1]["ts"], max(r["calibration_hours"] for r in c), len(c), float(y.mean()) if len(y) else None, slope


def plain_alerts(readings):
    for sensor, rows in in_order(readings).items():
        for name, (low, high) in spells.RECOMMENDED.items():
            found, running = [], False
            values = [(r["ts"], r[name]) for r in rows if r[name] is not None]
            for ts, v in values:
                outside = (low is not None and v < low) or (high is not None and v > high)
                if outside and not running:
                    found.append([])
                if outside:
                    found[-1].append((ts, v))
                running = outside
            for n, a in enumerate(found, 1):
                v = [x for _, x in a]
                yield sensor, name, n, a[0][0], a[-1][0], len(a), min(v), max(v), running and n == len(found)


@pytest.mark.parametrize("rows_per_block", [1_000_000, 50, 3])
def test_spells_equal_a_plain_loop(readings, rows_per_block):
    for operator, plain in ((spells.calibration_cycles, plain_cycles), (spells.range_alerts, plain_alerts)):
        found = operator(readings, rows_per_block=rows_per_block)
        assert_same_rows([tuple(r) for r in found.collect()], list(plain(readings)), found.columns)


def test_a_run_over_three_blocks_is_one_alert(readings):
    low = [r for r in spells.range_alerts(readings, {"battery": (50.0, None)}, rows_per_block=50).collect() if r["sensor_id"] == 1]
    assert len(low) == 1 and low[0]["readings"] > 150 and low[0]["is_open"]


@pytest.mark.parametrize("job", ["calibration_cycles", "range_alerts"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_reference(spark, small_dir, odd_dir, job, which):
    data_dir = small_dir if which == "small" else odd_dir
    ref = duck_for(data_dir).execute(statement(job))
    cols = [d[0] for d in ref.description]
    df = getattr(cleaning, job)(spark, data_dir)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], ref.fetchall(), cols)
