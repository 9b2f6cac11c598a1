"""Trees fitted from sums over cells, on data the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from firedamp.operators import models, trees
from firedamp.sources.readings import READINGS_SCHEMA


def _readings(spark, n=400):
    """Readings whose gas steps up with temperature and falls with battery, made up for the tests; some come twice."""
    draw = np.random.default_rng(5)
    rows = []
    for i in range(n):
        t, h, c, b = (float(v) for v in draw.uniform([10, 60, 0, 10], [40, 95, 700, 100]))
        rows.append((i, 1, 1, None, t, h, c, c / 24, b, 3000.0 + 900 * (t > 25) - 300 * (b > 50) + float(draw.normal(0, 20)), None))
    return spark.createDataFrame(rows + rows[:40], READINGS_SCHEMA)


def _nodes(model):
    return [tree.toDebugString.split("\n", 1)[1] for tree in model.trees]


def test_fits_take_few_jobs_and_do_not_depend_on_where_rows_are(spark, monkeypatch):
    monkeypatch.setitem(models.BOOSTED, "rounds", 10)
    monkeypatch.setitem(models.FOREST, "trees", 4)
    rd = _readings(spark)
    for fit, name in ((models.fit_boosted, "boosted"), (models.fit_forest, "forest")):
        spark.sparkContext.setJobGroup(f"fit {name}", name)
        try:
            facts, model = fit(rd.repartition(3))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit {name}"))
        assert 0 < jobs <= 40, "a boosting round is one job, and a forest one job in all, beside preparing rows and saving"
        again = fit(rd.repartition(7))[1]
        assert _nodes(again) == _nodes(model) and facts["train_rows"] > 0


def test_a_tree_cuts_where_the_squared_error_falls_most():
    draw = np.random.default_rng(1)
    cells = np.unique(draw.integers(0, trees.CELLS, 500)).astype(np.int32)
    label = draw.normal(0, 1, len(cells)) + 3.0 * (cells >> 10 & 31 > 11)
    sums = np.stack([np.ones(len(cells)), label, label**2])
    cuts = [[float(k) for k in range(31)]] * 4
    nodes = trees.grow(cells, sums, cuts, 2, 3)
    assert [n[0] for n in nodes] == list(range(len(nodes))) and len(nodes) == 7

    def best(rows):
        found = []
        for f in range(4):
            b = cells[rows] >> 5 * (3 - f) & 31
            for k in range(31):
                low, high = label[rows][b <= k], label[rows][b > k]
                if min(len(low), len(high)) >= 3:
                    found.append((label[rows].var() - (len(low) * low.var() + len(high) * high.var()) / len(rows), f, k))
        return max(found)

    rows = np.arange(len(cells))
    gain, f, k = best(rows)
    assert nodes[0][5] == pytest.approx(gain) and nodes[0][8] == (f, [float(k)], -1) and nodes[0][1] == pytest.approx(label.mean())
    below = rows[(cells >> 5 * (3 - f) & 31) <= k]
    gain, f, k = best(below)
    assert nodes[1][5] == pytest.approx(gain) and nodes[1][8] == (f, [float(k)], -1) and nodes[1][4] == len(below)

    made = np.zeros(trees.CELLS)
    trees.add_tree(made, nodes, cuts, 0.5)
    for cell in cells[:50]:
        i = 0
        while nodes[i][6] > 0:
            g, limit, _ = nodes[i][8]
            i = nodes[i][6 if (cell >> 5 * (3 - g) & 31) <= limit[0] else 7]
        assert made[cell] == pytest.approx(0.5 * nodes[i][1])


def test_few_values_are_cut_between_each_two(spark):
    rd = _readings(spark).withColumn("battery", F.when(F.col("reading_id") == 7, 5.0).otherwise(F.col("reading_id") % 3 * 10.0 + 10.0))
    cuts = trees.cut_points(rd)
    assert cuts[models.PREDICTORS.index("battery")] == [7.5, 15.0, 25.0]
    assert len(cuts[models.PREDICTORS.index("temperature")]) == 31


@pytest.mark.parametrize("rows", [50, 400_000])
def test_both_ways_to_grow_give_the_same_tree(rows):
    draw = np.random.default_rng(3)
    cell = np.sort(draw.integers(0, trees.CELLS, rows))
    label = (cell >> 15) * 3.0 + (cell & 31) + draw.normal(0, 5, rows)
    cells, begins = np.unique(cell, return_index=True)
    sums = np.stack([np.add.reduceat(v, begins) for v in (np.ones(rows), label, label**2)])
    cuts = [[k + 0.5 for k in range(trees.BINS - 1)]] * 4
    one, other = (way(cells, sums, cuts, 6, 3) for way in (trees.grow, trees.grow_in_grid))
    assert [(n[0], *n[6:]) for n in one] == [(n[0], *n[6:]) for n in other] and len(one) > 5
    for a, b in zip(one, other, strict=True):
        assert [*a[1:3], *a[3], *a[4:6]] == pytest.approx([*b[1:3], *b[3], *b[4:6]])


def test_rows_without_a_prediction_are_left_out_of_the_errors(spark):
    scored = spark.createDataFrame([(10000.0, 20000.0), (30000.0, 30000.0), (90000.0, None)], "gas_ppm double, _pred double")
    assert models._test_metrics(scored) == pytest.approx({"test_rows": 2, "mse": 0.5, "rmse": 0.5**0.5, "mae": 0.5, "r2": 0.5})
