"""Model, evaluation and comparison invariants on data the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from firedamp.operators import features, models, seasonal
from firedamp.operators.store import ModelStore
from firedamp.plans import modeling
from firedamp.sources.readings import READINGS_SCHEMA


def test_holdout_share_and_stability(spark, small_dir):
    import os
    d = os.path.join(os.path.dirname(small_dir), "sf0.01")
    df = modeling.holdout_split(spark, d)
    ids = df.select("reading_id", "split").distinct()
    share = ids.where("split = 'test'").count() / ids.count()
    assert abs(share - 0.2) <= 0.01
    again = features.holdout_split(df.drop("split").repartition(7))
    assert again.where("split = 'test'").count() == df.where("split = 'test'").count()
    assert ids.groupBy("reading_id").count().where("count > 1").count() == 0


def _synthetic(spark, n=600, seed=3, hourly=False):
    """Readings with a planted linear signal and a daily cycle, made up for the tests."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        ts = start + dt.timedelta(hours=i) if hourly else start + dt.timedelta(minutes=37 * i)
        t, h, c, b = rng.uniform(10, 40), rng.uniform(60, 95), rng.uniform(0, 700), rng.uniform(10, 100)
        cycle = 1 + 0.2 * math.sin(2 * math.pi * ts.hour / 24)
        gas = (1500 + 60 * t + 10 * h + 2 * c - 15 * b) * cycle + rng.gauss(0, 50)
        rows.append((1000 + i, 1, 1 + i % 5, ts, t, h, c, c / 24, b, gas, None))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_linear_matches_least_squares(spark):
    rd = _synthetic(spark)
    facts, _ = models.fit_linear(rd)
    cleaned, _ = features.prepare_training(rd)
    pdf = models.split_rows(cleaned, models.PREDICTORS + ["gas_ppm"]).toPandas()
    X = pdf[models.PREDICTORS].to_numpy()
    means, stds = X.mean(axis=0), X.std(axis=0)
    train = pdf["split"] == "train"
    Z = (X[train] - means) / stds
    A = np.column_stack([np.ones(len(Z)), Z])
    coef, *_ = np.linalg.lstsq(A, pdf.loc[train, "gas_ppm"].to_numpy(), rcond=None)
    assert facts["intercept"] == pytest.approx(coef[0], rel=1e-8)
    assert facts["coefficients"] == pytest.approx(list(coef[1:]), rel=1e-6)
    assert facts["train_rows"] + facts["test_rows"] + facts["dropped_rows"] == rd.count()


def test_store_round_trip_and_forest_laws(spark):
    rd = _synthetic(spark, n=500)
    store = ModelStore(spark, tempfile.mkdtemp(prefix="firedamp-store-"))
    lin = models.train(store, "linear", rd)
    forest = models.train(store, "forest", rd)
    again = models.load(store, "linear")
    test = models.test_rows(rd)
    a = {r["reading_id"]: r["_pred"] for r in models.predict(lin, test).collect()}
    b = {r["reading_id"]: r["_pred"] for r in models.predict(again, test).collect()}
    assert a == b
    loaded = models.load(store, "forest")
    own = {r["reading_id"]: r["_pred"] for r in models.predict(loaded, test).collect()}
    spread = models.forest_spread(loaded, store, test).collect()
    for r in spread:
        assert r["_pred"] == pytest.approx(own[r["reading_id"]], rel=1e-9)
        assert r["_tree_sd"] >= 0
    imp = models.tree_importances(loaded, store).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert all(0 <= r["importance"] <= 1 for r in imp)
    mse_model = forest.facts["metrics"]["mse"]
    actual = test.select((F.col("gas_ppm") / 10000).alias("a")).toPandas()["a"]
    train_mean = models.split_rows(rd, models.PREDICTORS + ["gas_ppm"]).where("split = 'train'").agg(
        F.avg("gas_ppm")).first()[0] / 10000
    assert mse_model < float(((actual - train_mean) ** 2).mean())


def test_seasonal_recovers_planted_cycle(spark):
    rd = _synthetic(spark, n=24 * 40, hourly=True)
    params = seasonal.fit(rd.select("ts", *models.PREDICTORS, "gas_ppm"))
    scored = seasonal.add_prediction(rd, "ts", params, "_p").toPandas()
    resid = scored["gas_ppm"] - scored["_p"]
    r2 = 1 - (resid ** 2).sum() / ((scored["gas_ppm"] - scored["gas_ppm"].mean()) ** 2).sum()
    assert r2 > 0.95
    assert params.sigma < 150


def test_seasonal_interval_covers_slope_changes_to_come(spark):
    """Futures drawn from the model's own assumptions stay within the interval about as often as it says."""
    changes = [0.4, -0.2, 0.1, 0.0, -0.3] * 5
    p = seasonal.SeasonalParams(t0_us=0, span_us=100 * 86_400_000_000, y_scale=1000.0, changepoints=[0.8 * j / 25 for j in range(1, 26)],
                                means=dict.fromkeys(models.PREDICTORS, 0.0), stds=dict.fromkeys(models.PREDICTORS, 1.0),
                                trend_coef=[1.0, 0.5, *changes], mult_coef=[0.0] * 38, sigma=20.0)
    days = [50, 100, 110, 150, 200]
    rows = [(dt.datetime(1970, 1, 1) + dt.timedelta(days=d), 0.0, 0.0, 0.0, 0.0) for d in days]
    frame = spark.createDataFrame(rows, "ts timestamp_ntz, temperature double, humidity double, calibration_hours double, battery double")
    half = [r["half"] for r in seasonal.add_prediction(frame, "ts", p, half_out="half").orderBy("ts").collect()]
    assert half[0] == half[1] == pytest.approx(1.96 * 20, rel=1e-4) and half[1] < half[2] < half[3] < half[4]

    draw = np.random.default_rng(9)
    for ahead, width in ((0.5, half[3]), (1.0, half[4])):
        off = []
        for n in draw.poisson(len(changes) * ahead, 20_000):
            off.append(1000 * (draw.laplace(0, 0.2, n) * draw.uniform(0, ahead, n)).sum() + draw.normal(0, 20))
        assert 0.93 < np.mean(np.abs(off) <= width) < 0.97


def test_boosted_beats_the_mean_on_held_out_rows(spark, monkeypatch):
    assert models.BOOSTED["rounds"] == 200 and models.BOOSTED["learning_rate"] == 0.01
    monkeypatch.setitem(models.BOOSTED, "rounds", 25)
    rd = _synthetic(spark, n=500, seed=11)
    store = ModelStore(spark, tempfile.mkdtemp(prefix="firedamp-store-"))
    boosted = models.train(store, "boosted", rd)
    test = models.test_rows(rd)
    actual = test.select((F.col("gas_ppm") / 10000).alias("a")).toPandas()["a"]
    train_mean = models.split_rows(rd, models.PREDICTORS + ["gas_ppm"]).where("split = 'train'").agg(
        F.avg("gas_ppm")).first()[0] / 10000
    assert boosted.facts["metrics"]["mse"] < float(((actual - train_mean) ** 2).mean())
    assert models.load(store, "boosted").facts["start"] == boosted.facts["start"]
    imp = models.tree_importances(boosted, store).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    train = models.assemble(models.split_rows(rd, models.PREDICTORS + ["gas_ppm"]).where("split = 'train'"))
    above = train.select(F.col("_features").alias("features"), (F.col("gas_ppm") - boosted.facts["start"]).alias("label"))
    errors = boosted.mllib.evaluateEachIteration(above, "squared")
    assert len(errors) == 25 and set(boosted.mllib.treeWeights) == {0.01}
    assert all(b <= a * (1 + 1e-9) for a, b in zip(errors, errors[1:]))  # more rounds never hurt training fit
