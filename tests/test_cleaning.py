"""Cleaning and series jobs against their reference statements, plus rule vectors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from firedamp.operators import quality, series
from firedamp.plans import cleaning
from firedamp.sources.readings import READINGS_SCHEMA

JOBS = [
    "outliers_zscore", "sensor_outliers_zscore", "outlier_summary", "outliers_iqr", "correct_mean",
    "correct_median", "correct_trim", "correct_winsorize", "impute_mean", "impute_median", "impute_ffill",
    "impute_bfill", "imputation_report", "outlier_union", "exclude_outliers", "historical_trend",
    "recent_trend", "latest_reading",
]


def _series(spark, values, sensor=1, start=dt.datetime(2024, 1, 1)):
    rows = []
    for i, v in enumerate(values):
        rows.append((i + 1, 1, sensor, start + dt.timedelta(hours=i), None if v is None else float(v),
                     50.0, 10.0, 10.0 / 24, 50.0, 100.0, None))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_one_spike_corrections(spark):
    df = _series(spark, list(range(1, 20)) + [1000])
    expect = {"mean": 59.5, "median": 10.5, "trim": 29.5, "winsorize": 68.05}
    for method, value in expect.items():
        out = quality.correct_outliers(df, method, columns=["temperature"])
        got = {r["reading_id"]: r["temperature"] for r in out.collect()}
        assert got[20] == pytest.approx(value)
        assert all(got[i] == i for i in range(1, 20))


def test_null_does_not_stop_flagging(spark):
    df = _series(spark, list(range(1, 20)) + [1000, None])
    flags = quality.outliers_zscore(df, columns=["temperature"]).collect()
    assert [r["reading_id"] for r in flags] == [20]


def test_constant_column_flags_nothing(spark):
    df = _series(spark, [5, 5, 5])
    assert quality.outliers_zscore(df, columns=["temperature"]).count() == 0


def test_fills_and_median(spark):
    df = _series(spark, [None, 1, None, 4, None])
    ff = {r["reading_id"]: r["temperature"] for r in quality.impute(df, "ffill", ["temperature"]).collect()}
    bf = {r["reading_id"]: r["temperature"] for r in quality.impute(df, "bfill", ["temperature"]).collect()}
    med = {r["reading_id"]: r["temperature"] for r in quality.impute(df, "median", ["temperature"]).collect()}
    assert [ff[i] for i in range(1, 6)] == [None, 1, 1, 4, 4]
    assert [bf[i] for i in range(1, 6)] == [1, 1, 4, 4, None]
    assert med[1] == 2.5


def test_fill_crosses_block_edges(spark):
    # small blocks force each series across many block edges
    vals = [None if i % 7 else i for i in range(200)]
    df = _series(spark, vals)
    ff = {r["reading_id"]: r["temperature"] for r in series.fill_forward(df, ["temperature"], rows_per_block=9).collect()}
    bf = {r["reading_id"]: r["temperature"] for r in series.fill_backward(df, ["temperature"], rows_per_block=9).collect()}
    last = None
    for i, v in enumerate(vals):
        last = v if v is not None else last
        assert ff[i + 1] == last
    nxt = None
    for i in range(len(vals) - 1, -1, -1):
        nxt = vals[i] if vals[i] is not None else nxt
        assert bf[i + 1] == nxt


def test_trend_across_block_edges(spark):
    rng = __import__("random").Random(5)
    vals = [None if rng.random() < 0.15 else rng.uniform(0, 100) for _ in range(300)]
    df = _series(spark, vals).withColumn("gas_ppm", F.col("temperature"))
    got = series.historical_trend(df, rows_per_block=13).collect()[0]["trend"]
    diffs = [b - a for a, b in zip(vals, vals[1:]) if a is not None and b is not None]
    assert got == pytest.approx(sum(diffs) / len(diffs))


def test_trend_guard(spark):
    short = series.historical_trend(_series(spark, list(range(1, 25)))).collect()[0]
    longer = series.historical_trend(_series(spark, list(range(1, 26)))).collect()[0]
    assert short["trend"] == 0 and longer["trend"] == pytest.approx(0.0)
    df = _series(spark, list(range(1, 26)))
    df = df.withColumn("gas_ppm", F.col("temperature"))
    assert series.historical_trend(df).collect()[0]["trend"] == pytest.approx(1.0)
    assert series.recent_trend(df).collect()[0]["trend"] == pytest.approx(1.0)


def test_unknown_method_raises(spark):
    df = _series(spark, [1, 2, 3])
    with pytest.raises(ValueError):
        quality.correct_outliers(df, "bogus")
    with pytest.raises(ValueError):
        quality.impute(df, "bogus")


def test_audit_agrees_with_correction(spark, small_dir):
    rd = cleaning.readings(spark, small_dir)
    for method in ("mean", "median", "trim", "winsorize"):
        audit = cleaning.correction_audit(spark, small_dir, method, dt.datetime(2024, 4, 1))
        flags = cleaning.outliers_zscore(spark, small_dir)
        assert audit.count() == flags.count()
        corrected = quality.correct_outliers(rd, method)
        for r in audit.limit(20).collect():
            row = corrected.where(
                (F.col("reading_id") == r["reading_id"]) & (F.col("batch_id") == r["batch_id"])
            ).select(r["column_name"]).first()
            assert row[0] == pytest.approx(r["corrected"])


@pytest.mark.parametrize("fill", [series.fill_forward, series.fill_backward])
def test_cutting_a_long_series_does_not_shuffle_all_rows_again(spark, fill):
    rows = _series(spark, [1.0, *[None, 2.0, None] * 13, 1.0])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast by themselves
    try:
        plan = series.blocks(rows, rows_per_block=9)._jdf.queryExecution().executedPlan().toString()
        filled = fill(rows, ["temperature"], rows_per_block=9)
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
        assert filled.where("temperature is null").count() == 0 and filled.count() == 41
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
