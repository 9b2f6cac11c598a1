"""Hand-worked cases for request bodies, padded dates and edge values."""

import pytest
from pyspark.sql import functions as F

from firedamp.functions.stats import pearson
from firedamp.operators.profile import _edge_label
from firedamp.sources.readings import parse_ts
from firedamp.sources.requests import validate_requests

GOOD = '{"temperatura": 20.5, "humedad": 60, "tiempo_calibracion": 12, "nivel_bateria": 90}'


@pytest.mark.parametrize(("body", "missing"), [
    (GOOD, None), (f"  {GOOD}\n", None), (f"{GOOD} text", "body"), (f"{GOOD} {{}}", "body"), (f"{GOOD}, 1", "body"), (f'{GOOD}, "c": 1', "body"),
    ("[1]", "body"), ("", "body"), (None, "body"), (GOOD.replace("humedad", "otro"), "humedad"), (GOOD.replace("60", '"60"'), "humedad"),
])
def test_request_bodies(spark, body, missing):
    raw = spark.createDataFrame([(1, None, None, "predict", "linear", body)],
                                "request_id long, received_at timestamp, sensor_id long, endpoint string, model string, body string")
    row = validate_requests(raw).first()
    assert (row["valid"], row["missing_field"]) == (missing is None, missing)


def test_dates_lose_all_white_space_around_them(spark):
    rows = spark.createDataFrame([("\t2024-01-02\r", " 03:04:05\n"), ("2024-01-02", "03:04")], "d string, t string")
    found = [r[0] for r in rows.select(parse_ts(F.col("d"), F.col("t")).cast("string")).collect()]
    assert found == ["2024-01-02 03:04:05", None]


def test_correlation_stays_within_one(spark):
    rows = spark.createDataFrame([(i * 0.1, i * 0.3) for i in range(97)], "a double, b double")
    assert rows.agg(pearson(F.col("a"), F.col("b"))).first()[0] <= 1.0
    assert rows.where("a < 0").agg(pearson(F.col("a"), F.col("b"))).first()[0] is None


def test_small_negative_edges_read_as_zero(spark):
    assert [r[0] for r in spark.createDataFrame([(-0.04,), (-0.06,)], "x double").select(_edge_label(F.col("x"))).collect()] == ["0.0", "-0.1"]
