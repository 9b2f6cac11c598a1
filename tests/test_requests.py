"""Request validation and rule jobs against their reference statements, plus boundary vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from firedamp.functions import rules
from firedamp.operators import health
from firedamp.sources.requests import validate_requests

JOBS = ["validate_requests", "reliability", "calibration_drift", "drift_severity", "calibration_advice",
        "uncertainty_terms", "confidence_class", "uncertainty_advice", "reading_health", "sensor_health_summary"]


# (T, H, C, B) -> reliability score, drift, severity, advice, U, confidence, class
VECTORS = [
    ((22.5, 60, 0, 100), 100, 0.0, "low", "routine", 0.54, 94.6, "very_high"),
    ((22.5, 60, 120, 50), 100, 0.5, "moderate", "routine", 1.02, 89.8, "high"),
    ((30, 85, 240, 40), 85, 1.65, "high", "within_48h", 1.89, 81.1, "high"),
    ((45, 95, 696, 10), 50, 6.15, "critical", "immediate", 5.11, 48.9, "low"),
    ((60, 20, 1200, 0), 10, 10.05, "critical", "immediate", 7.13, 28.7, "very_low"),
]


def test_boundary_vectors(spark):
    rows = [tuple(float(x) for x in v[0]) for v in VECTORS]
    df = spark.createDataFrame(rows, "temperature double, humidity double, calibration_hours double, battery double")
    env = spark.createDataFrame([(0.0, 49.0, 719.0)], "temperature_min double, temperature_max double, calibration_max double")
    out = health.with_reliability(health.with_confidence_class(health.with_uncertainty(
        health.with_advice(health.with_severity(health.with_drift(df))))), env)
    got = out.collect()
    by_input = {(r["temperature"], r["humidity"], r["calibration_hours"], r["battery"]): r for r in got}
    for v in VECTORS:
        r = by_input[tuple(float(x) for x in v[0])]
        assert r["score"] == v[1]
        assert r["total_drift"] == pytest.approx(v[2], abs=1e-9)
        assert r["severity"] == v[3]
        assert r["advice"] == v[4]
        assert round(r["total_u"], 2) == pytest.approx(v[5])
        assert round(r["confidence"], 1) == pytest.approx(v[6])
        assert r["confidence_class"] == v[7]


def test_bands_and_strength(spark):
    df = spark.createDataFrame([(x,) for x in (-1.0, 0.0, 20.0, 20.1, 100.0, 101.0, None)], "b double")
    got = [r[0] for r in df.select(rules.battery_band(F.col("b"))).collect()]
    assert got == [None, 1, 1, 2, 5, None, None]
    rs = spark.createDataFrame([(x,) for x in (0.05, -0.2, 0.45, 0.69, -0.95, None)], "r double")
    got = [(r[0], r[1]) for r in rs.select(rules.strength(F.col("r")), rules.direction(F.col("r"))).collect()]
    assert got == [("negligible", None), ("weak", "negative"), ("moderate", "positive"), ("strong", "positive"),
                   ("very_strong", "negative"), (None, None)]


def test_advice_lists_every_item(spark):
    df = spark.createDataFrame([(3.5, 35.0), (0.5, 94.6), (2.0, 50.0)], "total_u double, confidence double")
    got = [r[0] for r in health.with_uncertainty_advice(df).select("advice").collect()]
    assert got == [["check_environment", "repeat_readings", "suspend_operations"], ["acceptable"], ["repeat_readings"]]


def test_validation_rules(spark):
    # request bodies made up for the test
    bodies = [
        '{"temperatura": 20, "humedad": 60.5, "tiempo_calibracion": 10, "nivel_bateria": 50}',
        '{"temperatura": "20", "humedad": 60.5, "tiempo_calibracion": 10, "nivel_bateria": 50}',
        '{"humedad": 60.5, "temperatura": 20.0, "nivel_bateria": 50, "extra": "x"}',
        '{"Temperatura": 20, "humedad": 60.5, "tiempo_calibracion": 10, "nivel_bateria": 50}',
        '{"temperatura": 20, "humedad": 60',
        '[1, 2]',
        '',
        None,
    ]
    raw = spark.createDataFrame(
        [(i, None, 1, "predict", "linear", b) for i, b in enumerate(bodies)],
        "request_id long, received_at timestamp_ntz, sensor_id long, endpoint string, model string, body string",
    )
    from firedamp.sources.requests import validate_requests
    got = {r["request_id"]: r for r in validate_requests(raw).collect()}
    assert got[0]["valid"] and got[0]["temperature"] == 20.0
    assert got[1]["missing_field"] == "temperatura"
    assert got[2]["missing_field"] == "tiempo_calibracion"
    assert got[3]["missing_field"] == "temperatura"
    for i in (4, 5, 6, 7):
        assert got[i]["missing_field"] == "body" and not got[i]["valid"]
    assert got[2]["temperature"] is None


def test_other_keys_may_repeat_and_hold_anything(spark):
    # request bodies made up for the test
    four = '"temperatura":20,"humedad":6e1,"tiempo_calibracion":24.5,"nivel_bateria":80'
    bodies = {
        f'{{"nota":"a","nota":"b",{four}}}': None, f'{{"x":{{"a":1,"a":[2]}},{four},"x":null}}': None, f'{{{four}}} ': None,
        f'{{"nota":"a","nota":"b"{four}}}': "body", f'{{{four}}}}}': "body", f'{{{four}}} x': "body", f'{{{four}}},{{{four}}}': "body",
        f'[{{{four}}}]': "body", "5": "body", "null": "body", "": "body", None: "body", f"{{{four}": "body", f'{{{four}}}],[{{"a":1}}': "body",
        "{}": "temperatura", '{"temperatura":"20","temperatura":20}': "humedad", '{"Temperatura":20}': "temperatura", '{"temperatura":true}': "temperatura",
    }
    rows = [(i, None, 1, "predict", "linear", b) for i, b in enumerate(bodies)]
    raw = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, sensor_id long, endpoint string, model string, body string")
    found = {r["request_id"]: r for r in validate_requests(raw).collect()}
    assert [found[i]["missing_field"] for i in range(len(bodies))] == list(bodies.values())
    assert (found[0]["temperature"], found[0]["humidity"], found[0]["calibration_hours"], found[0]["battery"]) == (20.0, 60.0, 24.5, 80.0)
