"""Request jobs: validation and the rule-based answers of the scoring endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.operators import health, profile
from firedamp.plans.profiling import readings
from firedamp.session import read_table
from firedamp.sources.requests import valid_requests
from firedamp.sources.requests import validate_requests as _validate


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with parsed predictors and validity."""
    return _validate(read_table(spark, data_dir, "scoring_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its parsed predictors, validity and first missing field."""
    return validated(spark, data_dir)


def envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training envelope of the folder's readings."""
    return profile.training_envelope(readings(spark, data_dir))


def reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope reliability of every valid prediction request."""
    req = valid_requests(validated(spark, data_dir), "predict")
    out = health.with_reliability(req, envelope(spark, data_dir))
    return out.select("request_id", "received_at", "model", "temperature_penalty", "battery_penalty",
                      "calibration_penalty", "score", "level")


def _drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.with_drift(valid_requests(validated(spark, data_dir), "calibration_error"))


def calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift terms and total of every valid calibration-error request."""
    return _drift(spark, data_dir).select(
        "request_id", "received_at", "calibration_days", "time_drift", "temperature_drift", "humidity_drift",
        "battery_drift", "total_drift",
    )


def drift_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity grade of every calibration-error request's drift."""
    return health.with_severity(_drift(spark, data_dir)).select(
        "request_id", "received_at", "total_drift", "severity", "colour", "action"
    )


def calibration_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each calibration-error request's sensor should be recalibrated."""
    return health.with_advice(_drift(spark, data_dir)).select(
        "request_id", "received_at", "total_drift", "calibration_days", "advice"
    )


def _uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.with_uncertainty(valid_requests(validated(spark, data_dir), "reading_uncertainty"))


def uncertainty_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncertainty terms, total and confidence of every reading-uncertainty request."""
    return _uncertainty(spark, data_dir).select(
        "request_id", "received_at", "calibration_u", "environment_u", "hardware_u", "total_u", "confidence"
    )


def confidence_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence class of every reading-uncertainty request."""
    return health.with_confidence_class(_uncertainty(spark, data_dir)).select(
        "request_id", "received_at", "confidence", "confidence_class"
    )


def uncertainty_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every advice item that applies to each reading-uncertainty request."""
    return health.with_uncertainty_advice(_uncertainty(spark, data_dir)).select(
        "request_id", "received_at", "total_u", "confidence", "advice"
    )


def reading_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift, uncertainty and reliability grades of every complete reading."""
    rd = readings(spark, data_dir)
    return health.reading_health(rd, profile.training_envelope(rd))


def rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid requests of every endpoint with their missing field."""
    return validated(spark, data_dir).where(~F.col("valid"))


def sensor_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day, graded readings and the shares of critical drift, low confidence
    and low reliability, to rank sensors for maintenance."""
    return health.sensor_health_summary(reading_health(spark, data_dir))
