"""Sensor health: calibration drift, reading uncertainty and envelope reliability.

The rules grade one reading's four predictors (T, H, C, B); here they grade
whole tables of requests or readings in one projection each. Values are kept
unrounded; grades use unrounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firedamp.functions import rules
from firedamp.operators.common import attach


def _t():
    return F.col("temperature")


def _h():
    return F.col("humidity")


def _c():
    return F.col("calibration_hours")


def _b():
    return F.col("battery")


def with_drift(df: DataFrame) -> DataFrame:
    """Add calibration days, the four drift terms and their sum, in gas percentage points."""
    days = _c() / F.lit(24.0)
    out = df.withColumn("calibration_days", days)
    out = out.withColumns({
        "time_drift": rules.time_drift(F.col("calibration_days")),
        "temperature_drift": rules.temperature_drift(_t()),
        "humidity_drift": rules.humidity_drift(_h()),
        "battery_drift": rules.battery_drift(_b()),
    })
    return out.withColumn(
        "total_drift",
        F.col("time_drift") + F.col("temperature_drift") + F.col("humidity_drift") + F.col("battery_drift"),
    )


def with_severity(df: DataFrame) -> DataFrame:
    """Add severity, colour and action of the total drift."""
    e = F.col("total_drift")
    return df.withColumns({"severity": rules.severity(e), "colour": rules.severity_colour(e),
                           "action": rules.severity_action(e)})


def with_advice(df: DataFrame) -> DataFrame:
    """Add the recalibration advice from drift and calibration days."""
    return df.withColumn("advice", rules.calibration_advice(F.col("total_drift"), F.col("calibration_days")))


def with_uncertainty(df: DataFrame) -> DataFrame:
    """Add the three uncertainty terms, their root sum of squares and the confidence."""
    days = _c() / F.lit(24.0)
    out = df.withColumns({
        "calibration_u": rules.calibration_u(days),
        "environment_u": rules.environment_u(_t(), _h()),
        "hardware_u": rules.hardware_u(_b()),
    })
    total = F.sqrt(F.col("calibration_u") ** 2 + F.col("environment_u") ** 2 + F.col("hardware_u") ** 2)
    out = out.withColumn("total_u", total)
    return out.withColumn("confidence", rules.confidence(F.col("total_u")))


def with_confidence_class(df: DataFrame) -> DataFrame:
    return df.withColumn("confidence_class", rules.confidence_class(F.col("confidence")))


def with_uncertainty_advice(df: DataFrame, name: str = "advice") -> DataFrame:
    return df.withColumn(name, rules.uncertainty_advice(F.col("total_u"), F.col("confidence")))


def with_reliability(df: DataFrame, envelope: DataFrame, prefix: str = "") -> DataFrame:
    """Add envelope penalties, score and level against a one-row training envelope."""
    env = envelope.select(
        F.col("temperature_min").alias("_tmin"), F.col("temperature_max").alias("_tmax"),
        F.col("calibration_max").alias("_cmax"),
    )
    out = attach(df, env)
    out = out.withColumns({
        f"{prefix}temperature_penalty": rules.temperature_penalty(_t(), F.col("_tmin"), F.col("_tmax")),
        f"{prefix}battery_penalty": rules.battery_penalty(_b()),
        f"{prefix}calibration_penalty": rules.calibration_penalty(_c(), F.col("_cmax")),
    })
    score = rules.reliability_score(F.col(f"{prefix}temperature_penalty"), F.col(f"{prefix}battery_penalty"),
                                    F.col(f"{prefix}calibration_penalty"))
    out = out.withColumn(f"{prefix}score", score)
    return out.withColumn(f"{prefix}level", rules.reliability_level(F.col(f"{prefix}score"))).drop(
        "_tmin", "_tmax", "_cmax"
    )


def reading_health(readings: DataFrame, envelope: DataFrame) -> DataFrame:
    """Grade every complete reading for drift, uncertainty and envelope reliability."""
    complete = readings.where(_t().isNotNull() & _h().isNotNull() & _c().isNotNull() & _b().isNotNull())
    df = with_drift(complete.select("reading_id", "batch_id", "sensor_id", "ts", "temperature", "humidity",
                                    "calibration_hours", "battery"))
    df = with_severity(with_advice(df))
    df = with_confidence_class(with_uncertainty(df))
    df = with_reliability(df, envelope, prefix="reliability_")
    return df.select(
        "reading_id", "batch_id", "sensor_id", "ts", "calibration_days", "total_drift", "severity", "advice",
        "total_u", "confidence", "confidence_class", F.col("reliability_score").alias("reliability_score"),
        F.col("reliability_level").alias("reliability_level"),
    )


def sensor_health_summary(graded: DataFrame) -> DataFrame:
    """Per sensor and day, how many readings were graded and the share of worrying grades.

    Worrying: critical drift, a low or very low confidence class, low envelope
    reliability. One partial-then-final aggregate, so a busy sensor is reduced
    map-side like any other.
    """
    day = F.to_date(F.col("ts"))

    def share(cond):
        return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))

    return graded.groupBy("sensor_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        share(F.col("severity") == "critical").alias("critical_drift_share"),
        share(F.col("confidence_class").isin("low", "very_low")).alias("low_confidence_share"),
        share(F.col("reliability_level") == "low").alias("low_reliability_share"),
        F.avg("total_drift").alias("mean_drift"),
        F.avg("total_u").alias("mean_uncertainty"),
    )
