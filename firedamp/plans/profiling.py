"""Profiling jobs over a data folder's readings table.

Every job takes the session and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firedamp.operators import offsets, profile, shift
from firedamp.sources.readings import load_readings as _load


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's readings in standard form (``gas_readings`` table)."""
    return _load(spark, f"{data_dir.rstrip('/')}/gas_readings.parquet")


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings lines renamed, typed, with parsed timestamp and calibration days."""
    return readings(spark, data_dir)


def battery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas level across five battery bands: the flagship report."""
    return profile.battery_impact(readings(spark, data_dir))


def sensor_battery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The battery report for every sensor of the fleet."""
    return profile.battery_impact(readings(spark, data_dir), by=["sensor_id"])


def temperature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas level across five equal-width temperature bands."""
    return profile.temperature_impact(readings(spark, data_dir))


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact description of each numeric readings column."""
    return profile.basic_stats(readings(spark, data_dir))


def approx_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description with sketch quartiles, for very large columns."""
    return profile.basic_stats(readings(spark, data_dir), exact=False)


def sensor_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact description of each sensor's measures."""
    return profile.sensor_basic_stats(readings(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every loaded column."""
    return profile.missing_counts(readings(spark, data_dir))


def battery_gas_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery and gas of every reading holding both."""
    return profile.battery_gas_pairs(readings(spark, data_dir))


def battery_gas_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and ranges of the battery–gas pairs."""
    return profile.battery_gas_ranges(readings(spark, data_dir))


def training_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature range and largest calibration age of the readings."""
    return profile.training_envelope(readings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of measures."""
    return profile.correlation_matrix(readings(spark, data_dir))


def correlation_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded correlation of each predictor with gas."""
    return profile.correlation_strength(readings(spark, data_dir))


def correlation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance share of each predictor from its correlation with gas."""
    return profile.correlation_importance(readings(spark, data_dir))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded predictor–gas correlations of every sensor."""
    return profile.sensor_correlations(readings(spark, data_dir))


def degradation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas per distinct calibration day."""
    return profile.degradation_profile(readings(spark, data_dir))


def degradation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift line of gas against calibration days."""
    return profile.degradation_trend(readings(spark, data_dir))


def sensor_degradation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift line of every sensor."""
    return profile.sensor_degradation_trend(readings(spark, data_dir))


def data_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the readings that came later differ from those the models learned from."""
    return shift.data_shift(readings(spark, data_dir), _load(spark, f"{data_dir.rstrip('/')}/later_readings.parquet"))


def sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each sensor reads above or below the fleet under equal conditions."""
    return offsets.sensor_offsets(readings(spark, data_dir))
