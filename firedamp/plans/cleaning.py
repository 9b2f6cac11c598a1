"""Cleaning and series jobs: outliers, corrections, fills, trends, latest readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from firedamp.operators import quality, series, spells
from firedamp.plans.profiling import readings

# Method used when a job is run without one: the model API's default.
DEFAULT_METHOD = "mean"


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells more than 3 standard deviations from their column mean."""
    return quality.outliers_zscore(readings(spark, data_dir))


def sensor_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells more than 3 standard deviations from their own sensor's mean."""
    return quality.outliers_zscore(readings(spark, data_dir), by=["sensor_id"])


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counts and column statistics of the z-score rule."""
    return quality.outlier_summary(readings(spark, data_dir))


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells outside the exact interquartile fences."""
    return quality.outliers_iqr(readings(spark, data_dir))


def approx_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells outside interquartile fences from sketch quartiles."""
    return quality.outliers_iqr(readings(spark, data_dir), exact=False)


def correct_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with z-score outliers replaced by their column mean."""
    return quality.correct_outliers(readings(spark, data_dir), "mean")


def correct_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with z-score outliers replaced by their column median."""
    return quality.correct_outliers(readings(spark, data_dir), "median")


def correct_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with z-score outliers clipped to their column's interquartile fences."""
    return quality.correct_outliers(readings(spark, data_dir), "trim")


def correct_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with z-score outliers clipped to their column's 5th and 95th percentiles."""
    return quality.correct_outliers(readings(spark, data_dir), "winsorize")


def correction_audit(spark: SparkSession, data_dir: str, method: str = DEFAULT_METHOD,
                     run_at: dt.datetime | None = None) -> DataFrame:
    """Audit of one correction run; ``run_at`` defaults to the time the job is built."""
    when = run_at or dt.datetime.now().replace(microsecond=0)
    return quality.correction_audit(readings(spark, data_dir), method, when)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with missing measures filled by the column mean."""
    return quality.impute(readings(spark, data_dir), "mean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with missing measures filled by the column median."""
    return quality.impute(readings(spark, data_dir), "median")


def impute_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with missing measures filled by the sensor's last earlier value."""
    return quality.impute(readings(spark, data_dir), "ffill")


def impute_bfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with missing measures filled by the sensor's next later value."""
    return quality.impute(readings(spark, data_dir), "bfill")


def imputation_report(spark: SparkSession, data_dir: str, method: str = DEFAULT_METHOD) -> DataFrame:
    """Missing counts before and after one imputation run."""
    rd = readings(spark, data_dir)
    return quality.imputation_report(rd, quality.impute(rd, method), method)


def outlier_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings outside the interquartile fences of at least one predictor."""
    return quality.outlier_union(readings(spark, data_dir))


def exclude_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings left after removing the predictor outlier union."""
    return quality.exclude_outliers(readings(spark, data_dir))


def historical_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the mean change of gas between consecutive readings."""
    return series.historical_trend(readings(spark, data_dir))


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the mean change of gas across its last 24 readings."""
    return series.recent_trend(readings(spark, data_dir))


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last reading of each sensor's series."""
    return series.latest_reading(readings(spark, data_dir))


def calibration_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's time between recalibrations, with the drift of gas within it."""
    return spells.calibration_cycles(readings(spark, data_dir))


def range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken spell of a sensor's measure outside its recommended range."""
    return spells.range_alerts(readings(spark, data_dir))
