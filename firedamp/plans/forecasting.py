"""Forecast jobs: origins, grids, projections, reliability and the per-order summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.functions import rules
from firedamp.functions.rules import round_half_up
from firedamp.functions.units import ppm_to_percent
from firedamp.operators import forecast, health, models, profile, seasonal, series
from firedamp.plans.modeling import current_model, store_for
from firedamp.plans.profiling import readings
from firedamp.session import read_table, workspace
from firedamp.sources.readings import load_readings
from firedamp.sources.requests import distinct_orders


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct forecast orders with their predictors renamed."""
    return distinct_orders(read_table(spark, data_dir, "forecast_orders"))


def origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting point of every order from its predictors or its sensor's latest reading."""
    rd = readings(spark, data_dir)
    return forecast.forecast_origin(orders(spark, data_dir), series.latest_reading(rd))


def forecast_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting point and status of every distinct forecast order."""
    return origins(spark, data_dir)


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly steps of every valid order."""
    return forecast.forecast_grid(origins(spark, data_dir))


def project_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected predictors of linear, forest and boosted orders."""
    return forecast.project_anchored(origins(spark, data_dir)).select(*forecast.GRID_COLUMNS)


def project_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected predictors of seasonal orders."""
    return forecast.project_recursive(origins(spark, data_dir)).select(*forecast.GRID_COLUMNS)


def forecast_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon-decayed envelope reliability of every anchored forecast step."""
    env = profile.training_envelope(readings(spark, data_dir))
    proj = forecast.project_anchored(origins(spark, data_dir))
    return forecast.forecast_reliability(proj, env).select("order_id", "step", "base_score", "reliability")


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per order with outcome, horizon and trend."""
    rd = readings(spark, data_dir)
    return forecast.forecast_summary(origins(spark, data_dir), series.historical_trend(rd), series.recent_trend(rd))


# ---------------------------------------------------------------- model forecasts


def _write(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write a forecast table into the workspace and return it as written."""
    path = f"{workspace(spark, data_dir)}/forecasts/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _anchored(spark: SparkSession, data_dir: str, model: str, trend: DataFrame) -> DataFrame:
    """Projected steps of one model's orders, each with its sensor's trend (0 without one) as ``_trend``."""
    own = origins(spark, data_dir).where(F.col("model") == model)
    with_trend = own.join(trend.select("sensor_id", F.col("trend").alias("_trend")), "sensor_id", "left").fillna(0.0, ["_trend"])
    return forecast.project_anchored(with_trend, carry=("_trend",))


STEP_COLUMNS = ["order_id", "sensor_id", "step", "step_ts", "temperature", "humidity", "calibration_hours", "battery"]


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gas forecast of every linear order, written to the workspace."""
    rd = readings(spark, data_dir)
    env = profile.training_envelope(rd)
    proj = _anchored(spark, data_dir, "linear", series.historical_trend(rd))
    scored = models.predict(current_model(spark, data_dir, "linear"), proj)
    gas = forecast.adjust_gas(F.col("_pred"), "linear", F.col("_trend"))
    out = forecast.forecast_reliability(scored.withColumn("gas_percent", gas), env, forecast.ADJUSTMENTS["linear"]["decay"])
    return _write(spark, data_dir, "linear", out.select(*STEP_COLUMNS, "gas_percent", "reliability"))


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gas forecast with the trees' interval for every forest order."""
    rd = readings(spark, data_dir)
    env = profile.training_envelope(rd)
    store = store_for(spark, data_dir)
    model = models.load_or_train(store, "forest", rd)
    proj = _anchored(spark, data_dir, "forest", series.historical_trend(rd))
    scored = models.forest_spread(model, store, proj)
    gas = forecast.adjust_gas(F.col("_pred"), "forest", F.col("_trend"))
    out = scored.withColumn("gas_percent", gas)
    interval = F.lit(1.96) * ppm_to_percent(F.col("_tree_sd"))
    lo, hi = forecast.INTERVAL_CLAMP
    out = out.withColumn("_iv", interval).withColumns({
        "interval": F.round(F.col("_iv"), 3),
        "lower": F.round(F.greatest(F.lit(lo), F.col("gas_percent") - F.col("_iv")), 3),
        "upper": F.round(F.least(F.lit(hi), F.col("gas_percent") + F.col("_iv")), 3),
    })
    out = forecast.forecast_reliability(out, env, forecast.ADJUSTMENTS["forest"]["decay"])
    return _write(spark, data_dir, "forest",
                  out.select(*STEP_COLUMNS, "gas_percent", "interval", "lower", "upper", "reliability"))


def forecast_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gas forecast of every boosted order with the sensor's recent trend."""
    rd = readings(spark, data_dir)
    env = profile.training_envelope(rd)
    proj = _anchored(spark, data_dir, "boosted", series.recent_trend(rd))
    scored = models.predict(current_model(spark, data_dir, "boosted"), proj)
    gas = forecast.adjust_gas(F.col("_pred"), "boosted", F.col("_trend"))
    out = forecast.forecast_reliability(scored.withColumn("gas_percent", gas), env,
                                        forecast.ADJUSTMENTS["boosted"]["decay"])
    return _write(spark, data_dir, "boosted", out.select(*STEP_COLUMNS, "gas_percent", "reliability"))


def forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gas forecast with the model's interval for every seasonal order."""
    rd = readings(spark, data_dir)
    env = profile.training_envelope(rd)
    m = current_model(spark, data_dir, "seasonal")
    p = seasonal.SeasonalParams.from_dict(m.facts["params"])
    proj = forecast.project_recursive(origins(spark, data_dir))
    scored = seasonal.add_prediction(proj, "step_ts", p, "_v", half_out="_h")
    value, half = ppm_to_percent(F.col("_v")), ppm_to_percent(F.col("_h"))
    lo, hi = forecast.ADJUSTMENTS["seasonal"]["clamp"]
    out = scored.withColumns({
        "_value": value,
        "gas_percent": F.round(F.greatest(F.lit(lo), F.least(F.lit(hi), value)), 5),
        "lower": F.round(value - half, 3),
        "upper": F.round(value + half, 3),
        "width_percent": F.when(value == 0, F.lit(0.0)).otherwise(F.lit(200.0) * half / value),
    })
    out = health.with_reliability(out, env)
    base = rules.reliability_score(F.col("temperature_penalty"), F.col("battery_penalty"), F.col("calibration_penalty"),
                                   rules.interval_penalty(F.col("width_percent")))
    decay = F.least(F.lit(100.0), F.lit(forecast.ADJUSTMENTS["seasonal"]["decay"]) * F.col("step").cast("double")
                    / F.col("steps").cast("double"))
    out = out.withColumn("reliability", round_half_up(F.greatest(F.lit(0.0), base.cast("double") - decay), 1))
    return _write(spark, data_dir, "seasonal",
                  out.select(*STEP_COLUMNS, "gas_percent", "lower", "upper", "reliability"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast step beside the gas later measured in its hour.

    Writes the steps and a summary of the errors per model to the workspace.
    """
    jobs = {"linear": forecast_linear, "forest": forecast_forest, "boosted": forecast_boosted, "seasonal": forecast_seasonal}
    columns = ["order_id", "step", "sensor_id", "step_ts", "gas_percent"]
    made = [job(spark, data_dir).select(*columns, F.lit(name).alias("model")) for name, job in jobs.items()]
    later = load_readings(spark, f"{data_dir.rstrip('/')}/later_readings.parquet")
    steps = _write(spark, data_dir, "accuracy", forecast.forecast_accuracy(reduce(DataFrame.unionByName, made), later))
    _write(spark, data_dir, "accuracy_summary", forecast.accuracy_summary(steps))
    return steps
