"""Profiling: descriptive statistics, impact reports, correlations, drift with age.

Each report takes loaded readings and an optional ``by`` (for example
``["sensor_id"]``): empty ``by`` gives one whole-table report, keys give one
report per group, computed in the same single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firedamp.functions import rules
from firedamp.functions.stats import exact_quantiles, melt, pearson, quantile_columns
from firedamp.functions.units import ppm_to_percent
from firedamp.operators.common import attach, unpivot_row
from firedamp.schema import LABEL, MEASURES, PREDICTORS, READING_COLUMNS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
APPROX_ACCURACY = 10000

# Correlation variables, in report order.
CORRELATION_VARS = ["temperature", "humidity", "calibration_hours", "gas_ppm", "battery"]


def describe(readings: DataFrame, columns: Sequence[str] = MEASURES, by: Sequence[str] = (),
             exact: bool = True, rows_name: str = "total_rows") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column, per group.

    Moments come from one wide aggregate; quartiles from the distributed exact
    rank search, or from a mergeable sketch when ``exact`` is false.
    """
    by = list(by)
    probs = list(QUARTILES.values())
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"_n{i}"),
            F.avg(c).alias(f"_mean{i}"),
            F.stddev_samp(c).alias(f"_std{i}"),
            F.min(c).alias(f"_min{i}"),
            F.max(c).alias(f"_max{i}"),
        ]
        if not exact:
            # mergeable sketch in the same single pass: rank error at most n / 10,000
            aggs.append(F.percentile_approx(c, probs, APPROX_ACCURACY).alias(f"_q{i}"))
    wide = readings.groupBy(*by).agg(*aggs)
    n = len(columns)
    fields = {
        "count": [f"_n{i}" for i in range(n)],
        "mean": [f"_mean{i}" for i in range(n)],
        "std": [f"_std{i}" for i in range(n)],
        "min": [f"_min{i}" for i in range(n)],
        "max": [f"_max{i}" for i in range(n)],
    }
    if not exact:
        fields["_q"] = [f"_q{i}" for i in range(n)]
    moments = unpivot_row(wide, [*by, "_rows"], columns, fields)
    if exact:
        long_df = melt(readings, by, columns)
        q = quantile_columns(exact_quantiles(long_df, [*by, "column_name"], "value", probs),
                             [*by, "column_name"], QUARTILES)
        out = moments.join(q, on=[*by, "column_name"], how="left")
    else:
        out = moments.select("*", *[F.col("_q")[j].alias(name) for j, name in enumerate(QUARTILES)])
    return out.select(
        *by, "column_name", F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
        "p25", "p50", "p75", "max", F.col("_rows").cast("bigint").alias(rows_name),
    )


def basic_stats(readings: DataFrame, exact: bool = True) -> DataFrame:
    """Whole-table description of every numeric readings column, with the row count."""
    return describe(readings, MEASURES, (), exact)


def sensor_basic_stats(readings: DataFrame) -> DataFrame:
    """Per-sensor description of the five measures, for fleet monitoring."""
    cols = ["temperature", "humidity", "calibration_hours", "battery", "gas_ppm"]
    return describe(readings, cols, ["sensor_id"], True, rows_name="rows")


def missing_counts(readings: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Null count of every column and the row count, in one pass."""
    wide = readings.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(columns)],
    )
    out = unpivot_row(wide, ["_rows"], columns, {"null_count": [f"_null{i}" for i in range(len(columns))]})
    return out.select("column_name", F.col("null_count").cast("bigint"), F.col("_rows").cast("bigint").alias("total_rows"))


def battery_gas_pairs(readings: DataFrame) -> DataFrame:
    """Battery and gas in ppm of every reading where both are present, as read."""
    return readings.where(F.col("battery").isNotNull() & F.col("gas_ppm").isNotNull()).select(
        "reading_id", "sensor_id", "battery", "gas_ppm"
    )


def battery_gas_ranges(readings: DataFrame) -> DataFrame:
    """Pair count and the min and max of battery and gas over the pairs."""
    return battery_gas_pairs(readings).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("battery").alias("battery_min"),
        F.max("battery").alias("battery_max"),
        F.min("gas_ppm").alias("gas_min_ppm"),
        F.max("gas_ppm").alias("gas_max_ppm"),
    )


def training_envelope(readings: DataFrame) -> DataFrame:
    """Temperature range and largest calibration age: the envelope reliability tests against."""
    return readings.agg(
        F.min("temperature").alias("temperature_min"),
        F.max("temperature").alias("temperature_max"),
        F.max("calibration_hours").alias("calibration_max"),
        F.count(F.lit(1)).alias("rows"),
    )


def _band_stats(df: DataFrame, keys: Sequence[str], extra: Sequence[str]) -> DataFrame:
    gas = ppm_to_percent(F.col(LABEL))
    return df.groupBy(*keys).agg(
        F.count(gas).alias("gas_count"),
        F.avg(gas).alias("gas_mean"),
        F.stddev_samp(gas).alias("gas_std"),
        *[F.avg(c).alias(f"{c}_mean") for c in extra],
    )


def battery_impact(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Gas level per battery band with mean temperature and humidity, and the battery–gas r.

    Always five bands per group; empty bands keep count 0 and null statistics.
    """
    by = list(by)
    banded = readings.withColumn("band_index", rules.battery_band(F.col("battery")))
    stats = _band_stats(banded.where(F.col("band_index").isNotNull()), [*by, "band_index"],
                        ["temperature", "humidity"])
    corr = readings.groupBy(*by).agg(pearson(F.col("battery"), F.col(LABEL)).alias("battery_gas_r"))
    labels = F.array(*[F.lit(b[3]) for b in rules.BATTERY_BANDS])
    frame = corr.select(*by, "battery_gas_r", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("band_index"))
    frame = frame.withColumn("battery_range", F.element_at(labels, F.col("band_index")))
    out = frame.join(stats, on=[*by, "band_index"], how="left")
    r = F.col("battery_gas_r")
    return out.select(
        *by, F.col("band_index").cast("int"), "battery_range",
        F.coalesce(F.col("gas_count"), F.lit(0)).cast("bigint").alias("gas_count"),
        "gas_mean", "gas_std", "temperature_mean", "humidity_mean", "battery_gas_r",
        rules.strength(r).alias("strength"), rules.direction(r).alias("direction"),
    )


def _edge_label(x):
    # Rounded first: -0.04 becomes a negative zero, which adding 0.0 turns into 0.0.
    return F.format_string("%.1f", F.round(x, 1) + F.lit(0.0))


def temperature_impact(readings: DataFrame) -> DataFrame:
    """Gas level per equal-width temperature band between the lowest and highest temperature.

    Band 1 is closed on both ends, the others are right-closed; the top edge is
    the maximum itself. A constant temperature gives one band; none, no rows.
    """
    bounds = readings.agg(
        F.min("temperature").alias("_lo"),
        F.max("temperature").alias("_hi"),
        pearson(F.col("temperature"), F.col(LABEL)).alias("temperature_gas_r"),
    ).where(F.col("_lo").isNotNull())
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(5.0)).withColumn(
        "_bands", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.lit(5))
    )
    t = F.col("temperature")
    lo, hi, w = F.col("_lo"), F.col("_hi"), F.col("_w")
    band = F.when(F.col("_bands") == 1, F.lit(1))
    for k in range(1, 5):
        band = band.when(t <= lo + F.lit(float(k)) * w, F.lit(k))
    band = band.when(t <= hi, F.lit(5))
    banded = attach(readings.where(t.isNotNull()), bounds.select("_lo", "_hi", "_w", "_bands")).withColumn(
        "band_index", band
    )
    stats = _band_stats(banded, ["band_index"], ["battery", "humidity"])
    frame = bounds.select("*", F.explode(F.sequence(F.lit(1), F.col("_bands"))).alias("band_index"))
    k = F.col("band_index")
    lower = lo + (k - 1).cast("double") * w
    upper = F.when(k == F.col("_bands"), hi).otherwise(lo + k.cast("double") * w)
    frame = frame.select("band_index", "temperature_gas_r", lower.alias("lower"), upper.alias("upper"))
    out = frame.join(stats, on="band_index", how="left")
    r = F.col("temperature_gas_r")
    return out.select(
        F.col("band_index").cast("int"),
        F.concat(_edge_label(F.col("lower")), F.lit("-"), _edge_label(F.col("upper")), F.lit("°C")).alias("label"),
        "lower", "upper",
        F.coalesce(F.col("gas_count"), F.lit(0)).cast("bigint").alias("gas_count"),
        "gas_mean", "gas_std", "battery_mean", "humidity_mean", "temperature_gas_r",
        rules.strength(r).alias("strength"), rules.direction(r).alias("direction"),
    )


def correlation_matrix(readings: DataFrame, variables: Sequence[str] = CORRELATION_VARS) -> DataFrame:
    """Pearson r and pair count of every ordered pair of variables, from one aggregate."""
    aggs = []
    pairs = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.count_if(both).alias(f"_n_{i}_{j}"))
            if i == j:
                ok = (F.count(a) >= 2) & (F.var_pop(a) > 0)
                aggs.append(F.when(ok, F.lit(1.0)).alias(f"_r_{i}_{j}"))
            else:
                aggs.append(pearson(F.col(a), F.col(b)).alias(f"_r_{i}_{j}"))
    wide = readings.agg(*aggs)
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            lo, hi = min(i, j), max(i, j)
            pairs.append(
                F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                         F.col(f"_r_{lo}_{hi}").alias("r"), F.col(f"_n_{lo}_{hi}").cast("bigint").alias("n_pairs"))
            )
    return wide.select(F.inline(F.array(*pairs)))


def correlation_strength(readings: DataFrame) -> DataFrame:
    """Each predictor's correlation with gas, graded by strength and direction."""
    m = correlation_matrix(readings).where((F.col("var_b") == LABEL) & F.col("var_a").isin(PREDICTORS))
    r = F.col("r")
    return m.select(
        F.col("var_a").alias("feature"), "r", F.round(r, 3).alias("r_3dp"),
        rules.strength(r).alias("strength"), rules.direction(r).alias("direction"),
    )


def correlation_importance(readings: DataFrame) -> DataFrame:
    """Importance share per predictor from |r| with gas; equal shares when all r are 0 or null."""
    wide = readings.agg(*[pearson(F.col(p), F.col(LABEL)).alias(f"_r{i}") for i, p in enumerate(PREDICTORS)])
    absr = [F.coalesce(F.abs(F.col(f"_r{i}")), F.lit(0.0)) for i in range(len(PREDICTORS))]
    total = absr[0]
    for a in absr[1:]:
        total = total + a
    rows = [
        F.struct(F.lit(p).alias("feature"),
                 F.when(total > 0, absr[i] / total).otherwise(F.lit(1.0 / len(PREDICTORS))).alias("importance"))
        for i, p in enumerate(PREDICTORS)
    ]
    return wide.select(F.inline(F.array(*rows)))


def sensor_correlations(readings: DataFrame, by: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Per group, each predictor's r with gas and its pair count, graded."""
    by = list(by)
    aggs = []
    for i, p in enumerate(PREDICTORS):
        both = F.col(p).isNotNull() & F.col(LABEL).isNotNull()
        aggs += [F.count_if(both).alias(f"_n{i}"), pearson(F.col(p), F.col(LABEL)).alias(f"_r{i}")]
    wide = readings.groupBy(*by).agg(*aggs)
    out = unpivot_row(wide, by, PREDICTORS, {"n_pairs": [f"_n{i}" for i in range(4)],
                                             "r": [f"_r{i}" for i in range(4)]}, name_col="feature")
    r = F.col("r")
    return out.select(*by, "feature", F.col("n_pairs").cast("bigint"), "r",
                      rules.strength(r).alias("strength"), rules.direction(r).alias("direction"))


def degradation_profile(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Gas mean, sample std and count in ppm per distinct fractional calibration day."""
    by = list(by)
    return (
        readings.where(F.col("calibration_days").isNotNull())
        .groupBy(*by, "calibration_days")
        .agg(F.avg(LABEL).alias("gas_mean"), F.stddev_samp(LABEL).alias("gas_std"),
             F.count(LABEL).alias("gas_count"))
    )


def _line_fit(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unweighted least-squares line of gas_mean on calibration_days per group."""
    pts = points.where(F.col("gas_mean").isNotNull())
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop("calibration_days") > 0)
    return pts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("points"),
        F.when(ok, F.regr_slope("gas_mean", "calibration_days")).alias("slope"),
        F.when(ok, F.regr_intercept("gas_mean", "calibration_days")).alias("intercept"),
    )


def degradation_trend(readings: DataFrame) -> DataFrame:
    """Straight line through the per-day gas means, with each day's fitted value."""
    profile = degradation_profile(readings)
    fit = _line_fit(profile, [])  # a global aggregate: exactly one row, nulls when no line
    out = attach(profile, fit.select("slope", "intercept"))
    trend = F.col("intercept") + F.col("slope") * F.col("calibration_days")
    return out.select("calibration_days", "gas_mean", trend.alias("trend_value"), "slope", "intercept")


def sensor_degradation_trend(readings: DataFrame, by: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Per group, the drift line of mean gas against calibration days."""
    by = list(by)
    profile = degradation_profile(readings, by)
    fit = _line_fit(profile, by)
    rows = readings.groupBy(*by).agg(F.count(F.lit(1)).alias("readings"))
    out = rows.join(fit, on=by, how="left")
    return out.select(*by, F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
                      F.col("readings").cast("bigint"), "slope", "intercept")
