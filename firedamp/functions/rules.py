"""Grading rules as Column expressions.

Every rule is a pure function of Columns, so it runs inside whole-stage codegen
wherever it is used, in batch or streaming plans. Thresholds are parameters
with the service's published values as defaults. A null input gives a null
grade: final ``otherwise`` branches are guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Correlation strength cut-offs on |r|: below 0.1, 0.3, 0.5, 0.7, else the last.
STRENGTH_LEVELS = [(0.1, "negligible"), (0.3, "weak"), (0.5, "moderate"), (0.7, "strong")]
STRENGTH_TOP = "very_strong"

# Battery bands, right-closed except the first, which also takes 0.
BATTERY_BANDS = [(1, 0.0, 20.0, "0-20%"), (2, 20.0, 40.0, "20-40%"), (3, 40.0, 60.0, "40-60%"),
                 (4, 60.0, 80.0, "60-80%"), (5, 80.0, 100.0, "80-100%")]


def round_half_up(x: Column, digits: int) -> Column:
    """floor(x·10^k + 0.5 + 1e-6) / 10^k: half up, robust to binary representation."""
    scale = float(10**digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5 + 1e-6)) / F.lit(scale)


def round_half_away(x: Column, digits: int) -> Column:
    """Decimal rounding, half away from zero."""
    return F.round(x, digits)


def strength(r: Column) -> Column:
    """Strength label of a correlation coefficient; null when r is null."""
    a = F.abs(r)
    expr = None
    for cut, label in STRENGTH_LEVELS:
        expr = F.when(a < cut, F.lit(label)) if expr is None else expr.when(a < cut, F.lit(label))
    return expr.when(a.isNotNull(), F.lit(STRENGTH_TOP))


def direction(r: Column) -> Column:
    """Sign label of a correlation; null if negligible or null."""
    return (
        F.when(r.isNull() | (F.abs(r) < STRENGTH_LEVELS[0][0]), F.lit(None).cast("string"))
        .when(r > 0, F.lit("positive"))
        .otherwise(F.lit("negative"))
    )


def battery_band(b: Column) -> Column:
    """Band index 1..5 of a battery level; null when negative, above 100 or null."""
    expr = F.when((b >= 0) & (b <= BATTERY_BANDS[0][2]), F.lit(1))
    for idx, lo, hi, _ in BATTERY_BANDS[1:]:
        expr = expr.when((b > lo) & (b <= hi), F.lit(idx))
    return expr


# ---------------------------------------------------------------- drift (calibration error)


def time_drift(days: Column) -> Column:
    return F.lit(0.1) * days + F.lit(0.05) * F.greatest(F.lit(0.0), days - F.lit(7.0))


def temperature_drift(t: Column) -> Column:
    return F.lit(0.02) * F.abs(t - F.lit(22.5))


def humidity_drift(h: Column) -> Column:
    return (
        F.when(h < 45, F.lit(0.01) * (F.lit(45.0) - h))
        .when(h > 75, F.lit(0.015) * (h - F.lit(75.0)))
        .when(h.isNotNull(), F.lit(0.0))
    )


def battery_drift(b: Column) -> Column:
    return (
        F.when(b >= 50, F.lit(0.0))
        .when(b >= 30, F.lit(0.02) * (F.lit(50.0) - b))
        .when(b.isNotNull(), F.lit(0.4) + F.lit(0.05) * (F.lit(30.0) - b))
    )


SEVERITY = [
    (0.5, "low", "green", "routine_check"),
    (1.0, "moderate", "yellow", "check_more_often"),
    (2.0, "high", "orange", "calibrate_soon"),
]
SEVERITY_TOP = ("critical", "red", "calibrate_now")


def _severity_part(total: Column, pos: int) -> Column:
    a = F.abs(total)
    expr = None
    for cut, *labels in SEVERITY:
        lab = F.lit(labels[pos])
        expr = F.when(a < cut, lab) if expr is None else expr.when(a < cut, lab)
    return expr.when(a.isNotNull(), F.lit(SEVERITY_TOP[pos]))


def severity(total: Column) -> Column:
    return _severity_part(total, 0)


def severity_colour(total: Column) -> Column:
    return _severity_part(total, 1)


def severity_action(total: Column) -> Column:
    return _severity_part(total, 2)


def calibration_advice(total: Column, days: Column) -> Column:
    """When to recalibrate; strict comparisons, first match wins."""
    a = F.abs(total)
    return (
        F.when(a > 2, F.lit("immediate"))
        .when((a > 1) | (days > 14), F.lit("within_48h"))
        .when((a > 0.5) | (days > 7), F.lit("within_week"))
        .when(a.isNotNull() & days.isNotNull(), F.lit("routine"))
    )


# ---------------------------------------------------------------- reading uncertainty


def calibration_u(days: Column) -> Column:
    return F.least(F.lit(5.0), F.lit(0.5) + F.lit(0.1) * days)


def environment_u(t: Column, h: Column) -> Column:
    return F.lit(0.05) * F.abs(t - F.lit(22.5)) + F.lit(0.02) * F.greatest(
        F.lit(0.0), F.abs(h - F.lit(60.0)) - F.lit(15.0)
    )


def hardware_u(b: Column) -> Column:
    return (
        F.when(b >= 50, F.lit(0.2))
        .when(b >= 30, F.lit(0.5) + F.lit(0.05) * (F.lit(50.0) - b))
        .when(b.isNotNull(), F.lit(1.5) + F.lit(0.1) * (F.lit(30.0) - b))
    )


def confidence(total_u: Column) -> Column:
    return F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(10.0) * total_u)


CONFIDENCE_CLASSES = [(90.0, "very_high"), (75.0, "high"), (60.0, "medium"), (40.0, "low")]


def confidence_class(conf: Column) -> Column:
    expr = None
    for cut, label in CONFIDENCE_CLASSES:
        expr = F.when(conf >= cut, F.lit(label)) if expr is None else expr.when(conf >= cut, F.lit(label))
    return expr.when(conf.isNotNull(), F.lit("very_low"))


def uncertainty_advice(total_u: Column, conf: Column) -> Column:
    """Every advice item that holds, in fixed order; ['acceptable'] when none does."""
    items = F.array_compact(
        F.array(
            F.when(total_u > 3, F.lit("check_environment")),
            F.when(conf < 60, F.lit("repeat_readings")),
            F.when(conf < 40, F.lit("suspend_operations")),
        )
    )
    return F.when(F.size(items) == 0, F.array(F.lit("acceptable"))).otherwise(items)


# ---------------------------------------------------------------- envelope reliability


def temperature_penalty(t: Column, t_min: Column, t_max: Column) -> Column:
    out = (t_min.isNotNull() & (t < t_min)) | (t_max.isNotNull() & (t > t_max))
    return F.when(out, F.lit(30)).otherwise(F.lit(0))


def battery_penalty(b: Column) -> Column:
    return F.when(b < 20, F.lit(40)).when(b < 50, F.lit(15)).otherwise(F.lit(0))


def calibration_penalty(c: Column, c_max: Column) -> Column:
    return (
        F.when(c_max.isNotNull() & (c > c_max), F.lit(20))
        .when(c_max.isNotNull() & (c > F.lit(0.8) * c_max), F.lit(10))
        .otherwise(F.lit(0))
    )


def interval_penalty(width: Column) -> Column:
    return F.when(width > 30, F.lit(25)).when(width > 15, F.lit(10)).otherwise(F.lit(0))


def reliability_score(*penalties: Column) -> Column:
    total = penalties[0]
    for p in penalties[1:]:
        total = total + p
    return F.greatest(F.lit(0), F.lit(100) - total).cast("int")


def reliability_level(score: Column) -> Column:
    return F.when(score >= 80, F.lit("high")).when(score >= 50, F.lit("medium")).when(
        score.isNotNull(), F.lit("low")
    )
