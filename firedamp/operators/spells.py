"""Spells of a sensor's series: calibration cycles and stretches outside the recommended range.

Both number the spells of a series in order. A series is scanned in blocks: a
block numbers the spells that begin inside it, and one row per block, carried
across the block edges, says how many began before and whether the first one
continues the last of the block before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firedamp.operators.series import BY, ROWS_PER_BLOCK, blocks
from firedamp.schema import LABEL, SERIES_ORDER

#: Recommended operating range of each measure, ends included; None is open.
RECOMMENDED = {"temperature": (20.0, 25.0), "humidity": (45.0, 75.0), "calibration_hours": (None, 168.0), "battery": (50.0, None)}


def _at(value: Column) -> Column:
    """A value with its place in the series, so that min and max pick the first and last one."""
    return F.struct(*SERIES_ORDER, value.alias("v"))


def calibration_cycles(readings: DataFrame, by: Sequence[str] = BY, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """One row per stretch of a series in which the hours since calibration never fall.

    Takes readings with a time and calibration hours. ``slope`` is the least-squares
    change of gas in ppm per calibration day, null below two distinct days.
    """
    by = list(by)
    hours, days, gas = F.col("calibration_hours"), F.col("calibration_days"), F.col(LABEL)
    rows = readings.where(F.col("ts").isNotNull() & hours.isNotNull()).select(*by, *SERIES_ORDER, hours, days, gas)
    order = Window.partitionBy("_blk", *by).orderBy(*SERIES_ORDER)
    resets = blocks(rows, by, rows_per_block).withColumn("_reset", F.coalesce(F.lag(hours).over(order) > hours, F.lit(False)).cast("long"))
    numbered = resets.withColumn("_in", F.sum("_reset").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    used_days = F.when(gas.isNotNull(), days)
    parts = numbered.groupBy("_blk", "_in", *by).agg(
        F.min(_at(hours)).alias("_first"), F.max(_at(hours)).alias("_last"), F.max(hours).alias("hours_reached"), F.count(F.lit(1)).alias("readings"),
        F.regr_count(gas, days).alias("_n"), F.regr_avgx(gas, days).alias("_x"), F.regr_avgy(gas, days).alias("_y"),
        F.regr_sxx(gas, days).alias("_xx"), F.regr_sxy(gas, days).alias("_xy"), F.min(used_days).alias("_low"), F.max(used_days).alias("_high"))

    across = Window.partitionBy(*by).orderBy("_blk")
    edges = parts.groupBy("_blk", *by).agg(F.max("_in").alias("_resets"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    edges = edges.withColumn("_edge", F.coalesce(F.lag("_last.v").over(across) > F.col("_first.v"), F.lit(True)).cast("long"))
    offset = F.sum(F.col("_resets") + F.col("_edge")).over(across) - F.col("_resets")
    parts = parts.join(edges.select("_blk", *by, offset.alias("_offset")), ["_blk", *by]).withColumn("cycle", F.col("_offset") + F.col("_in"))

    # Sums about each part's own mean add up once moved to the mean of the whole cycle.
    whole = Window.partitionBy("cycle", *by)
    for c in ("_x", "_y"):
        parts = parts.withColumn(f"_m{c}", F.try_divide(F.sum(F.col("_n") * F.col(c)).over(whole), F.sum("_n").over(whole)))
    off_x, off_y = F.col("_x") - F.col("_m_x"), F.col("_y") - F.col("_m_y")
    slope = F.try_divide(F.sum(F.col("_xy") + F.col("_n") * off_x * off_y), F.sum(F.col("_xx") + F.col("_n") * off_x * off_x))
    return parts.groupBy(*by, "cycle").agg(
        F.min("_first.ts").alias("start_ts"), F.max("_last.ts").alias("end_ts"), F.max("hours_reached").alias("hours_reached"),
        F.sum("readings").alias("readings"), F.max("_m_y").alias("gas_mean"), F.when(F.min("_low") < F.max("_high"), slope).alias("slope"))


def _outside(value: Column, low: float | None, high: float | None) -> Column:
    """Whether a value lies outside a range; null for null."""
    sides = [side for side in (value < low if low is not None else None, value > high if high is not None else None) if side is not None]
    return sides[0] if len(sides) == 1 else sides[0] | sides[1]


def range_alerts(readings: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]] = RECOMMENDED, by: Sequence[str] = BY,
                 rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """One row per longest run of consecutive values of a measure outside its range.

    Takes readings with a time. Nulls neither break nor extend a run, and too low
    and too high belong to the same run. ``is_open`` marks a run that reaches the
    measure's last value. Each range needs at least one end.
    """
    by, names = list(by), list(ranges)
    rows = blocks(readings.where(F.col("ts").isNotNull()).select(*by, *SERIES_ORDER, *names), by, rows_per_block)
    order = Window.partitionBy("_blk", *by).orderBy(*SERIES_ORDER)
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_out_{c}": _outside(F.col(c), *ranges[c]) for c in names})
    # A run begins inside a block where the value before it, within the block, was in range.
    rows = rows.withColumns({f"_new_{c}": (F.col(f"_out_{c}") & ~F.last(f"_out_{c}", ignorenulls=True).over(before)).cast("long") for c in names})
    rows = rows.withColumns({f"_in_{c}": F.coalesce(F.sum(f"_new_{c}").over(so_far), F.lit(0)) for c in names})

    def unpivoted(fields: dict[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(f"{p}{c}").alias(f) for f, p in fields.items()]) for c in names]))

    states = {}
    for c in names:
        known = F.when(F.col(f"_out_{c}").isNotNull(), _at(F.col(f"_out_{c}")))
        states |= {f"_n_{c}": F.max(f"_in_{c}"), f"_f_{c}": F.min(known)["v"], f"_l_{c}": F.max(known)["v"]}
    edges = rows.groupBy("_blk", *by).agg(*[v.alias(k) for k, v in states.items()])
    edges = edges.select("_blk", *by, unpivoted({"_n": "_n_", "_f": "_f_", "_l": "_l_"}))
    across = Window.partitionBy(*by, "column_name").orderBy("_blk")
    earlier, whole = across.rowsBetween(Window.unboundedPreceding, -1), across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begins = F.col("_f") & ~F.coalesce(F.last("_l", ignorenulls=True).over(earlier), F.lit(False))
    edges = edges.withColumn("_edge", F.coalesce(begins, F.lit(False)).cast("long"))
    runs = F.col("_n") + F.col("_edge")
    edges = edges.select("_blk", *by, "column_name", (F.sum(runs).over(across) - F.col("_n")).alias("_offset"),
                         F.when(F.last("_l", ignorenulls=True).over(whole), F.sum(runs).over(whole)).alias("_open"))

    values = rows.select("_blk", *by, "ts", unpivoted({"_v": "", "_out": "_out_", "_in": "_in_"})).where("_out")
    # Reduce to one row per run and block before the small table of block edges joins.
    parts = values.groupBy("_blk", *by, "column_name", "_in").agg(
        F.min("ts").alias("_from"), F.max("ts").alias("_to"), F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    alerts = parts.join(edges, ["_blk", *by, "column_name"]).withColumn("alert", F.col("_offset") + F.col("_in"))
    return alerts.groupBy(*by, "column_name", "alert").agg(
        F.min("_from").alias("start_ts"), F.max("_to").alias("end_ts"), F.sum("_c").alias("readings"), F.min("_low").alias("min_value"),
        F.max("_high").alias("max_value"), F.coalesce(F.max("_open") == F.col("alert"), F.lit(False)).alias("is_open"))
