"""Per-sensor series operators: fills, trends and the latest reading.

A sensor's series is its rows with a timestamp, ordered by ``ts``, then
``reading_id``, then ``batch_id``. A plain ``Window.partitionBy("sensor_id")``
would sort a hot sensor's whole history in one task, so ordered scans here
run in blocks instead: the time span of a sensor with many rows is cut into
blocks of about ``rows_per_block`` rows. Each block is scanned on its own, and
a small per-block summary carries values across block edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firedamp.schema import LABEL, SERIES_ORDER
from firedamp.session import checkpoint_lineage

BY = ["sensor_id"]
ROWS_PER_BLOCK = 1_000_000


def _order(descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in SERIES_ORDER]


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _split_points(series: DataFrame, by: list[str], rows_per_block: int) -> DataFrame | None:
    """(by..., _splits): times that cut each large group into blocks of about equal row count.

    They come from a mergeable quantile sketch. None when every group fits one block.
    """
    blocks_wanted = F.ceil(F.col("_n") / F.lit(float(rows_per_block)))
    large = series.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_block)
    most = large.agg(F.max(blocks_wanted)).first()[0]
    if most is None:
        return None
    grid = [k / most for k in range(1, most)]
    # Few groups are large: at most one for every rows_per_block rows. Broadcasting them spares a shuffle of all rows.
    sketch = series.join(F.broadcast(large.select(*by)), by, "left_semi").groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(_micros(F.col("ts")), grid, max(10_000, 20 * most)).alias("_q"))
    own = F.transform(F.sequence(F.lit(1), blocks_wanted - 1), lambda k: F.get("_q", F.floor(k * most / blocks_wanted).cast("int") - 1))
    # A sketch depends on the order of its input: keep its result, so that every plan cuts at the same times.
    return checkpoint_lineage(sketch.select(*by, F.array_sort(F.array_distinct(own)).alias("_splits")))


def blocks(series: DataFrame, by: Sequence[str] = BY, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Tag each timestamped row with ``_blk``, its block within its group; numbers increase with time.

    Groups above ``rows_per_block`` rows are cut at quantiles of their own times,
    so a few readings dated far away do not unbalance the blocks. Rows of one
    group and time share a block.
    """
    by = list(by)
    splits = _split_points(series, by, rows_per_block)
    if splits is None:
        return series.withColumn("_blk", F.lit(0))
    steps = [2**k for k in reversed(range(splits.agg(F.max(F.size("_splits"))).first()[0].bit_length()))]
    tagged = series.join(F.broadcast(splits), by, "left").withColumn("_us", _micros(F.col("ts")))
    # Binary search for the number of split points before the row.
    place = F.aggregate(F.lit(steps), F.lit(0), lambda i, s: F.when(F.get("_splits", i + s - 1) < F.col("_us"), i + s).otherwise(i))
    return tagged.withColumn("_blk", place).drop("_splits", "_us")


def _fill(readings: DataFrame, columns: Sequence[str], by: Sequence[str], descending: bool,
          rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    by = list(by)
    cols = readings.columns
    timed = readings.where(F.col("ts").isNotNull())
    untimed = readings.where(F.col("ts").isNull())
    b = blocks(timed, by, rows_per_block)
    in_block = Window.partitionBy("_blk", *by).orderBy(*_order(descending)).rowsBetween(Window.unboundedPreceding, 0)
    scanned = b.select("*", *[F.last(c, ignorenulls=True).over(in_block).alias(f"_in_{c}") for c in columns])

    # last non-null value of each column in each block, in scan direction
    key = F.struct(*[F.col(c) for c in SERIES_ORDER])
    pick = F.max if not descending else F.min
    summary = b.groupBy("_blk", *by).agg(
        *[pick(F.when(F.col(c).isNotNull(), F.struct(key.alias("k"), F.col(c).alias("v")))).alias(f"_e_{c}")
          for c in columns]
    )
    blk_order = F.col("_blk").desc() if descending else F.col("_blk").asc()
    across = Window.partitionBy(*by).orderBy(blk_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "_blk", *by, *[F.last(F.col(f"_e_{c}.v"), ignorenulls=True).over(across).alias(f"_c_{c}") for c in columns]
    )
    joined = scanned.join(carried, on=["_blk", *by], how="left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_in_{c}"), F.col(f"_c_{c}")) for c in columns}
    out = joined.select(*[filled.get(c, F.col(c)).alias(c) for c in cols])
    return out.unionByName(untimed)


def fill_forward(readings: DataFrame, columns: Sequence[str], by: Sequence[str] = BY,
                 rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Fill nulls with the nearest earlier non-null value of the same sensor's series.

    Leading nulls remain; rows without a timestamp pass unchanged and never serve as a source.
    """
    return _fill(readings, columns, by, False, rows_per_block)


def fill_backward(readings: DataFrame, columns: Sequence[str], by: Sequence[str] = BY,
                  rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Fill nulls with the nearest later non-null value of the same sensor's series."""
    return _fill(readings, columns, by, True, rows_per_block)


def historical_trend(readings: DataFrame, by: Sequence[str] = BY, min_rows: int = 24,
                     rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Mean change of gas between consecutive readings of each series; 0 for short series.

    Differences inside a block come from ``lag``; the one difference across each
    block edge pairs a block's first row with the previous block's last row.
    """
    by = list(by)
    timed = readings.where(F.col("ts").isNotNull()).select(*by, *SERIES_ORDER, LABEL)
    b = blocks(timed, by, rows_per_block)
    w = Window.partitionBy("_blk", *by).orderBy(*_order(False))
    d = b.withColumn("_d", F.col(LABEL) - F.lag(LABEL).over(w))
    key = F.struct(*[F.col(c) for c in SERIES_ORDER])
    summary = d.groupBy("_blk", *by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_d").alias("_sd"),
        F.count("_d").alias("_cd"),
        F.min(F.struct(key.alias("k"), F.col(LABEL).alias("g"))).alias("_first"),
        F.max(F.struct(key.alias("k"), F.col(LABEL).alias("g"))).alias("_last"),
    )
    across = Window.partitionBy(*by).orderBy("_blk")
    edge = F.col("_first.g") - F.lag(F.col("_last.g")).over(across)
    summary = summary.withColumn("_edge", edge)
    per = summary.groupBy(*by).agg(
        F.sum("_n").alias("rows"),
        (F.coalesce(F.sum("_sd"), F.lit(0.0)) + F.coalesce(F.sum("_edge"), F.lit(0.0))).alias("_s"),
        (F.sum("_cd") + F.count("_edge")).alias("_c"),
    )
    trend = F.when(F.col("rows") <= min_rows, F.lit(0.0)).when(F.col("_c") > 0, F.col("_s") / F.col("_c"))
    return per.select(*by, F.col("rows").cast("bigint"), trend.alias("trend"))


def recent_trend(readings: DataFrame, by: Sequence[str] = BY, last: int = 24, min_rows: int = 24) -> DataFrame:
    """Mean change of gas across the last ``last`` readings of each series; 0 for short series.

    The rank filter becomes a partial top-k before the shuffle, so each group
    sends at most ``last`` rows per map task whatever its size.
    """
    by = list(by)
    timed = readings.where(F.col("ts").isNotNull()).select(*by, *SERIES_ORDER, LABEL)
    rows = timed.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    newest = Window.partitionBy(*by).orderBy(*_order(True))
    tail = timed.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= last)
    w = Window.partitionBy(*by).orderBy(*_order(False))
    diffs = tail.withColumn("_d", F.col(LABEL) - F.lag(LABEL).over(w)).groupBy(*by).agg(F.avg("_d").alias("_t"))
    out = rows.join(diffs, on=by, how="left")
    trend = F.when(F.col("rows") <= min_rows, F.lit(0.0)).otherwise(F.col("_t"))
    return out.select(*by, F.col("rows").cast("bigint"), trend.alias("trend"))


LATEST_COLUMNS = ["reading_id", "batch_id", "ts", "temperature", "humidity", "calibration_hours", "battery", "gas_ppm"]


def latest_reading(readings: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The last row of each series, whole: a null measure stays null.

    One partial-then-final ``max`` of a struct keyed by the series order, so a
    hot sensor is reduced map-side like any other.
    """
    by = list(by)
    rest = [c for c in LATEST_COLUMNS if c not in SERIES_ORDER]
    key = F.struct(*[F.col(c) for c in SERIES_ORDER], *[F.col(c) for c in rest])
    latest = readings.where(F.col("ts").isNotNull()).groupBy(*by).agg(F.max(key).alias("_r"))
    return latest.select(*by, *[F.col(f"_r.{c}").alias(c) for c in LATEST_COLUMNS])
