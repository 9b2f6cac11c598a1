"""How far new readings differ from old ones, for the fleet and for each sensor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firedamp.functions.stats import melt
from firedamp.schema import LABEL, PREDICTORS
from firedamp.session import checkpoint_lineage


def data_shift(old: DataFrame, new: DataFrame, columns: Sequence[str] = (*PREDICTORS, LABEL)) -> DataFrame:
    """Per sensor and measure, and per measure for all sensors (``sensor_id`` null): counts, distance and outliers.

    ``distance`` is the largest gap between the two cumulative shares (the
    Kolmogorov-Smirnov distance), ``outside`` the number of new values beyond all
    old ones; both are null where a side has no values. Repeated lines of an upload count once.

    Values are counted first, then cumulated in ranges, so neither the fleet nor a
    busy sensor is sorted in one task.
    """
    columns, keys = list(columns), ["whole", "sensor_id", "column_name"]
    sides = [df.dropDuplicates(["batch_id", "reading_id"]).select("sensor_id", F.lit(i).alias("_new"), *columns) for i, df in enumerate((old, new))]
    rows = sides[0].unionByName(sides[1])
    counts = melt(rows, ["sensor_id", "_new"], columns).where("value is not null").groupBy(F.lit(False).alias("whole"), "sensor_id", "column_name", "value").agg(
        F.count_if(F.col("_new") == 0).alias("_o"), F.count_if(F.col("_new") == 1).alias("_n"))
    fleet = counts.groupBy(F.lit(True).alias("whole"), F.lit(0).cast("long").alias("sensor_id"), "column_name", "value").agg(F.sum("_o").alias("_o"), F.sum("_n").alias("_n"))
    # Range bounds come from a sample: keep the result, so that blocks and their contents agree.
    ranged = checkpoint_lineage(counts.unionByName(fleet).repartitionByRange(*keys, "value").withColumn("_pid", F.spark_partition_id()))

    per_key = Window.partitionBy(*keys)
    earlier = per_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ranged.groupBy("_pid", *keys).agg(F.sum("_o").alias("_bo"), F.sum("_n").alias("_bn"), *[f(F.when(F.col("_o") > 0, F.col("value"))).alias(a) for f, a in ((F.min, "_lo"), (F.max, "_hi"))])
    blocks = blocks.select("_pid", *keys, *[F.coalesce(F.sum(b).over(earlier), F.lit(0)).alias(f"{b}_before") for b in ("_bo", "_bn")],
                           F.sum("_bo").over(per_key).alias("old_count"), F.sum("_bn").over(per_key).alias("new_count"),
                           F.min("_lo").over(per_key).alias("_low"), F.max("_hi").over(per_key).alias("_high"))
    sofar = Window.partitionBy("_pid", *keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({"_co": F.sum("_o").over(sofar), "_cn": F.sum("_n").over(sofar)}).join(blocks, ["_pid", *keys])
    gap = F.abs(F.try_divide(F.col("_bo_before") + F.col("_co"), F.col("old_count")) - F.try_divide(F.col("_bn_before") + F.col("_cn"), F.col("new_count")))
    beyond = (F.col("value") < F.col("_low")) | (F.col("value") > F.col("_high"))
    found = summed.groupBy(*keys).agg(F.max("old_count").alias("old_count"), F.max("new_count").alias("new_count"), F.max(gap).alias("distance"),
                                      F.sum(F.when(beyond, F.col("_n")).otherwise(0)).alias("outside"))

    every = rows.select(F.lit(False).alias("whole"), "sensor_id").distinct().unionByName(rows.sparkSession.sql("select true as whole, 0L as sensor_id"))
    out = every.select("*", F.explode(F.array(*map(F.lit, columns))).alias("column_name")).join(found, keys, "left").fillna(0, ["old_count", "new_count"])
    both = (F.col("old_count") > 0) & (F.col("new_count") > 0)
    return out.select(F.when(~F.col("whole"), F.col("sensor_id")).alias("sensor_id"), "column_name", "old_count", "new_count",
                      F.when(both, F.col("distance")).alias("distance"), F.when(both, F.col("outside")).alias("outside"))
