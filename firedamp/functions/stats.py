"""Distributed statistics shared by the operators.

Exact quantiles never gather a group into one task: values are first counted
per distinct value (map-side combined), the distinct values are range
partitioned, and each wanted rank is found in the one block that holds it.
A hot group (one sensor with a third of all rows) is spread over as many
range partitions as its distinct values need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firedamp.session import checkpoint_lineage


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are non-null; null for n < 2 or a zero variance."""
    sxy = F.regr_sxy(a, b)
    sxx = F.regr_syy(a, b)  # regr_* take (y, x): syy is the variance sum of a
    syy = F.regr_sxx(a, b)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Rounding can carry a perfect correlation past 1.
    return F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)


def melt(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "column_name",
         value: str = "value") -> DataFrame:
    """Long format: one row per (input row, column) with the column's name and value."""
    return df.select(
        *ids,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
        ).alias("_m"),
    ).select(*ids, f"_m.{name}", f"_m.{value}")


def ranked_values(long_df: DataFrame, keys: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    """Distinct values per key with their multiplicity and rank range, without a global sort.

    Returns ``(ranked, blocks)``. ``ranked`` holds (keys..., value, _c, _pid, _start, _end)
    where ``_start`` and ``_end`` bound the value's ranks inside its range block;
    ``blocks`` holds (_pid, keys..., _tot, _off, _n): each block's size, its first
    rank within the key, and the key's non-null count. A value's ranks within its
    key are therefore ``_off + _start`` to ``_off + _end - 1``, counting from 0.
    """
    keys = list(keys)
    counts = (
        long_df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranged = counts.repartitionByRange(*keys, value).withColumn("_pid", F.spark_partition_id())
    block = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_end", F.sum("_c").over(block)).withColumn("_start", F.col("_end") - F.col("_c"))
    # Range bounds come from a sample, so two plans of this frame could number blocks
    # differently. Materialise it once (a reliable checkpoint of the distinct-value
    # counts, far smaller than the data) so block sizes and block contents agree.
    ranged = checkpoint_lineage(ranged)

    blocks = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_tot"))
    by_key = Window.partitionBy(*keys)
    blocks = (
        blocks.withColumn("_off", F.sum("_tot").over(by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_off", F.coalesce(F.col("_off"), F.lit(0)))
        .withColumn("_n", F.sum("_tot").over(by_key))
    )
    return ranged, blocks


def exact_quantiles(long_df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys``, interpolating between ranks.

    The quantile at q sits at position q·(n − 1) of the ascending non-null values
    (counting from 0), linearly interpolated between its two neighbouring ranks,
    as NumPy's and DuckDB's default. Returns (keys..., prob, quantile).
    """
    keys = list(keys)
    ranged, blocks = ranked_values(long_df, keys, value)
    prob_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob")
    targets = blocks.select("_pid", *keys, "_tot", "_off", "_n", prob_rows)
    targets = targets.withColumn("_pos", F.col("prob") * (F.col("_n") - 1))
    targets = targets.select(
        "_pid", *keys, "_tot", "_off", "prob", "_pos",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("side"), F.floor("_pos").cast("long").alias("rank")),
                F.struct(F.lit("hi").alias("side"), F.ceil("_pos").cast("long").alias("rank")),
            )
        ).alias("_t"),
    ).select(
        *[F.col(k).alias(f"_t_{k}") for k in ["_pid", *keys]], "prob", "_pos", "_t.side",
        (F.col("_t.rank") - F.col("_off")).alias("_lr"), "_tot",
    )
    targets = targets.where((F.col("_lr") >= 0) & (F.col("_lr") < F.col("_tot"))).drop("_tot")

    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in ["_pid", *keys]]
    hit = ranged.join(targets, on=cond, how="inner").where(
        (F.col("_lr") >= F.col("_start")) & (F.col("_lr") < F.col("_end"))
    )
    hit = hit.select(*keys, "prob", "_pos", "side", F.col(value).alias("_v"))
    out = hit.groupBy(*keys, "prob").agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("_hi"),
        F.max("_pos").alias("_pos"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    return out.select(*keys, "prob", (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("quantile"))


def approx_quantiles(long_df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald–Khanna sketch, mergeable, one pass).

    With ``accuracy`` A each result is a column value whose rank is within n/A of
    the exact position. Returns (keys..., prob, quantile).
    """
    keys = list(keys)
    agg = long_df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("_qs")
    )
    return agg.select(
        *keys,
        F.posexplode("_qs").alias("_i", "quantile"),
    ).select(*keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("prob"),
             "quantile")


def quantile_columns(qdf: DataFrame, keys: Sequence[str], named: dict[str, float]) -> DataFrame:
    """Long quantile rows to one row per key with a column per named probability."""
    return qdf.groupBy(*keys).agg(
        *[F.max(F.when(F.abs(F.col("prob") - F.lit(p)) < 1e-12, F.col("quantile"))).alias(n)
          for n, p in named.items()]
    )
