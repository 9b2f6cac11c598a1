"""Outlier detection and correction, missing-value imputation, and their reports.

Column statistics are computed once for all requested columns in one
aggregate, kept as a one-row (or one-row-per-group) table and attached to the
readings, so flags, corrections and fills are plain column expressions.
Corrections and fills never drop or add rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firedamp.functions.stats import exact_quantiles, melt, quantile_columns
from firedamp.operators.common import attach, unpivot_row
from firedamp.operators.series import fill_backward, fill_forward
from firedamp.schema import CLEANING_COLUMNS, PREDICTORS

CORRECTION_METHODS = ("mean", "median", "trim", "winsorize")
IMPUTATION_METHODS = ("mean", "median", "ffill", "bfill")

FLAG_COLUMNS = ["reading_id", "batch_id", "sensor_id"]


def _check(method: str, allowed: Sequence[str]) -> None:
    if method not in allowed:
        raise ValueError(f"unknown method {method!r}; expected one of {', '.join(allowed)}")


def column_moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean and population std of each column (``_m{i}``, ``_s{i}``) per group."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_pop(c).alias(f"_s{i}")]
    return df.groupBy(*by).agg(*aggs)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """One row with the exact quantiles of each column, named ``_{name}{i}``."""
    long_df = melt(df, [], columns)
    q = quantile_columns(exact_quantiles(long_df, ["column_name"], "value", list(probs.values())),
                         ["column_name"], probs)
    aggs = []
    for i, c in enumerate(columns):
        for name in probs:
            aggs.append(F.max(F.when(F.col("column_name") == c, F.col(name))).alias(f"_{name}{i}"))
    return q.agg(*aggs)


def _zscore(x: Column, i: int) -> Column:
    return F.try_divide(x - F.col(f"_m{i}"), F.col(f"_s{i}"))


def _flag(x: Column, i: int, threshold: float) -> Column:
    return x.isNotNull() & (F.col(f"_s{i}") > 0) & (F.abs(_zscore(x, i)) > F.lit(float(threshold)))


def _flagged_cells(df: DataFrame, columns: Sequence[str], threshold: float, keep: Sequence[str],
                   fields: dict[str, Sequence[Column]]) -> DataFrame:
    """One row per flagged cell, carrying ``keep`` columns and per-column ``fields``."""
    structs = []
    for i, c in enumerate(columns):
        cell = F.struct(F.lit(c).alias("column_name"), *[f[i].alias(n) for n, f in fields.items()])
        structs.append(F.when(_flag(F.col(c), i, threshold), cell))
    return df.select(*keep, F.inline(F.array_compact(F.array(*structs))))


def outliers_zscore(readings: DataFrame, columns: Sequence[str] = CLEANING_COLUMNS, threshold: float = 3.0,
                    by: Sequence[str] = ()) -> DataFrame:
    """Cells more than ``threshold`` population standard deviations from their column mean.

    With ``by`` the mean and deviation are those of each group (per sensor),
    attached by an equi-join that AQE broadcasts or splits when skewed.
    """
    columns = list(columns)
    stats = column_moments(readings, columns, by)
    df = attach(readings, stats, by)
    return _flagged_cells(
        df, columns, threshold, FLAG_COLUMNS,
        {"value": [F.col(c) for c in columns], "z": [_zscore(F.col(c), i) for i, c in enumerate(columns)]},
    )


def outlier_summary(readings: DataFrame, columns: Sequence[str] = CLEANING_COLUMNS,
                    threshold: float = 3.0) -> DataFrame:
    """Per column: flagged count, its share of all rows, and mean, sample std, min, max."""
    columns = list(columns)
    moments = column_moments(readings, columns)
    df = attach(readings, moments)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(_flag(F.col(c), i, threshold)).alias(f"_k{i}"),
            F.avg(c).alias(f"_mean{i}"), F.stddev_samp(c).alias(f"_std{i}"),
            F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}"),
        ]
    wide = df.agg(*aggs)
    n = range(len(columns))
    out = unpivot_row(wide, ["_rows"], columns, {
        "outlier_count": [f"_k{i}" for i in n], "mean": [f"_mean{i}" for i in n],
        "std": [f"_std{i}" for i in n], "min": [f"_min{i}" for i in n], "max": [f"_max{i}" for i in n],
    })
    return out.select(
        "column_name", F.col("outlier_count").cast("bigint"),
        F.try_divide(F.lit(100.0) * F.col("outlier_count"), F.col("_rows")).alias("outlier_percent"),
        "mean", "std", "min", "max",
    )


def iqr_fences(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """One row with each column's interquartile fences, ``_lo{i}`` and ``_hi{i}``."""
    if exact:
        q = column_quantiles(df, columns, {"q1": 0.25, "q3": 0.75})
    else:
        q = df.agg(*[F.percentile_approx(c, [0.25, 0.75], 10000).alias(f"_a{i}") for i, c in enumerate(columns)])
        q = q.select(*[F.col(f"_a{i}")[j].alias(f"_{n}{i}") for i in range(len(columns))
                       for j, n in enumerate(("q1", "q3"))])
    cols = []
    for i in range(len(columns)):
        iqr = F.col(f"_q3{i}") - F.col(f"_q1{i}")
        cols += [(F.col(f"_q1{i}") - F.lit(1.5) * iqr).alias(f"_lo{i}"),
                 (F.col(f"_q3{i}") + F.lit(1.5) * iqr).alias(f"_hi{i}")]
    return q.select(*cols)


def outliers_iqr(readings: DataFrame, columns: Sequence[str] = PREDICTORS + ["gas_ppm"],
                 exact: bool = True) -> DataFrame:
    """Cells strictly outside their column's interquartile fences."""
    columns = list(columns)
    df = attach(readings, iqr_fences(readings, columns, exact))
    structs = []
    for i, c in enumerate(columns):
        x, lo, hi = F.col(c), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        cell = F.struct(F.lit(c).alias("column_name"), x.alias("value"), lo.alias("lower"), hi.alias("upper"))
        structs.append(F.when(x.isNotNull() & ((x < lo) | (x > hi)), cell))
    return df.select(*FLAG_COLUMNS, F.inline(F.array_compact(F.array(*structs))))


def _correction_stats(readings: DataFrame, columns: Sequence[str], method: str) -> tuple[DataFrame, list]:
    """Statistics the correction needs and, per column, the corrected-value expression."""
    moments = column_moments(readings, columns)
    if method == "mean":
        repl = [F.col(f"_m{i}") for i in range(len(columns))]
        return moments, repl
    if method == "median":
        q = column_quantiles(readings, columns, {"med": 0.5})
        repl = [F.col(f"_med{i}") for i in range(len(columns))]
    elif method == "trim":
        q = iqr_fences(readings, columns)
        repl = [F.greatest(F.col(f"_lo{i}"), F.least(F.col(f"_hi{i}"), F.col(c))) for i, c in enumerate(columns)]
    else:
        q = column_quantiles(readings, columns, {"p05": 0.05, "p95": 0.95})
        repl = [F.greatest(F.col(f"_p05{i}"), F.least(F.col(f"_p95{i}"), F.col(c))) for i, c in enumerate(columns)]
    return moments.crossJoin(q), repl


def correct_outliers(readings: DataFrame, method: str = "mean", columns: Sequence[str] = CLEANING_COLUMNS,
                     threshold: float = 3.0) -> DataFrame:
    """Replace z-score outliers by the column mean or median, or clip them to the IQR
    fences (trim) or to the 5th and 95th percentiles (winsorize).

    Statistics are those of the uncorrected columns, outliers included; only
    flagged cells change. Raises ``ValueError`` for an unknown method.
    """
    _check(method, CORRECTION_METHODS)
    columns = list(columns)
    stats, repl = _correction_stats(readings, columns, method)
    df = attach(readings, stats)
    out = {c: F.when(_flag(F.col(c), i, threshold), repl[i]).otherwise(F.col(c)) for i, c in enumerate(columns)}
    return df.select(*[out.get(c, F.col(c)).alias(c) for c in readings.columns])


def correction_audit(readings: DataFrame, method: str, run_at, columns: Sequence[str] = CLEANING_COLUMNS,
                     threshold: float = 3.0) -> DataFrame:
    """Every flagged cell of one correction run: original, corrected, replacement, method, run time."""
    _check(method, CORRECTION_METHODS)
    columns = list(columns)
    stats, repl = _correction_stats(readings, columns, method)
    df = attach(readings, stats)
    replacement = repl if method in ("mean", "median") else [F.lit(None).cast("double")] * len(columns)
    cells = _flagged_cells(
        df, columns, threshold, FLAG_COLUMNS,
        {"original": [F.col(c) for c in columns], "corrected": repl, "replacement": replacement},
    )
    return cells.select(
        *FLAG_COLUMNS, "column_name", F.lit(method).alias("method"), "original", "corrected", "replacement",
        F.lit(run_at).cast("timestamp_ntz").alias("run_at"),
    )


def impute(readings: DataFrame, method: str = "mean", columns: Sequence[str] = CLEANING_COLUMNS) -> DataFrame:
    """Fill nulls by the column mean or median, or along each sensor's series (ffill, bfill)."""
    _check(method, IMPUTATION_METHODS)
    columns = list(columns)
    if method == "ffill":
        return fill_forward(readings, columns)
    if method == "bfill":
        return fill_backward(readings, columns)
    if method == "mean":
        stats = readings.agg(*[F.avg(c).alias(f"_f{i}") for i, c in enumerate(columns)])
    else:
        stats = column_quantiles(readings, columns, {"f": 0.5})
    df = attach(readings, stats)
    out = {c: F.coalesce(F.col(c), F.col(f"_f{i}")) for i, c in enumerate(columns)}
    return df.select(*[out.get(c, F.col(c)).alias(c) for c in readings.columns])


def imputation_report(before: DataFrame, after: DataFrame, method: str,
                      columns: Sequence[str] = CLEANING_COLUMNS) -> DataFrame:
    """Missing counts before and after one imputation run; complete columns omitted."""
    _check(method, IMPUTATION_METHODS)
    columns = list(columns)
    b = before.agg(*[F.count_if(F.col(c).isNull()).alias(f"_b{i}") for i, c in enumerate(columns)])
    a = after.agg(*[F.count_if(F.col(c).isNull()).alias(f"_a{i}") for i, c in enumerate(columns)])
    wide = b.crossJoin(a)
    n = range(len(columns))
    out = unpivot_row(wide, [], columns, {"initial_missing": [f"_b{i}" for i in n],
                                          "remaining_missing": [f"_a{i}" for i in n]})
    return out.where(F.col("initial_missing") > 0).select(
        "column_name", F.lit(method).alias("method"),
        F.col("initial_missing").cast("bigint"), F.col("remaining_missing").cast("bigint"),
        (F.col("initial_missing") - F.col("remaining_missing")).cast("bigint").alias("imputed_count"),
    )


def outlier_union(rows: DataFrame, columns: Sequence[str] = PREDICTORS) -> DataFrame:
    """Distinct readings flagged by the IQR rule in at least one predictor, fences from ``rows``."""
    flags = outliers_iqr(rows, columns)
    return flags.groupBy("reading_id").agg(F.count_distinct("column_name").cast("int").alias("flagged_columns"))


def exclude_outliers(rows: DataFrame, columns: Sequence[str] = PREDICTORS) -> DataFrame:
    """The rows whose reading is not in the predictor outlier union of the same rows."""
    ids = outlier_union(rows, columns).select("reading_id")
    return rows.join(ids, on="reading_id", how="left_anti").select(*rows.columns)
