"""Training inputs: cleaning for the linear model, standardisation and the holdout split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firedamp.operators import quality
from firedamp.operators.common import attach
from firedamp.schema import CLEANING_COLUMNS, LABEL, PREDICTORS

Z_NAMES = {"temperature": "temperature_z", "humidity": "humidity_z", "calibration_hours": "calibration_z",
           "battery": "battery_z"}


def scaler_stats(df: DataFrame, columns: Sequence[str] = PREDICTORS) -> DataFrame:
    """One row: mean and population std of each column over its non-null values."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    return df.agg(*aggs)


def z_expr(x: Column, mean: Column, std: Column) -> Column:
    """(x − mean) / std, or x − mean for a constant column; null stays null."""
    return F.when(std > 0, (x - mean) / std).otherwise(x - mean)


def standardize(df: DataFrame, stats: DataFrame | None = None, keep: Sequence[str] = ("reading_id", "batch_id",
                                                                                      "sensor_id")) -> DataFrame:
    """Centre and scale the four predictors by mean and population std of all rows."""
    stats = stats if stats is not None else scaler_stats(df)
    joined = attach(df, stats)
    zs = [z_expr(F.col(c), F.col(f"{c}_mean"), F.col(f"{c}_std")).alias(Z_NAMES[c]) for c in PREDICTORS]
    return joined.select(*keep, *zs)


def split_threshold(test_share: float) -> str:
    """Hex prefix below which a hashed id falls in the test split."""
    return format(int(test_share * 16**8), "08x")


def is_test(reading_id: Column, seed: int = 42, test_share: float = 0.2) -> Column:
    """Repeatable test-split membership from a hash of the seed and reading id.

    Depends only on the id and seed: copies of a reading share a split and no
    repartitioning, re-run or added data moves a reading.
    """
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), reading_id.cast("string"))), 1, 8)
    return h < F.lit(split_threshold(test_share))


def holdout_split(df: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Every row with ``split`` 'train' or 'test'."""
    return df.withColumn(
        "split", F.when(is_test(F.col("reading_id"), seed, test_share), F.lit("test")).otherwise(F.lit("train"))
    )


def clean_for_training(readings: DataFrame, columns: Sequence[str] = CLEANING_COLUMNS, threshold: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Readings with missing values replaced by medians, and those with z-score outliers replaced as well."""
    imputed = quality.impute(readings, "median", columns)
    return imputed, quality.correct_outliers(imputed, "median", columns, threshold)


def prepare_training(readings: DataFrame, columns: Sequence[str] = CLEANING_COLUMNS,
                     threshold: float = 3.0) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Clean readings for the linear model: median imputation, then median replacement
    of z-score outliers on the imputed columns, gas included.

    Returns the cleaned rows and the side reports: outlier summary of the raw
    input, imputation report and correction audit.
    """
    columns = list(columns)
    imputed, cleaned = clean_for_training(readings, columns, threshold)
    reports = {
        "outliers": quality.outlier_summary(readings, columns, threshold),
        "imputation": quality.imputation_report(readings, imputed, "median", columns),
        "correction": quality.correction_audit(imputed, "median", None, columns, threshold),
    }
    return cleaned, reports


def complete_rows(df: DataFrame) -> Column:
    """Rows holding all four predictors and the label."""
    cond = F.col(LABEL).isNotNull()
    for c in PREDICTORS:
        cond = cond & F.col(c).isNotNull()
    return cond
