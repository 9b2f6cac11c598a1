"""How far each sensor reads above or below the fleet under equal conditions."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firedamp.schema import LABEL, PREDICTORS

#: Smallest eigenvalue of the predictors' correlations within sensors at which their effects count as unique.
LEAST_SPREAD = 1e-10


def sensor_offsets(readings: DataFrame) -> DataFrame:
    """(sensor_id, readings, offset_ppm, error_ppm), by least squares over all complete readings.

    Gas is explained by one constant per sensor and by effects of the four
    predictors that all sensors share. The effects depend only on how readings vary
    within their sensor, so one pass of sums per sensor is enough, and only the sums
    over all sensors reach the driver. ``offset_ppm`` is null where the
    predictors do not settle their effects, ``error_ppm`` for a single reading.
    """
    names = [*PREDICTORS, LABEL]
    pairs = {(a, b): f"_s{i}{j}" for (i, a), (j, b) in combinations_with_replacement(enumerate(names), 2)}
    sums = readings.dropna(subset=names).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(c).alias(f"_m_{c}") for c in names],
        *[(F.covar_pop(a, b) * F.count(F.lit(1))).alias(c) for (a, b), c in pairs.items()])
    total = sums.agg(F.sum("readings").alias("n"), *[F.sum(F.col(f"_m_{c}") * F.col("readings")).alias(f"_m_{c}") for c in names],
                     *[F.sum(c).alias(c) for c in pairs.values()]).first()

    if not total["n"]:
        return sums.select("sensor_id", "readings", *[F.lit(None).cast("double").alias(c) for c in ("offset_ppm", "error_ppm")])
    both = np.array([[total[pairs.get((a, b)) or pairs[b, a]] for b in names] for a in names])
    scale = np.sqrt(np.diag(both)[:-1])
    scale[scale == 0] = 1.0
    alike = both[:-1, :-1] / np.outer(scale, scale)
    unique = np.linalg.eigvalsh(alike)[0] > LEAST_SPREAD
    # Without unique effects the smallest ones serve: the errors are the same for all of them.
    effects = (np.linalg.pinv(alike, rcond=LEAST_SPREAD, hermitian=True) @ (both[:-1, -1] / scale) / scale).tolist()

    def above(c: str) -> Column:
        return F.col(f"_m_{c}") - F.lit(total[f"_m_{c}"] / total["n"])

    weights = dict(zip(names, [*(-e for e in effects), 1.0]))
    offset = sum((F.lit(weights[c]) * above(c) for c in PREDICTORS), above(LABEL))
    squares = sum((F.lit((1 if a == b else 2) * weights[a] * weights[b]) * F.col(c) for (a, b), c in pairs.items()), F.lit(0.0))
    error = F.sqrt(F.greatest(squares, F.lit(0.0)) / F.col("readings"))
    return sums.select("sensor_id", "readings", F.when(F.lit(bool(unique)), offset).alias("offset_ppm"), F.when(F.col("readings") > 1, error).alias("error_ppm"))
