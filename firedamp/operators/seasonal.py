"""Seasonal model: piecewise-linear trend times (1 + seasons + regressors).

The additive-multiplicative form of Taylor and Letham's "Forecasting at Scale"
(2018): y(t) = g(t) · (1 + s(t) + Xβ) + ε, with g a trend whose slope may
change at evenly spaced changepoints over the first 80% of history, s Fourier
series for yearly, weekly and daily seasons, and X the standardised
predictors. Priors become ridge penalties, applied per column by rescaling
columns before an unstandardised fit.

Fitting alternates two distributed least-squares solves (one aggregate pass
each): the trend with the multiplier fixed, then the multiplier with the
trend fixed. Tasks sum up products of basis values for the fit; scoring is a
column expression. Only these sums and coefficients reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firedamp.operators.common import dealt
from firedamp.schema import LABEL, PREDICTORS

# Seasons: name, period in days, Fourier order.
SEASONS = [("yearly", 365.25, 10), ("weekly", 7.0, 3), ("daily", 1.0, 4)]
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
REGRESSOR_PRIOR = 10.0
TREND_BASE_PRIOR = 5.0
INTERVAL_Z = 1.959963984540054  # two-sided 95% normal quantile


@dataclass
class SeasonalParams:
    """Everything needed to score: time scaling, changepoints, coefficients, noise."""

    t0_us: int
    span_us: int
    y_scale: float
    changepoints: list[float]
    means: dict[str, float]
    stds: dict[str, float]
    trend_coef: list[float] = field(default_factory=list)
    mult_coef: list[float] = field(default_factory=list)
    sigma: float = 0.0
    seasons: list = field(default_factory=lambda: [list(s) for s in SEASONS])

    def to_dict(self) -> dict:
        return asdict(self)

    @staticmethod
    def from_dict(d: dict) -> "SeasonalParams":
        return SeasonalParams(**d)


def _days(ts: Column) -> Column:
    """Days since the epoch of a local timestamp, zone-free."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            ts.cast("timestamp_ntz")).cast("double") / F.lit(86400e6)


def with_time(df: DataFrame, ts_col: str, p: SeasonalParams) -> DataFrame:
    """Add ``_sd`` (days since the epoch) and ``_st`` (history-scaled time), computed once per row."""
    out = df.withColumn("_sd", _days(F.col(ts_col)))
    return out.withColumn("_st", (F.col("_sd") * F.lit(86400e6) - F.lit(float(p.t0_us))) / F.lit(float(p.span_us)))


def trend_basis(p: SeasonalParams) -> list[Column]:
    t = F.col("_st")
    return [F.lit(1.0), t] + [F.greatest(F.lit(0.0), t - F.lit(c)) for c in p.changepoints]


def trend_priors(p: SeasonalParams) -> list[float]:
    return [TREND_BASE_PRIOR, TREND_BASE_PRIOR] + [CHANGEPOINT_PRIOR] * len(p.changepoints)


def mult_basis(p: SeasonalParams) -> list[Column]:
    """Seasonal Fourier terms of ``_sd``, then standardised predictors."""
    d = F.col("_sd")
    out = []
    for _, period, order in p.seasons:
        for n in range(1, int(order) + 1):
            ang = F.lit(2.0 * math.pi * n / float(period)) * d
            out += [F.sin(ang), F.cos(ang)]
    for c in PREDICTORS:
        s = p.stds[c] if p.stds[c] and p.stds[c] > 0 else 1.0
        out.append((F.col(c) - F.lit(p.means[c])) / F.lit(s))
    return out


def mult_priors(p: SeasonalParams) -> list[float]:
    n_season = sum(2 * int(o) for _, _, o in p.seasons)
    return [SEASONALITY_PRIOR] * n_season + [REGRESSOR_PRIOR] * len(PREDICTORS)


def _dot(cols: list[Column], coef: list[float]) -> Column:
    total = F.lit(0.0)
    for c, b in zip(cols, coef):
        if b != 0.0:
            total = total + c * F.lit(float(b))
    return total


def _terms(p: SeasonalParams, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of ``trend_basis`` and ``mult_basis``, from ``_sd``, ``_st`` and the predictors of some rows."""
    days, t = rows[0], rows[1]
    trend = np.stack([np.ones_like(t), t, *[np.maximum(0.0, t - c) for c in p.changepoints]])
    turns = [2.0 * math.pi * n / float(period) * days for _, period, order in p.seasons for n in range(1, int(order) + 1)]
    scaled = [(x - p.means[c]) / (p.stds[c] if p.stds[c] and p.stds[c] > 0 else 1.0) for c, x in zip(PREDICTORS, rows[2:])]
    return trend, np.stack([*[f(a) for a in turns for f in (np.sin, np.cos)], *scaled])


def _solve(data: DataFrame, p: SeasonalParams, trend: list[float], mult: list[float], part: str, reg: float) -> list[float]:
    """Ridge least squares of one part of the model with the other one fixed; column j penalised by 1/prior_j².

    Tasks add up the products of every two columns over their rows, and only
    these sums reach the driver. The penalty is relative to the target's deviation.
    """
    priors = np.array(trend_priors(p) if part == "trend" else mult_priors(p))
    size = len(priors) + 2

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for b in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns])
            slopes, seasons = _terms(p, rows[:-1])
            g, m = trend @ slopes, 1.0 + mult @ seasons
            x, y = (slopes * m, rows[-1]) if part == "trend" else (seasons * g, rows[-1] - g)
            x = np.vstack([x * priors[:, None], y, np.ones_like(y)])
            total += x @ x.T
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    trend, mult = np.array(trend), np.array(mult)
    found = data.select("_sd", "_st", *PREDICTORS, "_ys").mapInArrow(products, "sums array<double>").collect()
    total = np.sum([r["sums"] for r in found], axis=0).reshape(size, size)
    n = total[-1, -1]
    total, means = total / n, total[-1] / n
    spread = math.sqrt(max(total[-2, -2] - means[-2] ** 2, 0.0)) or abs(means[-2]) or 1.0
    square = total[:-2, :-2] + np.eye(len(priors)) * reg / spread
    return (np.linalg.lstsq(square, total[:-2, -2], rcond=None)[0] * priors).tolist()


def fit(train: DataFrame, iterations: int = 2) -> SeasonalParams:
    """Fit on rows with ``ts``, the four predictors and gas all present.

    Only time, predictors and gas are kept in memory, 7 numbers a row; each pass
    computes the basis from them.
    """
    stats = train.agg(
        F.min(_us_col()).alias("t0"), F.max(_us_col()).alias("t1"), F.max(F.abs(F.col(LABEL))).alias("ymax"),
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in PREDICTORS], *[F.stddev_pop(c).alias(f"s_{c}") for c in PREDICTORS],
    ).first()
    if stats["n"] is None or stats["n"] < 2:
        raise ValueError("too few complete rows to fit the seasonal model")
    span = max(int(stats["t1"] - stats["t0"]), 1)
    p = SeasonalParams(
        t0_us=int(stats["t0"]), span_us=span, y_scale=float(stats["ymax"] or 1.0) or 1.0,
        changepoints=[CHANGEPOINT_RANGE * j / N_CHANGEPOINTS for j in range(1, N_CHANGEPOINTS + 1)],
        means={c: float(stats[f"m_{c}"]) for c in PREDICTORS},
        stds={c: float(stats[f"s_{c}"] or 0.0) for c in PREDICTORS},
    )
    n = float(stats["n"])
    tb, mb = trend_basis(p), mult_basis(p)
    y, g, m = F.col("_ys"), F.col("_g"), F.col("_m")
    mult = [0.0] * len(mb)
    data = with_time(train, "ts", p).select("_sd", "_st", *PREDICTORS, (F.col(LABEL) / F.lit(p.y_scale)).alias("_ys"))
    data = dealt(data, stats["n"]).persist()
    try:
        # start: trend alone, weakly penalised, to size the noise
        trend = _solve(data, p, [0.0] * len(tb), mult, "trend", 1e-6 / n)
        resid = data.select(((y - _dot(tb, trend)) ** 2).alias("r")).agg(F.avg("r")).first()[0] or 1e-6
        reg = max(resid, 1e-12) / n
        for _ in range(iterations):
            mult = _solve(data, p, trend, mult, "mult", reg)
            trend = _solve(data, p, trend, mult, "trend", reg)
        p.trend_coef, p.mult_coef = trend, mult
        staged = data.withColumn("_g", _dot(tb, trend)).withColumn("_m", F.lit(1.0) + _dot(mb, mult))
        p.sigma = math.sqrt(staged.agg(F.avg((y - g * m) ** 2)).first()[0]) * p.y_scale
    finally:
        data.unpersist()
    return p


def _us_col() -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col("ts").cast("timestamp_ntz"))


def _slope_variance(p: SeasonalParams) -> float:
    """Variance of the slope that future changepoints add per unit of scaled time.

    Changepoints go on at the rate of the history, each with a slope change drawn
    from a Laplace distribution as wide as the fitted changes are on average.
    """
    changes = p.trend_coef[2:]
    spread = sum(map(abs, changes)) / max(len(changes), 1)
    return len(changes) * 2.0 * spread**2


def add_prediction(df: DataFrame, ts_col: str, p: SeasonalParams, out: str = "_pred",
                   trend_out: str | None = None, half_out: str | None = None) -> DataFrame:
    """Add the model value in ppm at ``ts_col`` (and optionally the trend alone), using
    the frame's predictors as regressors.

    ``half_out`` adds half the width of the 95% interval. Within the history it
    covers the noise; beyond it also the slope changes still to come. A change at
    time s moves the trend at t by its size times t - s, and summed over all
    times since the history's end that gives a variance growing with the cube of the horizon.
    """
    cols = df.columns
    staged = with_time(df, ts_col, p)
    staged = staged.withColumn("_g", _dot(trend_basis(p), p.trend_coef))
    staged = staged.withColumn("_m", F.lit(1.0) + _dot(mult_basis(p), p.mult_coef))
    keep = [*cols, (F.col("_g") * F.col("_m") * F.lit(p.y_scale)).alias(out)]
    if trend_out:
        keep.append((F.col("_g") * F.lit(p.y_scale)).alias(trend_out))
    if half_out:
        ahead = F.greatest(F.lit(0.0), F.col("_st") - F.lit(1.0))
        trend = F.lit(p.y_scale**2 * _slope_variance(p) / 3.0) * F.col("_m") ** 2 * ahead**3
        keep.append((F.lit(INTERVAL_Z) * F.sqrt(F.lit(p.sigma**2) + trend)).alias(half_out))
    return staged.select(*keep)
