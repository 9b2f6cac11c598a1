"""The seasonal fit finds the best coefficients, wherever the rows are."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from firedamp.operators import models, seasonal


def test_a_plain_trend_is_found_whole(spark):
    """Gas that only rises with time, made up for the test, leaves next to nothing unexplained."""
    draw = np.random.default_rng(4)
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(hours=5 * i), *(float(v) for v in draw.uniform(10, 90, 4)), 2000.0 + 2.0 * i) for i in range(900)]
    rd = spark.createDataFrame(rows, f"ts timestamp_ntz, {', '.join(f'{c} double' for c in models.PREDICTORS)}, gas_ppm double")
    p = seasonal.fit(rd.repartition(3))
    assert p.sigma < 1.0
    assert p.trend_coef[0] * p.y_scale == pytest.approx(2000.0, rel=0.01)
    again = seasonal.fit(rd.repartition(5))
    assert again.sigma == pytest.approx(p.sigma, rel=1e-3)
