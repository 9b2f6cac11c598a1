"""Gas unit conversions over whole columns: ppm and percent (1% = 10,000 ppm)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firedamp.schema import PPM_PER_PERCENT


def ppm_to_percent(ppm: Column) -> Column:
    return ppm / F.lit(PPM_PER_PERCENT)


def percent_to_ppm(percent: Column) -> Column:
    return percent * F.lit(PPM_PER_PERCENT)
