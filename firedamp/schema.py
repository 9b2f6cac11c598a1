"""Column names shared by every operator."""

from __future__ import annotations

# Measures of a loaded reading, in the order the reports list them.
MEASURES = ["temperature", "humidity", "calibration_hours", "calibration_days", "battery", "gas_ppm"]

# The four model predictors, in model order: T, H, C, B.
PREDICTORS = ["temperature", "humidity", "calibration_hours", "battery"]

# Regression target, methane in ppm.
LABEL = "gas_ppm"

# Columns that outlier detection, correction and imputation use by default.
CLEANING_COLUMNS = ["temperature", "humidity", "gas_ppm", "battery"]

# Loaded readings, in output order.
READING_COLUMNS = [
    "reading_id",
    "batch_id",
    "sensor_id",
    "ts",
    "temperature",
    "humidity",
    "calibration_hours",
    "calibration_days",
    "battery",
    "gas_ppm",
    "note",
]

# Series order of one sensor: time, then reading id, then upload.
SERIES_ORDER = ["ts", "reading_id", "batch_id"]

# Model codes in their fixed tie-break order.
MODEL_ORDER = ["linear", "forest", "boosted", "seasonal"]

PPM_PER_PERCENT = 10000.0
