"""Readings source: raw sensor lines to typed, renamed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firedamp.schema import READING_COLUMNS

DEFAULT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_TS_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Headers of an uploaded readings file and the standard names they map to.
RAW_TO_STANDARD = {
    "temperatura_sensor": "temperature",
    "humedad_ambiente": "humidity",
    "tiempo_desde_calibracion": "calibration_hours",
    "nivel_bateria": "battery",
    "nivel_gas_metano": "gas_ppm",
    "observacion": "note",
}

RAW_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("hora", T.StringType()),
        T.StructField("temperatura_sensor", T.DoubleType()),
        T.StructField("humedad_ambiente", T.DoubleType()),
        T.StructField("tiempo_desde_calibracion", T.DoubleType()),
        T.StructField("nivel_bateria", T.DoubleType()),
        T.StructField("nivel_gas_metano", T.DoubleType()),
        T.StructField("observacion", T.StringType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("calibration_hours", T.DoubleType()),
        T.StructField("calibration_days", T.DoubleType()),
        T.StructField("battery", T.DoubleType()),
        T.StructField("gas_ppm", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)


def no_nan(c: Column) -> Column:
    """NaN becomes SQL null; every other value, null included, passes through."""
    return F.when(~F.isnan(c), c)


def parse_ts(date_text: Column, time_text: Column, fmt: str = DEFAULT_TS_FORMAT) -> Column:
    """Date and time texts, without the white space around them, joined by one space, read as a local timestamp.

    Null when either part is null or the text does not match ``fmt``. The lenient
    ``try_to_timestamp`` only guards the strict wall-clock parse, so unparseable text
    never raises under ANSI mode and the result never shifts with the session zone.
    Text of the default format's shape is cast instead, which takes a fraction of the time.
    """
    blanks = F.lit(" \t\n\r\x0b\x0c")
    text = F.concat(F.trim(date_text, blanks), F.lit(" "), F.trim(time_text, blanks))
    if fmt == DEFAULT_TS_FORMAT:
        return F.when(text.rlike(DEFAULT_TS_SHAPE), text.try_cast("timestamp_ntz"))
    return F.when(
        F.try_to_timestamp(text, F.lit(fmt)).isNotNull(),
        F.to_timestamp_ntz(text, F.lit(fmt)),
    )


def to_readings(raw: DataFrame, ts_format: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """Raw readings lines, selected by header name, to the standard readings columns.

    One row per input line: nothing is dropped, de-duplicated or range-checked.
    NaN measures become null; ``calibration_days`` is hours / 24, not floored.
    """
    measures = {
        std: no_nan(F.col(raw_name).cast("double"))
        for raw_name, std in RAW_TO_STANDARD.items()
        if std != "note"
    }
    out = raw.select(
        F.col("reading_id").cast("bigint").alias("reading_id"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("sensor_id").cast("bigint").alias("sensor_id"),
        parse_ts(F.col("fecha"), F.col("hora"), ts_format).alias("ts"),
        *[c.alias(name) for name, c in measures.items()],
        F.col("observacion").cast("string").alias("note"),
    )
    out = out.withColumn("calibration_days", F.col("calibration_hours") / F.lit(24.0))
    return out.select(*READING_COLUMNS)


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings lines from Parquet, with the declared schema applied by name."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_readings_csv(spark: SparkSession, path: str, ts_format: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """A headed readings CSV file (or folder of them), loaded as readings.

    Columns are found by header name, whatever their order, and typed by the
    declared schema; text that is not a number becomes null rather than failing
    the job. Nothing is inferred from the data.
    """
    text = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    typed = text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])
    return to_readings(typed, ts_format)


def load_readings(spark: SparkSession, path: str, ts_format: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """Readings table at ``path`` (Parquet) in standard form."""
    return to_readings(read_raw_readings(spark, path), ts_format)
