"""Readings sources: CSV round trip, by-name column selection and timestamp parsing."""

from __future__ import annotations

import os
import tempfile

from compare import assert_same_rows
from firedamp.sources.readings import RAW_SCHEMA, load_readings, parse_ts, read_readings_csv
from pyspark.sql import functions as F


def test_csv_round_trip_in_any_column_order(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "gas_readings.parquet"))
    shuffled = raw.select(*reversed(raw.columns))
    out = os.path.join(tempfile.mkdtemp(prefix="firedamp-csv-"), "readings")
    (shuffled.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    got = read_readings_csv(spark, out)
    want = load_readings(spark, os.path.join(small_dir, "gas_readings.parquet"))
    cols = want.columns
    # empty notes read back as null in CSV; compare notes after mapping empty to null
    norm = F.when(F.col("note") == "", F.lit(None)).otherwise(F.col("note"))
    a = [tuple(r) for r in got.withColumn("note", norm).select(*cols).collect()]
    b = [tuple(r) for r in want.withColumn("note", norm).select(*cols).collect()]
    assert_same_rows(a, b, cols)


def test_timestamp_rules(spark):
    rows = [("2024-01-02", "03:04:05"), (" 2024-01-02 ", " 03:04:05"), ("02/01/2024", "03:04:05"),
            ("2024-01-02", "03:04"), (None, "03:04:05"), ("", "03:04:05"), ("2024-02-30", "00:00:00")]
    df = spark.createDataFrame(rows, "fecha string, hora string")
    got = [r[0] for r in df.select(parse_ts(F.col("fecha"), F.col("hora"))).collect()]
    assert got[0] == got[1] and got[0].isoformat() == "2024-01-02T03:04:05"
    assert got[2:] == [None] * 5


def test_raw_schema_is_declared(spark, small_dir):
    df = spark.read.schema(RAW_SCHEMA).parquet(os.path.join(small_dir, "gas_readings.parquet"))
    assert [f.name for f in df.schema] == [f.name for f in RAW_SCHEMA]


def test_fast_parse_accepts_only_the_format(spark):
    """Texts that a plain cast would take but the format does not stay null; the format itself is never parsed twice."""
    rows = [("2024-2-9", "3:4:5"), ("2024-01-02", "03:04:05.5"), ("2024-01-02", "03:04:05Z"), ("2024-01-02", "24:00:00"), ("2024-02-29", "23:59:59")]
    df = spark.createDataFrame(rows, "fecha string, hora string").select(parse_ts(F.col("fecha"), F.col("hora")).alias("ts"))
    assert [r["ts"] and r["ts"].isoformat() for r in df.collect()] == [None] * 4 + ["2024-02-29T23:59:59"]
    assert "gettimestamp" not in df._jdf.queryExecution().optimizedPlan().toString().lower()
