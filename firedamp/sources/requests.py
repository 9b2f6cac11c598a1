"""Scoring requests and forecast orders: parsing and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON keys of a scoring request body, in validation order, and the predictor each carries.
REQUEST_FIELDS = [
    ("temperatura", "temperature"),
    ("humedad", "humidity"),
    ("tiempo_calibracion", "calibration_hours"),
    ("nivel_bateria", "battery"),
]

# Forecast order columns carrying the starting predictors.
ORDER_FIELDS = [
    ("temperatura", "temperature"),
    ("humedad", "humidity"),
    ("tiempo_calibracion", "calibration_hours"),
    ("nivel_bateria", "battery"),
]

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _number(field: Column) -> Column:
    """A JSON value as a double if it is a number, else null: texts of digits, booleans and nested values are no numbers."""
    return F.when(F.schema_of_variant(field).rlike(_NUMBER_TYPES), F.try_variant_get(field, "$", "double"))


def _object(body: Column) -> Column:
    """The predictor fields of a body that is one JSON object, else null.

    Other keys are read past, repeated ones too. The parser stops after the first
    value; inside brackets and inside an object, any text after it is an error.
    """
    fields = "struct<" + ",".join(f"{key}:variant" for key, _ in REQUEST_FIELDS) + ">"
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{fields}>")
    nested = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), f"struct<body:{fields}>")
    return F.when((F.size(listed) == 1) & nested["body"].isNotNull(), F.get(listed, F.lit(0)))


def validate_requests(raw: DataFrame) -> DataFrame:
    """Parse each request body and split valid requests from rejected ones.

    ``missing_field`` is ``body`` when the body is null, empty, not JSON, not an
    object or followed by more text; otherwise the first predictor key that is absent, null or not a
    number; ``valid`` holds when nothing is missing. Predictors are null unless
    valid. Every input row is kept, retries and repeats included.
    """
    df = raw.withColumn("_doc", _object(F.col("body")))
    values = {std: _number(F.col(f"_doc.{key}")) for key, std in REQUEST_FIELDS}
    missing = F.when(F.col("_doc").isNull(), F.lit("body"))
    for key, std in REQUEST_FIELDS:
        missing = missing.when(values[std].isNull(), F.lit(key))
    df = df.select(
        "request_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"), "sensor_id", "endpoint",
        "model", missing.alias("missing_field"), *[v.alias(f"_{k}") for k, v in values.items()],
    )
    valid = F.col("missing_field").isNull()
    return df.select(
        "request_id", "received_at", "sensor_id", "endpoint", "model", valid.alias("valid"), "missing_field",
        *[F.when(valid, F.col(f"_{std}")).alias(std) for _, std in REQUEST_FIELDS],
    )


def valid_requests(validated: DataFrame, endpoint: str) -> DataFrame:
    """Valid requests of one endpoint."""
    return validated.where(F.col("valid") & (F.col("endpoint") == endpoint))


def rejected_requests(validated: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Invalid requests with the field that made them invalid."""
    out = validated.where(~F.col("valid"))
    if endpoint is not None:
        out = out.where(F.col("endpoint") == endpoint)
    return out.select("request_id", "received_at", "sensor_id", "endpoint", "model", "missing_field")


def distinct_orders(raw: DataFrame) -> DataFrame:
    """Forecast orders with exact repeats counted once, predictors renamed."""
    return raw.dropDuplicates(["order_id"]).select(
        "order_id", "sensor_id", "model", "hours",
        *[F.col(src).cast("double").alias(std) for src, std in ORDER_FIELDS],
        F.col("as_of").cast("timestamp_ntz").alias("as_of"),
    )
