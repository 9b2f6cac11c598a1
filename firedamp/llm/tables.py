"""Intermediate tables that a job reads more than once, or that are too large to compute again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from firedamp.session import shared_dir


def written(rows: DataFrame) -> DataFrame:
    """The rows, from a new compressed Parquet table in the session's shared folder.

    Cuts lineage as a checkpoint does, on a fraction of the disk where rows hold text.
    """
    spark = rows.sparkSession
    path = f"{shared_dir(spark)}/firedamp/tables/{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
