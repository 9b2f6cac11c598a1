"""Small plan-building helpers used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach per-group statistics to every row of ``df``.

    ``stats`` holds one row per group of ``by``. With an empty ``by`` it must be
    a keyless aggregate and so a single row, broadcast to every task: the one place a keyless join is used,
    and its size is fixed at one row. With keys it is an equi-join, and AQE
    broadcasts the statistics when they turn out small.
    """
    by = list(by)
    if by:
        return df.join(stats, on=by, how="left")
    return df.crossJoin(F.broadcast(stats))


def unpivot_row(df: DataFrame, ids: Sequence[str], names: Sequence[str],
                fields: dict[str, Sequence[str]], name_col: str = "column_name") -> DataFrame:
    """Turn wide per-name column groups into one row per name.

    ``fields`` maps an output field to the input column for each name, in the
    order of ``names``.
    """
    structs = []
    for i, n in enumerate(names):
        structs.append(
            F.struct(F.lit(n).alias(name_col), *[F.col(cols[i]).alias(f) for f, cols in fields.items()])
        )
    return df.select(*ids, F.inline(F.array(*structs)))


# Most and fewest training rows per partition; in between, one partition per core.
ROWS_PER_PARTITION = (1_000_000, 25_000)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Enough partitions for the cluster and for memory, for jobs that pass over the rows many times."""
    least, most = (-(-rows // n) for n in ROWS_PER_PARTITION)
    return max(least, min(most, spark.sparkContext.defaultParallelism), 1)


def dealt(df: DataFrame, rows: int) -> DataFrame:
    """Rows spread evenly over ``partitions_for`` them."""
    return df.repartition(partitions_for(df.sparkSession, rows))
