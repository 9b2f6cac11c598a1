"""Streaming jobs over a data folder: each processes the files present, then stops.

Each job keeps its output and checkpoint under the data folder's workspace,
so running it again resumes from the checkpoint and adds nothing twice. The
source is a folder (or file pattern) of Parquet files; new files dropped
there are picked up by the next run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from firedamp.operators import profile, scoring
from firedamp.plans.modeling import current_models, store_for
from firedamp.plans.profiling import readings
from firedamp.session import path_missing, workspace
from firedamp.streaming import jobs


# Layout version of stream outputs and checkpoints. A changed stream plan cannot resume
# from an old checkpoint, so a new layout starts beside, never over, an old one.
STREAM_LAYOUT = "v1"


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = f"{workspace(spark, data_dir)}/streams-{STREAM_LAYOUT}/{name}"
    return f"{root}/output", f"{root}/checkpoint"


def readings_source(data_dir: str) -> str:
    """The readings table as a pattern, since a stream takes no single file; it matches that table only."""
    return f"{data_dir.rstrip('/')}/gas_readings.parque[t]"


def requests_source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/scoring_requests.parque[t]"


def stream_ingest_readings(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Land readings files as they arrive; the landed table."""
    out, ckpt = _paths(spark, data_dir, "ingest_readings")
    jobs.ingest_readings(spark, source or readings_source(data_dir), out, ckpt)
    return spark.read.parquet(out)


def stream_latest_reading(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Per-sensor latest reading kept up to date as readings arrive."""
    out, ckpt = _paths(spark, data_dir, "latest_reading")
    jobs.latest_readings(spark, source or readings_source(data_dir), out, ckpt)
    return jobs.latest_table(spark, out)


def stream_hourly_gas(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Hourly gas of every sensor, kept up to date as readings arrive, late and repeated ones included."""
    out, ckpt = _paths(spark, data_dir, "hourly_gas")
    jobs.hourly_readings(spark, source or readings_source(data_dir), out, ckpt)
    return jobs.hourly_table(spark, out)


def stream_reading_health(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Drift, uncertainty and reliability grades of readings as they arrive."""
    out, ckpt = _paths(spark, data_dir, "reading_health")
    env = profile.training_envelope(readings(spark, data_dir)).first().asDict()
    jobs.grade_readings(spark, source or readings_source(data_dir), out, ckpt, env)
    return spark.read.parquet(out)


def stream_scoring(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Answer scoring requests as they arrive; the shared-column answers of every request.

    Per-endpoint answers and rejected requests are written beside them.
    """
    out, ckpt = _paths(spark, data_dir, "scoring")
    loaded, _ = current_models(spark, data_dir)
    store = store_for(spark, data_dir)
    env = profile.training_envelope(readings(spark, data_dir))
    env = spark.createDataFrame([env.first()], env.schema)

    def answer(batch: DataFrame) -> dict[str, DataFrame]:
        return scoring.answer_all(batch, loaded, store, env)

    jobs.score_requests(spark, source or requests_source(data_dir), out, ckpt, answer)
    try:
        return spark.read.parquet(f"{out}/answers").drop("epoch")
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], "request_id bigint, received_at timestamp_ntz, endpoint string, "
                                         "model string, valid boolean, missing_field string, predicted double")


def endpoint_output(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One per-endpoint output of the scoring stream (or ``rejected``)."""
    out, _ = _paths(spark, data_dir, "scoring")
    return spark.read.parquet(f"{out}/{name}").drop("epoch")
