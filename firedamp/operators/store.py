"""Model store: fitted models with their facts, versioned, in a shared folder.

Each save writes a fresh version folder, then points the model's ``current``
marker at it, so a reader never sees a half-written model and a failed fit
leaves the previous version in place. Facts (settings, scaling, envelope,
metrics) are a one-row Parquet table beside the MLlib model.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from firedamp.session import path_missing


# Loaded model versions of this process, most recent last; a handful is enough for the
# four models and keeps the JVM objects they hold bounded.
_LOADED: dict[str, "StoredModel"] = {}
_LOADED_MAX = 8


def _remember(path: str, model: "StoredModel") -> None:
    _LOADED.pop(path, None)
    _LOADED[path] = model
    while len(_LOADED) > _LOADED_MAX:
        _LOADED.pop(next(iter(_LOADED)))


@dataclass
class StoredModel:
    """A loaded model: its name, MLlib model (if any) and facts."""

    name: str
    version: str
    facts: dict[str, Any] = field(default_factory=dict)
    mllib: Any = None


class ModelStore:
    """Versioned models under ``root/<name>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, name: str) -> str:
        return f"{self.root}/{name}/current"

    def save(self, name: str, facts: dict[str, Any], mllib: Any = None) -> str:
        version = dt.datetime.now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{name}/v={version}"
        if mllib is not None:
            mllib.write().overwrite().save(f"{path}/mllib")
        row = [(name, version, json.dumps(facts, default=str))]
        self.spark.createDataFrame(row, "model string, version string, facts string").coalesce(1).write.mode(
            "overwrite").parquet(f"{path}/facts")
        # A marker for each version, the latest counts: readers never find the folder without one.
        self.spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(self._marker(name))
        return version

    def version(self, name: str) -> str | None:
        try:
            return self.spark.read.schema("version string").json(self._marker(name)).agg({"version": "max"}).first()[0]
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return None

    def path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def load(self, name: str, loader=None) -> StoredModel | None:
        """The current version of a model, or None when none was saved.

        Versions never change once written, so a version already loaded in this
        process is reused instead of read again.
        """
        version = self.version(name)
        if version is None:
            return None
        path = self.path(name, version)
        cached = _LOADED.get(path)
        if cached is not None:
            return cached
        row = self.spark.read.parquet(f"{path}/facts").first()
        facts = json.loads(row["facts"])
        mllib = loader.load(f"{path}/mllib") if loader is not None else None
        model = StoredModel(name, version, facts, mllib)
        _remember(path, model)
        return model

    def facts_table(self, names):
        """One row per saved model with its facts JSON, latest version only."""
        frames = []
        for n in names:
            v = self.version(n)
            if v is not None:
                frames.append(self.spark.read.parquet(f"{self.path(n, v)}/facts"))
        if not frames:
            return self.spark.createDataFrame([], "model string, version string, facts string")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select("model", "version", F.col("facts"))
