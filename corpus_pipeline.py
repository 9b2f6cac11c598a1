"""Prepare a training corpus: filter, remove near duplicates and benchmark texts, redact secrets, mix.

Each stage takes (spark, docs, data_dir) and returns what it keeps, with the
columns of ``documents``; the last returns the mixture. ``run`` writes each
stage's rows to the session's shared folder, so a lost executor costs no more
than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.llm.contamination import contamination
from firedamp.llm.credentials import redact
from firedamp.llm.mixing import mix_sources
from firedamp.llm.neardup import near_duplicates
from firedamp.llm.perplexity import quality_rules
from firedamp.session import read_table, workspace


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and all others in one, so that no name clashes with the stage's own."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used], F.lit(0).alias("_")).alias("rest"))


def _back(docs: DataFrame, *used: str) -> list[Column]:
    """The original columns of rows that were set aside."""
    return [F.col(c) if c in used else F.col("rest").getField(c).alias(c) for c in docs.columns]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the repetition rules and lie in their language's perplexity band."""
    used = ("doc_id", "text", "lang")
    rows = _aside(docs, *used).withColumn("row", F.xxhash64("doc_id", "text"))
    rejected = quality_rules(rows, keep=("row",)).where("not kept").select("row").distinct()
    return rows.join(rejected, "row", "left_anti").select(_back(docs, *used))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, and one of each repeated row."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a twentieth or more."""
    used = ("doc_id", "text")
    return contamination(_aside(docs, *used), read_table(spark, data_dir, "benchmark")).where("not contaminated").select(_back(docs, *used))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    clean = redact(_aside(docs, "text")).select(_back(docs, "text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: output shard, the documents' columns and the words taken.

    The two added columns are called ``mix_shard`` and ``mix_words`` where the documents have columns ``shard`` or ``n_words``.
    """
    used = ("doc_id", "text", "source")
    shard, words = ("mix_shard", "mix_words") if {"shard", "n_words"} & set(docs.columns) else ("shard", "n_words")
    return mix_sources(_aside(docs, *used)).select(F.col("shard").alias(shard), *_back(docs, *used), F.col("n_words").alias(words))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{workspace(spark, data_dir)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
