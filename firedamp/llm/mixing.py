"""Mix sources to target weights and deal the mix out to balanced, shuffled output shards.

Each source's documents fall into blocks in a fixed random order. The mix takes
each source's blocks in that order, over again if its target exceeds its size,
until the target is met to the word. Which blocks go to which output shard is
drawn by a tree that splits the shards in halves: at each node a multivariate
hypergeometric draw says how many blocks of each source go left. Every shard
walks down the tree by itself, with random numbers fixed for each node, so
shards are disjoint, exact in number and the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firedamp.session import checkpoint_lineage, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: A block holds about so many documents; very large sources have larger blocks instead of more.
DOCS_IN_BLOCK, MOST_BLOCKS = 64, 65_536


def source_targets(sizes: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """Target words of each source (source, docs, source_size) -> source_no, target, blocks.

    Weights repeat over the sources in code-point order, null last. Together the
    targets are ``budget`` times all words. None exceeds ``most`` times its source;
    what that leaves over is shared by weight among the others.
    """
    everything = Window.partitionBy()
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("source_no", F.row_number().over(turn) - 1).withColumn("weight", pick.cast("double"))
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("left", budget * F.sum("source_size").over(everything)))
    # Sources reach their limit in the order of limit over weight.
    rank = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    below, above = rank.rowsBetween(Window.unboundedPreceding, -1), rank.rowsBetween(0, Window.unboundedFollowing)
    share = F.greatest(F.col("left") - F.coalesce(F.sum("limit").over(below), F.lit(0.0)), F.lit(0.0)) / F.sum("weight").over(above)
    full = rows.withColumn("full", share * F.col("weight") >= F.col("limit"))
    rest = F.col("left") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    free = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.try_divide(rest, free) * F.col("weight"))
    blocks = F.least(F.ceil(F.col("docs") / DOCS_IN_BLOCK), F.lit(MOST_BLOCKS))
    return full.select("source", "source_no", "source_size", target.alias("target"), blocks.alias("blocks"))


def shard_draw(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each source's blocks, the first one of a shard and how many it gets.

    Walks from the root of the splitting tree to the shard's leaf. Each node
    draws with its own fixed random numbers.
    """
    total = int(quotas.sum())
    start, low, high, left = np.zeros_like(quotas), 0, shards, quotas.copy()
    while high - low > 1:
        middle = (low + high) // 2
        size = total * middle // shards - total * low // shards
        near = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(left, size, method="marginals")
        if shard < middle:
            left, high = near, middle
        else:
            start, left, low = start + near, left - near, middle
    return start, left


def plan_mixture(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                 weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, most: int = 2,
                 shard_words: int = 5_000_000, seed: int = 11) -> DataFrame:
    """Add size, source_size, target and copies to every document.

    ``copies`` lists (shard, place, words) for each time the mix takes the
    document: the place orders a shard at random, and ``words`` is less than the
    size only for the one document at which its source's target is met. A
    document is taken at most ``most`` times. Null and empty texts have no words
    and no copies; rows without a source are one source; repeated rows are
    documents of their own; an empty table stays empty.
    """
    spark = docs.sparkSession
    rows = docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")).withColumn("source_key", F.col(source))
    places = rows.groupBy(F.col("source_key").alias("source"), F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(MOST_BLOCKS)).alias("bin")).agg(
        F.count("*").alias("docs"), F.sum("size").alias("size"))
    places = checkpoint_lineage(places)
    sizes = places.groupBy("source").agg(F.sum("docs").alias("docs"), F.sum("size").alias("source_size"))
    sources = checkpoint_lineage(source_targets(sizes, [float(w) for w in weights], budget, most))

    # Blocks are ranges of bins, so their order is the random order of the ids' hashes.
    block = F.floor(F.col("bin") * F.col("blocks") / MOST_BLOCKS).cast("int")
    before = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (places.join(sources, places["source"].eqNullSafe(sources["source"])).select("source_no", "target", "source_size", "blocks", block.alias("block"), "size")
              .groupBy("source_no", "target", "source_size", "blocks", "block").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .withColumn("turn", F.row_number().over(Window.partitionBy("source_no").orderBy("block")) - 1)
              .withColumn("turns", F.count("*").over(Window.partitionBy("source_no"))))
    blocks = checkpoint_lineage(blocks)
    rounds = blocks.select("source_no", "block", "target", F.explode(F.array(*[
        F.struct((F.col("before") + i * F.col("source_size")).alias("from"), (F.col("turn") + i * F.col("turns")).alias("unit"), F.lit(i).alias("round"))
        for i in range(most)])).alias("r")).select("source_no", "block", "target", "r.*").where(F.col("from") < F.floor("target"))

    quotas = {r["source_no"]: r["n"] for r in rounds.groupBy("source_no").agg((F.max("unit") + 1).alias("n")).collect()}
    total = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(total / shard_words))
    numbers, counts = np.array(sorted(quotas), np.int64), np.array([quotas[k] for k in sorted(quotas)], np.int64)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                start, n = shard_draw(counts, shards, int(shard), seed)
                some = n > 0
                yield pd.DataFrame({"source_no": numbers[some], "shard": shard, "first": start[some], "last": start[some] + n[some] - 1})

    dealt = spark.range(shards).mapInPandas(walk, "source_no int, shard long, first long, last long").select(
        "source_no", "shard", F.explode(F.sequence("first", "last")).alias("unit"))
    homes = rounds.join(dealt, ["source_no", "unit"]).groupBy("source_no", "block").agg(
        F.array_sort(F.collect_list(F.struct("round", "shard"))).alias("homes"))
    known = blocks.select("source_no", "block", "before").join(homes, ["source_no", "block"], "left")

    own = sources.withColumnRenamed("source", "source_name")
    bin_ = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(MOST_BLOCKS))
    placed = (rows.join(own.drop("source_size"), F.col("source_key").eqNullSafe(F.col("source_name"))).withColumn("bin", bin_).withColumn("block", block)
              .join(own.select("source_no", "source_size"), "source_no").join(known, ["source_no", "block"]))
    inside = Window.partitionBy("source_no", "block").orderBy(F.xxhash64(F.lit(seed + 1), doc_id), doc_id, "size")
    at = F.col("before") + F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = F.transform(F.coalesce("homes", F.array()), lambda h: F.struct(
        h["shard"].alias("shard"), F.xxhash64(F.lit(seed + 2), h["round"], doc_id).alias("place"),
        F.least("size", F.floor("target") - F.col("at") - h["round"] * F.col("source_size")).alias("words")))
    return (placed.withColumn("at", at).withColumn("copies", F.filter(taken, lambda c: c["words"] > 0))
            .select(*docs.columns, "size", "source_size", "target", "copies"))


def first_words(text: str, n: str) -> Column:
    """A text up to the end of its n-th word, white space kept."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, F.col(n).cast("int")), "")


def mix_sources(docs: DataFrame, text: str = "text", **settings: object) -> DataFrame:
    """The mix itself: shard, the documents' own columns and n_words, each shard in random order.

    A document that the mix takes twice has two rows.
    """
    plan = plan_mixture(docs, text=text, **settings).withColumn("copy", F.explode("copies"))
    cut = F.when(F.col("n_words") < F.col("size"), first_words(text, "n_words")).otherwise(F.col(text))
    rows = plan.withColumns({"shard": F.col("copy.shard"), "n_words": F.col("copy.words"), "place": F.col("copy.place")}).withColumn(text, cut)
    return rows.repartition("shard").sortWithinPartitions("shard", "place").select("shard", *docs.columns, "n_words")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its source's target and the words of it that the mix takes."""
    plan = plan_mixture(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    words = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return plan.select("doc_id", "size", "source_size", "target", words.alias("taken"), F.transform("copies", lambda c: c["shard"]).alias("shards"))
