"""Find benchmark passages in a corpus by an exact set join over word windows.

A window is 13 consecutive words of a benchmark item, or the whole of a shorter
item. A document can only contain a window if it contains the window's rarest
shingle, so only that one is joined to find candidates; a candidate then counts
if every shingle of the window stands at its place. Everything is column
expressions and equi-joins: a very common passage adds rows in proportion to the
documents that hold it, and no group is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.session import checkpoint_lineage, read_table

WINDOW, SHINGLE = 13, 4
#: All ASCII but digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Small letters for A to Z only. A text of ASCII alone takes the faster general function."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def words_of(text: Column) -> Column:
    """Words in order; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), BETWEEN_WORDS, -1), "")


def _shingle(words: str, at: Column, size: int) -> Column:
    """Hash of ``size`` words from a position; null where the words end before."""
    parts = [F.get(F.col(words), at + i) for i in range(size)]
    return F.when(parts[-1].isNotNull(), F.xxhash64(F.lit(size), *parts))


def _shingles(words: str, size: int) -> Column:
    return F.transform(words, lambda _, i: _shingle(words, i, size))


def item_windows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item_id, window, span, shingles): each window of each item, as the hashes of its shingles in order."""
    words = items.select(F.col(item_id).cast("string").alias("item_id"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    cut = (words.withColumn("span", F.least(F.size("words"), F.lit(WINDOW)))
           .withColumn("from", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("span")))))
    step = F.transform(F.sequence(F.lit(0), F.greatest(F.col("span") - SHINGLE, F.lit(0))), lambda i: F.coalesce(
        *[F.when(F.col("span") >= k, _shingle("words", F.col("from") + i, k)) for k in range(SHINGLE, 0, -1)]))
    return (cut.withColumn("shingles", step).select("item_id", "span", "shingles", F.xxhash64("span", "shingles").alias("window")).distinct())


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(row, window, start, span): each place where a document holds a window; and the items of each window.

    ``row`` is a hash of id and text, which tells apart rows with the same id.
    """
    return _passages(docs, checkpoint_lineage(item_windows(items, item_id, item_text)), doc_id, text)


def row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text)


def _passages(docs: DataFrame, windows: DataFrame, doc_id: str, text: str) -> DataFrame:
    distinct = windows.select("window", "span", "shingles").dropDuplicates(["window"])
    tokens = distinct.select("window", "span", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = [r["size"] for r in windows.select(F.least("span", F.lit(SHINGLE)).alias("size")).distinct().collect()]

    words = docs.select(row_key(doc_id, text).alias("row"), words_of(F.col(text)).alias("words"))
    seen = docs.sparkSession.createDataFrame([], "row long, at int, shingle long")
    for size in sizes:
        seen = seen.unionAll(words.select("row", F.posexplode(_shingles("words", size)).alias("at", "shingle")))
    seen = checkpoint_lineage(seen.join(tokens.select("shingle").distinct(), "shingle"))

    # Rarity over the whole corpus; a window with a shingle that never occurs cannot occur either.
    rarity = seen.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (tokens.join(rarity, "shingle", "left").groupBy("window", "span")
              .agg(F.min_by(F.struct("offset", "shingle"), F.struct("n", "offset")).alias("token"), F.count("*").alias("want"), F.count("n").alias("have"))
              .where(F.col("have") == F.col("want")).select("window", "span", "want", "token.*"))
    candidates = (seen.join(rarest, "shingle").select("row", "window", "span", "want", (F.col("at") - F.col("offset")).alias("start"))
                  .where(F.col("start") >= 0).distinct())
    places = candidates.join(tokens.drop("span"), "window").select("row", "window", "span", "want", "start", "shingle", (F.col("start") + F.col("offset")).alias("at"))
    return (places.join(seen.distinct(), ["row", "at", "shingle"]).groupBy("row", "window", "start", "span", "want").agg(F.count("*").alias("have"))
            .where(F.col("have") == F.col("want")).select("row", "window", "start", "span"))


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", least_share: int = 20) -> DataFrame:
    """Per document: row, n_words, n_hit, n_items, items_sha256 and contaminated, beside its own columns.

    A word is hit if a window covers it. A document is contaminated if at least
    one word in ``least_share`` is hit. Null and empty texts have no words and
    are clean; without items every document is clean. Repeated rows get the same result.
    """
    windows = checkpoint_lineage(item_windows(items, item_id, item_text))
    passages = checkpoint_lineage(_passages(docs, windows, doc_id, text))
    hit = (passages.select("row", F.explode(F.sequence("start", F.col("start") + F.col("span") - 1)).alias("at")).distinct()
           .groupBy("row").agg(F.count("*").alias("n_hit")))
    named = (passages.select("row", "window").distinct().join(windows.select("window", "item_id"), "window").select("row", "item_id").distinct()
             .groupBy("row").agg(F.count("*").alias("n_items"), F.sha2(F.array_join(F.array_sort(F.collect_list("item_id")), ","), 256).alias("items_sha256")))
    rows = docs.drop("row", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    rows = rows.withColumns({"row": row_key(doc_id, text), "n_words": F.size(words_of(F.col(text))).cast("long")})
    return (rows.join(hit.join(named, "row"), "row", "left")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "n_items": F.coalesce("n_items", F.lit(0)),
                          "items_sha256": F.coalesce("items_sha256", F.sha2(F.lit(""), 256))})
            .withColumn("contaminated", (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
