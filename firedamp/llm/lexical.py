"""Exact ranked search of many texts for the terms of a set of query items.

The items' vocabulary is small beside the corpus. One pass over the texts counts
its terms in each document and writes the counts; document frequencies come from
that table. A second pass turns the counts into dense tiles of term impacts and
multiplies them with the items' term weights. All values are whole numbers kept
below 2**53 in every sum, so float64 products are exact in any order, and equal
scores stay equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firedamp.llm.tables import written
from firedamp.llm.textbytes import TextSlice, map_texts, span_hashes, word_spans
from firedamp.session import read_table

#: Item and term pairs that one pass over the corpus serves; more items take more passes.
#: The dense tiles of a pass take at most this times the items of a tile, times 8 bytes: 0.2 GB.
PAIRS_PER_PASS = 200_000
ITEM_TILE, TERM_TILE, DOCUMENT_TILE = 128, 8_192, 512
#: Impacts stay below 10**6, so a weight sum below this bound keeps every partial sum below 2**53.
WEIGHT_SUM = 2**53 // 10**6
NO_ID = np.iinfo(np.int64).max

#: Bytes between terms: all ASCII but digits and letters.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _terms(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term in order, and each text's first one (with the total last)."""
    data = LOWER[part.data]
    starts, ends, first = word_spans(TextSlice(data, part.offsets, part.rows), BETWEEN_TERMS)
    return span_hashes(data, starts, ends).view(np.int64), first


def _lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def item_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item, term): the distinct terms of each item, as hashes; rows with the same id are one item."""

    def work(part: TextSlice) -> dict[str, pa.Array]:
        hashes, first = _terms(part)
        return {"terms": _lists(hashes, first, pa.int64())}

    found = map_texts(items, text, [item_id], "terms array<long>", work)
    return found.select(F.col(item_id).alias("item"), F.explode("terms").alias("term")).distinct()


def term_counts(docs: DataFrame, vocabulary: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """(id, length, terms, counts): each text's number of terms, and the places and counts of those in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(part: TextSlice) -> dict[str, np.ndarray | pa.Array]:
        known = shared.value
        hashes, first = _terms(part)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = np.flatnonzero(known[at] == hashes)
        row = np.searchsorted(first, hit, "right") - 1
        pair, counts = np.unique(row * len(known) + at[hit], return_counts=True)
        offsets = np.searchsorted(pair, np.arange(part.size + 1) * len(known))
        return {"length": np.diff(first), "terms": _lists(pair % len(known), offsets, pa.int32()), "counts": _lists(counts, offsets, pa.int64())}

    named = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NO_ID))).alias("id"), F.col(text).alias("text"))
    return map_texts(named, "text", ["id"], "length long, terms array<int>, counts array<long>", work)


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, equal scores by ascending id.

    Everything that ties with the k-th score takes part in the final order.
    """
    least = np.partition(scores, -k)[-k] if len(scores) > k else 0
    near = np.flatnonzero((scores >= least) & (scores > 0))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


class ItemTiles:
    """Term weights of the items, dense per tile of items over the terms they use."""

    def __init__(self, item: np.ndarray, term: np.ndarray, weights: np.ndarray) -> None:
        self.items = int(item.max()) + 1 if len(item) else 0
        self.tiles = []
        for begin in range(0, self.items, ITEM_TILE):
            mine = (item >= begin) & (item < begin + ITEM_TILE)
            terms = np.unique(term[mine])
            size = min(ITEM_TILE, self.items - begin)
            for cut in self._cuts(weights[terms]):
                part = terms[cut]
                dense = np.zeros((size, len(part)))
                own = mine & np.isin(term, part)
                dense[item[own] - begin, np.searchsorted(part, term[own])] = weights[term[own]]
                self.tiles.append((begin, part, dense))

    @staticmethod
    def _cuts(weights: np.ndarray) -> Iterator[slice]:
        """Stretches of terms, short enough for memory and for exact sums."""
        total = np.concatenate(([0], np.cumsum(weights)))
        at = 0
        while at < len(weights):
            to = min(at + TERM_TILE, max(at + 1, int(np.searchsorted(total, total[at] + WEIGHT_SUM, "right")) - 1))
            yield slice(at, to)
            at = to

    def scores(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int) -> np.ndarray:
        """Items by documents, as 64-bit integers."""
        out = np.zeros((self.items, size), np.int64)
        for begin, terms, dense in self.tiles:
            at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            own = terms[at] == term
            used, column = np.unique(at[own], return_inverse=True)
            block = np.zeros((len(used), size))
            block[column, document[own]] = impact[own]
            out[begin : begin + len(dense)] += (dense[:, used] @ block).astype(np.int64)
        return out


def _rank(counted: DataFrame, tiles: ItemTiles, documents: int, total: int, k: int) -> DataFrame:
    """(number, id, score): the best rows of each task for each item."""
    shared = counted.sparkSession.sparkContext.broadcast(tiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = shared.value
        ids, scores = [np.zeros(0, np.int64)] * tiles.items, [np.zeros(0, np.int64)] * tiles.items
        for batch in batches:
            for begin in range(0, batch.num_rows, DOCUMENT_TILE):
                doc, length, terms, counts = batch.slice(begin, DOCUMENT_TILE).columns
                doc, tf = doc.to_numpy(), counts.flatten().to_numpy()
                row = np.repeat(np.arange(len(doc)), counts.value_lengths().to_numpy())
                damping = 10 + (90 * length.to_numpy() * documents) // total
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * damping[row])
                found = tiles.scores(row, terms.flatten().to_numpy(), impact, len(doc))
                for i in np.flatnonzero(found.any(axis=1)):
                    every, both = np.concatenate((scores[i], found[i])), np.concatenate((ids[i], doc))
                    keep = best_rows(every, both, k)
                    scores[i], ids[i] = every[keep], both[keep]
        number = np.repeat(np.arange(tiles.items), [len(x) for x in ids])
        if len(number):
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], names=["number", "id", "score"])

    return counted.select("id", "length", "terms", "counts").mapInArrow(run, "number long, id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents of each item with a score above 0.

    Terms are runs of ASCII letters and digits and of all other characters, A to Z
    in lower case. Rare terms weigh more, and repeats within a long document less.
    Equal scores rank by ascending id, rows without an id last. Null and empty
    texts match nothing; repeated documents each take a rank; items with the same
    id are one item. Without documents or items there are no rows.
    """
    spark = docs.sparkSession
    pairs = written(item_terms(items, item_id, item_text))
    passes = max(1, -(-pairs.count() // PAIRS_PER_PASS))
    out = spark.createDataFrame([], f"`{item_id}` {pairs.schema['item'].dataType.simpleString()}, rank int, doc_id long, score long")
    for number in range(passes):
        mine = pairs.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number)
        out = out.unionAll(_search_pass(docs, mine, k, doc_id, text))
    return out.withColumnRenamed("doc_id", doc_id)


def _search_pass(docs: DataFrame, pairs: DataFrame, k: int, doc_id: str, text: str) -> DataFrame:
    """Search for one block of items, whose terms fit on the driver by the size of a block."""
    spark = docs.sparkSession
    rows = pairs.select("item", "term").collect()
    numbers = {item: i for i, item in enumerate(dict.fromkeys(r["item"] for r in rows))}
    named = spark.createDataFrame([(i, item) for item, i in numbers.items()], f"number long, item {pairs.schema['item'].dataType.simpleString()}")
    if not rows:
        return named.select("item", F.lit(0).alias("rank"), *(F.lit(0).cast("long").alias(c) for c in ("doc_id", "score")))
    item = np.array([numbers[r["item"]] for r in rows], np.int64)
    vocabulary, term = np.unique(np.array([r["term"] for r in rows], np.int64), return_inverse=True)

    counted = written(term_counts(docs, vocabulary, doc_id, text))
    corpus = counted.agg(F.count_if(F.col("length") > 0).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("total")).first()
    frequency = np.zeros(len(vocabulary))
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        frequency[r["term"]] = r["n"]
    weights = np.floor(1000 * np.log((2.0 * corpus["documents"] + 2) / (2 * frequency + 1))).astype(np.int64)

    tiles = ItemTiles(item, term, weights)
    best = _rank(counted, tiles, corpus["documents"], max(corpus["total"], 1), k)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(named), "number").select("item", "rank", F.nullif("id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
