"""Language identification by prediction by partial matching over bytes.

Each language has a context tree of byte classes up to three symbols deep.
A text's code length under a language is what a PPM coder with that tree's
frozen counts would spend: the longest known context codes the symbol, and each
step to a shorter context costs an escape. The language with the shortest code
wins. Code lengths are worked out once for every context and symbol, so scoring
a text is one table look-up for each byte and language. The table takes 10 MB
for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firedamp.llm.textbytes import TextSlice, map_texts, text_slices
from firedamp.session import read_table

SIZE, DEPTH = 40, 3
UNDETERMINED = "und"


def _classes() -> np.ndarray:
    """Letters without case, one class for other ASCII, thirteen for bytes of longer characters."""
    of = np.zeros(256, np.int32)
    for b in range(256):
        if chr(b | 32).isalpha() and b < 128:
            of[b] = (b | 32) - 96
        elif b >= 128:
            of[b] = 27 + b % 13
    return of


CLASSES = _classes()


def context_keys(part: TextSlice) -> np.ndarray:
    """For each byte, its class with those of the three bytes before it in the same document."""
    symbols = CLASSES[part.data]
    keys = symbols.copy()
    starts = part.offsets[:-1][np.diff(part.offsets) > 0]
    for back in range(1, DEPTH + 1):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back]
        for j in range(back):
            at = starts + j
            earlier[at[at < len(symbols)]] = 0
        keys += earlier * SIZE**back
    return keys


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for every symbol after every context of three, from the counts of all four-symbol strings.

    Escapes follow method C: a context seen n times with q different symbols escapes with q / (n + q).
    """
    bits = np.full(SIZE, np.log2(SIZE))
    for depth in range(DEPTH + 1):
        seen = counts.reshape(-1, SIZE**depth, SIZE).sum(axis=0).astype(float)
        n, q = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        shorter = np.tile(bits.reshape(-1, SIZE), (SIZE if depth else 1, 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(n > 0, -np.log2(q / (n + q)), 0)
            bits = np.where(seen > 0, -np.log2(seen / (n + q)), escape + shorter)
    return bits.reshape(-1).astype(np.float32)


def train(docs: DataFrame, doc_id: str, text: str, lang: str, docs_per_language: int) -> tuple[list[str], np.ndarray]:
    """Languages in order, and a table of code lengths with a column for each.

    Learns from at most ``docs_per_language`` documents of each language, chosen by a hash of the id.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    turn = Window.partitionBy(lang).orderBy(F.xxhash64(F.lit("ppm"), doc_id), doc_id)
    chosen = known.select(doc_id, lang).withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= docs_per_language)
    sample = known.select(doc_id, text, lang).join(chosen.select(doc_id).distinct(), doc_id, "left_semi").select(text, lang)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for part in text_slices(batch.column(0)):
                keys, own = context_keys(part), np.repeat(names[part.rows], np.diff(part.offsets))
                for name in set(names[part.rows]):
                    found = np.bincount(keys[own == name], minlength=SIZE ** (DEPTH + 1)).astype(np.int32)
                    totals[name] = totals.get(name, 0) + found
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at].astype(np.int64))],
                                             names=["lang", "key", "n"])

    found = sample.mapInArrow(run, "lang string, key int, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow()
    owner, keys, n = np.array(found["lang"].to_pylist(), object), found["key"].to_numpy(), found["n"].to_numpy()
    languages = sorted(set(owner))
    table = np.zeros((SIZE ** (DEPTH + 1), max(1, len(languages))), np.float32)
    for i, name in enumerate(languages):
        counts = np.zeros(len(table), np.int64)
        counts[keys[owner == name]] = n[owner == name]
        table[:, i] = code_lengths(counts)
    return languages, table


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str, keep: list[str]) -> DataFrame:
    """Predicted language and its share of the probability, from the text alone.

    Null texts, texts without a letter, and all texts if no language was learned give ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part: TextSlice) -> dict[str, np.ndarray]:
        languages, table = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        size = np.diff(part.offsets)
        bits = np.zeros((part.size, table.shape[1]))
        if full := np.flatnonzero(size).tolist():
            bits[full] = np.add.reduceat(table[context_keys(part)], part.offsets[:-1][full], axis=0, dtype=np.float64)
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -60)).sum(axis=1)
        letters = part.sums((CLASSES[part.data] > 0) & (part.data < 128))
        for i in np.flatnonzero(letters == 0):
            letters[i] = any(c.isalpha() for c in part.text(i).decode("utf-8", "replace"))
        unknown = (letters == 0) | (len(languages) == 0)
        return {"lang_pred": names[np.where(unknown, len(languages), best)], "score": np.where(unknown, 0.0, score)}

    return map_texts(docs, text, keep, "lang_pred string, score double", work)


def document_language(spark: SparkSession, data_dir: str, docs_per_language: int = 3000) -> DataFrame:
    """Predicted language of every document; a fixed quarter is held out from training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = train(docs.where(~F.col("held_out")), "doc_id", "text", "lang", docs_per_language)
    return identify(docs, model, "text", ["doc_id", "held_out"])
