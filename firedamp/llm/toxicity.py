"""Toxicity of texts, after undoing the disguises of words.

Disguised words (signs for letters, letters spaced out or repeated) are read
through a noisy channel: a Viterbi search over the letters that each sign may
stand for finds the likeliest words under a character model of the whole corpus.
Text that is spaced out letter by letter is then split into the likeliest words of the corpus.
The restored text is scored by words and word beginnings that labelled examples
tie to toxicity, which needs no word list for any language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.llm.textbytes import TextSlice, map_texts, runs, span_hashes, text_slices, word_spans
from firedamp.session import read_table

#: What each sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Cost in bits of reading a sign as a letter, and of leaving out a repeated letter.
SIGN_COST, REPEAT_COST = 1.0, 0.5
#: Cost in bits of a word that is not among the frequent ones, beside that of its letters; how many are kept, and how long they can be.
UNKNOWN_COST, FREQUENT_WORDS, LONGEST_WORD = 12.0, 50_000, 24
#: Signs and letters that can stand for each other, as one letter.
FOLD = str.maketrans({sign: letters[0] for sign, letters in SIGNS.items()} | {"l": "i"})
#: Small letters of the Latin alphabets, accented ones included.
LETTERS = "a-z\u00df-\u00f6\u00f8-\u017f"
DISGUISED = re.compile(
    rf"(?<![^\W_])(?:[{LETTERS}0-9@$!|+][ ._*-]){{3,}}[{LETTERS}0-9@$!|+](?![^\W_])"
    rf"|(?<![^\W_])(?<![@$!|+])(?:[{LETTERS}]+[0-9@$!|+]|[0-9@$!|+]+[{LETTERS}])[{LETTERS}0-9@$!|+]{{0,20}}[{LETTERS}0-9](?![^\W_])"
    rf"|(?<![{LETTERS}])[{LETTERS}]*([{LETTERS}])\1\1[{LETTERS}]*")
WORD = re.compile(f"[{LETTERS}]+")
BETWEEN = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])
PREFIXES = (4, 5, 6, 7)
#: Code point to letter class; 0 for all that is no small Latin letter.
CLASSES = np.zeros(0x180, np.int64)
_SMALL = [c for c in range(0x180) if re.fullmatch(f"[{LETTERS}]", chr(c)) and chr(c).islower()]
CLASSES[_SMALL] = np.arange(1, len(_SMALL) + 1)
SIZE = len(_SMALL) + 1


def letter_classes(text: str) -> np.ndarray:
    """The class of each code point."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < len(CLASSES), CLASSES[np.minimum(points, len(CLASSES) - 1)], 0)


def letter_model(docs: DataFrame, text: str) -> np.ndarray:
    """Bits of each letter after the two before it (0: no letter), counted over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                c = np.concatenate(([0, 0], letter_classes(part.data.tobytes().decode("utf-8", "replace").lower())))
                total += np.bincount((c[:-2] * SIZE + c[1:-1]) * SIZE + c[2:], minlength=SIZE**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["key", "n"])

    found = docs.select(text).mapInArrow(run, "key int, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(SIZE**3, 0.02)
    counts[found["key"].to_numpy()] += found["n"].to_numpy()
    table = counts.reshape(SIZE, SIZE, SIZE)
    return -np.log2(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


def frequent_words(docs: DataFrame, text: str) -> dict[str, tuple[str, float]]:
    """Folded form of each frequent word: the word and its bits. Rarer words are read by their letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for part in text_slices(batch.column(0)):
                counts.update(WORD.findall(part.data.tobytes().decode("utf-8", "replace").lower()))
                if len(counts) > 500_000:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    found = (docs.select(text).mapInArrow(run, "word string, n long").where(F.length("word") <= LONGEST_WORD)
             .groupBy("word").agg(F.sum("n").alias("n")).where("n > 2").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect())
    total = sum(r["n"] for r in found)
    return {r["word"].translate(FOLD): (r["word"], math.log2(total / r["n"])) for r in reversed(found)}


@dataclass
class Language:
    """Bits of letters after two others, and frequent words."""

    bits: np.ndarray
    words: dict[str, tuple[str, float]]


def restore(word: str, known: Language) -> str:
    """The likeliest reading of a disguised word, or of several words spaced out letter by letter."""
    signs = re.sub(r"[ ._*-]", "", word)
    letters, costs = read_letters(signs, known.bits)
    return "".join(letters) if len(signs) == len(word) else " ".join(split_words(signs, letters, costs, known.words))


def read_letters(signs: str, bits: np.ndarray) -> tuple[list[str], list[float]]:
    """What each sign stands for, and its cost: Viterbi over the last two letters."""
    states, steps = {(0, 0): 0.0}, []
    for i, sign in enumerate(signs):
        after: dict[tuple[int, int], float] = {}
        back: dict[tuple[int, int], tuple[tuple[int, int], str, float]] = {}
        choices = [(c, SIGN_COST) for c in SIGNS.get(sign, "")] or [(sign, 0.0)]
        for (a, b), cost in states.items():
            ways = [((a, b), REPEAT_COST, "")] if i and signs[i - 1] == sign else []
            for letter, extra in choices:
                c = int(letter_classes(letter)[0]) if letter > "z" else int(CLASSES[ord(letter)])
                ways.append(((b, c), extra + float(bits[a, b, c]), letter))
            for state, more, letter in ways:
                if state not in after or cost + more < after[state]:
                    after[state], back[state] = cost + more, ((a, b), letter, more)
        states = after
        steps.append(back)
    at = min(states, key=lambda s: (states[s] + float(bits[s[0], s[1], 0]), s))
    out = []
    for back in reversed(steps):
        at, letter, cost = back[at]
        out.append((letter, cost))
    return [x for x, _ in reversed(out)], [x for _, x in reversed(out)]


def split_words(signs: str, letters: list[str], costs: list[float], words: dict[str, tuple[str, float]]) -> list[str]:
    """The likeliest words that signs without breaks spell: frequent words, and between them letters as read."""
    folded = signs.translate(FOLD)
    # For each place: least cost, where the last word begins, and that word. The second list is for places inside an unknown word.
    ends: list[tuple[float, int, str | None]] = [(0.0, 0, None)]
    inside: list[tuple[float, int]] = [(math.inf, 0)]
    for i in range(1, len(signs) + 1):
        inside.append(min((ends[i - 1][0] + UNKNOWN_COST, i - 1), inside[i - 1]))
        inside[i] = inside[i][0] + costs[i - 1], inside[i][1]
        best: tuple[float, int, str | None] = (*inside[i], None)
        for j in range(max(0, i - LONGEST_WORD), i):
            word = words.get(folded[j:i])
            if word and ends[j][0] + word[1] < best[0]:
                best = ends[j][0] + word[1], j, word[0]
        ends.append(best)
    out, at = [], len(signs)
    while at:
        _, start, word = ends[at]
        out.append(word or "".join(letters[start:at]))
        at = start
    return out[::-1]


def restored(part: TextSlice, known: Language, seen: dict[str, str]) -> TextSlice:
    """The documents in small letters with disguised words restored."""

    def fix(found: re.Match[str]) -> str:
        word = found[0]
        if len(word) > 60:
            return restore(word, known)
        if word not in seen:
            if len(seen) > 200_000:
                seen.clear()
            seen[word] = restore(word, known)
        return seen[word]

    texts = [DISGUISED.sub(fix, part.text(i).decode("utf-8", "replace").lower()).encode() for i in range(part.size)]
    return TextSlice(np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))), part.rows)


def word_features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """A row of hashes for each word, itself and its beginnings, and each document's first word."""
    starts, ends, first = word_spans(part, BETWEEN)
    cols = [span_hashes(part.data, starts, ends)]
    cols += [np.where(ends - starts > k, span_hashes(part.data, starts, np.minimum(starts + k, ends)) ^ np.uint64(k), cols[0]) for k in PREFIXES]
    return np.stack(cols, axis=1), first


def _evidence(part: TextSlice, first: np.ndarray, words: np.ndarray, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per document, the weights of its words, each by its best feature."""
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    best = np.where(keys[at] == words, weights[at], 0).max(axis=1) if len(words) else np.zeros(0)
    total = np.concatenate(([0], np.cumsum(best)))
    return total[first[1:]] - total[first[:-1]]


def train(docs: DataFrame, labels: DataFrame, known: Language, sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes, their weights, and intercept and slope of the final score.

    ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); learns from ``sample`` labelled documents, chosen by a hash of
    the id, or from all if there are fewer. Labels of other documents have no influence.
    """
    docs = docs.where("text is not null")
    labelled = labels.where("toxic is not null").join(docs, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64(F.lit("toxic"), "doc_id"), "doc_id").limit(sample)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, str] = {}
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for part in text_slices(batch.column(0)):
                words, first = word_features(restored(part, known, seen))
                owner = np.repeat(np.arange(part.size), np.diff(first) * words.shape[1])
                flat = words.ravel()
                order = np.lexsort((owner, flat))
                begin = runs(flat[order], owner[order])[0]
                flat, bad = flat[order][begin], toxic[part.rows][owner[order][begin]]
                begin, _ = runs(flat)
                n = np.add.reduceat(np.stack((bad, 1 - bad), axis=1), begin, axis=0) if len(flat) else np.zeros((0, 2), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(flat[begin].view(np.int64)), pa.array(n[:, 0].astype(np.int64)), pa.array(n[:, 1].astype(np.int64))],
                                                 names=["key", "bad", "good"])

    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    found = (rows.mapInArrow(count, "key long, bad long, good long").groupBy("key").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where("bad >= 4").withColumn("weight", odds).where("weight > 2.5").select("key", "weight").toArrow())
    keys, weights = found["key"].to_numpy().view(np.uint64), found["weight"].to_numpy()
    order = np.argsort(keys)
    # Without any evidence one feature of no weight stands in.
    keys, weights = (keys[order], weights[order]) if len(keys) else (np.zeros(1, np.uint64), np.zeros(1))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, str] = {}
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words, first = word_features(restored(part, known, seen))
                yield pa.RecordBatch.from_arrays([pa.array(_evidence(part, first, words, keys, weights)), batch.column(1)[part.rows].cast(pa.int64())], names=["x", "y"])

    data = rows.mapInArrow(rate, "x double, y long").toArrow()
    return keys, weights, fit_logistic(np.log1p(data["x"].to_numpy()), data["y"].to_numpy())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Intercept and slope by Newton's method; the slope is held back a little."""
    table, beta = np.stack((np.ones_like(x, float), x), axis=1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(table @ beta, -30, 30)))
        hold = np.diag([1e-3, ridge])
        beta = beta + np.linalg.solve((table * (p * (1 - p))[:, None]).T @ table + hold, table.T @ (y - p) - hold @ beta)
    return beta


def score_toxicity(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None, keep: tuple[str, ...] = ("doc_id",), sample: int = 12_000,
                   learn: DataFrame | None = None) -> DataFrame:
    """Score (0 to 1) and predicted label of each text in ``docs``, beside the columns to keep.

    Learns from ``learn`` (all of ``docs`` if not given) and its labels. Null and
    empty texts score as texts without evidence. Without labels every text scores 0.5 or less.
    """
    known = Language(letter_model(corpus or docs, "text"), frequent_words(corpus or docs, "text"))
    shared = docs.sparkSession.sparkContext.broadcast((known, *train(learn or docs, labels, known, sample)))
    seen: dict[str, str] = {}

    def work(part: TextSlice) -> dict[str, np.ndarray]:
        known, keys, weights, beta = shared.value
        words, first = word_features(restored(part, known, seen))
        x = np.log1p(_evidence(part, first, words, keys, weights))
        return {"score": 1 / (1 + np.exp(-np.clip(beta[0] + beta[1] * x, -30, 30)))}

    return map_texts(docs, "text", list(keep), "score double", work).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fixed fifth is held out from training for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"))
    return score_toxicity(docs, read_table(spark, data_dir, "labels"), keep=("doc_id", "held_out"), learn=docs.where(~F.col("held_out")).select("doc_id", "text"))
