"""Exact token counts under a SentencePiece BPE vocabulary, mostly without running its merges.

No piece of the vocabulary continues past a word into the next blank, so a text's
tokens are those of its pre-tokens: each run of blanks with the word after it.
Which vocabulary strings encode alone as one token is proved once, by encoding
them all. Pre-tokens among those count as one token; only the others are merged,
once for each distinct string that a task meets.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.llm.textbytes import TextSlice, map_texts, span_hashes
from firedamp.session import read_table

BLANK = "▁"
#: Distinct strings whose counts a task keeps; beyond this it starts afresh.
MEMORY = 2_000_000


def prove_single_tokens(model: bytes) -> tuple[np.ndarray, bool]:
    """Hashes of the strings that encode alone as one token, and whether texts may be cut before blanks."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    words = [p[1:] for p in pieces if p.startswith(BLANK) and len(p) > 1 and BLANK not in p[1:]]
    single = [w.encode() for w, ids in zip(words, library.encode(words, num_threads=1), strict=True) if len(ids) == 1]
    ends = np.cumsum([0, *map(len, single)])
    cuttable = not any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces) and library.encode("a", out_type=str)[0][0] == BLANK
    return np.sort(span_hashes(np.frombuffer(b"".join(single), np.uint8), ends[:-1], ends[1:])), cuttable


def pretoken_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens without their first blank, and each document's first one.

    The library puts a blank before every text, so a text's own first blank is not taken off.
    """
    blank = part.data == 32
    cut = np.zeros(len(blank), bool)
    cut[1:] = blank[1:] & ~blank[:-1]
    full = part.offsets[:-1][np.diff(part.offsets) > 0]
    cut[full] = False
    inner = np.flatnonzero(cut)
    starts = np.concatenate((full, inner + 1))
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    heads = np.sort(np.concatenate((full, inner)))
    ends = np.append(heads[1:], len(blank)) if len(heads) else heads
    return starts, ends, np.searchsorted(heads, part.offsets)


class TokenCounter:
    """Counts of distinct pre-tokens, kept in sorted arrays while a task runs."""

    def __init__(self, model: bytes, single: np.ndarray, cuttable: bool) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.single, self.cuttable = single, cuttable
        self.keys, self.counts = single, np.ones(len(single), np.int64)

    def encode_all(self, texts: list[bytes]) -> np.ndarray:
        return np.fromiter(map(len, self.library.encode(texts, num_threads=1)), np.int64, len(texts))

    def count(self, part: TextSlice) -> np.ndarray:
        """Tokens of each document."""
        if not self.cuttable:
            return self.encode_all([part.text(i) for i in range(part.size)])
        starts, ends, first = pretoken_spans(part)
        if not len(starts):
            return np.zeros(part.size, np.int64)
        hashes = span_hashes(part.data, starts, ends)
        order = np.argsort(hashes)
        sorted_ = hashes[order]
        edge = np.flatnonzero(np.concatenate(([True], sorted_[1:] != sorted_[:-1])))
        distinct, example = sorted_[edge], order[edge]
        at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
        new = self.keys[at] != distinct
        found = self.counts[at]
        fresh = [part.data[a:b].tobytes() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)]
        found[new] = np.maximum(self.encode_all(fresh), 1)  # a lone last blank is a token of its own
        self._remember(distinct[new], found[new])
        each = np.empty(len(hashes), np.int64)
        each[order] = np.repeat(found, np.diff(np.append(edge, len(hashes))))
        total = np.concatenate(([0], np.cumsum(each)))
        out = total[first[1:]] - total[first[:-1]]
        for i in self._with_marks(part):
            out[i] = len(self.library.encode(part.text(i)))
        return out

    def _remember(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if len(self.keys) + len(keys) > MEMORY:
            self.keys, self.counts = self.single, np.ones(len(self.single), np.int64)
        keys, counts = np.concatenate((self.keys, keys)), np.concatenate((self.counts, counts))
        order = np.argsort(keys, kind="stable")
        self.keys, self.counts = keys[order], counts[order]

    @staticmethod
    def _with_marks(part: TextSlice) -> np.ndarray:
        """Documents that spell out the library's own mark for a blank; those are encoded whole."""
        d = part.data
        at = np.flatnonzero((d[:-2] == 0xE2) & (d[1:-1] == 0x96) & (d[2:] == 0x81)) if len(d) > 2 else np.zeros(0, int)
        return np.unique(np.searchsorted(part.offsets, at, "right") - 1)


def count_tokens(docs: DataFrame, model_file: str, text: str, keep: list[str]) -> DataFrame:
    """Bytes and tokens of each text, beside the columns to keep; null and empty texts have none.

    Counts equal those of the library without begin and end tokens; special
    strings in a text are ordinary text. The model travels with the job.
    """
    model = Path(model_file).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast((model, *prove_single_tokens(model)))
    counters: list[TokenCounter] = []

    def work(part: TextSlice) -> dict[str, np.ndarray]:
        if not counters:
            counters.append(TokenCounter(*shared.value))
        return {"n_bytes": np.diff(part.offsets), "n_tokens": counters[0].count(part)}

    return map_texts(docs, text, keep, "n_bytes long, n_tokens long", work)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model, "text", ["doc_id"]).withColumn("over_limit", F.col("n_tokens") > limit)
