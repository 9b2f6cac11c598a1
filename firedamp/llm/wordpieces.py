"""SentencePiece BPE encoding by merge rounds over flat arrays, and decoding.

A slice of texts is cut into words at blanks, and each distinct word is encoded
once. All words lie end to end in one array of symbols. A round finds the best
ranked pair of neighbours in every word at once, merges it wherever it stands,
leftmost first, and closes the gaps; words without a pair that can merge leave.

The library merges one pair at a time: the best score first, then the leftmost.
Merging all places of a pair in one round gives the same symbols unless the merged
symbol forms a still better pair with a neighbour. For such symbols, which the
vocabulary tells, a round merges one place in each word only.
"""

from __future__ import annotations

import heapq
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.llm.textbytes import TextSlice, map_texts, span_hashes
from firedamp.session import read_table

MARK = "▁"  # stands for a blank in the vocabulary
NO_PAIR = np.int64(2**62)
#: Symbols from here on are characters that no piece holds.
FOREIGN = 1 << 24
#: Words still open after this many rounds (so longer than this) are finished one merge at a time.
ROUNDS = 64


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of several stretches, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class PieceTables:
    """A vocabulary as sorted arrays: characters, pairs that merge, and characters that touch inside a piece."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor) -> None:
        size = library.get_piece_size()
        own = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        pieces = {library.id_to_piece(i): i for i in own}
        symbols = {c: size + k for k, c in enumerate(sorted(set("".join(pieces))))} | pieces
        chars = sorted(c for c in symbols if len(c) == 1)
        self.size = size
        self.chars = np.array([ord(c) for c in chars], np.int64)
        self.char_symbols = np.array([symbols[c] for c in chars], np.int64)
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        scores = np.array([library.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)

        splits = [(symbols[p[:k]], symbols[p[k:]], i) for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        left, right, joined = (np.array(x, np.int64) for x in zip(*splits, strict=True))
        order = np.argsort(left << 32 | right)
        self.pairs, self.joined = (left << 32 | right)[order], joined[order]
        # Symbols that can form a pair at least as good as the one they came from.
        self.eager = np.zeros(size, bool)
        for half in (left, right):
            own_half = half < size
            self.eager[half[own_half][self.rank[joined[own_half]] <= self.rank[half[own_half]]]] = True
        self.touching = np.unique([symbols[a] << 32 | symbols[b] for p in pieces for a, b in zip(p, p[1:], strict=False)])
        self.words_end_at_blanks = not any(a != MARK and b == MARK for p in pieces for a, b in zip(p, p[1:], strict=False))

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols make, or -1."""
        at, there = _find(self.pairs, left << 32 | right)
        return np.where(there, self.joined[at], -1)

    @cached_property
    def pair_table(self) -> dict[int, tuple[int, int]]:
        """Piece and rank of every pair, for single lookups."""
        return dict(zip(self.pairs.tolist(), zip(self.joined.tolist(), self.rank[self.joined].tolist(), strict=True), strict=True))

    def symbols_of(self, points: np.ndarray) -> np.ndarray:
        at, there = _find(self.chars, points)
        return np.where(there, self.char_symbols[at], FOREIGN + points)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge within words until no pair is left; the symbols that remain, and where each one began."""
        if not len(symbols):
            return symbols, np.zeros(0, np.int64)
        out = np.full(len(symbols), -1, np.int64)
        cut = ~_find(self.touching, symbols[:-1] << 32 | symbols[1:])[1] | (word[1:] != word[:-1])
        group = np.concatenate(([0], np.cumsum(cut)))
        place = np.arange(len(symbols))
        joined, stale = np.full(len(symbols), -1, np.int64), np.ones(len(symbols), bool)
        for _ in range(ROUNDS):
            if not len(symbols):
                break
            last = np.append(group[1:] != group[:-1], True)
            first = np.concatenate(([0], np.flatnonzero(last)[:-1] + 1))
            sizes = np.diff(np.append(first, len(symbols)))
            joined[stale] = -1
            new = np.flatnonzero(stale & ~last)
            joined[new] = self.pair(symbols[new], symbols[new + 1])
            rank = np.where(joined < 0, NO_PAIR, self.rank[joined])
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            open_ = best < NO_PAIR
            out[place[~open_]] = symbols[~open_]

            index = np.arange(len(symbols))
            hit = open_ & (rank == best)
            begins = hit & ~np.concatenate(([False], hit[:-1]))
            hit &= (index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0  # overlapping places: every second one
            eager = np.where(hit & self.eager[joined], index, NO_PAIR)
            hit &= index <= np.repeat(np.minimum.reduceat(eager, first), sizes)

            symbols = np.where(hit, joined, symbols)
            keep = open_ & ~np.concatenate(([False], hit[:-1]))
            symbols, group, place, joined, stale = symbols[keep], group[keep], place[keep], joined[keep], hit[keep]
            stale[:-1] |= stale[1:]
        for at in np.split(np.arange(len(symbols)), np.flatnonzero(np.diff(group)) + 1):
            alive, merged = self._merge_in_order(symbols[at].tolist())
            out[place[at[alive]]] = merged
        begin = np.flatnonzero(out >= 0)
        return out[begin], begin

    def _merge_in_order(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """One merge at a time from a heap of pairs, for words too long to take in rounds."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        known = self.pair_table
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n:
                found = known.get(symbols[i] << 32 | symbols[after[i]])
                if found:
                    heapq.heappush(heap, (found[1], i, symbols[i], symbols[after[i]]))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i] if symbols[i] == a else n
            if j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j] = known[a << 32 | b][0], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        alive = [i for i in range(n) if symbols[i] >= 0]
        return alive, [symbols[i] for i in alive]

    def ids(self, points: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words given as code points, end to end, and the number of ids of each word."""
        symbols, begin = self.merge(self.symbols_of(points), word)
        plain = symbols < self.size
        sizes = np.ones(len(symbols), np.int64)
        rare, which = np.unique(points[begin[~plain]], return_inverse=True)
        spelled = [list(chr(c).encode()) for c in rare.tolist()]
        lengths = np.array([len(s) for s in spelled], np.int64)
        sizes[~plain] = lengths[which]
        out = np.repeat(np.where(plain, symbols, -1), sizes)
        flat = self.bytes[np.array([b for s in spelled for b in s], np.int64)]
        out[out < 0] = flat[_spread((np.cumsum(lengths) - lengths)[which], lengths[which])]
        return out, np.bincount(word[begin], sizes, words).astype(np.int64)


class PieceCodec:
    """Encodes slices of texts by merge rounds; decodes with the library."""

    def __init__(self, model: bytes, tables: PieceTables) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tables = tables

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents end to end, and where each document's begin (with the total last)."""
        full = np.diff(part.offsets) > 0
        data = np.insert(part.data, part.offsets[:-1][full], 32)  # the library puts a blank before every text
        offsets = part.offsets + np.concatenate(([0], np.cumsum(full)))
        if not len(data):
            return np.zeros(0, np.int64), offsets
        head = np.zeros(len(data), bool)
        if self.tables.words_end_at_blanks:
            blank = data == 32
            blank[2:] |= (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)  # a text's own marks read as blanks
            head[1:] = (data[1:] == 32) & ~blank[:-1]
        head[offsets[:-1][full]] = True
        starts = np.flatnonzero(head)
        ends = np.append(starts[1:], len(data))
        _, example, kind = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)

        lengths = ends[example] - starts[example]
        raw = data[_spread(starts[example], lengths)]
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        points[points == 32] = ord(MARK)
        word = np.repeat(np.arange(len(example)), lengths)[(raw & 0xC0) != 0x80]
        ids, sizes = self.tables.ids(points, word, len(example))
        each = sizes[kind]
        total = np.concatenate(([0], np.cumsum(each)))
        return ids[_spread((np.cumsum(sizes) - sizes)[kind], each)], total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        return [self.library.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def prepared(model: bytes) -> PieceTables:
    """Tables of a model, after checking on its own vocabulary that merge rounds give the library's ids.

    Raises ValueError for a model that rewrites texts before it encodes them, or has no byte pieces.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model, PieceTables(library))
    samples = [library.id_to_piece(i) for i in range(library.get_piece_size())] + ["", " ", " a  b ", "a\tb\r\n", "ﬁ ² é", "\x00🤖"]
    raw = [s.encode() for s in samples]
    ids, offsets = codec.encode(TextSlice(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), slice(0, len(raw))))
    if any(ids[offsets[i] : offsets[i + 1]].tolist() != known for i, known in enumerate(library.encode(samples, num_threads=1))):
        raise ValueError("not a byte-fallback BPE model that takes texts as they are")
    return codec.tables


def encode_texts(docs: DataFrame, model_file: str, text: str, keep: list[str]) -> DataFrame:
    """``ids`` of each text, exactly as the library gives them, and ``decoded``, the text they stand for.

    No begin or end ids; special strings in a text are ordinary text. Null and
    empty texts have no ids and decode to an empty text. Repeated rows get equal
    results, an empty table gives none, and only the columns to keep come along.
    Bytes that are no UTF-8 read as the replacement character. The model travels with the job.
    """
    model = Path(model_file).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast((model, prepared(model)))
    codecs: list[PieceCodec] = []

    def work(part: TextSlice) -> dict[str, pa.Array]:
        if not codecs:
            codecs.append(PieceCodec(*shared.value))
        ids, offsets = codecs[0].encode(part)
        return {"ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                "decoded": pa.array(codecs[0].decode(ids, offsets), pa.string())}

    valid = docs.select(F.make_valid_utf8(F.col(text)).alias("text"), F.struct(*keep).alias("kept"))
    found = map_texts(valid, "text", ["kept"], "ids array<int>, decoded string", work)
    return found.select("kept.*", "ids", "decoded")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_texts(read_table(spark, data_dir, "documents"), model, "text", ["doc_id"])
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
