"""Arrow text columns as NumPy byte arrays, for per-document statistics inside Spark tasks.

``map_texts`` hands a function slices of a text column: one flat byte array
with document offsets, cut so that a slice holds a few MB however many rows an
Arrow batch has. A document is never cut, so a slice is as large as the
longest document at most, plus the budget.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000

#: The word separators of the corpus jobs: blank and the ASCII controls tab to carriage return.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class TextSlice:
    """Consecutive documents: their bytes end to end, and where each one begins and ends."""

    data: np.ndarray
    offsets: np.ndarray
    rows: slice

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per document, the sum of one value per byte."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_slices(column: pa.Array, budget: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``budget`` bytes; null reads as empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    kind = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, ends, raw = column.buffers()
    n = len(column)
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + n + 1].astype(np.int64) if n else np.zeros(1, np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + budget, "right")) - 1)
        yield TextSlice(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], slice(at, to))
        at = to


def map_texts(docs: DataFrame, text: str, keep: list[str], schema: str,
              work: Callable[[TextSlice], dict[str, np.ndarray]]) -> DataFrame:
    """Per document, the columns that ``work`` computes from its bytes, beside the columns to keep."""
    kept = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    source = docs.select(F.col(text).alias("t"), *kept)
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [batch.column(i + 1) for i in range(len(keep))]
            for part in text_slices(batch.column(0)):
                found = work(part)
                yield pa.RecordBatch.from_arrays(
                    [*(c[part.rows] for c in rest), *(found[c] if isinstance(found[c], pa.Array) else pa.array(found[c]) for c in names)], names=[*keep, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return source.mapInArrow(run, ", ".join(x for x in (fields, schema) if x))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown by doubling and kept."""
    have = _POWERS.get(base)
    if have is None:
        have = np.ones(1, np.uint64)
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 2**64))
        have = np.concatenate((have, have * step))
    _POWERS[base] = have if len(have) <= 4 * SLICE_BYTES else have[: 4 * SLICE_BYTES].copy()
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span: equal spans have equal hashes wherever they stand."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(_BASE, n), out=total[1:])
    back = _powers(pow(_BASE, -1, 2**64), n + 1)
    return mix((total[ends] - total[starts]) * back[starts])


def word_spans(part: TextSlice, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each document's first word (with the total last).

    Words are maximal runs of bytes that are no separators, within one document.
    """
    inside = ~separators[part.data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edge = part.offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(inside))]
    begin[edge] = inside[edge]
    end[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, part.offsets)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it equals an earlier key, and whether it equals any other.

    Sorting a key's upper bits with its position in the lower ones groups equal keys in order.
    """
    n = len(keys)
    if n < 2:
        return np.zeros(n, bool), np.zeros(n, bool)
    bits = np.uint64(max(1, int(n - 1).bit_length()))
    low = np.uint64((1 << int(bits)) - 1)
    packed = np.sort((keys & ~low) | np.arange(n, dtype=np.uint64))
    at = (packed & low).astype(np.int64)
    same = keys[at[1:]] == keys[at[:-1]]
    later, any_ = np.zeros(n, bool), np.zeros(n, bool)
    later[at[1:]] = same
    any_[at[1:]] = same
    any_[at[:-1]] |= same
    return later, any_


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches over which none of the arrays changes."""
    n = len(keys[0])
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.zeros(n - 1, bool)
    for k in keys:
        change |= k[1:] != k[:-1]
    start = np.concatenate(([0], np.flatnonzero(change) + 1))
    return start, np.append(start[1:], n)
