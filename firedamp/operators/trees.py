"""Regression trees fitted on Spark from sums over cells.

Every predictor is cut into at most 32 bins. Rows in the same bin of all four
predictors form a cell, and take the same way through any tree that cuts
between bins. So a tree needs no more of the rows drawn for it than their
number, sum and sum of squares per cell. Rows stay spread over the cluster,
sorted by cell; one pass draws rows for any number of trees and sums them, and
each tree is then grown in a task of its own. What such a task reads is limited
by the number of cells, 32 to the power of 4, however many rows there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firedamp.operators.common import partitions_for
from firedamp.schema import LABEL, PREDICTORS
from firedamp.session import shared_dir

BITS = 5
BINS = 2**BITS
CELLS = BINS ** len(PREDICTORS)
#: Nodes as MLlib saves them; those of a tree are numbered from its root, each left branch before the right one.
NODES = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double, "
         "leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>")

#: The tree of a draw without rows, one leaf that adds nothing.
NO_ROWS = [(0, 0.0, 0.0, [0.0, 0.0, 0.0], 0, -1.0, -1, -1, (-1, [], -1))]

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def cut_points(train: DataFrame) -> list[list[float]]:
    """Upper limits of each predictor's bins but the last: between all values if they are few, else at quantiles."""
    known = train.agg(*[F.approx_count_distinct(c).alias(c) for c in PREDICTORS]).first()
    found = train.approxQuantile(PREDICTORS, [k / BINS for k in range(1, BINS)], 0.001)
    for i, c in enumerate(PREDICTORS):
        if known[c] <= 2 * BINS:
            values = sorted(r[0] for r in train.select(c).distinct().collect())
            if len(values) <= BINS:
                found[i] = [(a + b) / 2 for a, b in zip(values, values[1:])]
    return [sorted(set(f)) for f in found]


def _sorted_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition as one row of arrays: its cells, where each begins, and the key and label of every row."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    cell, key, label = (c.to_numpy() for c in pa.Table.from_batches(parts).columns)
    order = np.lexsort((label, key, cell))
    cell, key, label = cell[order], key[order].view(np.uint64), label[order]
    place = np.arange(len(key))
    first = np.append(True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1]))
    # equal rows are drawn independently of each other
    key = _mixed(key + (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64))
    begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    yield pa.RecordBatch.from_pydict({n: pa.array([a.tobytes()], pa.binary()) for n, a in
                                      (("cells", cell[begins]), ("begins", begins), ("keys", key), ("labels", label))})


def cell_blocks(train: DataFrame, cuts: list[list[float]], rows: int) -> RDD:
    """Training rows in memory, sorted by cell. A cell's rows are together, or in neighbouring partitions if they are many."""

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cell = np.zeros(b.num_rows, np.int32)
            for limits, values in zip(cuts, b.columns):
                cell = cell * BINS + np.searchsorted(limits, values.to_numpy(zero_copy_only=False)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(cell), *b.columns[len(cuts):]], ["cell", "key", "label"])

    keyed = train.select(*PREDICTORS, F.xxhash64("reading_id", *PREDICTORS, LABEL).alias("key"), F.col(LABEL).cast("double").alias("label"))
    cells = keyed.mapInArrow(placed, "cell int, key long, label double")
    dealt = cells.repartitionByRange(partitions_for(train.sparkSession, rows), "cell", "key")
    blocks = dealt.mapInArrow(_sorted_block, "cells binary, begins binary, keys binary, labels binary")
    kinds = (np.int32, np.int64, np.uint64, np.float64)
    return blocks.rdd.map(lambda r: tuple(np.frombuffer(b, k) for b, k in zip(r, kinds))).persist(StorageLevel.MEMORY_AND_DISK)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any others (the last step of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def drawn(keys: np.ndarray, seed: int, times: np.ndarray) -> np.ndarray:
    """How often each row is drawn: an entry of ``times``, all 65,536 of them equally likely.

    It depends on the row and the seed alone, not on where the row is kept.
    """
    step = np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return times[_mixed(keys + step) >> np.uint64(48)]


def _sums(block: Block, seed: int, times: np.ndarray, made: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Cells with drawn rows; number, sum and sum of squares of what ``made`` leaves of their labels."""
    cells, begins, keys, labels = block
    left = labels if made is None else labels - np.repeat(made[cells], np.diff(begins, append=len(keys)))
    n = drawn(keys, seed, times)
    part = n * left
    sums = np.stack([np.add.reduceat(v, begins) for v in (n, part, part * left)])
    some = sums[0] > 0
    return cells[some], sums[:, some]


def grow(cells: np.ndarray, sums: np.ndarray, cuts: list[list[float]], depth: int, min_leaf: int) -> list[tuple]:
    """Nodes of the tree that, level by level, cuts where the squared error falls most."""
    bins = np.stack([cells >> BITS * (len(PREDICTORS) - 1 - f) & (BINS - 1) for f in range(len(PREDICTORS))])
    at, width, levels = np.zeros(len(cells), np.int64), 1, []
    while width:
        total = np.stack([np.bincount(at, s, width) for s in sums])
        if len(levels) == depth:
            levels.append((total, np.zeros(width), np.zeros(width, bool), None, None))
            break
        places = [at * BINS + b for b in bins]
        low = np.stack([[np.bincount(p, s, width * BINS).reshape(width, BINS) for p in places] for s in sums[:2]]).cumsum(axis=-1)[..., :-1]
        high = total[:2, None, :, None] - low
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = low[1] ** 2 / low[0] + high[1] ** 2 / high[0] - (total[1] ** 2 / total[0])[:, None]
        gain = np.where((low[0] >= min_leaf) & (high[0] >= min_leaf) & (gain > 1e-12 * total[2][:, None]), gain, 0.0)
        gain = gain.transpose(1, 0, 2).reshape(width, -1)
        best = gain.argmax(axis=1)
        gain = gain[np.arange(width), best] / total[0]
        cut = gain > 0
        feature, limit = np.divmod(best, BINS - 1)
        levels.append((total, gain, cut, feature, limit))
        if not cut.all():
            stay = cut[at]
            at, bins, sums = at[stay], bins[:, stay], sums[:, stay]
        above = bins[feature[at], np.arange(len(at))] > limit[at]
        at, width = 2 * (np.cumsum(cut) - 1)[at] + above, 2 * int(cut.sum())
    nodes: list[tuple] = []

    def place(level: int, i: int) -> int:
        total, gain, cut, feature, limit = levels[level]
        n, s, q = (float(t) for t in total[:, i])
        own = len(nodes)
        nodes.append(())
        facts = (own, s / n, max(q / n - (s / n) ** 2, 0.0), [n, s, q], int(n))
        if cut[i]:
            child = 2 * int(cut[:i].sum())
            f = int(feature[i])
            nodes[own] = (*facts, float(gain[i]), place(level + 1, child), place(level + 1, child + 1), (f, [float(cuts[f][limit[i]])], -1))
        else:
            nodes[own] = (*facts, -1.0, -1, -1, (-1, [], -1))
        return own

    place(0, 0)
    return nodes


def grow_in_grid(cells: np.ndarray, sums: np.ndarray, cuts: list[list[float]], depth: int, min_leaf: int) -> list[tuple]:
    """The same nodes as from ``grow``, in less time where most cells have rows.

    The cells of a node are a box in the grid of all cells, so its sums per bin come from plain sums along the box's sides.
    """
    sides = len(PREDICTORS)
    grid = np.stack([np.bincount(cells, s, CELLS) for s in sums]).reshape(-1, *[BINS] * sides)
    nodes: list[tuple] = []

    def place(box: np.ndarray, starts: tuple[int, ...], left: int) -> int:
        own = len(nodes)
        nodes.append(())
        front = box.sum(axis=-1)
        total = front.reshape(len(sums), -1).sum(axis=1)
        n, s, q = total.tolist()
        facts = (own, s / n, max(q / n - (s / n) ** 2, 0.0), [n, s, q], int(n))
        if left:
            by_bin = np.zeros((2, sides, BINS))
            for f, start in enumerate(starts):
                part = (box if f == sides - 1 else front)[:2]
                by_bin[:, f, start:start + box.shape[f + 1]] = part.sum(axis=tuple(i for i in range(1, part.ndim) if i != f + 1))
            low = by_bin.cumsum(axis=-1)[..., :-1]
            high = total[:2, None, None] - low
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = low[1] ** 2 / low[0] + high[1] ** 2 / high[0] - s**2 / n
            gain = np.where((low[0] >= min_leaf) & (high[0] >= min_leaf) & (gain > 1e-12 * q), gain, 0.0)
            f, limit = divmod(int(gain.argmax()), BINS - 1)
            if gain[f, limit] > 0:
                at, before = limit + 1 - starts[f], (slice(None),) * (f + 1)
                children = (place(box[(*before, slice(None, at))], starts, left - 1),
                            place(box[(*before, slice(at, None))], (*starts[:f], limit + 1, *starts[f + 1:]), left - 1))
                nodes[own] = (*facts, float(gain[f, limit]) / n, *children, (f, [float(cuts[f][limit])], -1))
                return own
        nodes[own] = (*facts, -1.0, -1, -1, (-1, [], -1))
        return own

    place(grid, (0,) * sides, depth)
    return nodes


def fit_trees(blocks: RDD, seeds: dict[int, int], times: np.ndarray, cuts: list[list[float]], depth: int, min_leaf: int,
              made: Broadcast | None = None) -> RDD:
    """(tree, node) for each node of one tree for each number in ``seeds``, every tree on its own draw of rows."""

    def parts(block: Block) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        for tree, seed in seeds.items():
            yield tree, _sums(block, seed, times, made and made.value)

    def grown(found: Iterable[tuple[int, tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[int, tuple]]:
        by_tree: dict[int, list] = {}
        for tree, part in found:
            by_tree.setdefault(tree, []).append(part)
        for tree, some in by_tree.items():
            some.sort(key=lambda p: p[0][:1].tolist())
            cells, sums = np.concatenate([c for c, _ in some]), np.concatenate([s for _, s in some], axis=1)
            way = grow_in_grid if len(cells) > CELLS // 3 else grow
            yield from ((tree, node) for node in (way(cells, sums, cuts, depth, min_leaf) if len(cells) else NO_ROWS))

    return blocks.flatMap(parts).partitionBy(len(seeds), lambda tree: tree).mapPartitions(grown)


def add_tree(made: np.ndarray, nodes: list[tuple], cuts: list[list[float]], weight: float) -> None:
    """Add a tree's predictions, times ``weight``, to the value of every cell."""
    grid = made.reshape([BINS] * len(PREDICTORS))

    def visit(i: int, part: np.ndarray, starts: tuple[int, ...]) -> None:
        _, prediction, *_, low, high, (f, limit, _) = nodes[i]
        if low < 0:
            part += weight * prediction
            return
        at = cuts[f].index(limit[0]) + 1
        inside = [slice(None)] * len(PREDICTORS)
        for child, side, start in ((low, slice(None, at - starts[f]), starts[f]), (high, slice(at - starts[f], None), at)):
            inside[f] = side
            visit(child, part[tuple(inside)], (*starts[:f], start, *starts[f + 1:]))

    visit(0, grid, (0,) * len(PREDICTORS))


def forest_model(nodes: DataFrame, trees: int, **settings: object) -> RandomForestRegressionModel:
    """MLlib's forest model of these nodes. Its folder is first saved with trees of one leaf, which the nodes then replace."""
    spark = nodes.sparkSession
    path = f"{shared_dir(spark)}/forests/{uuid.uuid4().hex}"
    point = VectorAssembler(inputCols=PREDICTORS, outputCol="_features").transform(
        spark.range(1, numPartitions=1).select(*[F.lit(0.0).alias(c) for c in [*PREDICTORS, LABEL]]))
    RandomForestRegressor(featuresCol="_features", labelCol=LABEL, numTrees=trees, maxBins=BINS, featureSubsetStrategy="all", bootstrap=False,
                          **settings).fit(point).save(path)
    nodes.write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestRegressionModel.load(path)
