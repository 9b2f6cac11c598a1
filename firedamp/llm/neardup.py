"""Near-duplicate groups by b-bit MinHash: equal or at least 75 % common five-word shingles.

1. Documents with the same shingle set form a class; only one of each goes on.
2. Bands of minima give buckets. Each member is paired with one member of its
   bucket, another one in each band, so a bucket of n documents gives n pairs.
3. Signatures keep two bits of each minimum. Counting equal bits estimates a
   pair's similarity, corrected for chance agreement; clear misses are dropped.
   A short part of the signature serves here, all of it in step 5.
4. Each document's best pair is confirmed on full shingle sets.
5. Pairs between documents already linked need no check. In buckets that still hold
   several groups, signatures are compared across them inside tasks, which only let
   likely pairs out. Large buckets are cut into tiles; the largest group of such a bucket
   meets the others alone, not itself. So no link is lost to step 2.
   A first pass confirms the likeliest pairs of every two groups. Most groups that belong
   together are joined by then; the second pass takes every pair between those still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.llm.textbytes import TextSlice, map_texts, mix, repeated, span_hashes, word_spans
from firedamp.session import checkpoint_lineage, free_shuffles, read_table

SHINGLE, SIMILAR = 5, 75
BANDS, ROWS = 32, 4
#: Minima in a signature, and those of its short part. 32 of them share a long.
HASHES, SHORT = 1024, BANDS * ROWS
#: Documents of a bucket that are compared in one go; a tile holds twice as many at most, give or take.
CHUNK = 1024
#: Pairs of two groups that the first pass over the buckets lets out of a task.
LIKELIEST = 8
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_DRAW = np.random.default_rng(5)
FACTORS = _DRAW.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
SHIFTS = _DRAW.integers(0, 2**32, HASHES, dtype=np.uint32)


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all documents in turn, and where each document's begin."""
    part = TextSlice(LOWER[part.data], part.offsets, part.rows)
    starts, ends, first = word_spans(part)
    words, count = span_hashes(part.data, starts, ends), np.diff(first)
    owner = np.repeat(np.arange(part.size), count)
    size = np.minimum(count, SHINGLE)
    at = np.arange(len(words))
    # Where a shingle starts: all of its words, at most five, are left in the document.
    at = at[first[owner] + count[owner] - at >= size[owner]] if len(words) else at
    own, value = owner[at], np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        more = i < size[own]
        value[more] = mix(value[more] * np.uint64(3) + words[at[more] + i])
    fresh = ~repeated(mix(value + mix(own.astype(np.uint64))))[0]
    value, own = value[fresh], own[fresh]
    return value, np.searchsorted(own, np.arange(part.size + 1))


def signatures(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n, same1, same2, bits, bands): set size, set fingerprint, two-bit minima and band keys."""

    def work(part: TextSlice) -> dict[str, np.ndarray | pa.Array]:
        values, first = shingle_sets(part)
        n = np.diff(first)
        full = np.flatnonzero(n)
        bits, bands = np.zeros((part.size, HASHES // 32), np.uint64), np.zeros((part.size, BANDS), np.uint64)
        if len(full):
            short, edge = (values >> np.uint64(32)).astype(np.uint32), first[:-1][full]
            hashed = np.empty_like(short)
            for i in range(HASHES):
                np.multiply(np.bitwise_xor(short, SHIFTS[i], out=hashed), FACTORS[i], out=hashed)
                minima = np.minimum.reduceat(hashed, edge)
                bits[full, i // 32] |= (minima & np.uint32(3)).astype(np.uint64) << np.uint64(2 * (i % 32))
                if i < SHORT:
                    bands[full, i // ROWS] = mix(bands[full, i // ROWS] * np.uint64(3) + minima + np.uint64(i))
        total = [np.concatenate(([np.uint64(0)], np.cumsum(v, dtype=np.uint64))) for v in (values, mix(values))]
        same = [(t[first[1:]] - t[first[:-1]]).view(np.int64) for t in total]
        return {"n": n, "same1": same[0], "same2": same[1], "bits": _lists(bits), "bands": _lists(bands)}

    return map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", ["doc_id"],
                     "n long, same1 long, same2 long, bits array<bigint>, bands array<bigint>", work)


def _lists(table: np.ndarray) -> pa.Array:
    edges = np.arange(table.shape[0] + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(table.reshape(-1).view(np.int64)))


def least_estimate(minima: int) -> float:
    """A pair with a lower estimate is under the similarity asked for: five standard errors below it."""
    agree = 0.25 + 0.75 * SIMILAR / 100
    return SIMILAR / 100 - 5 * (agree * (1 - agree) / minima) ** 0.5 / 0.75


def _estimate(minima: int) -> Column:
    """Similarity from packed two-bit minima: the share that agrees, less what agrees by chance."""
    unequal = F.lit(0)
    for i in range(minima // 32):
        differ = F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))
        unequal += F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return (0.75 - unequal / minima) / 0.75


def _rate(pairs: DataFrame, known: DataFrame, minima: int) -> DataFrame:
    """Pairs (a, b) that may be similar, with their estimate."""
    bits = F.slice("bits", 1, minima // 32)
    side = lambda x: known.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), bits.alias(f"bits_{x}"))
    near = SIMILAR * F.greatest("n_a", "n_b") <= 100 * F.least("n_a", "n_b")
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b", _estimate(minima).alias("estimate"))
            .where(F.col("estimate") >= least_estimate(minima)))


def _confirm(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Of the pairs, those whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).distinct().unionAll(pairs.select("b").distinct()).distinct()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(ids, "doc_id", "left_semi")

    def work(part: TextSlice) -> dict[str, pa.Array]:
        values, first = shingle_sets(part)
        return {"items": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))}

    sets = map_texts(texts, "text", ["doc_id"], "items array<bigint>", work)
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("items_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("items_b")), "b"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    return both.where(100 * common >= SIMILAR * (F.size("items_a") + F.size("items_b") - common)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component): the smallest id reachable over links (a, b), for every id that has one.

    Links turn towards the smallest neighbour by turns from above and from
    below until nothing changes; the rounds grow with the logarithm of a group's width.
    """
    links = checkpoint_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before and now[0]:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = checkpoint_lineage(below.select("l.a", "l.b").where("a != b").distinct())
    return links.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, component_id and kept.

    A text of fewer than five words is one shingle. Texts without words are
    linked with nothing. Rows with the same id are one document. A row without an id stays and
    belongs to no group. An empty table stays empty.
    """
    signed = checkpoint_lineage(signatures(docs, doc_id, text))
    alike = ["n", "same1", "same2"]
    classes = signed.where("n > 0 and doc_id is not null").groupBy(*alike).agg(F.min("doc_id").alias("class"))
    members = checkpoint_lineage(signed.where("n > 0 and doc_id is not null").join(classes, alike).select("doc_id", "class").distinct())
    heads = checkpoint_lineage(signed.join(classes, [*alike]).where("doc_id = class").select("doc_id", "n", "bits", "bands").dropDuplicates(["doc_id", "n"]))
    free_shuffles(docs.sparkSession)

    rows = heads.select("doc_id", F.explode("bands").alias("bucket"))
    lead = rows.groupBy("bucket").agg(F.min_by("doc_id", F.xxhash64("bucket", "doc_id")).alias("lead"), F.count("*").alias("size")).where("size > 1")
    shared = checkpoint_lineage(rows.join(lead.drop("size"), "bucket"))
    pairs = shared.where("doc_id != lead").select(F.least("doc_id", "lead").alias("a"), F.greatest("doc_id", "lead").alias("b")).distinct()
    rated = _rate(pairs, heads, SHORT)
    best = checkpoint_lineage(rated.groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a")).select("a", "b"))
    free_shuffles(docs.sparkSession)
    links = checkpoint_lineage(_confirm(best, docs, doc_id, text))
    free_shuffles(docs.sparkSession)
    groups = checkpoint_lineage(components(links))

    tried = best
    for likeliest in (LIKELIEST, None):
        tiles = _tiles(shared.select("bucket", "doc_id"), groups).join(heads, "doc_id")
        fresh = checkpoint_lineage(_across(tiles, likeliest).join(tried, ["a", "b"], "left_anti"))
        free_shuffles(docs.sparkSession)
        links = checkpoint_lineage(links.unionAll(_confirm(fresh, docs, doc_id, text)))
        free_shuffles(docs.sparkSession)
        tried = tried.unionAll(fresh)
        if likeliest:
            groups = checkpoint_lineage(components(links))
    groups = checkpoint_lineage(components(links.unionAll(members.select(F.col("class").alias("a"), F.col("doc_id").alias("b")))))
    free_shuffles(docs.sparkSession)
    return (signed.select("doc_id", F.col("n").alias("n_shingles")).join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _tiles(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(tile, bucket, doc_id, component, chunk, own): where the documents of buckets with several groups are compared.

    A tile holds one chunk of a bucket (then ``own`` is true), or two that are compared with each other.
    """
    placed = buckets.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = placed.groupBy("bucket", "component").count()
    mixed = (sizes.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.max("count").alias("most"),
                                         F.sum("count").alias("total")).where("most < total"))
    mixed = mixed.select("bucket", "main", F.when(F.col("total") > CHUNK, F.ceil((F.col("total") - F.col("most")) / CHUNK)).otherwise(1).alias("others"),
                         F.when(F.col("total") > CHUNK, F.ceil(F.col("most") / CHUNK)).otherwise(0).alias("mains"))
    chunk = F.expr("if(component = main and mains > 0, others + pmod(xxhash64(doc_id), mains), pmod(xxhash64(doc_id), others))")
    meets = F.expr("explode(sequence(0, if(chunk >= others, others, others + mains) - 1))")
    return (placed.join(mixed, "bucket").withColumn("chunk", chunk).withColumn("other", meets)
            .select(F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("tile"), "bucket", "doc_id", "component", "chunk",
                    F.expr("chunk = other").alias("own")))


def _across(tiles: DataFrame, likeliest: int | None) -> DataFrame:
    """Likely pairs among the documents of a tile that are in different groups, each from the first bucket that both share.

    All of them, or so many of every two groups and batch.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        tile, bucket, doc, group, chunk, own, n = (rows[c].to_numpy() for c in ("tile", "bucket", "doc_id", "component", "chunk", "own", "n"))
        bits, bands = (rows[c].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(tile), size) for c, size in (("bits", HASHES // 32), ("bands", BANDS)))
        most = HASHES * 0.75 * (1 - least_estimate(HASHES))
        found, at, step = [np.zeros((0, 3), np.int64)], np.arange(len(tile)), 0
        while len(at):  # each row with the next one of its tile, then with the one after that
            step += 1
            at = at[at + step < len(tile)]
            at = at[tile[at] == tile[at + step]]
            a, b = at, at + step
            open_ = (group[a] != group[b]) & (own[a] | (chunk[a] != chunk[b])) & (SIMILAR * np.maximum(n[a], n[b]) <= 100 * np.minimum(n[a], n[b]))
            a, b = a[open_], b[open_]
            differ = bits[a] ^ bits[b]
            unequal = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(1, dtype=np.int64)
            a, b, unequal = (v[unequal <= most] for v in (a, b, unequal))
            here = bands[a, (bands[a] == bands[b]).argmax(1)] == bucket[a].view(np.uint64)
            found.append(np.stack((a, b, unequal), 1)[here])
        a, b, unequal = np.concatenate(found).T
        if likeliest:
            sides = np.sort(np.stack((group[a], group[b])), 0)
            order = np.lexsort((unequal, *sides))
            a, b, sides, at = a[order], b[order], sides[:, order], np.arange(len(a))
            begins = np.concatenate((np.ones(min(len(a), 1), bool), (sides[:, 1:] != sides[:, :-1]).any(0)))
            near = at - np.maximum.accumulate(np.where(begins, at, 0)) < likeliest
            a, b = a[near], b[near]
        a, b = doc[a], doc[b]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            tile = rows["tile"].to_numpy()
            last = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            held = rows.slice(last)
            yield compare(rows.slice(0, last))
        if held:
            yield compare(held)

    sorted_ = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_.mapInArrow(run, "a long, b long").distinct()


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the smallest id of each group is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
