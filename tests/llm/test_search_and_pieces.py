"""Ranked search, token ids and whitening against plain recomputations; all rows are made up here."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from firedamp.llm import lexical, whitening, wordpieces

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = ["", None, "!!! ...", "the cat", "The CAT!", "the cat sat on the mat", "Été été ete", "the " * 5000 + "mat", "dog\tdog\ndog", "x" * 90_000 + " cat",
         "  two  blanks ", "▁marks▁ of ▁▁ its own", "日本語のテキスト 🤖\r\n\x00", "<s> <unk> <0x41>", "the cat sat on the mat", " " * 3000, "thethethe" * 400]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_search(docs, items, k):
    counts = [(i, collections.Counter(TERM.findall(lowered(t)))) for i, t in docs]
    held = [c for c in counts if c[1]]
    total = sum(c.total() for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        terms = {t for i, text in items if i == item for t in TERM.findall(lowered(text))}
        scored = []
        for i, c in held:
            m = 10 + 90 * c.total() * len(held) // total
            s = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if s > 0:
                scored.append((-s, math.inf if i is None else i, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scored, key=lambda x: x[:2])[:k])]
    return out


def by_repr(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("pairs_per_pass", [200_000, 4])
def test_search_equals_a_plain_loop(spark, monkeypatch, pairs_per_pass):
    monkeypatch.setattr(lexical, "PAIRS_PER_PASS", pairs_per_pass)
    monkeypatch.setattr(lexical, "DOCUMENT_TILE", 7)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    texts = TEXTS + [" ".join(draw.choices(words, weights=range(1, 31), k=draw.randint(1, 40))) for _ in range(80)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "the cat"), (3, "the cat")]
    items = [(1, "Cat on w3?"), (2, None), (3, ""), (None, "mat été"), (4, "w1 w2 w29 w29"), (4, "dog"), (5, "unheard"), (1, "Cat on w3?"), (6, "the")]
    found = lexical.search(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert by_repr(found.collect()) == by_repr(plain_search(docs, items, 10))


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical.search(docs.where("false"), items).isEmpty() and lexical.search(docs, items.where("false")).isEmpty()


def test_weights_are_cut_where_sums_would_grow_inexact():
    weights = np.full(100, lexical.WEIGHT_SUM // 7)
    cuts = list(lexical.ItemTiles._cuts(weights))
    assert [i for c in cuts for i in range(c.start, c.stop)] == list(range(100))
    assert all(weights[c].sum() <= lexical.WEIGHT_SUM for c in cuts)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_decoded_texts_equal_the_library(spark, model_file):
    draw = random.Random(4)
    texts = TEXTS + ["".join(draw.choices("etaoin shrdlu▁  \n\tthequick éü日本🤖ab12.,;-'ABC", k=draw.randint(0, 70))) for _ in range(3000)]
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    rows = wordpieces.encode_texts(docs, model_file, "text", ["doc_id"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "")
        assert r["ids"] == ids and r["decoded"] == (library.decode(ids) if ids else "")
    assert wordpieces.encode_texts(docs.where("false"), model_file, "text", ["doc_id"]).isEmpty()


def grid(vector):
    return [math.floor(256 * float(c)) for c in vector]


def test_whitening_equals_an_eigen_decomposition(spark):
    draw = np.random.default_rng(5)
    base = (draw.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.25]) @ np.linalg.qr(draw.normal(size=(6, 6)))[0]
    vectors = [v.astype(np.float32).tolist() for v in base]
    vectors += [vectors[0]] * 200 + [None, [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0], []]
    table = spark.createDataFrame([(i, v, "mine") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string").repartition(5)
    rows = whitening.whiten(table).collect()
    assert len(rows) == 4 * 500

    x = np.array(sorted({tuple(grid(v)) for v in vectors[:300]}), float)
    values, across = np.linalg.eigh(np.cov(x.T, bias=True))
    whole, sums = len(x), x.sum(axis=0).astype(int)
    signs = {}
    for r in rows:
        mine = np.array(grid(vectors[r["vec_id"]]))
        e = values[-r["component"]]
        assert (r["n"], r["deviation"]) == (whole, int(((whole * mine - sums) ** 2).sum()))
        assert r["explained"] == pytest.approx(e / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9
        want = (mine - x.mean(axis=0)) @ across[:, -r["component"]] / math.sqrt(e)
        sign = signs.setdefault(r["component"], 1 if want * r["whitened"] > 0 else -1)
        assert sign * r["whitened"] == pytest.approx(want, abs=1e-9)


def test_whitening_without_variance(spark):
    """A constant entry, two distinct vectors, one vector, and no rows at all."""
    rows = [(1, [1.0, 2.0, 5.0]), (2, [3.0, 2.0, 5.0]), (3, [3.0, 2.0, 5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r["vec_id"], r["component"]): r for r in whitening.whiten(table).collect()}
    assert [abs(found[i, 1]["whitened"]) for i in (1, 2, 3)] == pytest.approx([1, 1, 1])
    assert found[1, 1]["explained"] == pytest.approx(1) and found[1, 2]["whitened"] == found[1, 3]["explained"] == 0
    assert all(r["whitened"] == 0 and r["identity_error"] == 0 for r in whitening.whiten(table.where("vec_id > 1")).collect())
    assert whitening.whiten(table.where("false")).isEmpty()
