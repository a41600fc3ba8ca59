"""Decontamination, ranked search and hard negatives against brute force. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetcast.llm import decontamination, hard_negatives, lexical_search, word_hashes
from fleetcast.llm.best import Best

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " .\n", "A", "É é É", "\x85 \xa0", "a" * 70_000 + " b", "x y " * 20_000, "x-y", "Same text, twice.", "Same text, twice."]


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def words(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_equal_words_have_equal_hashes(monkeypatch, piece):
    monkeypatch.setattr(word_hashes, "PIECE", piece)
    texts = ODD[:7] + ["one", "Two three", "three;ONE two"]
    hashes, bounds = word_hashes.word_hashes(pa.array(["skipped", *texts])[1:])
    found = [hashes[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert [len(f) for f in found] == [len(terms(t)) for t in texts]
    by_word = defaultdict(set)
    for t, f in zip(texts, found):
        for word, h in zip(terms(t), f):
            by_word[word].add(h)
    assert all(len(h) == 1 for h in by_word.values()) and len(set.union(*by_word.values())) == len(by_word)


def test_best_scores_of_rows():
    rng = np.random.default_rng(1)
    best, offered = Best(4, 3), []
    for _ in range(20):
        rows, ids, scores = rng.integers(0, 3, 9), rng.integers(0, 99, 9), rng.integers(-5, 5, 9)
        best.add(rows, ids, scores)
        offered += zip(rows.tolist(), ids.tolist(), scores.tolist())
    want = [(r, i, s) for row in range(3) for r, i, s in sorted((o for o in offered if o[0] == row), key=lambda o: (-o[2], o[1]))[:3]]
    assert list(zip(*(x.tolist() for x in best.taken()))) == want


# ---------------------------------------------------------------- decontamination


def overlaps(text, items):
    w = terms(text)
    hit, found = set(), set()
    for item, passage in items:
        p = terms(passage)
        n = min(len(p), 10)
        windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if p else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(w), sorted(hit), sorted(str(i) for i in found if i is not None)


def test_every_shared_passage_is_found(spark):
    rng = random.Random(1)
    items = [(i, words(rng, "abc", rng.choice([1, 3, 6, 7, 9, 10, 11, 40]))) for i in range(30)]
    items += [(3, "another text of an item that has been there before already"), (None, words(rng, "xyz", 12)), (40, None), (41, " "), (42, "a a a a a a a a a a a a a a"), (5, items[5][1])]
    texts = list(ODD)
    for _ in range(120):
        parts = [words(rng, "abcde", rng.randint(0, 15))]
        for _ in range(rng.randint(0, 3)):
            p = (rng.choice(items)[1] or "").split()
            a = rng.randint(0, len(p))
            parts += [" ".join(p[a:a + rng.randint(1, 40)]).upper(), words(rng, "abcde", rng.randint(0, 4))]
        texts.append(" ".join(parts))
    texts.append("a " * 300)
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, items int")
    out = decontamination.shared_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert out.columns == ["doc_id", "source", "n_words", "spans", "items"]
    got = {r.doc_id: (r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"]) for r in out.collect()}
    assert got == {i: overlaps(t, items) for i, t in enumerate(texts)}


def test_nothing_to_compare(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert [r.spans for r in decontamination.shared_passages(docs, items).collect()] == [[(1, 2)]] * 2
    assert [r.spans for r in decontamination.shared_passages(docs, items.limit(0)).collect()] == [[]] * 2
    assert decontamination.shared_passages(docs.limit(0), items).count() == 0


# ---------------------------------------------------------------- ranked search


def ranking(docs, item, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, held = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    n, out = len(counted), []
    for i, c in counted:
        m = 75 + 25 * sum(c.values()) * n // total
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(item) if t in c)
        if score > 0 and i is not None:
            out.append((i, score))
    return sorted(out, key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("block", [200, 8 << 20])
def test_ranking_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "CELLS", 400)
    rng = random.Random(2)
    docs = [(i, words(rng, "abcd", rng.randint(1, 60))) for i in range(150)] + [(200 + i, t) for i, t in enumerate(ODD)] + [(None, "ab cd")]
    opening = words(rng, "abcd", 8)
    items = [(i, f"{opening if i % 2 else ''} {words(rng, 'abcd', rng.randint(1, 12))}") for i in range(20)]
    items += [(30, None), (31, "?"), (32, "nowhere"), (None, "ab"), (33, "ab ab ab bc")]
    out = lexical_search.ranked(spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit("x")),
                                spark.createDataFrame([*items, items[4]], "item_id long, text string"), 7)
    got = defaultdict(list)
    for r in out.orderBy("item_id", "rank").collect():
        got[r.item_id].append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    want = {i: found for i, t in items if (found := ranking(docs, t, 7))}
    assert got == want


def test_shared_sums_are_the_sums_of_each_query():
    rng = random.Random(3)
    opening = rng.sample(range(50), 12)
    queries = [opening + rng.choices(range(50), k=rng.randint(0, 9)) for _ in range(30)] + [[], [4], [4, 4]]
    weights = np.array([[rng.randint(0, 99) for _ in range(3)] for _ in range(50)])
    shared = lexical_search.SharedSums(queries, 50)
    assert shared.of(weights).tolist() == [weights[q].sum(axis=0).tolist() for q in queries]
    assert sum(len(left) for left, _ in shared.rounds) + sum(map(len, shared.rest)) < 0.7 * sum(map(len, queries))


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert lexical_search.ranked(docs.limit(0), items, 5).count() == 0
    assert lexical_search.ranked(docs, items.limit(0), 5).count() == 0


# ---------------------------------------------------------------- hard negatives


def mined(rows, chosen):
    rows = [(i, label, np.array(v)) for i, label, v in rows if None not in (i, label, v)]
    out = []
    for a, own, q in {r[0]: r for r in rows if chosen(r[0])}.values():
        ranked = sorted(((int(q @ v), i, label) for i, label, v in rows if i != a), key=lambda x: (-x[0], x[1]))
        for s, positive, _ in [r for r in ranked if r[2] == own][:5]:
            fits = [r for r in ranked if r[2] != own and 30 * s <= 100 * r[0] <= 90 * s][:10]
            out += [(a, positive, n + 1, i, s, score) for n, (score, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("anchors", [10, 8192])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 4)
    monkeypatch.setattr(hard_negatives, "LIST_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "STRIDE", 8)
    rng = np.random.default_rng(4)
    centres = rng.integers(-30, 31, (4, 8))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 4] + rng.integers(-12, 13, 8)).tolist()) for i in range(500)]
    rows += [(600 + i, 1, rows[0][2]) for i in range(40)] + [(700, 2, [0] * 8), (None, 1, [1] * 8), (720, None, [1] * 8), (740, 1, None), (760, 9, rows[1][2])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("x"))
    got = hard_negatives.mine(table.where("vec_id % 20 = 0"), table)
    assert sorted(tuple(r) for r in got.collect()) == mined(rows, lambda i: i % 20 == 0)


def test_no_anchors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine(none, none).count() == 0


def test_lists_end_early():
    rng = np.random.default_rng(5)
    anchors = rng.normal(size=(40, 4)) * 0.05 + [100, 0, 0, 0]
    vectors = rng.normal(size=(5000, 4)) * 100
    seen, best = [], Best(40, 3)

    def offer(rows, some, products):
        seen.append(products.size)
        best.add(np.repeat(rows, len(some)), np.tile(some, len(rows)), products.ravel())

    hard_negatives.walk(anchors, hard_negatives.clustered(anchors), vectors, lambda rows: best.least[rows].astype(float), offer)
    assert sum(seen) <= 0.3 * 40 * 5000
    assert (best.scores == -np.sort(-np.rint(anchors @ vectors.T).astype(np.int64), axis=1)[:, :3]).all()
