"""Ranked search against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from trafficlens.llm import search as engine
from trafficlens.llm.search import search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [word.translate(LOWER) for word in WORD.findall(text or "")]


def expected(docs, items, best):
    texts = [(i, terms(text)) for i, text in docs]
    texts = [(i, found) for i, found in texts if found]
    total = sum(len(found) for _, found in texts)
    df = Counter(term for _, found in texts for term in set(found))
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    rows = []
    for item, query in wanted.items():
        scores = []
        for i, found in texts:
            m, score = 50 + 50 * len(found) * len(texts) // total, 0
            for term, tf in Counter(found).items():
                if term in query:
                    weight = math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * df[term] + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, i))
        rows += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return Counter(rows)


def tables():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ka", "É", "日", "x", "T") for b in range(40)]
    common = ["the", "OF", "and"]

    def text(n):
        return " ".join(rng.choice(common if rng.random() < 0.4 else words) for _ in range(n))

    docs = [(3 * k, text(rng.randint(1, 40))) for k in range(300)]
    docs += [(2000 + k, docs[7][1]) for k in range(30)] + [docs[9], docs[9], (5000, None), (5001, ""), (5002, "?! ;"), (5003, "the " * 20_000)]
    items = [(k, text(6)) for k in range(40)] + [(2, "ka1 ka2"), (90, None), (91, "--"), (92, "unheard-of words"), (93, docs[7][1])]
    return docs, items


def test_ranks_like_the_plain_version(spark, monkeypatch):
    docs, items = tables()
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string")
    assert Counter(map(tuple, search(rows, asked, 7).collect())) == expected(docs, items, 7)
    # Small segments and bundles, and an index of all terms, give the same.
    monkeypatch.setattr(engine, "SEGMENT_DOCS", 20)
    monkeypatch.setattr(engine, "SENT_TERMS", 0)
    assert Counter(map(tuple, search(rows, asked, 7).collect())) == expected(docs, items, 7)


def test_more_items_than_a_bundle_holds(spark):
    docs = [(k, f"common t{k} t{k + 1}") for k in range(600)]
    items = [(k, f"common t{k}") for k in range(600)]
    rows, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert Counter(map(tuple, search(rows, asked, 2).collect())) == expected(docs, items, 2)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (None, "c")], "item_id long, text string")
    got = sorted((r["rank"], r["item_id"], r["doc_id"] or 0) for r in search(docs, items).collect())
    assert got == [(1, None, 2), (2, None, 0), (3, None, 1)]
    for empty in (search(docs.limit(0), items), search(docs, items.limit(0))):
        assert empty.columns == ["item_id", "rank", "doc_id", "score"]
        assert empty.collect() == []
