"""Importance resampling against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from trafficlens.llm.resampling import nth_smallest, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, score string, rank string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    syllables = ["ba", "KO", "né", "ıx", "7", "zu", "日"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(300)]
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)]
    odd = [None, "", " \n!?", "word", "ba " * 30_000, texts[0], texts[0]]
    rows = [(k, text, "x", None) for k, text in enumerate([*texts, *odd])]
    return [*rows, rows[1], rows[1], rows[1]]


def features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, percent, longest, buckets, least_words, seed=2024):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s, t = (Counter(bucket(run) for text in texts for run in features(text, longest)[1]) for texts in ([r[1] for r in rows], target))
    all_s, all_t = s.total() + buckets, t.total() + buckets
    found = []
    for doc_id, text, *_ in rows:
        words, runs = features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in map(bucket, runs))
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append((doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)))
    able = sorted((r for r in found if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranked = [(*r[:4], k + 1) for k, r in enumerate(able[: percent * len(able) // 100])]
    left = Counter((*r[:4], None) for r in found)
    left.subtract((*r[:4], None) for r in ranked)
    return Counter(ranked) + left


@pytest.mark.parametrize(("percent", "longest", "buckets", "least_words"), [(10, 1, 10_000, 20), (50, 2, 64, 0), (100, 3, 7, 5), (0, 1, 50, 1)])
def test_draws_what_the_plain_version_draws(spark, percent, longest, buckets, least_words):
    rows, target = made_up_rows(), ["ba KO né", "zu ıx 日 ba", None, ""]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    goal = spark.createDataFrame([(k, text) for k, text in enumerate(target)], "item_id long, text string")
    got = resample(docs, goal, percent, longest, buckets, least_words).collect()
    assert Counter(map(tuple, got)) == expected(rows, target, percent, longest, buckets, least_words)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", "", "")] * 4 + [(1, "d e f", "", "")], SCHEMA)
    got = resample(docs, docs.limit(0), percent=60, least_words=1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert len(got) == 5
    assert resample(docs.limit(0), docs).collect() == []


def test_selection_finds_every_rank_among_ties_and_extremes(spark):
    values = [5, 5, 5, 5, -(2**63), 2**63 - 1, 0, -7, 12, 12, 3]
    keys = spark.createDataFrame([(v,) for v in values], "key long").repartition(4)
    assert [nth_smallest(keys, n) for n in range(1, len(values) + 1)] == sorted(values)
