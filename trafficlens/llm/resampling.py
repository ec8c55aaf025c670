"""Importance resampling: drawing the documents that look most like a target text collection.

Word runs are hashed into a fixed number of buckets. A bucket's gain compares
how often the target and the corpus fall into it; a document's weight is the
sum of its runs' gains, looked up in one array. Seeded noise on the weights
turns taking the highest scores into sampling without replacement.

The cutoff is found by weighted median-of-medians selection: every partition
reports the median of its keys that are still in question, the median of these
medians, weighted by how many keys each stands for, parts the keys, and at least
a quarter of them is settled in each pass. Only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.text import letter_words, with_places
from trafficlens.workspace import cut_lineage

BUCKETS = 10_000
#: Runs of one to this many words are features.
RUN_WORDS = 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Gains and noise are whole thousandths.
UNIT = 1000

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def run_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of one to ``longest`` words: the crc32 of the run, joined by blanks."""
    sums = [zlib.crc32(word) for word in words]
    found = list(sums)
    for n in range(1, longest):
        sums = [zlib.crc32(b" " + word, start) for start, word in zip(sums, words[n:])]
        found += sums
    return np.array(found, np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                total += np.bincount(run_buckets(letter_words(text), longest, buckets), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counted = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio, in thousandths, of each bucket's smoothed share of the target to that of the corpus."""
    all_corpus, all_target = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    ratios = ((target + 1.0) * all_corpus) / ((corpus + 1.0) * all_target)
    return np.array([math.floor(UNIT * math.log(ratio)) for ratio in ratios], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise, in thousandths, that depends only on the seed and the key's decimal text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNIT * F.log(-F.log(unit)))


def _weighted_median(values: np.ndarray, sizes: np.ndarray) -> int:
    order = np.argsort(values)
    reached = np.cumsum(sizes[order])
    return int(values[order][np.searchsorted(reached, reached[-1] / 2)])


def nth_smallest(keys: DataFrame, n: int) -> int:
    """The ``n``-th smallest value (from 1) of the bigint column ``key``, which holds no null and ``n`` rows at least."""
    low, high, pivot = _LOWEST, _HIGHEST, _LOWEST
    while True:

        def part(frames: Iterator[pd.DataFrame], pivot: int = pivot) -> Iterator[pd.DataFrame]:
            found = np.concatenate([np.empty(0, np.int64), *(frame["key"].to_numpy() for frame in frames)])
            sides = [found[found < pivot], found[found > pivot]]
            middles = [int(np.partition(s, len(s) // 2)[len(s) // 2]) if len(s) else 0 for s in sides]
            yield pd.DataFrame([[len(sides[0]), len(sides[1]), len(found), *middles]])

        left = keys.where(F.col("key").between(low, high))
        parts = left.mapInPandas(part, "below long, above long, every long, low_median long, high_median long")
        below, above, every, low_median, high_median = np.array(parts.collect(), np.int64).T
        if n <= below.sum():
            high, medians, sizes = pivot - 1, low_median, below
        elif n > (every - above).sum():
            n -= int((every - above).sum())
            low, medians, sizes = pivot + 1, high_median, above
        else:
            return pivot
        pivot = _weighted_median(medians[sizes > 0], sizes[sizes > 0])


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    longest: int = RUN_WORDS,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` percent of the documents that have ``least_words`` words, by likeness to ``target``.

    Returns doc_id (bigint), n_features, weight, score and rank for every row of ``docs``
    (doc_id, text); rank counts the drawn ones from the highest score down,
    ties by the smaller doc_id, and is null for the others. Texts that are null or
    without words have no features and weight 0. Repeated rows take part once
    each, and rows without doc_id share one noise value and lose ties. Other columns of
    both tables are ignored. No documents give no rows; with an empty
    ``target`` the weights favour what is rare in the corpus.
    """
    gains = bucket_gains(*(bucket_counts(texts, longest, buckets) for texts in (docs, target)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = letter_words(text)
            found = run_buckets(words, longest, buckets)
            rows.append((len(words), len(found), int(gains[found].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    scored = cut_lineage(
        docs.select("doc_id", weigh("text").alias("w"))
        .select("doc_id", "w.*")
        .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    )
    able = F.col("n_words") >= least_words
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = scored.where(able).count() * percent // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cutoff = -nth_smallest(scored.where(able).select((-F.col("score")).alias("key")), drawn)
    over = scored.where(able & (F.col("score") > cutoff)).count()
    tie = F.coalesce("doc_id", F.lit(_HIGHEST))
    last = nth_smallest(scored.where(able & (F.col("score") == cutoff)).select(tie.alias("key")), drawn - over)
    wins = able & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (tie <= last)))
    # Rows that repeat the last winner's id and score may exceed the number to draw.
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    winners = with_places(scored.where(wins).select(*columns), F.desc("score"), tie)
    losers = scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank"))
    return winners.select(*columns, rank.alias("rank")).unionByName(losers)
