"""Toxicity scores from boosted trees over a few dense text features.

The lexicon is learned: words and word beginnings that labelled toxic
documents share and clean ones lack. Densities of lexicon words, also where
they are disguised, stand beside the nearness of second-person words, capitals
and punctuation. Isotonic regression on rows that the trees have not seen
turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.text import sample_rows
from trafficlens.workspace import cut_lineage

#: Labelled rows to learn from, at most.
LABELLED_ROWS = 20_000
#: Word beginnings of these lengths can enter the lexicon, besides whole words.
BEGINNINGS = range(2, 8)
#: Terms in the lexicon, at most; the most telling ones stay.
LEXICON_TERMS = 20_000
#: Words between a lexicon word and a second-person word that count as near.
NEAR = 5
TREES, DEPTH = 20, 3
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous "
    "votre vos tú ti usted ustedes vosotros os".split()
)
#: Characters that stand in for letters in disguised words.
_DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_WORD = re.compile(r"\w+")
_MASKED = re.compile(r"[^\W\d_]+[\d@$!*#]+[^\W\d_]+")

FEATURES = [
    "strong", "strong_count", "weak", "disguised", "near_person", "person", "masked", "capitals", "exclaimed", "marks"
]


def terms_of(word: str) -> list[str]:
    """A word and its beginnings; the whole word ends in a blank."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def learn_lexicon(rows: DataFrame) -> dict[str, bool]:
    """Terms that tell toxic documents (``toxic`` = 1) from clean ones; True for near-certain ones.

    A term's evidence is its log-likelihood ratio. It must beat what the most
    lucky of all terms would reach by chance, or half of that for a weak term.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].fillna(""), batch["toxic"]):
                words = set(_WORD.findall(text.lower()))
                found[int(toxic)].update({term for word in words for term in terms_of(word)})
        # Terms of clean documents alone can't enter, but they can't be told apart here.
        terms = list(found[0] | found[1])
        for start in range(0, len(terms), 50_000):
            part = terms[start : start + 50_000]
            yield pd.DataFrame(
                {"term": part, "clean": [found[0][t] for t in part], "toxic": [found[1][t] for t in part]}
            )

    sizes = {int(r["toxic"]): r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    share = toxic / (clean + toxic)
    counts = (
        rows.select("text", "toxic")
        .mapInPandas(count, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    n = F.col("clean") + F.col("toxic")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))
    ).otherwise(0.0)
    chance = math.log(max(100, 300 * (clean + toxic)))
    best = (
        counts.where((F.col("toxic") >= 3) & (F.col("toxic") > F.col("clean")))
        .withColumn("evidence", evidence)
        .where(F.col("evidence") >= chance / 2)
        .orderBy(F.desc("evidence"), "term")
        .limit(LEXICON_TERMS)
        .collect()
    )
    return {r["term"]: r["evidence"] >= chance and r["toxic"] > 4 * r["clean"] for r in best}


class WordKinds(dict):
    """0 for a word outside the lexicon, 1 for a weak, 2 for a strong, 3 for a disguised one."""

    LIMIT = 300_000

    def __init__(self, lexicon: dict[str, bool]) -> None:
        self.lexicon = lexicon

    def _kind(self, word: str) -> int:
        return max((1 + self.lexicon[term] for term in terms_of(word) if term in self.lexicon), default=0)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        kind = self._kind(word)
        if not kind and not word.isalpha() and self._kind(word.translate(_DISGUISE)) == 2:
            kind = 3
        self[word] = kind
        return kind


def dense_features(text: str, kinds: WordKinds) -> list[float]:
    """``FEATURES`` of one text."""
    words = _WORD.findall(text.lower())
    masked = _MASKED.findall(text)
    found = [kinds[word] for word in words]
    hits = [i for i, kind in enumerate(found) if kind >= 2]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    disguised = found.count(3) + sum(kinds[word.lower()] == 3 for word in masked if not word.isalnum())
    n, chars = max(len(words), 1), max(len(text), 1)
    person = sum(word in SECOND_PERSON for word in set(words))
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    marks = text.count("!") + text.count("?")
    return [
        len(hits) / n,
        float(len(hits) + disguised),
        found.count(1) / n,
        disguised / n,
        near / max(len(hits), 1),
        person / n,
        len(masked) / n,
        capitals / chars,
        marks / n,
        (marks + text.count(".") + text.count(",") + text.count("*")) / chars,
    ]


def feature_vector(text: Column, lexicon: dict[str, bool]) -> Column:
    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = WordKinds(lexicon)
        for texts in batches:
            yield pd.Series([dense_features(t, kinds) for t in texts.fillna("")], dtype=object)

    return array_to_vector(measure(text))


class ToxicityModel:
    def __init__(
        self,
        lexicon: dict[str, bool],
        trees: GBTClassificationModel | None,
        calibration: IsotonicRegressionModel | None,
        rate: float,
    ) -> None:
        self.lexicon, self.trees, self.calibration, self.rate = lexicon, trees, calibration, rate

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row of ``docs`` as struct ``row``, with its ``score``."""
        rows = docs.select(F.struct("*").alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.rate))
        rows = rows.withColumn("features", feature_vector(F.col("row")["text"], self.lexicon))
        scored = self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
        if self.calibration is not None:
            scored = self.calibration.transform(scored.drop("prediction")).withColumn("raw", F.col("prediction"))
        return scored.select("row", F.least(F.greatest("raw", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic 0 or 1) names.

    At most about ``LABELLED_ROWS`` labelled rows are used, chosen by a hash of
    the id. A quarter of them calibrates the trees, which learn from the rest.
    If the labels hold one class only, or none, its rate is every text's score.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(sample_rows(known, "doc_id", LABELLED_ROWS))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id")
    rate = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return ToxicityModel({}, None, None, rate)
    quarter = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    lexicon = learn_lexicon(rows.where(~quarter))
    seen = cut_lineage(
        rows.select(
            quarter.alias("later"),
            F.col("toxic").cast("double").alias("label"),
            feature_vector(F.col("text"), lexicon).alias("features"),
        ).repartition(4, "features")
    )
    first, later = seen.where("NOT later"), seen.where("later")
    if first.select("label").distinct().count() < 2:
        return ToxicityModel({}, None, None, rate)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(first)
    calibration = None
    if later.select("label").distinct().count() == 2:
        raw = trees.transform(later).select("label", vector_to_array("probability")[1].alias("raw"))
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw)
    return ToxicityModel(lexicon, trees, calibration, rate)


def score_toxicity(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from ``labelled_docs`` and ``labels``.

    Returns doc_id, score (0 to 1, higher for likelier toxic) and predicted (1
    from ``TOXIC_SCORE`` on). A null text is scored as an empty one. Repeated
    rows and null ids are scored row by row; other columns are ignored. No
    documents give no rows.
    """
    scored = fit_toxicity(labelled_docs, labels).score(docs.select("doc_id", "text"))
    return scored.select(
        "row.doc_id", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
