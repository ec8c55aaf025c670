"""Mixing a corpus to target shares of its domains when membership is uncertain.

A naive Bayes classifier, counted over all labelled rows, gives each document
a probability for every domain. Projected gradient steps then look for
nonnegative document rates under which the expected tokens of each domain meet
their target in the least-squares sense. A rate follows from the document's
probabilities and the steps so far, so an iteration only adds up one number
per domain over the documents, and no rates are stored in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.text import mix, text_hashes
from trafficlens.workspace import cut_lineage

#: Words are counted in this many hashed cells.
CELLS = 1 << 14
MAX_STEPS = 100
#: Largest miss of a domain's target, as a share of all tokens, at which the search ends.
TOLERANCE = 1e-6


def _word_cells(text: str | None) -> np.ndarray:
    return (mix(text_hashes(text)) >> np.uint64(50)).astype(np.int64)


class DomainClassifier:
    """Log word probabilities per domain; ``predict`` gives a struct of tokens and posteriors."""

    def __init__(self, domains: list[str], counts: np.ndarray, documents: np.ndarray) -> None:
        self.domains = domains
        smoothed = counts + 0.5
        self.words = np.log(smoothed / smoothed.sum(1, keepdims=True)).T
        self.prior = np.log(documents / documents.sum())

    def predict(self, text: Column) -> Column:
        words, prior = self.words, self.prior

        @F.pandas_udf("tokens long, posteriors array<double>")
        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = []
                for text in texts:
                    cells = _word_cells(text)
                    # Words of a text depend on each other: their evidence grows with the root of its length.
                    evidence = prior + words[cells].sum(0) / max(len(cells), 1) ** 0.5
                    odds = np.exp(evidence - evidence.max())
                    rows.append((len(cells), odds / odds.sum()))
                yield pd.DataFrame(rows, columns=["tokens", "posteriors"])

        return classify(text)


def fit_domains(labelled: DataFrame) -> DomainClassifier:
    """Count the words of all rows (text, domain) by domain; rows without a domain don't count.

    ``domain`` must have few values, since the counts of each come to the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for domain, texts in batch.groupby("domain")["text"]:
                sums = found.setdefault(domain, np.zeros(CELLS + 1, np.int64))
                sums[:CELLS] += np.bincount(np.concatenate([_word_cells(t) for t in texts]), minlength=CELLS)
                sums[CELLS] += len(texts)
        for domain, sums in found.items():
            cells = np.flatnonzero(sums)
            yield pd.DataFrame({"domain": domain, "cell": cells, "n": sums[cells]})

    rows = labelled.select("domain", "text").where("domain IS NOT NULL")
    sums = rows.mapInPandas(count, "domain string, cell long, n long").groupBy("domain", "cell").agg(F.sum("n").alias("n"))
    table = sums.toPandas().pivot_table(index="domain", columns="cell", values="n", fill_value=0)
    table = table.reindex(columns=range(CELLS + 1), fill_value=0).sort_index()
    if table.empty:
        raise ValueError("no labelled row names a domain")
    return DomainClassifier([str(d) for d in table.index], table.to_numpy()[:, :CELLS], table[CELLS].to_numpy())


def _rate(steps: list[np.ndarray], lowest: float) -> Column:
    """The rate after all steps, from 1 on; each step moves it against the domains' surpluses, down to ``lowest``."""

    def move(rate: Column, step: Column) -> Column:
        surplus = F.aggregate(F.zip_with("posteriors", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(lowest), rate - surplus)

    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.array(*(F.array(*map(F.lit, step.tolist())) for step in steps)), F.lit(1.0), move)


def fit_rates(members: DataFrame, targets: np.ndarray, repeat_only: bool = False) -> Column:
    """Rates, as a column over ``members`` (tokens, posteriors), that bring each domain to its target share.

    The total stays as it is. With ``repeat_only`` no rate is below 1, so
    documents are repeated, not dropped, and the total grows until no domain has
    to shrink. It also grows with the tokens that repeated documents add to
    domains that had enough; domains without a target have no part in it and
    stay as they are. A domain that no document may belong to is passed over.
    Posteriors of 0 or 1 need one step.
    """
    lowest = 1.0 if repeat_only else 0.0

    def expected(rate: Column) -> np.ndarray:
        sums = [F.sum(F.col("tokens") * rate * F.col("posteriors")[d]) for d in range(len(targets))]
        return np.array([value or 0.0 for value in members.select(*sums).first()])

    given = expected(F.lit(1.0))
    possible = (given > 0) & (targets > 0) if repeat_only else given > 0
    if not possible.any() or not targets[possible].sum():
        return F.lit(1.0)
    wanted = np.where(possible, targets, 0) / targets[possible].sum()
    total = given.sum()
    if repeat_only:
        total = least = (given[possible] / wanted[possible]).max()
    weights = 1 / np.where(possible, given, np.inf)
    steps, now = [], given
    while len(steps) < MAX_STEPS and np.abs(now - wanted * total)[possible].max() > TOLERANCE * total:
        steps.append((now - wanted * total) * weights)
        now = expected(_rate(steps, lowest))
        if repeat_only:  # The total that fits the present tokens best, in the measure that the steps reduce.
            total = max(least, (now * wanted * weights).sum() / (wanted**2 * weights).sum())
    return _rate(steps, lowest)


def mix_to_targets(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], repeat_only: bool = False
) -> DataFrame:
    """Rates that mix ``docs`` to the target shares of tokens, learned from ``labelled`` (text, domain).

    Returns each row of ``docs`` as struct ``row``, its tokens (words), likeliest
    domain and rate: how often it should occur, 1 for once. Domains without a
    target get no tokens, or with ``repeat_only`` keep theirs, beside the shares
    of the others. Null and empty texts have no tokens and the rate of an
    average document. Repeated rows and null ids are rated row by row. No
    documents give no rows. If no labelled row names a domain, none is known:
    every document has a null domain and rate 1.
    """
    if labelled.where("domain IS NOT NULL").isEmpty():
        tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
        return docs.select(F.struct("*").alias("row"), tokens.alias("tokens"), F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"))
    classifier = fit_domains(labelled)
    members = cut_lineage(
        docs.select(F.struct("*").alias("row"), classifier.predict(F.col("text")).alias("m")).select("row", "m.*")
    )
    rate = fit_rates(members, np.array([targets.get(d, 0.0) for d in classifier.domains]), repeat_only)
    best = F.array_position("posteriors", F.array_max("posteriors")).cast("int")
    names = F.array(*map(F.lit, classifier.domains))
    return members.select("row", "tokens", F.element_at(names, best).alias("domain"), rate.alias("rate"))


def realised(mixed: DataFrame) -> DataFrame:
    """The documents as often as their rates say; a fraction is settled by a hash of the row."""
    fraction = F.pmod(F.xxhash64("row.doc_id", F.lit("mixing")), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("rate") + fraction).cast("int")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
