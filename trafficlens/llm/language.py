"""Language identification with a blended-spectrum string kernel.

Two texts are alike as far as they contain the same n-grams of one to three
letters, however often. The Nystrom method replaces this kernel by the
similarities to a few landmark texts, and one ridge regression per language
reads them. A batch of texts is then scored by three matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.text import mix, sample_per_class

UNKNOWN = "und"
ORDERS = (1, 2, 3)
#: Hashed n-grams are told apart by this many bits.
BITS = 13
#: Labelled rows per language to learn from, at most, and the landmarks among them.
ROWS_PER_LANGUAGE = 1000
LANDMARKS_PER_LANGUAGE = 48
RIDGE = 1e-3
#: Texts scored at once.
BATCH = 512
#: Letters looked at in one step, which bounds the memory that a very long text takes.
STEP = 1 << 20


def letter_codes(text: str) -> np.ndarray:
    """Code points of a text in lower case, where a run of anything but letters is one 0."""
    folded = text.lower().encode("utf-32-le", "replace")
    codes = np.frombuffer(folded, np.uint32)
    letter = _LETTER[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, codes, 0)[keep]


#: Whether each code point is a letter.
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def present_ngrams(text: str) -> np.ndarray | None:
    """Which hashed n-grams occur in a text, scaled to length 1; None without letters."""
    found = np.zeros(1 << BITS, bool)
    codes = letter_codes(text)
    if not codes.any():
        return None
    for start in range(0, len(codes), STEP):
        part = codes[start : start + STEP + max(ORDERS) - 1].astype(np.uint64)
        for order in ORDERS:
            if len(part) < order:
                break
            grams = np.full(len(part) - order + 1, order, np.uint64)
            for k in range(order):
                grams = grams * np.uint64(0x110000) + part[k : k + len(grams)]
            found[mix(grams) >> np.uint64(64 - BITS)] = True
    return (found / np.sqrt(found.sum())).astype(np.float32)


def _matrix(texts: list[np.ndarray]) -> np.ndarray:
    return np.asarray(texts, np.float32).reshape(-1, 1 << BITS)


class KernelClassifier:
    """One-versus-rest kernel ridge regression on similarities to landmark texts."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray) -> None:
        self.languages = np.unique(languages)
        by_language = [np.flatnonzero(languages == name) for name in self.languages]
        chosen = np.concatenate([rows_of[:LANDMARKS_PER_LANGUAGE] for rows_of in by_language])
        self.landmarks = rows[chosen].T
        values, vectors = np.linalg.eigh((rows[chosen] @ self.landmarks).astype(float))
        large = values > 1e-6 * values.max()
        whitened = vectors[:, large] / np.sqrt(values[large])
        features = rows @ self.landmarks @ whitened
        targets = (languages[:, None] == self.languages).astype(float)
        weight = 1 / np.array([len(r) for r in by_language])[np.searchsorted(self.languages, languages)]
        gram = features.T @ (features * weight[:, None]) + RIDGE * np.eye(features.shape[1])
        coefficients = np.linalg.solve(gram, features.T @ (targets * weight[:, None]))
        self.readout = (whitened @ coefficients).astype(np.float32)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        outputs = rows @ self.landmarks @ self.readout
        return self.languages[outputs.argmax(1)], outputs.max(1).clip(0, 1).astype(float)


class LanguageIdentifier:
    """``predict(text)`` gives a struct of lang_pred and score for a text column."""

    def __init__(self, classifier: KernelClassifier | None) -> None:
        self.classifier = classifier

    def predict(self, text: Column) -> Column:
        classifier = self.classifier

        @F.pandas_udf("lang_pred string, score double")
        def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                for start in range(0, len(texts) if classifier else 0, BATCH):
                    part = [present_ngrams(t or "") for t in texts[start : start + BATCH]]
                    known = [i for i, row in enumerate(part) if row is not None]
                    if known:
                        at = start + np.array(known)
                        languages[at], scores[at] = classifier.predict(_matrix([part[i] for i in known]))
                yield pd.DataFrame({"lang_pred": languages, "score": scores})

        return identify(text)


def fit_languages(labelled: DataFrame) -> LanguageIdentifier:
    """Learn from rows of text and lang; rows without either, or without letters, don't count.

    At most about ``ROWS_PER_LANGUAGE`` rows of each language are used, chosen
    by a hash of the text. Their n-grams come to the driver as bit sets of 1 KB
    each, so ``lang`` may have up to some thousand values. With nothing to
    learn from, every text is ``und``.
    """
    chosen = sample_per_class(labelled.select("text", "lang"), "text", "lang", ROWS_PER_LANGUAGE)

    @F.pandas_udf("binary")
    def bit_set(texts: pd.Series) -> pd.Series:
        rows = (present_ngrams(t or "") for t in texts)
        return pd.Series([None if row is None else np.packbits(row > 0).tobytes() for row in rows], dtype=object)

    # Dropped here, since a filter in Spark would run the function twice, in two Python processes per task.
    rows = chosen.select("lang", bit_set("text").alias("bits")).toPandas().dropna()
    if rows.empty:
        return LanguageIdentifier(None)
    rows = rows.sort_values(["lang", "bits"], kind="stable").sample(frac=1, random_state=7)
    present = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8)).astype(np.float32)
    present = present.reshape(len(rows), -1)
    present /= np.sqrt(present.sum(1, keepdims=True))
    return LanguageIdentifier(KernelClassifier(present, rows["lang"].to_numpy(str)))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every document, learned from ``labelled`` (text, lang).

    Returns doc_id, lang_pred (a learned language, or ``und`` for a text that
    is null or has no letter) and score (0 to 1). Ties go to the language that
    sorts first. Repeated rows and null ids are kept as they are; other columns
    are ignored. No documents give no rows.
    """
    found = fit_languages(labelled).predict(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
