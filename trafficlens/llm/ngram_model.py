"""An n-gram language model in a compact trie, counted and queried by Spark tasks.

Each level of the trie is a sorted list of nodes in Elias-Fano form. A word's
node is its place among the hashed words. Every node that longer n-grams can
follow has a pointer, and these rise from node to node. A context's pointer
leads to the range of the next level that holds its successors, which are searched by
word number within the context. Beside each n-gram lies its quantised
discounted probability; the share left to shorter contexts follows from the
number of successors. Each range is written by one task into the shared folder and
mapped into memory by the tasks that score texts, so no process ever holds the
model as a whole.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.succinct import EliasFano, load, save
from trafficlens.llm.text import hashed_words, mix
from trafficlens.workspace import new_run_dir

ORDER = 3
#: What every count of an n-gram gives up to shorter contexts.
DISCOUNT = 0.75
#: Added to every word's count, also to that of one unknown word.
ADDED = 0.1
#: Occurrences of n-grams, or distinct words, that one task sums up and writes.
PER_RANGE = 2_000_000
#: Words counted or looked up at once; the more, the fewer counts are left to shuffle and the fewer searches to make.
STEP = 1_000_000
#: Steps per factor of ten of a stored probability, in 16 bits.
QUANTA = 4096

#: Follows each text, as a word of its own: this byte is in no UTF-8 text.
END = b" \xff "


def _quantised(share: np.ndarray) -> np.ndarray:
    logs = -np.log10(np.maximum(share, 10 ** (-65535 / QUANTA)))
    return np.round(logs * QUANTA).astype(np.uint16)


def _restored(quantised: np.ndarray) -> np.ndarray:
    return 10 ** (quantised / -QUANTA)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's place among the distinct ones, and these, ascending: searches for them then go through memory in order."""
    distinct, back = np.unique(values, return_inverse=True)
    return back, distinct


def _slices(values: np.ndarray, borders: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Where ascending ``values`` lie between one border and the next, for all borders with values between them."""
    cuts = np.searchsorted(values, borders)
    for k in np.flatnonzero(np.diff(cuts)):
        yield k, slice(cuts[k], cuts[k + 1])


def _places(there: np.ndarray) -> np.ndarray:
    """Each value's place among those that are there, -1 for others."""
    return np.where(there, np.cumsum(there) - 1, -1)


class Level:
    """The nodes of one n-gram length, in ranges of ascending keys.

    A node's pointer says how many occurrences of this length come before its own.
    All that is looked up is in ascending order, so each range is searched once, from start to end.
    """

    def __init__(self, folder: str) -> None:
        parts = {int(name): load(f"{folder}/{name}") for name in os.listdir(folder) if name.isdigit()}
        self.parts = [parts.get(k) for k in range(max(parts, default=-1) + 1)]
        self.keys = [part and EliasFano(part, "keys") for part in self.parts]
        self.pointers = [part and "pointers.low" in part and EliasFano(part, "pointers") for part in self.parts]
        self.firsts = np.array([k.first if k else 0 for k in self.keys], np.int64)
        self.starts = np.cumsum([0, *(k.size if k else 0 for k in self.keys)]).astype(np.int64)
        self.before = np.cumsum([0, *(int(part["total"][0]) if part else 0 for part in self.parts)]).astype(np.int64)

    def _ranges(self, ranges: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Each range that exists among ``ranges``, with the places where it is named."""
        return ((k, rows) for k, rows in _slices(ranges, np.arange(len(self.parts) + 1)) if self.parts[k])

    def rank(self, ranges: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many nodes come before each key of a range, and whether the key has a node."""
        rank, there = self.starts[np.minimum(ranges, len(self.parts))], np.zeros(len(keys), bool)
        for k, rows in self._ranges(ranges):
            places, there[rows] = self.keys[k].rank(keys[rows])
            rank[rows] += places
        return rank, there

    def successors(self, ranges: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """How many nodes of a range follow each context."""
        found = np.zeros(len(contexts), np.int64)
        for k, rows in self._ranges(ranges):
            stored, first = self.parts[k]["successors"], self.parts[k]["context"][0]
            start, stop = rows.start + np.searchsorted(contexts[rows], [first, first + len(stored)])
            found[start:stop] = stored[contexts[start:stop] - first]
        return found

    def shares(self, nodes: np.ndarray) -> np.ndarray:
        """The discounted shares that nodes have of their contexts."""
        shares = np.zeros(len(nodes), np.uint16)
        for k, rows in _slices(nodes, self.starts):
            shares[rows] = self.parts[k]["share"][nodes[rows] - self.starts[k]]
        return _restored(shares)

    def occurrences(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many occurrences come before those of each node, and how many it has."""
        before, after = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        for k, rows in _slices(nodes, self.starts):
            places, pointers = nodes[rows] - self.starts[k], self.pointers[k]
            before[rows] = self.before[k] + pointers.get(places)
            inner = places[: np.searchsorted(places, pointers.size - 1)] + 1
            after[rows] = self.before[k + 1]
            after[rows.start : rows.start + len(inner)] = self.before[k] + pointers.get(inner)
        return before, after - before

    def holders(self, occurrences: np.ndarray) -> np.ndarray:
        """The nodes that given occurrences belong to."""
        nodes = np.zeros(len(occurrences), np.int64)
        for k, rows in _slices(occurrences, self.before):
            nodes[rows] = self.starts[k] + self.pointers[k].rank(occurrences[rows] - self.before[k] + 1)[0] - 1
        return nodes


class Contexts:
    """Where the successors of some contexts, given by their ascending nodes, lie in the next level.

    That level is cut by the contexts' pointers, ``span`` occurrences a range.
    Successors are spread by word number over all occurrences of their context, so
    keys lie evenly, which keeps searches short, and a frequent context goes over several ranges.
    """

    def __init__(self, level: Level, nodes: np.ndarray, vocabulary: int, span: int) -> None:
        self.nodes = nodes
        self.before, self.count = level.occurrences(nodes)
        self.vocabulary, self.span = vocabulary, span

    def place(self, which: np.ndarray, words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Range and key of the successors ``words`` of the contexts at ``which`` places; both ascend as context and word do."""
        share, rest = np.divmod(words * self.count[which], self.vocabulary)
        # Counted from the start of the range, so that keys stay small in a corpus of any size.
        ranges, offset = np.divmod(self.before[which] + share, self.span)
        return ranges, offset * self.vocabulary + rest

    def close(self, which: np.ndarray, words: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Keys in the same order, but close together within a context, which compress better."""
        return (np.maximum(self.before[which] - ranges * self.span, -1) + 1) * self.vocabulary + words

    def left(self, level: Level) -> np.ndarray:
        """What the successors in ``level`` leave of each context: a discount for each of them."""
        ranges = self.before // self.span
        successors = level.successors(ranges, self.nodes)
        several = np.flatnonzero((self.before + self.count - 1) // self.span > ranges)
        if len(several):
            ranges, keys = self.place(several, self.vocabulary - 1)
            successors[several] = level.rank(ranges, keys + 1)[0] - level.rank(*self.place(several, 0))[0]
        return np.where(successors > 0, DISCOUNT * successors / self.count, 1.0)


class Grams(NamedTuple):
    """The distinct n-grams of some texts whose contexts are known, ascending by context and last word."""

    #: Places in the texts where they end, and which n-gram ends there.
    ends: np.ndarray
    which: np.ndarray
    contexts: Contexts
    #: The place of each n-gram's context in ``contexts``.
    context: np.ndarray
    #: N-grams whose last word is known too, these words, the n-grams' ranges and keys.
    known: np.ndarray
    words: np.ndarray
    ranges: np.ndarray
    keys: np.ndarray


class Trie:
    """The levels written so far; opened once per process."""

    _opened: dict[tuple[str, int, int], Trie] = {}

    def __init__(self, folder: str, order: int, span: int) -> None:
        self.levels, self.span = [Level(f"{folder}/{k}") for k in range(1, order + 1)], span
        self.vocabulary = int(self.levels[0].starts[-1]) if self.levels else 0

    @classmethod
    def open(cls, *key) -> Trie:
        if key not in cls._opened:
            cls._opened = {key: cls(*key)}
        return cls._opened[key]

    def words(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ascending nodes of all known words among hashes, and which of them each hash has, -1 for unknown words."""
        if not self.levels:
            return np.full(len(keys), -1), np.zeros(0, np.int64)
        which, distinct = _distinct(keys)
        first = self.levels[0]
        nodes, there = first.rank(np.maximum(np.searchsorted(first.firsts, distinct, side="right") - 1, 0), distinct)
        return _places(there)[which], nodes[there]

    def longer(self, words: np.ndarray, nodes: np.ndarray, first: np.ndarray) -> Iterator[tuple[Grams, np.ndarray, np.ndarray]]:
        """The n-grams of two words and more, one length at a time, with those in the trie and their nodes.

        ``words`` and ``nodes`` are as ``words`` gives them, and texts begin at ``first``.
        The last length is one more than the trie has; there no node is known.
        """
        grams, found, step = words, nodes, len(nodes) + 1
        for below, level in zip(self.levels, [*self.levels[1:], None]):
            before = np.concatenate([[-1], grams[:-1]])
            before[first] = -1
            ends = np.flatnonzero(before >= 0)
            which, distinct = _distinct(before[ends] * step + words[ends] + 1)
            context, word = np.divmod(distinct, step)
            known = np.flatnonzero(word)
            contexts = Contexts(below, found, self.vocabulary, self.span)
            last = nodes[word[known] - 1]
            longer = Grams(ends, which, contexts, context, known, last, *contexts.place(context[known], last))
            there = np.zeros(len(distinct), bool)
            found = np.zeros(0, np.int64)
            if level:
                ranks, there[known] = level.rank(longer.ranges, longer.keys)
                found = ranks[there[known]]
            yield longer, there, found
            grams = np.full(len(words), -1)
            grams[ends] = _places(there)[which]


def _keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """56-bit keys of the words of all texts, each with its end, and where texts begin."""
    hashes = hashed_words(b"".join((text or "").encode("utf-8", "replace").lower() + END for text in texts))
    ends = np.flatnonzero(hashes == hashed_words(END))
    return (mix(hashes) >> np.uint64(8)).astype(np.int64), np.concatenate([[0], ends[:-1] + 1])


def _groups(texts: pd.Series, words: int = STEP) -> Iterator[list[str | None]]:
    """Texts in runs of about so many ``words``."""
    group, chars = [], 0
    for text in texts:
        group.append(text)
        chars += len(text or "")
        if chars > 5 * words:
            yield group
            group, chars = [], 0
    if group:
        yield group


class NgramModel:
    """A written model; ``score`` gives a struct of counts and log10 probabilities for a text column."""

    def __init__(self, folder: str, order: int, span: int, tokens: int, vocabulary: int) -> None:
        self.trie, self.tokens, self.vocabulary = (folder, order, span), tokens, vocabulary

    def _probabilities(self, trie: Trie, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per word: training count, probability by counts alone, and the model's probability."""
        words, nodes = trie.words(keys)
        counts = trie.levels[0].occurrences(nodes)[1] if trie.levels else nodes
        count = np.append(counts, 0)[words]
        base = (count + ADDED) / (self.tokens + ADDED * (self.vocabulary + 1))
        model = base.copy()
        for level, (grams, there, found) in zip(trie.levels[1:], trie.longer(words, nodes, first)):
            share = np.zeros(len(there))
            share[there] = level.shares(found)
            left = grams.contexts.left(level)[grams.context]
            model[grams.ends] = model[grams.ends] * left[grams.which] + share[grams.which]
        return count, base, model

    def score(self, text: Column) -> Column:
        @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
        def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                parts = []
                for group in _groups(texts):
                    keys, first = _keys(group)
                    count, base, model = self._probabilities(Trie.open(*self.trie), keys, first)
                    sums = [np.ones(len(keys), np.int64), (count > 0).astype(np.int64), np.log10(base), np.log10(model)]
                    parts.append([np.add.reduceat(values, first) for values in sums])
                columns = zip(*parts) if parts else [[[]]] * 4
                names = ("n_tokens", "n_known", "base_score", "score")
                yield pd.DataFrame({name: np.concatenate(column) for name, column in zip(names, columns)})

        return measure(text)


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes of equal weight side by side, so that leading zeros and small counts compress well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(n, starts) if len(n) else n


class _Builder:
    """Writes a model level by level; the tasks that sum up a range's counts also write its nodes."""

    def __init__(self, texts: DataFrame, order: int) -> None:
        self.texts, self.spark, self.order, self.span = texts.select("text"), texts.sparkSession, order, PER_RANGE
        self.uri = new_run_dir(self.spark, "ngram-model")
        if "://" in self.uri and not self.uri.startswith("file:"):
            raise ValueError(f"the levels are mapped into memory, but {self.uri} isn't on a mounted file system")
        self.folder = "/" + self.uri.removeprefix("file:").lstrip("/")

    def write_words(self) -> tuple[int, int]:
        """Write the first level, all words with their counts; return how many there are, and tokens."""

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for group in _groups(batch["text"]):
                    keys, n = np.unique(_keys(group)[0], return_counts=True)
                    yield pd.DataFrame({"key": keys, "n": n})

        folder = f"{self.folder}/1"
        os.makedirs(folder)

        def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = list(batches)
            if rows := sum(map(len, parts)):
                keys, n = (np.concatenate([part[name].to_numpy() for part in parts]) for name in ("key", "n"))
                save(f"{folder}/{TaskContext.get().partitionId()}", _nodes(keys, n))
            yield pd.DataFrame({"n": [rows]})

        counts = self.texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        counts.write.parquet(f"{self.uri}/words")
        counts = self.spark.read.schema(counts.schema).parquet(f"{self.uri}/words")
        words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if words:
            ordered = counts.repartitionByRange(math.ceil(words / self.span), "key").sortWithinPartitions("key")
            ordered.mapInPandas(write, "n long").agg(F.sum("n")).collect()
        return words, tokens

    def write_level(self, level: int) -> None:
        """Write the n-grams of ``level`` words, with their discounted shares of their contexts."""
        below, span, last = (self.folder, level - 1, self.span), self.span, level == self.order
        ranges = math.ceil(int(Trie(*below).levels[-1].before[-1]) / span)
        folder = f"{self.folder}/{level}"
        os.makedirs(folder)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            trie = Trie.open(*below)
            for batch in batches:
                for group in _groups(batch["text"]):
                    keys, first = _keys(group)
                    *_, (grams, _, _) = trie.longer(*trie.words(keys), first)
                    n = np.bincount(grams.which, minlength=len(grams.context))[grams.known]
                    keys = grams.contexts.close(grams.context[grams.known], grams.words, grams.ranges)
                    parts = _slices(grams.ranges, np.arange(ranges + 1))
                    rows = [(k, _packed(np.diff(keys[part], prepend=0)), _packed(n[part])) for k, part in parts]
                    yield pd.DataFrame(rows, columns=["range", "keys", "n"])

        def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            keys, n, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
            number = None
            for batch in batches:
                for number, more, times in zip(batch["range"], batch["keys"], batch["n"]):
                    waiting.append((np.cumsum(_unpacked(more)), _unpacked(times)))
                    size += len(waiting[-1][0])
                    if size > max(span, len(keys)):  # However often an n-gram comes, memory holds it a few times.
                        keys, n = _summed(*map(np.concatenate, zip((keys, n), *waiting)))
                        waiting, size = [], 0
            if number is not None:
                keys, n = _summed(*map(np.concatenate, zip((keys, n), *waiting)))
                trie = Trie.open(*below)
                offsets, words = np.divmod(keys, trie.vocabulary)
                back, offsets = pd.factorize(offsets)
                level_below = trie.levels[-1]
                contexts = Contexts(level_below, level_below.holders(number * span + np.maximum(offsets - 1, 0)), trie.vocabulary, span)
                share = _quantised((n - DISCOUNT) / contexts.count[back])
                first = contexts.nodes[0]
                successors = np.bincount(contexts.nodes - first, np.bincount(back)).astype(np.int64)
                successors = successors.astype(np.min_scalar_type(successors.max()))
                beside = {"share": share, "context": np.array([first]), "successors": successors}
                save(f"{folder}/{number}", {**_nodes(contexts.place(back, words)[1], n, not last), **beside})
            yield pd.DataFrame({"n": [len(keys)]})

        counts = self.texts.mapInPandas(count, "range int, keys binary, n binary")
        counts.repartitionById(ranges, "range").mapInPandas(write, "n long").agg(F.sum("n")).collect()


def _nodes(keys: np.ndarray, n: np.ndarray, with_pointers: bool = True) -> dict[str, np.ndarray]:
    """A range's keys, its occurrences, and pointers to each node's first one if longer n-grams follow."""
    pointers = EliasFano.arrays(np.cumsum(n) - n, "pointers") if with_pointers else {}
    return {**EliasFano.arrays(keys, "keys"), **pointers, "total": np.array([n.sum()], np.int64)}


def fit_ngram_model(texts: DataFrame, order: int = ORDER) -> NgramModel:
    """Count all n-grams of up to ``order`` words in column ``text`` and write them as a trie.

    A null text counts as empty: one end token. The model's files stay in the
    shared folder, since the scores that use it are computed later.
    """
    builder = _Builder(texts, order)
    vocabulary, tokens = builder.write_words()
    for level in range(2, order + 1) if vocabulary else ():
        builder.write_level(level)
    return NgramModel(builder.folder, order if vocabulary else 0, builder.span, tokens, vocabulary)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every document under a model of ``training``'s texts.

    Returns doc_id, n_tokens (words and the end), n_known (seen in training),
    train_tokens, base_score (by smoothed word counts alone) and score (by the
    n-gram model). A null text counts as empty. Repeated rows and null ids are
    scored row by row; other columns are ignored. No documents give no rows.
    """
    model = fit_ngram_model(training)
    return docs.select("doc_id", model.score(F.col("text")).alias("s")).select(
        "doc_id", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"
    )
