"""Documents whose sets of word shingles overlap: an exact Jaccard join.

Two sets that are similar enough share one of the first few shingles of each
under any common order of all shingles. Candidates come from the prefixes of
one order and must also share a prefix shingle in every other one; only then
are their sets compared. All orders put shingles of many documents last, so
prefixes hold rare ones. Documents that merely quote the same passage share
prefix shingles in any order; short parity maps of the sets rule those out
before any set is read.

Documents with equal sets are one node. A shingle shared by n nodes is not
turned into n * n pairs: each node is first compared with the list's most
central one, and only nodes that this leaves in different components are then
compared with each other. So every component is exact, but links inside one
are not all listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.text import mix, shingles, text_hashes
from trafficlens.operators.components import connected_components
from trafficlens.workspace import new_run_dir

WIDTH = 3
PERCENT = 90
#: Seeds of the shingle orders beyond the one that candidates come from.
OTHER_ORDERS = (1, 2)
#: Shingle counts are kept in a table of this many hashed cells.
CELLS = 1 << 18


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Distinct hashed shingles of a text, ascending; none for a text without words."""
    return np.unique(shingles(mix(text_hashes(text)), width))


def _node(found: np.ndarray) -> int:
    """One id for equal sets; two among ten million different sets agree by a chance of 1 in 300,000."""
    return int(mix(found ^ np.uint64(0xA5A5)).sum(dtype=np.uint64).astype(np.int64))


def _cells(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(40)).astype(np.int64) % CELLS


def parity_map(found: np.ndarray) -> np.ndarray:
    """A bit per hash bucket: whether an odd number of the set's shingles falls there.

    Two maps of one length differ in no more bits than their sets differ in
    shingles. The length is a power of two, about half the size of the set.
    """
    buckets = 1 << max(6, (len(found) // 2).bit_length())
    filled = np.bincount((found & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((filled & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _measure(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """A row per document with its node and parity map, then a row per cell with this task's shingle count."""
    columns = ["doc_id", "node", "n", "parity", "cell", "times"]
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingle_set(text, width)
            np.add.at(counts, _cells(found), 1)
            node, parity = (_node(found), parity_map(found)) if len(found) else (None, None)
            rows.append((doc_id, node, len(found), parity, None, None))
        yield pd.DataFrame(rows, columns=columns, dtype=object)
    cells = np.flatnonzero(counts)
    rest = dict.fromkeys(columns[:4])
    yield pd.DataFrame(rest | {"cell": cells, "times": counts[cells]})


def commonness(counts: np.ndarray) -> np.ndarray:
    """A level per cell: 0 for one filled by chance, else the magnitude of its surplus."""
    mean = counts.mean()
    surplus = counts - mean
    common = surplus > 6 * np.sqrt(mean) + 1
    return np.where(common, np.log2(np.maximum(surplus, 1)).astype(int) + 1, 0).astype(np.uint8)


def prefix(found: np.ndarray, levels: np.ndarray, seed: int, percent: int = PERCENT) -> np.ndarray:
    """The first shingles of a set, rare ones first, that a similar set can't avoid altogether."""
    size = len(found) + (-percent * len(found)) // 100 + 1
    keys = mix(found ^ np.uint64(seed)) >> np.uint64(8) | levels[_cells(found)].astype(np.uint64) << np.uint64(56)
    return found[np.argsort(keys, kind="stable")[:size]]


def _overlap_possible(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar if the shingle at hand is the first that they share."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (100 + percent) * left >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _maps_allow(percent: int) -> Column:
    """Whether the parity maps of a pair (a, b) leave room for similar sets.

    The longer map is folded once to the length of the shorter one; maps that
    still differ in length decide nothing.
    """

    def folded(mine: str, other: str) -> Column:
        half = (F.size(mine) / 2).cast("int")
        halves = F.slice(mine, F.lit(1), half), F.slice(mine, half + 1, half)
        shorter = F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(mine) > F.size(other), shorter).otherwise(F.col(mine))

    bits = F.zip_with(
        folded("parity_a", "parity_b"), folded("parity_b", "parity_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    differing = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    return F.coalesce((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b")), F.lit(True))


class _Run:
    """The steps of one join, and the folder where it writes what several steps read."""

    def __init__(self, docs: DataFrame, width: int, percent: int) -> None:
        self.spark, self.width, self.percent = docs.sparkSession, width, percent
        self.docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        self.folder = new_run_dir(self.spark, "jaccard-join")

    def written(self, name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def measure(self) -> DataFrame:
        """Documents with their nodes and set sizes; also sets ``levels`` and ``maps``."""
        width = self.width
        # As text, ids survive pandas even if some are null.
        ids_as_text = self.docs.withColumn("doc_id", F.col("doc_id").cast("string"))
        schema = "doc_id string, node long, n long, parity array<long>, cell long, times long"
        rows = ids_as_text.mapInPandas(lambda batches: _measure(batches, width), schema)
        measured = self.written("measured", rows.withColumn("doc_id", F.col("doc_id").cast("long")))
        cells = measured.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
        counts = np.zeros(CELLS, np.int64)
        counts[cells["cell"].astype(int)] = cells["times"]
        self.levels = self.spark.sparkContext.broadcast(commonness(counts))
        self.maps = measured.where("node IS NOT NULL").select("node", "n", "parity").dropDuplicates(["node"])
        return measured.where("cell IS NULL").select("doc_id", "node", "n")

    def entries(self) -> DataFrame:
        """Who has which prefix shingle, for shingles of several nodes, with each list's centre.

        The centre is the node with the fewest rarer shingles of its own.
        """
        levels, width, percent = self.levels, self.width, self.percent

        @F.pandas_udf("node long, n int, shingles array<long>")
        def first_shingles(texts: pd.Series) -> pd.DataFrame:
            sets = [shingle_set(text, width) for text in texts]
            rows = [
                (_node(s), len(s), prefix(s, levels.value, 0, percent).view(np.int64)) if len(s) else (None, 0, [])
                for s in sets
            ]
            # As plain objects, or one text without a node would turn all nodes into floats.
            return pd.DataFrame(rows, columns=["node", "n", "shingles"], dtype=object)

        # Sums per node, sums per shingle and the join all use this one partitioning.
        postings = (
            self.docs.where("doc_id IS NOT NULL")
            .select(first_shingles("text").alias("p"))
            .select("p.node", "p.n", F.posexplode("p.shingles").alias("place", "shingle"))
            .repartition("shingle")
            .groupBy("shingle", "node")
            .agg(F.first("n").alias("n"), F.first("place").alias("place"))
        )
        lists = (
            postings.groupBy("shingle")
            .agg(
                F.min(F.struct("place", "n", "node")).alias("centre"),
                F.min("node").alias("low"),
                F.max("node").alias("high"),
            )
            .where("low <> high")
            .select("shingle", "centre")
        )
        return self.written("entries", postings.join(lists, "shingle"))

    def sets(self, name: str, nodes: DataFrame, sizes: DataFrame) -> DataFrame:
        """The shingles of the given nodes, and their prefixes under the other orders."""
        levels, width, percent = self.levels, self.width, self.percent

        @F.pandas_udf("node long, found array<long>, others array<array<int>>")
        def describe(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for found in (shingle_set(text, width) for text in texts):
                others = [prefix(found, levels.value, seed, percent).astype(np.uint32) for seed in OTHER_ORDERS]
                rows.append((_node(found), found.view(np.int64), [o.view(np.int32) for o in others]))
            return pd.DataFrame(rows, columns=["node", "found", "others"], dtype=object)

        speakers = sizes.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        described = self.docs.join(speakers.select("doc_id"), "doc_id", "left_semi").select(
            describe("text").alias("d")
        )
        # Rows that repeat an id would give a node twice; the others pass without a shuffle of sets.
        rows = self.written(f"{name}-sets", described.select("d.*"))
        repeated = rows.groupBy("node").count().where("count > 1").select("node")
        if repeated.isEmpty():
            return rows
        return rows.dropDuplicates(["node"])

    def similar(self, name: str, pairs: DataFrame, sizes: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) whose sets are similar; only their documents are read again."""

        def beside(rows: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
            for end in ("a", "b"):
                named = [F.col(c).alias(f"{c}_{end}") for c in columns]
                rows = rows.join(table.select(F.col("node").alias(end), *named), end)
            return rows

        possible = beside(pairs.distinct(), self.maps, "n", "parity").where(_maps_allow(self.percent))
        pairs = self.written(f"{name}-pairs", possible.select("a", "b"))
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = self.sets(name, nodes, sizes)

        meet = [F.arrays_overlap(F.col("others_a")[k], F.col("others_b")[k]) for k in range(len(OTHER_ORDERS))]
        candidates = beside(pairs, sets, "others").where(reduce(Column.__and__, meet)).select("a", "b")
        common = F.size(F.array_intersect("found_a", "found_b"))
        total = F.size("found_a") + F.size("found_b") - common
        similar = beside(candidates, sets, "found").where(100 * common >= self.percent * total)
        return self.written(f"{name}-links", similar.select("a", "b"))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` percent.

    Returns doc_id, n_shingles (size of the set of ``width``-word shingles) and
    component_id, the smallest doc_id that can be reached over links. A text
    with fewer words is one shingle; one without words, or null, links with
    nothing, and neither does a row without doc_id. Repeated rows appear as
    often as they are given; other columns are ignored.
    """
    run = _Run(docs, width, percent)
    sizes = run.measure()
    entries = run.entries()
    with_centre = entries.alias("x").withColumn("y", F.col("centre")).where("node <> y.node")
    near = _overlap_possible("x", "y", percent)
    links = run.similar("central", with_centre.where(near).select(*_pair("node", "y.node")), sizes)

    roots = connected_components(links)
    placed = entries.drop("centre").join(roots.withColumnRenamed("id", "node"), "node", "left")
    placed = run.written("placed", placed.withColumn("root", F.coalesce("root", "node")))
    split = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    open_lists = placed.join(split.select("shingle"), "shingle")
    apart = (
        open_lists.alias("x")
        .join(open_lists.alias("y"), "shingle")
        .where("x.node < y.node AND x.root <> y.root")
        .where(_overlap_possible("x", "y", percent))
    )
    more = run.similar("other", apart.select(*_pair("x.node", "y.node")), sizes)
    roots = connected_components(links.union(more))

    rooted = sizes.join(roots.withColumnRenamed("id", "node"), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    least = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
