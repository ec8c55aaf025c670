"""Ranked lexical search of many items at once, by pipelined term partitioning.

Documents are indexed in segments. Every query term has an owner, by how many
documents hold it, and items travel in bundles from owner to owner: a bundle
carries the sparse scores of one segment's documents, each owner adds its
terms' contributions in one cogroup, and the last one selects the best. Rare
terms come first, so only few documents have a score while bundles travel;
the frequent terms' contributions never leave the last owner's tasks.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.text import letter_words, with_places
from trafficlens.workspace import cut_lineage

BEST = 50
#: Documents per segment (about) and items per bundle, which bound a task's score table.
SEGMENT_DOCS = 16_384
BUNDLE_ITEMS = 256
#: Successive owners of terms.
OWNERS = 4
#: Query terms up to this number are sent to all tasks; with more, the index holds every term.
SENT_TERMS = 1_000_000

BUNDLES = "segment long, bundle int, norms array<long>, slots array<int>, places array<int>, scores array<long>"


def query_terms(items: DataFrame) -> DataFrame:
    """The distinct terms (item_id, term) of all items; rows with equal ids are one item."""

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted({word.decode() for word in letter_words(text)}))

    return items.select("item_id", F.explode(terms("text")).alias("term")).distinct()


def index_segments(docs: DataFrame, terms: frozenset[bytes] | None) -> DataFrame:
    """An index of ``docs`` in segments, whose documents are in the order of doc_id.

    The row without a term holds a segment's ``ids`` and their lengths in terms
    (``counts``). Every other row holds one term: the ``places`` of the documents
    that have it, and how often. Only ``terms`` are indexed, or all if that is
    None. Documents without any term are left out.
    """

    def segment(number: int, ids: pa.Array, found: list[tuple[int, Counter]]) -> pa.RecordBatch:
        order = pc.sort_indices(ids, null_placement="at_start")
        found = [found[k] for k in order.to_pylist()]
        postings: dict[bytes, tuple[array, array]] = {}
        for place, (_, frequencies) in enumerate(found):
            for term, n in frequencies.items():
                places, counts = postings.setdefault(term, (array("i"), array("i")))
                places.append(place)
                counts.append(n)
        rows = [{"ids": ids.take(order).to_pylist(), "counts": [n for n, _ in found]}]
        for term, (places, counts) in postings.items():
            rows.append({"term": term.decode(), "places": np.array(places), "counts": np.array(counts)})
        layout = {"term": pa.string(), "ids": pa.list_(ids.type)} | dict.fromkeys(("places", "counts"), pa.list_(pa.int32()))
        batch = pa.RecordBatch.from_pylist(rows, pa.schema(layout))
        return batch.add_column(0, "segment", pa.array([number] * len(rows), pa.int64()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, found = [], []
        for batch in batches:
            texts = [letter_words(text) for text in batch.column("text").to_pylist()]
            ids.append(batch.column("doc_id").filter(pa.array(map(bool, texts), pa.bool_())))
            for words in filter(None, texts):
                found.append((len(words), Counter(words if terms is None else filter(terms.__contains__, words))))
            if len(found) >= SEGMENT_DOCS:
                yield segment(number, pa.concat_arrays(ids), found)
                number, ids, found = number + 1, [], []
        if found:
            yield segment(number, pa.concat_arrays(ids), found)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    layout = f"segment long, term string, ids array<{id_type}>, places array<int>, counts array<int>"
    return docs.select("doc_id", "text").mapInArrow(build, layout)


def _add_terms(best: int | None):
    """The work of one owner: add its terms' contributions to a bundle's scores.

    With ``best``, only that many documents stay per item, at equal scores those
    with the smaller doc_id.
    """

    def arrays(table: pa.Table, name: str) -> list[np.ndarray]:
        return [numbers.values.to_numpy() for numbers in table[name]]

    def add(bundles: pa.Table, owned: pa.Table) -> pa.Table:
        if not len(bundles):
            return bundles
        (norms,), *scored = (arrays(bundles, name) for name in ("norms", "slots", "places", "scores"))
        scores = np.zeros((BUNDLE_ITEMS, len(norms)), np.int64)
        scores[scored[0][0], scored[1][0]] = scored[2][0]
        postings = (arrays(owned, name) for name in ("item_slots", "places", "counts"))
        for weight, slots, places, counts in zip(owned["weight"].to_pylist(), *postings):
            counts = counts.astype(np.int64)
            part = weight * (10**9 * counts // (1000 * counts + 20 * norms[places]))
            for slot in slots:
                scores[slot, places] += part
        if best:
            for row in scores:
                if np.count_nonzero(row) > best:
                    least = np.partition(row, -best)[-best]
                    ahead, level = np.flatnonzero(row > least), np.flatnonzero(row == least)
                    kept = np.concatenate([ahead, level[: best - len(ahead)]])
                    values = row[kept]
                    row[:] = 0
                    row[kept] = values
        slots, places = np.nonzero(scores)
        columns = {"slots": slots.astype(np.int32), "places": places.astype(np.int32), "scores": scores[slots, places]}
        rest = {name: pa.array([numbers], pa.list_(pa.from_numpy_dtype(numbers.dtype))) for name, numbers in columns.items()}
        return pa.table({name: bundles[name] for name in ("segment", "bundle", "norms")} | rest)

    return add


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of every item: item_id, rank, doc_id and score.

    Only scores above 0 count; equal ones go by ascending doc_id. Items are rows (item_id,
    text), documents rows (doc_id, text). Texts that are null or without terms
    match nothing. Rows with equal item_ids (null ones too) are one item with
    the terms of all; documents that repeat an id are found once each, and rows
    without doc_id rank first among equal scores. Other columns are ignored.
    An empty table on either side gives no rows.
    """
    wanted = cut_lineage(query_terms(items))
    terms = wanted.select("term").distinct()
    few = terms.count() <= SENT_TERMS
    index = cut_lineage(index_segments(docs, frozenset(r[0].encode() for r in terms.collect()) if few else None))
    segments = index.where("term IS NULL").select("segment", "ids", F.col("counts").alias("lengths"))
    # A column of its own, so that cogroups can tell it from the one of the segments.
    postings = index.where("term IS NOT NULL").select(F.col("segment").alias("segment"), "term", "places", "counts")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda all_before, n: all_before + n)
    n_docs, n_terms = segments.agg(F.sum(F.size("ids")), F.sum(total)).first()

    if not n_docs:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        none = F.lit(None)
        ranked = [none.cast("int").alias("rank"), none.cast(id_type).alias("doc_id"), none.cast("long").alias("score")]
        return wanted.limit(0).select("item_id", *ranked)

    # Items get a bundle and a slot in it, terms a weight and an owner.
    place = F.col("place") - 1
    named = with_places(wanted.select("item_id").distinct(), F.col("item_id")).select(
        F.col("item_id").alias("name"),
        F.expr(f"CAST((place - 1) DIV {BUNDLE_ITEMS} AS INT)").alias("bundle"),
        (place % BUNDLE_ITEMS).cast("int").alias("slot"),
    )
    weighed = (
        postings.groupBy("term")
        .agg(F.sum(F.size("places")).alias("df"))
        .select(
            "term",
            F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight"),
            F.least(F.lit(OWNERS - 1), F.floor(OWNERS * F.log("df") / math.log(n_docs + 1))).alias("owner"),
        )
    )
    queries = cut_lineage(
        wanted.join(named, F.col("item_id").eqNullSafe(F.col("name")))
        .join(weighed, "term")
        .groupBy("bundle", "term", "weight", "owner")
        .agg(F.collect_list("slot").alias("item_slots"))
    )

    last_bundle = named.agg(F.max("bundle")).first()[0]
    norms = F.expr(f"transform(lengths, n -> 50 + (50L * n * {n_docs}L) DIV {n_terms}L)")
    nothing = {"slots": "array<int>", "places": "array<int>", "scores": "array<long>"}
    bundles = segments.select(
        "segment",
        F.explode(F.sequence(F.lit(0), F.lit(last_bundle))).alias("bundle"),
        norms.alias("norms"),
        *(F.array().cast(kind).alias(name) for name, kind in nothing.items()),
    )
    key = ["segment", "bundle"]
    for owner in range(OWNERS):
        terms = queries.where(F.col("owner") == owner).drop("owner")
        owned = postings.join(F.broadcast(terms) if few else terms, "term").drop("term")
        add = _add_terms(best if owner == OWNERS - 1 else None)
        bundles = bundles.groupBy(*key).cogroup(owned.groupBy(*key)).applyInArrow(add, BUNDLES)

    found = (
        bundles.select(*key, F.inline(F.arrays_zip("slots", "places", "scores")).alias("slot", "place", "score"))
        .join(segments.select("segment", "ids"), "segment")
        .select("bundle", "slot", F.get("ids", F.col("place")).alias("doc_id"), "score")
    )
    order = Window.partitionBy("bundle", "slot").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .join(F.broadcast(named) if few else named, ["bundle", "slot"])
        .select(F.col("name").alias("item_id"), "rank", "doc_id", "score")
    )
