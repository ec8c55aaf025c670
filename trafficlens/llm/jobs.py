"""Corpus jobs: each takes (spark, tables_dir) and covers the whole documents table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.disclosure import KINDS, sanitise
from trafficlens.llm.fingerprints import as_text, likeness, samples
from trafficlens.llm.language import identify_languages
from trafficlens.llm.mixing import mix_to_targets
from trafficlens.llm.ngram_model import score_texts
from trafficlens.llm.packing import pack
from trafficlens.llm.quality import judge_quality
from trafficlens.llm.resampling import resample
from trafficlens.llm.search import search
from trafficlens.llm.sharding import assign_shards
from trafficlens.llm.similarity import similar_documents
from trafficlens.llm.text import remainder
from trafficlens.llm.token_counts import token_counter
from trafficlens.llm.toxicity import score_toxicity

#: Tokens from which on a document is over the model's context limit.
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language per document; a quarter of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and quality verdict per document."""
    return judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score per document; a third of the documents is held out from learning."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = remainder(F.col("doc_id"), 3) == 1
    scored = score_toxicity(docs, docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    return pack(_table(spark, tables_dir, "documents"))


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in bytes and tokens per document, and whether it exceeds the context limit."""
    count = token_counter(spark)
    return (
        _table(spark, tables_dir, "documents")
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
    )


def classes_of_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-copies per document: 90 % of their three-word shingles agree."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def shards_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard per document, by hashed id, of at most 64 MB of text each."""
    return assign_shards(_table(spark, tables_dir, "documents"), ["doc_id"])


#: Documents per block when the next document is looked up in id order.
BLOCK_ROWS = 50_000


def _in_blocks(sizes: DataFrame, block_rows: int) -> DataFrame:
    """``sizes`` with ``block``, which ascends with doc_id; a block has about ``block_rows`` rows however ids lie."""
    n = max(1, -(-sizes.count() // block_rows))
    shares = [k / n for k in range(n)]
    borders = sizes.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * n))).first()[0] or []
    passed = F.filter(F.array(*map(F.lit, borders)), lambda border: border <= F.col("doc_id"))
    return sizes.withColumn("block", F.size(passed))


def _followed(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``next_id``, the next higher doc_id; the first one follows the last.

    Ids are ordered within blocks, then the blocks' first ids. No id may be null.
    """
    low = sizes.agg(F.min("doc_id")).first()[0]
    if low is None:
        return sizes.withColumn("next_id", F.col("doc_id"))
    blocks = _in_blocks(sizes, BLOCK_ROWS)
    firsts = blocks.groupBy("block").agg(F.min("doc_id").alias("first_id"))
    later = firsts.withColumn("later_id", F.lead("first_id", 1, low).over(Window.orderBy("block")))
    inside = F.lead("doc_id").over(Window.partitionBy("block").orderBy("doc_id"))
    return (
        blocks.withColumn("inside_id", inside)
        .join(later.select("block", "later_id"), "block")
        .withColumn("next_id", F.coalesce("inside_id", "later_id"))
        .drop("block", "inside_id", "later_id")
    )


def fingerprints_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited text ends in the beginning of the next document instead of its
    own last quarter. A row without doc_id, or with one that other rows have
    too, has no place among the others: it gets its own fingerprint, and null
    for all that depends on the next document.
    """
    every = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    nameless, docs = every.where("doc_id IS NULL"), every.where("doc_id IS NOT NULL")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        nameless = nameless.unionByName(docs.join(repeated, "doc_id", "left_semi"))
        docs = docs.join(repeated, "doc_id", "left_anti")
    order = _followed(docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars")))
    # Every later step reads the texts in this one partitioning.
    docs = docs.repartition("doc_id")
    kept = F.expr("CAST(n_chars - n_chars DIV 4 AS INT)")
    heads = order.join(docs.withColumnRenamed("doc_id", "next_id"), "next_id").select(
        "doc_id", "next_id", "n_chars", F.expr("left(text, CAST(n_chars DIV 4 AS INT))").alias("head")
    )
    edited = docs.join(heads, "doc_id").select(
        "doc_id", "next_id", "n_chars", F.concat(F.substring("text", F.lit(1), kept), "head").alias("edited")
    )
    own = samples(docs, "doc_id", "text")
    others = samples(edited, "doc_id", "edited").withColumnRenamed("samples", "edited_samples")
    following = own.select(F.col("doc_id").alias("next_id"), F.col("samples").alias("next_samples"))
    every = (
        edited.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
        .join(own, "doc_id", "left")
        .join(others, "doc_id", "left")
        .join(following, "next_id", "left")
    )
    none = F.expr("CAST(array() AS ARRAY<INT>)")
    found = {c: F.coalesce(c, none) for c in ("samples", "edited_samples", "next_samples")}
    every = every.withColumns(found)
    prints = every.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("samples")).alias("fingerprint"),
        as_text(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next_samples")).alias("near_next"),
    )
    if nameless.isEmpty():
        return prints
    nameless = nameless.withColumn("digest", F.sha2("text", 256))
    own = samples(nameless.dropDuplicates(["digest"]), "digest", "text")
    alone = nameless.join(own, "digest", "left").select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        as_text(F.coalesce("samples", none)).alias("fingerprint"),
    )
    return prints.unionByName(alone, allowMissingColumns=True)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores per document; a tenth of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 10) == 0
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


#: Shares of all tokens that each language shall have in the training corpus.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should occur for the corpus to have the target language shares."""
    docs = _table(spark, tables_dir, "documents")
    labelled = docs.select("text", F.col("lang").alias("domain"))
    mixed = mix_to_targets(docs.select("doc_id", "text"), labelled, LANGUAGE_SHARES)
    return mixed.select("row.doc_id", "tokens", "domain", "rate")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark's texts, with their ranks."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _places(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: how much of each kind, and where, revealing terms included."""
    found = sanitise(_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    by_form = F.filter("spans", lambda x: x["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(_places(by_form), 256).alias("base_sha256"), _places(F.col("spans")).alias("spans"))
