"""A corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns the documents it
keeps, in the layout of the documents table; the last one returns where each
document's tokens lie. ``run`` writes each stage's result and reads it again,
so a failure costs one stage at most. Stages lower the session's batch size for
Python to ``BATCH_ROWS``.

All stages take null and empty texts, null ids and repeated rows as rows like
any others, and give no rows for no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.jobs import LANGUAGE_SHARES
from trafficlens.llm.language import UNKNOWN, fit_languages
from trafficlens.llm.mixing import mix_to_targets, realised
from trafficlens.llm.packing import pack
from trafficlens.llm.similarity import similar_documents
from trafficlens.llm.toxicity import TOXIC_SCORE, fit_toxicity
from trafficlens.workspace import new_run_dir

#: Below this score a text has no language that the classifier knows.
LEAST_LANGUAGE_SCORE = 0.25
#: Near copies share this percentage of their shingles of this many words.
COPY_PERCENT, COPY_WIDTH = 80, 5


#: Rows that Spark hands to Python at once. Texts can be long, and a Python
#: process keeps much of the memory that its largest batch took.
BATCH_ROWS = 1000


def _with_small_batches(spark: SparkSession) -> None:
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose toxicity score stays below the limit; a null text counts as empty."""
    _with_small_batches(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return fit_toxicity(docs, labels).score(docs).where(F.col("score") < TOXIC_SCORE).select("row.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the table names; texts without letters go."""
    _with_small_batches(spark)
    found = fit_languages(docs.select("text", "lang")).predict(F.col("text"))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows with the same id, one stays; rows without an id all stay.
    """
    _with_small_batches(spark)
    classes = similar_documents(docs, COPY_WIDTH, COPY_PERCENT)
    copies = classes.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of languages that fall short of their share of tokens; without any language named, none."""
    _with_small_batches(spark)
    labelled = docs.select("text", F.col("lang").alias("domain"))
    if labelled.where("domain IS NOT NULL").isEmpty():
        return docs
    return realised(mix_to_targets(docs, labelled, LANGUAGE_SHARES, repeat_only=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens in training sequences; a null or empty text is its end token alone."""
    _with_small_batches(spark)
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near copies", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
