"""The position archive: Parquet under one root, one folder per day.

Layout: ``<root>/dt=<yyMMdd>/batch=<label>/part-*.parquet``. Each write
(a stream micro-batch, a backfill, a compaction) owns its own ``batch``
label and replaces exactly its own (dt, batch) folders through dynamic
partition overwrite, so a replayed micro-batch rewrites its files instead of
adding them twice, and no commit log is needed to read the archive. Readers
prune by ``dt`` and never see ``batch``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.schemas import REPORT_FIELDS, REPORT_SCHEMA

ARCHIVE_SCHEMA = T.StructType(
    list(REPORT_SCHEMA.fields) + [T.StructField("dt", T.StringType()), T.StructField("batch", T.StringType())]
)


def batch_label(query_id: str, batch_id: int) -> str:
    """The folder label of a stream's micro-batch. The query's id comes from
    its checkpoint, so a query with a new checkpoint never reuses a label."""
    return f"{query_id}-{int(batch_id):012d}"


def stream_label(batch: DataFrame, batch_id: int) -> str:
    """``batch_label`` of the micro-batch that ``foreachBatch`` hands over."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return batch_label(query_id, batch_id)


def run_label(name: str) -> str:
    """A label that no other run has."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def read_labelled(spark: SparkSession, root: str, schema: T.StructType, label: str | None = None) -> DataFrame:
    """Rows under ``root`` in the given layout, of one label or all; none if none were written."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType())])).parquet(root)
    return (rows if label is None else rows.where(F.col("batch") == F.lit(label))).drop("batch")


def write_labelled(
    rows: DataFrame, root: str, label: str, partition_cols: list[str], max_records_per_file: int | None = None
) -> None:
    """Write ``rows`` under ``root`` partitioned by ``partition_cols`` and a
    ``batch`` folder named ``label``; writing the same label again replaces
    exactly the folders it wrote before, so a rerun or a replayed batch never
    adds rows twice and nothing written under other labels is touched."""
    writer = rows.withColumn("batch", F.lit(label)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.partitionBy(*partition_cols, "batch").parquet(root)


def write_archive(rows: DataFrame, root: str, label: str) -> None:
    """Write ``rows`` (the 21 fields and ``dt``) as batch ``label`` of the archive.

    Rewriting the same label replaces what it wrote before and nothing else.
    """
    write_labelled(rows.select(*REPORT_FIELDS, "dt"), root, label, ["dt"])


def read_archive(
    spark: SparkSession,
    root: str,
    first_day: _dt.date | str | None = None,
    last_day: _dt.date | str | None = None,
) -> DataFrame:
    """The archived reports of days ``first_day`` to ``last_day`` (inclusive).

    The day range becomes a filter on the ``dt`` partition column, so only
    the folders of those days are listed and read. Folder names have two digits
    for the year: days a century apart share one, and a range can run from 99 to 00.
    """
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(root).select(*REPORT_FIELDS, "dt")
    after = F.lit(True) if first_day is None else F.col("dt") >= F.lit(day_folder(first_day))
    before = F.lit(True) if last_day is None else F.col("dt") <= F.lit(day_folder(last_day))
    if first_day is None or last_day is None:
        return df if first_day is last_day else df.where(after & before)
    first, last = _as_date(first_day), _as_date(last_day)
    if (last - first).days >= 36_500:
        return df
    return df.where(after & before if first.year // 100 == last.year // 100 else after | before)


def _as_date(day: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(day) if isinstance(day, str) else day


def day_folder(day: _dt.date | str) -> str:
    """The yyMMdd folder name of a date (or of 'yyyy-MM-dd' text)."""
    return _as_date(day).strftime("%y%m%d")


def compact_archive(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Rewrite the archive at ``source_root`` into ``target_root`` with few,
    large files per day, rows unchanged, and return the compacted archive.

    A rebalance on ``dt`` lets adaptive execution size the write tasks: small
    days are packed together and a hot day is split into advisory-size
    partitions instead of landing in one task; ``rows_per_file`` caps a
    file. The target keeps the archive layout, so the appending stream can
    continue in it; its compacted folders carry the label 'compacted'.
    """
    src = spark.read.schema(ARCHIVE_SCHEMA).parquet(source_root).select(*REPORT_FIELDS, "dt")
    write_labelled(src.hint("rebalance", "dt"), target_root, "compacted", ["dt"], rows_per_file)
    return read_archive(spark, target_root)
