"""Running aggregates over the topic: traffic per window and district counts.

Both keep their state in the checkpoint and write their full, small result
table on every trigger (complete mode) into a folder of its own, so the
latest folder always holds the counts over the whole stream so far. Their
state is
one row per (topic, window) or per district, which stays small; late
arrivals update their window however late they come, as no watermark drops
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators.messages import accepted
from trafficlens.sources.archive import stream_label, write_labelled
from trafficlens.streaming.common import EVERY_MINUTE, decoded_stream, with_trigger


def traffic_counts(messages: DataFrame, width: str = "1 hour") -> DataFrame:
    """Messages and value bytes per topic and tumbling arrival window.

    Windows are aligned to the epoch, so widths that divide a day start at
    00:00 UTC. Only value bytes count; an empty value counts 0.
    """
    w = F.window("timestamp", width)
    return (
        messages.groupBy("topic", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"))
        .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "bytes")
    )


def district_counts_stream(messages: DataFrame) -> DataFrame:
    """Per district, accepted messages that carry a vehicle type code."""
    ok = accepted(decoded_stream(messages)).where(F.col("addr").isNotNull())
    return ok.groupBy(F.col("addr").alias("district")).agg(F.count("vhcleTypeCd").alias("report_count"))


def _keep_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_labelled(batch, path, stream_label(batch, batch_id), [])

    return write


def read_latest(spark: SparkSession, path: str, query_id: str, schema: T.StructType) -> DataFrame:
    """The full result of the given query's latest trigger at ``path``; no rows before its first one."""
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType())])).parquet(path)
    latest = df.where(F.col("batch").startswith(query_id)).agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == F.lit(latest)).drop("batch")


def start_complete(
    counts: DataFrame,
    result_path: str,
    checkpoint: str,
    every: str | None = EVERY_MINUTE,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate and keep its latest full result at ``result_path``."""
    writer = counts.writeStream.outputMode("complete").foreachBatch(_keep_batch(result_path))
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, every, available_now).start()
