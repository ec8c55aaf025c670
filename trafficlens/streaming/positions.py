"""Topic -> latest known position of every vehicle, for a live map.

The state of the stream is one row per terminal, kept in the checkpoint. Each
trigger stores only the terminals that sent something since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators.messages import accepted
from trafficlens.schemas import REPORT_SCHEMA
from trafficlens.sources.archive import read_labelled, stream_label, write_labelled
from trafficlens.streaming.common import EVERY_MINUTE, decoded_stream, with_trigger

#: What makes one message newer than another, the most important first.
NEWEST = {"trsmUtcTime": T.DoubleType(), "timestamp": T.TimestampType(), "partition": T.IntegerType(), "offset": T.LongType()}
SHOWN = {name: REPORT_SCHEMA[name].dataType for name in ("dataId", "vhcleLot", "vhcleLat", "vhcleSped", "addr")}
NEEDED = ["trmnId", "trsmUtcTime", "vhcleLot", "vhcleLat"]
#: Files that one trigger writes, at most.
FILES_PER_TRIGGER = 8


def latest_messages(messages: DataFrame) -> DataFrame:
    """One row (terminal, latest) per terminal: its message that was sent last.

    ``messages`` is a stream of topic records or a table of them. The choice is a
    maximum over a struct, so a busy vehicle is reduced in every task before the shuffle.
    """
    usable = accepted(decoded_stream(messages)).dropna(subset=NEEDED)
    return usable.groupBy(F.col("trmnId").alias("terminal")).agg(F.max(F.struct(*NEWEST, *SHOWN)).alias("latest"))


def start_positions(
    messages: DataFrame,
    changes_root: str,
    checkpoint: str,
    every: str | None = EVERY_MINUTE,
    available_now: bool = False,
    name: str = "positions",
) -> StreamingQuery:
    """Keep the changes of the latest positions under ``changes_root``.

    A replayed micro-batch replaces its own changes. A message that arrives
    late changes nothing, also after a restart with the same ``checkpoint``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # A shuffle, not coalesce: that would update the state of all terminals in the few tasks that write.
        changes = batch.repartition(FILES_PER_TRIGGER, "terminal")
        write_labelled(changes, changes_root, stream_label(batch, batch_id), [])

    writer = latest_messages(messages).writeStream.queryName(name).outputMode("update").foreachBatch(write)
    return with_trigger(writer.option("checkpointLocation", checkpoint), every, available_now).start()


def read_positions(spark: SparkSession, changes_root: str) -> DataFrame:
    """The latest position of every terminal, from the changes stored so far."""
    latest = T.StructType([T.StructField(name, kind) for name, kind in (NEWEST | SHOWN).items()])
    layout = T.StructType([T.StructField("terminal", T.StringType()), T.StructField("latest", latest)])
    changes = read_labelled(spark, changes_root, layout)
    newest = changes.groupBy("terminal").agg(F.max("latest").alias("latest"))
    fields = ["trsmUtcTime", "vhcleLot", "vhcleLat", "vhcleSped", "addr"]
    return newest.select("terminal", F.col("latest.dataId").alias("data_id"), *[f"latest.{name}" for name in fields])
