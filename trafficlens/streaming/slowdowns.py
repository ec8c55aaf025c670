"""Topic -> districts that are slower than usual at this time of day.

The state of the stream is one row per district and hour with its speeds and how
often each occurred. Each trigger stores only the hours that new messages
changed, so an hour's row follows its messages however late they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions.labels import usable
from trafficlens.operators.messages import accepted
from trafficlens.sources.archive import stream_label, write_labelled
from trafficlens.streaming.common import EVERY_MINUTE, decoded_stream, with_trigger

#: A district is slow below this share of its usual speed.
SLOW_FACTOR = 0.5

LAYOUT = "district string, hour_start timestamp, messages bigint, speed double, usual_speed double, slow boolean"

#: The middle value; of an even number of values the lower middle one.
_MEDIAN = "percentile_disc(0.5) WITHIN GROUP (ORDER BY speed)"


def _hour(ts: str) -> Column:
    """Whole hours since the epoch, whatever the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))


def usual_speeds(reports: DataFrame) -> DataFrame:
    """The median speed (usual_speed) per district and UTC hour of the day, over all dates."""
    speeds = reports.select(F.col("addr").alias("district"), F.pmod(_hour("regDt"), F.lit(24)).alias("hour_of_day"), usable("vhcleSped").alias("speed"))
    return speeds.dropna().groupBy("district", "hour_of_day").agg(F.expr(_MEDIAN).alias("usual_speed"))


def hourly_speeds(messages: DataFrame) -> DataFrame:
    """Accepted messages and their median speed per district and hour; ``messages`` is a stream or a table."""
    reports = accepted(decoded_stream(messages)).dropna(subset=["addr", "regDt", "vhcleSped"])
    speeds = reports.select(F.col("addr").alias("district"), _hour("regDt").alias("hour"), F.col("vhcleSped").alias("speed"))
    return speeds.groupBy("district", "hour").agg(F.count("*").alias("messages"), F.expr(_MEDIAN).alias("speed"))


def compared(hours: DataFrame, usual: DataFrame, factor: float = SLOW_FACTOR) -> DataFrame:
    """``hours`` beside the ``usual`` speeds; a district without a usual speed isn't slow."""
    return hours.withColumn("hour_of_day", F.pmod("hour", F.lit(24))).join(usual, ["district", "hour_of_day"], "left").select(
        "district",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "messages",
        "speed",
        "usual_speed",
        F.coalesce(F.col("speed") < factor * F.col("usual_speed"), F.lit(False)).alias("slow"),
    )


def start_slowdowns(
    messages: DataFrame,
    usual: DataFrame,
    changes_root: str,
    checkpoint: str,
    factor: float = SLOW_FACTOR,
    every: str | None = EVERY_MINUTE,
    available_now: bool = False,
    name: str = "slowdowns",
) -> StreamingQuery:
    """Keep the changed hours of each trigger under ``changes_root``, compared with ``usual``.

    A replayed micro-batch replaces its own changes, and a restart with the same
    ``checkpoint`` goes on counting the hours where it stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_labelled(compared(batch, usual, factor), changes_root, stream_label(batch, batch_id), [])

    writer = hourly_speeds(messages).writeStream.queryName(name).outputMode("update").foreachBatch(write)
    return with_trigger(writer.option("checkpointLocation", checkpoint), every, available_now).start()


def read_slowdowns(spark: SparkSession, changes_root: str) -> DataFrame:
    """The latest row of every district and hour, from the changes of one query stored so far."""
    layout = T.StructType.fromDDL(LAYOUT)
    changes = spark.read.schema(f"{LAYOUT}, batch string").parquet(changes_root)
    latest = F.max_by(F.struct(*layout.names[2:]), "batch").alias("latest")
    return changes.groupBy("district", "hour_start").agg(latest).select("district", "hour_start", "latest.*")
