"""Topic -> SQL serving table: validate, narrow, insert each new id once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators import serving as SV
from trafficlens.operators.messages import accepted
from trafficlens.sources.archive import stream_label
from trafficlens.sources.key_index import KeyIndex
from trafficlens.streaming.archive import reject_rows, write_rejects
from trafficlens.streaming.common import EVERY_MINUTE, decoded_stream, with_trigger
from trafficlens.workspace import cut_lineage

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def serving_batch(
    batch: DataFrame,
    index: KeyIndex,
    append: Callable[[DataFrame, str], None],
    rejects_root: str,
    label: str,
) -> None:
    """Load one decoded micro-batch into the serving table.

    Rejects (undecodable messages and rows that break the table's types) go
    to ``rejects_root``. Of several accepted rows for one new id the
    earliest-arriving wins; ids already stored keep their stored row. A
    replayed batch finds the same new rows again and writes them to the table
    and the index under the same ``label``, so the two agree after any failure.
    """
    batch.persist()
    try:
        checked = SV.validate(accepted(batch), extra=ARRIVAL_ORDER + ["topic", "text"])
        topic_rejects = reject_rows(batch)
        type_rejects = checked.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "timestamp", "reason", F.col("text").alias("value")
        )
        write_rejects(topic_rejects.unionByName(type_rejects), rejects_root, label)
        held = index.held(checked.where(F.col("reason").isNull()), label)
        # The new rows depend on the index they are added to; materialise
        # them in the shared checkpoint folder first.
        fresh = cut_lineage(SV.new_rows(checked, held, ARRIVAL_ORDER, keep=["partition", "offset"]))
        append(fresh.select(*SV.SERVING_NAMES), label)
        index.add(fresh, label)
    finally:
        batch.unpersist()


def start_serving(
    messages: DataFrame,
    index: KeyIndex,
    append: Callable[[DataFrame, str], None],
    rejects_root: str,
    checkpoint: str,
    every: str | None = EVERY_MINUTE,
    available_now: bool = False,
    name: str = "serving",
) -> StreamingQuery:
    """Keep the serving table loaded from the topic, once a minute.

    ``index`` holds the table's ids. ``append(rows, label)`` inserts rows so that
    the same label twice has the effect of once (see ``trafficlens.sources.serving``:
    a ``LayeredServingTable``, or JDBC with a staging table, which ignores the label).
    """
    decoded = decoded_stream(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        serving_batch(batch, index, append, rejects_root, f"serving-{stream_label(batch, batch_id)}")

    writer = decoded.writeStream.queryName(name).foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every, available_now).start()
