"""Topic -> console, so an operator can watch the decoded stream."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.schemas import REPORT_FIELDS
from trafficlens.streaming.common import decoded_stream, with_trigger


def echo_rows(messages: DataFrame) -> DataFrame:
    """Every message as its 21 decoded fields, rejects included (all null)."""
    return decoded_stream(messages).select(*REPORT_FIELDS)


def start_console(
    messages: DataFrame,
    checkpoint: str | None = None,
    num_rows: int = 20,
    every: str | None = None,
    available_now: bool = False,
    name: str = "console",
) -> StreamingQuery:
    """Show the first ``num_rows`` rows of each micro-batch of decoded
    messages with Spark's console sink, in append mode. The sink gathers
    those rows on the driver, so keep ``num_rows`` small; ``start_printer``
    prints every row."""
    writer = (
        echo_rows(messages)
        .writeStream.queryName(name)
        .format("console")
        .outputMode("append")
        .option("numRows", str(num_rows))
        .option("truncate", "false")
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer, every, available_now).start()


def _print_rows(rows) -> None:
    for row in rows:
        print(row.j)
    sys.stdout.flush()


def print_batch(batch: DataFrame) -> None:
    """Print every row of ``batch`` as one JSON line (nulls written out).

    Each task prints its own rows on the executor that runs it, so a batch
    never passes through the driver; a task that runs again prints again.
    """
    fields = F.struct(*[F.col(c) for c in batch.columns])
    batch.select(F.to_json(fields, {"ignoreNullFields": "false"}).alias("j")).foreachPartition(_print_rows)


def start_printer(
    messages: DataFrame,
    checkpoint: str,
    every: str | None = None,
    available_now: bool = False,
    name: str = "console",
) -> StreamingQuery:
    """Print every decoded message of each micro-batch to the console, in
    append mode, from the tasks that hold them."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print_batch(batch)

    writer = (
        echo_rows(messages)
        .writeStream.queryName(name)
        .outputMode("append")
        .foreachBatch(show)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, every, available_now).start()


def start_echo_log(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    available_now: bool = False,
    name: str = "echo_log",
) -> StreamingQuery:
    """Keep what the console shows as Parquet, for audit (exactly once)."""
    writer = (
        echo_rows(messages)
        .writeStream.queryName(name)
        .format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, every, available_now).start()
