"""The HTTP feed: polling it, landing each raw poll, and splitting payloads.

The feed has no cursor, so a poll cannot be repeated later. Each poll is
therefore landed first, raw and unchanged, with a verdict; parsing happens
downstream from the landed rows, so a bad payload never loses the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.jsonio import (
    OK,
    json_string_field,
    payload_elements,
    payload_status,
    with_decoded,
)
from trafficlens.schemas import ENRICHED_JOB, FEED_SCHEMA, RAW_JOB
from trafficlens.sources.client import IN_FLIGHT, Send, ask_all

#: Attempts at a due poll, and seconds before the next one for each job.
ATTEMPTS = 2
PAUSES = {ENRICHED_JOB: 60.0, RAW_JOB: 300.0}


def pause_of(request: dict) -> float:
    """Seconds to wait before a poll is attempted again."""
    return PAUSES.get(request["job"], PAUSES[ENRICHED_JOB])


def fetch_polls(
    due: DataFrame,
    send: Send,
    attempts: int = ATTEMPTS,
    pause: Callable[[dict], float] = pause_of,
    in_flight: int | None = IN_FLIGHT,
) -> DataFrame:
    """Poll the feed once for every row of ``due``, which has job and rows_requested.

    A poll that doesn't answer with a JSON array is attempted again. Returns
    the rows with attempts, http_status, verdict and payload of the last
    attempt; failed polls are rows too, so that they are landed for audit.
    """
    return ask_all(due, send, list, attempts, pause, in_flight).withColumnRenamed("body", "payload")


def land_polls(polls: DataFrame) -> DataFrame:
    """Every poll with its verdict ('http_error', 'malformed', 'not_array', 'ok')
    and, for good polls, the number of reports in the payload."""
    status = payload_status("http_status", "payload")
    return polls.withColumn("status", status).withColumn(
        "n_elements", F.when(F.col("status") == F.lit(OK), F.json_array_length("payload"))
    )


def good_polls(polls: DataFrame) -> DataFrame:
    """Polls that answered 200 with a JSON array."""
    return polls.where(payload_status("http_status", "payload") == F.lit(OK))


def require_good_polls(polls: DataFrame) -> DataFrame:
    """``polls`` unchanged, failing the job when any poll is not a 200 answer
    holding a JSON array.

    A publishing job must not send part of a bad poll. The check is a filter
    predicate, so the optimizer cannot prune it away, and it fails the task
    that meets the bad poll.
    """
    status = payload_status("http_status", "payload")
    message = F.concat(F.lit("poll "), F.col("poll_id").cast("string"), F.lit(" failed: "), status)
    return polls.where(F.when(status == F.lit(OK), F.lit(True)).otherwise(F.raise_error(message)))


def poll_arrays(polls: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``elements`` (the payload's array, each element as
    JSON text) of every poll that answered 200 with a JSON array.

    """
    return good_polls(polls).select(*keep, payload_elements("payload").alias("elements"))


def poll_elements(polls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each good poll's array: ``position`` (0-based),
    ``element`` (its JSON text, every key kept) and ``data_id`` (its dataId
    when that is a JSON string)."""
    keep = keep if keep is not None else ["poll_id"]
    return (
        poll_arrays(polls, keep)
        .select(*keep, F.posexplode("elements").alias("position", "element"))
        .withColumn("data_id", json_string_field("element", "dataId"))
    )


def decode_elements(elements: DataFrame) -> DataFrame:
    """Add the 20 feed fields decoded from ``element`` by exact key name."""
    return with_decoded(elements, "element", FEED_SCHEMA, elements.columns).drop("corrupt", "_shape")
