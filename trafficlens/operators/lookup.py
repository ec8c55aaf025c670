"""Geocoding through the remote service: each distinct coordinate is asked once.

``send`` is the transport (see ``trafficlens.sources.client``): the live
geocoder, or ``recorded`` when the requests carry stored answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.geo import documents_or_empty, request_url
from trafficlens.functions.jsonio import OK
from trafficlens.schemas import DOCUMENTS_TYPE
from trafficlens.sources.client import IN_FLIGHT, Send, ask_all

ATTEMPTS = 3
#: Seconds between attempts at the live service.
PAUSE = 0.5


def geocode_requests(points: DataFrame, base: str, lon: str = "vhcleLot", lat: str = "vhcleLat") -> DataFrame:
    """One request per distinct usable (longitude, latitude) pair, with the
    number of rows that share it, so a repeated point costs one call."""
    usable = [F.col(c).isNotNull() & ~F.isnan(c) for c in (lon, lat)]
    return (
        points.where(usable[0] & usable[1])
        .groupBy(F.col(lon).alias("vhcleLot"), F.col(lat).alias("vhcleLat"))
        .agg(F.count(F.lit(1)).alias("n_reports"))
        .select("vhcleLot", "vhcleLat", request_url(base, "vhcleLot", "vhcleLat").alias("url"), "n_reports")
    )


def with_recorded(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``requests`` with the stored ``responses`` for their coordinates.

    ``answers`` (request_id, lon, lat, responses) holds a coordinate's answers in the
    order of the attempts; of several rows for one, the lowest request_id counts.
    """
    first = answers.groupBy(F.col("lon").alias("vhcleLot"), F.col("lat").alias("vhcleLat")).agg(
        F.min(F.struct("request_id", F.to_json("responses").alias("responses")))["responses"].alias("responses")
    )
    parsed = F.from_json("responses", answers.schema["responses"].dataType).alias("responses")
    return requests.join(first, ["vhcleLot", "vhcleLat"], "left").select(*requests.columns, parsed)


def service_geocode(
    requests: DataFrame, send: Send, attempts: int = ATTEMPTS, pause: float = PAUSE, in_flight: int | None = IN_FLIGHT
) -> DataFrame:
    """The reply for every request: its columns, ``attempts``, ``resolved`` and ``documents``.

    The first answer that is a JSON object is the reply; without one,
    ``resolved`` is false and the documents are empty, as they are for a reply
    without such a list.
    """
    answered = ask_all(requests, send, dict, attempts, lambda request: pause, in_flight)
    reply = F.when(F.col("verdict") == OK, F.from_json("body", f"documents {DOCUMENTS_TYPE.simpleString()}")["documents"])
    return answered.select(
        *[c for c in requests.columns if c != "responses"],
        "attempts",
        (F.col("verdict") == OK).alias("resolved"),
        documents_or_empty(reply).alias("documents"),
    )
