"""Jobs that ask the feed and the geocoder over the network.

Each takes its ``send`` as a parameter of the function that does the work. The
jobs over stored tables replay recorded answers through the same client.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.geo import DEFAULT_GEOCODER_URL, district_drop_reason, district_name
from trafficlens.functions.labels import utc_date
from trafficlens.operators import lookup as L
from trafficlens.operators.publish import with_addr_key
from trafficlens.plans.feed import decoded_elements
from trafficlens.schemas import ENRICHED_JOB
from trafficlens.sources.archive import read_labelled, run_label, write_labelled
from trafficlens.sources.client import recorded
from trafficlens.sources.feed import fetch_polls
from trafficlens.sources.tables import read_table
from trafficlens.sources.topic import publish_files
from trafficlens.workspace import cut_lineage, new_run_dir

# What becomes of a polled report.
PUBLISHED = "published"
DROPPED = "dropped"
FAILED = "failed"

#: What a report needs to be enriched, now or in a later run.
PARKED = {"poll_id": "bigint", "position": "int", "data_id": "string", "element": "string"}
PARKED |= {"vhcleLot": "double", "vhcleLat": "double"}


def land_fetched_polls(fetched: DataFrame, landing_path: str, label: str) -> DataFrame:
    """Store polls as the client answered them, by the UTC day they were due,
    before anything parses a payload. Returns what is stored under ``label``."""
    fetched = fetched.withColumn("day", utc_date("due_at"))
    write_labelled(fetched, landing_path, label, ["day"])
    return read_labelled(fetched.sparkSession, landing_path, fetched.schema, label)


def feed_poll_fetch(spark: SparkSession, tables_dir: str, landing_path: str | None = None) -> DataFrame:
    """Every due poll with its last attempt's verdict and raw payload, from recorded answers."""
    due = read_table(spark, tables_dir, "feed_responses")
    fetched = fetch_polls(due, recorded, pause=lambda request: 0.0, in_flight=None)
    landed = land_fetched_polls(fetched, landing_path or new_run_dir(spark, "fetched-polls"), run_label("fetch"))
    return landed.select("request_id", "job", "due_at", "attempts", "http_status", "verdict", "payload")


def recorded_geocoder(answers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A geocoder for ``enrich_reports`` that replays ``answers`` instead of asking the service."""
    return lambda requests: L.service_geocode(L.with_recorded(requests, answers), recorded, pause=0.0, in_flight=None)


def service_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocoder's reply for every distinct coordinate of stored and polled reports."""
    stored = read_table(spark, tables_dir, "reports").select("vhcleLot", "vhcleLat")
    polled = decoded_elements(read_table(spark, tables_dir, "feed_polls"), ["poll_id"]).select("vhcleLot", "vhcleLat")
    requests = L.geocode_requests(stored.unionByName(polled), DEFAULT_GEOCODER_URL)
    replies = recorded_geocoder(read_table(spark, tables_dir, "geocoder_responses"))(requests)
    return replies.select(F.col("vhcleLot").alias("lon"), F.col("vhcleLat").alias("lat"), "attempts", "resolved", "documents")


def polled_reports(polls: DataFrame) -> DataFrame:
    """The reports of good enriched polls, with what enrichment needs."""
    reports = decoded_elements(polls.where(F.col("job") == F.lit(ENRICHED_JOB)), ["poll_id"])
    return reports.select(*PARKED)


def parked_reports(spark: SparkSession, parked_path: str) -> DataFrame:
    """The reports an earlier run parked, to be enriched together with new ones."""
    return spark.read.schema(", ".join(f"{name} {kind}" for name, kind in PARKED.items())).parquet(parked_path)


def enrich_reports(
    reports: DataFrame,
    geocode: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame], None],
    parked_path: str,
    base: str = DEFAULT_GEOCODER_URL,
) -> DataFrame:
    """Enrich ``reports`` through the geocoding service and publish those inside Seoul.

    ``reports`` come from ``polled_reports`` and ``parked_reports``. ``geocode`` is
    ``operators.lookup.service_geocode`` with its ``send``, or a recorded
    geocoder. Reports whose lookup failed are written to ``parked_path`` for a
    later run; one without a usable coordinate is dropped, as is one elsewhere.
    Returns every report with its ``outcome`` and ``addr``.

    The outcomes are stored before anything is sent, so a retried task neither
    asks again nor publishes another result.
    """
    replies = geocode(L.geocode_requests(reports, base)).select("vhcleLot", "vhcleLat", "resolved", "documents")
    outcome = (
        F.when(F.col("resolved").isNull(), DROPPED)
        .when(~F.col("resolved"), FAILED)
        .when(district_drop_reason("documents").isNull(), PUBLISHED)
        .otherwise(DROPPED)
    )
    outcomes = cut_lineage(
        reports.join(replies, ["vhcleLot", "vhcleLat"], "left")
        .withColumn("outcome", outcome)
        .withColumn("addr", F.when(F.col("outcome") == PUBLISHED, district_name("documents")))
        .select(*reports.columns, "outcome", "addr")
    )
    outcomes.where(F.col("outcome") == FAILED).select(*PARKED).write.parquet(parked_path)
    publish(outcomes.where(F.col("outcome") == PUBLISHED).select(with_addr_key("element", "addr").alias("value")))
    return outcomes


def service_poll_enrichment(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """What becomes of every polled report when the geocoder answers as recorded.

    Published reports go to ``topic`` and failed ones to ``parked`` under ``work_dir``.
    """
    work = work_dir or new_run_dir(spark, "service-enrichment")
    outcomes = enrich_reports(
        polled_reports(read_table(spark, tables_dir, "feed_polls")),
        recorded_geocoder(read_table(spark, tables_dir, "geocoder_responses")),
        lambda messages: publish_files(messages, f"{work}/topic"),
        f"{work}/parked",
    )
    return outcomes.select("poll_id", "position", "data_id", "outcome", "addr")
