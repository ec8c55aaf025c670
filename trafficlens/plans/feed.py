"""Jobs over the landed feed polls: landing, health, overlap, enrichment and
the two publishing jobs, plus the replay that rebuilds archive rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.geo import district_drop_reason, district_name, full_address
from trafficlens.functions.jsonio import MALFORMED, NOT_ARRAY, OK
from trafficlens.functions.labels import date_bucket, utc_date
from trafficlens.operators import geocode as G
from trafficlens.operators.publish import with_addr_key
from trafficlens.plans.geocoding import cell_index
from trafficlens.schemas import ENRICHED_JOB, FEED_FIELDS, NO_ADDRESS, RAW_JOB, REPORT_FIELDS
from trafficlens.sources import feed as S
from trafficlens.sources.archive import read_labelled, run_label, write_labelled
from trafficlens.sources.tables import read_table
from trafficlens.sources.topic import publish_files
from trafficlens.workspace import cut_lineage, new_run_dir


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_polls")


def land_feed_polls(polls: DataFrame, landing_path: str, label: str) -> DataFrame:
    """Store every poll raw and unchanged with its verdict, partitioned by
    UTC day of the poll, and return the landed table. Landing the same
    ``label`` again replaces what it landed before."""
    landed = S.land_polls(polls).withColumn("day", utc_date("polled_at"))
    write_labelled(landed, landing_path, label, ["day"])
    return read_labelled(polls.sparkSession, landing_path, landed.schema)


def feed_poll_landing(spark: SparkSession, tables_dir: str, landing_path: str | None = None) -> DataFrame:
    """Every poll landed raw with its verdict; failed polls kept for audit."""
    path = landing_path or new_run_dir(spark, "feed-landing")
    landed = land_feed_polls(_polls(spark, tables_dir), path, run_label("polls"))
    return landed.select(
        "poll_id", "job", "polled_at", "http_status", "status", F.col("n_elements").cast("int").alias("n_elements")
    )


def payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report element of every good poll, its JSON kept whole."""
    return S.poll_elements(_polls(spark, tables_dir)).select("poll_id", "position", "data_id", "element")


def poll_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily poll outcomes per job."""
    landed = S.land_polls(_polls(spark, tables_dir))
    st = F.col("status")
    return landed.groupBy("job", utc_date("polled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("http_status") != F.lit(200)).alias("http_failures"),
        F.count_if(st.isin(MALFORMED, NOT_ARRAY)).alias("bad_payloads"),
        F.count_if((st == F.lit(OK)) & (F.col("n_elements") == F.lit(0))).alias("empty_payloads"),
        F.coalesce(F.sum(F.when(st == F.lit(OK), F.col("n_elements"))), F.lit(0)).cast("bigint").alias("reports"),
    )


def poll_overlap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ids that more than one poll returned."""
    elements = S.poll_elements(_polls(spark, tables_dir), keep=["poll_id", "polled_at"])
    return (
        elements.where(F.col("data_id").isNotNull())
        .groupBy("data_id")
        .agg(
            F.count_distinct("poll_id").alias("n_polls"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
        .where(F.col("n_polls") >= 2)
    )


def feed_unique_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report id: the latest sighting, and how often it was seen.

    The pick is a max over (polled_at, poll_id, -position), a decomposable
    aggregate, so an id seen in a third of all polls is reduced map-side.
    """
    elements = S.poll_elements(_polls(spark, tables_dir), keep=["poll_id", "polled_at"])
    best = F.max(F.struct("polled_at", "poll_id", (-F.col("position")).alias("neg_pos")))
    return (
        elements.where(F.col("data_id").isNotNull())
        .groupBy("data_id")
        .agg(best.alias("b"), F.count_distinct("poll_id").alias("n_polls"), F.count(F.lit(1)).alias("n_rows"))
        .select(
            "data_id",
            F.col("b.poll_id").alias("poll_id"),
            (-F.col("b.neg_pos")).cast("int").alias("position"),
            "n_polls",
            "n_rows",
        )
    )


def decoded_elements(polls: DataFrame, keep: list[str]) -> DataFrame:
    return S.decode_elements(S.poll_elements(polls, keep=keep))


def enriched_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of good enriched polls, located, with their drop reason."""
    polls = _polls(spark, tables_dir).where(F.col("job") == F.lit(ENRICHED_JOB))
    elements = decoded_elements(polls, ["poll_id", "polled_at"])
    located = G.locate(elements, cell_index(spark, tables_dir))
    return located.withColumn("reason", district_drop_reason("documents"))


def unresolved_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed reports that district enrichment drops, with the reason."""
    return (
        enriched_outcomes(spark, tables_dir)
        .where(F.col("reason").isNotNull())
        .select("poll_id", "position", "data_id", "reason")
    )


def enrichment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per good enriched poll: received, kept, and dropped by reason.

    Polls with an empty array are kept through ``posexplode_outer``, so the
    summary needs no join back to the poll list.
    """
    polls = S.poll_arrays(_polls(spark, tables_dir).where(F.col("job") == F.lit(ENRICHED_JOB)), ["poll_id"])
    elements = polls.select("poll_id", F.posexplode_outer("elements").alias("position", "element"))
    decoded = S.decode_elements(elements)
    located = G.locate(decoded, cell_index(spark, tables_dir))
    reason = district_drop_reason("documents")
    present = F.col("position").isNotNull()
    return (
        located.withColumn("reason", reason)
        .groupBy("poll_id")
        .agg(
            F.count("position").alias("n_in"),
            F.count_if(present & F.col("reason").isNull()).alias("n_kept"),
            F.count_if(present & (F.col("reason") == F.lit("no_documents"))).alias("n_no_documents"),
            F.count_if(present & (F.col("reason") == F.lit("one_document"))).alias("n_one_document"),
            F.count_if(present & (F.col("reason") == F.lit("outside_seoul"))).alias("n_outside_seoul"),
        )
    )


def standalone_address_lookup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every report of every good poll with its full address (or the default).

    ``address_lookup_totals`` gives the total and the number lacking an
    address; the rows with ``missing`` true are their positions.
    """
    elements = decoded_elements(_polls(spark, tables_dir), ["poll_id"])
    located = G.locate(elements, cell_index(spark, tables_dir))
    address = full_address("documents")
    lookup = located.select(
        "poll_id",
        "position",
        "data_id",
        address.alias("address_name"),
        (address == F.lit(NO_ADDRESS)).alias("missing"),
    )
    rows, _ = lookup_with_totals(lookup, work_dir or new_run_dir(spark, "address-lookup"))
    return rows


def lookup_with_totals(lookup: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """The lookup and its one-row summary, written as ``lookup`` and ``totals``
    under ``work_dir`` and read back."""
    read = lookup.sparkSession.read
    lookup.write.parquet(f"{work_dir}/lookup")
    rows = read.schema(lookup.schema).parquet(f"{work_dir}/lookup")
    totals = address_lookup_totals(rows)
    totals.write.parquet(f"{work_dir}/totals")
    return rows, read.schema(totals.schema).parquet(f"{work_dir}/totals")


def address_lookup_totals(lookup: DataFrame) -> DataFrame:
    """Total rows and rows without an address, as one summary row."""
    return lookup.agg(F.count(F.lit(1)).alias("total"), F.count_if("missing").alias("missing"))


def enriched_messages(polls: DataFrame, index: G.CellIndex) -> DataFrame:
    """Messages the 15-minute job publishes: elements of good enriched polls
    that resolve to a Seoul district, each as its JSON plus ``addr``."""
    enriched = polls.where(F.col("job") == F.lit(ENRICHED_JOB))
    elements = decoded_elements(enriched, ["poll_id"])
    located = G.locate(elements, index)
    reason = district_drop_reason("documents")
    kept = located.where(reason.isNull()).withColumn("addr", district_name("documents"))
    return kept.select("poll_id", "position", "data_id", "addr", with_addr_key("element", "addr").alias("value"))


def run_enriched_poll(poll: DataFrame, index: G.CellIndex, publish: Callable[[DataFrame], None]) -> DataFrame:
    """One run of the 15-minute job: fail unless the poll is good, publish one
    message per kept report, and return what was published.

    The messages are materialised first, so the publish and the returned
    rows are the same rows even if a task is retried.
    """
    messages = cut_lineage(enriched_messages(S.require_good_polls(poll), index))
    publish(messages)
    return messages


def enriched_poll_publish(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish what the 15-minute job sends for every good enriched poll.

    A failed poll publishes nothing; each good poll's reports are published
    as keyless messages to a topic folder (the same records Kafka would
    receive through ``publish_kafka``), and the published rows are returned.
    """
    path = topic_path or new_run_dir(spark, "topic-enriched")
    messages = cut_lineage(enriched_messages(_polls(spark, tables_dir), cell_index(spark, tables_dir)))
    publish_files(messages, path)
    return messages


def daily_messages(polls: DataFrame) -> DataFrame:
    """Messages the daily job publishes: every element of good daily polls, unchanged."""
    daily = polls.where(F.col("job") == F.lit(RAW_JOB))
    return S.poll_elements(daily).select("poll_id", "position", "data_id", F.col("element").alias("value"))


def run_daily_poll(poll: DataFrame, publish: Callable[[DataFrame], None]) -> DataFrame:
    """One run of the daily job: fail unless the poll is good, then publish
    every report unchanged and return what was published."""
    messages = cut_lineage(daily_messages(S.require_good_polls(poll)))
    publish(messages)
    return messages


def daily_poll_publish(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish what the daily job sends for every good daily poll."""
    path = topic_path or new_run_dir(spark, "topic-daily")
    messages = cut_lineage(daily_messages(_polls(spark, tables_dir)))
    publish_files(messages, path)
    return messages


def replay_rows(polls: DataFrame, index: G.CellIndex) -> DataFrame:
    """Archive rows the two publishing jobs would have delivered for ``polls``."""
    decoded = decoded_elements(polls, ["poll_id", "polled_at", "job"])
    located = G.locate(decoded, index)
    reason = district_drop_reason("documents")
    is_raw = F.col("job") == F.lit(RAW_JOB)
    kept = located.where(is_raw | ((F.col("job") == F.lit(ENRICHED_JOB)) & reason.isNull()))
    addr = F.when(is_raw, F.lit(None).cast("string")).otherwise(district_name("documents"))
    return kept.select(
        "poll_id", "position", *FEED_FIELDS, addr.alias("addr"), date_bucket(utc_date("polled_at")).alias("dt")
    )


def poll_replay_to_archive(spark: SparkSession, tables_dir: str, archive_root: str | None = None, label: str | None = None) -> DataFrame:
    """Append replayed rows to the archive under dt = yyMMdd of the poll day,
    then read them back. A replay with the ``label`` of an earlier one
    replaces that one's rows; what else is in the archive stays."""
    root, label = archive_root or new_run_dir(spark, "replay-archive"), label or run_label("replay")
    rows = replay_rows(_polls(spark, tables_dir), cell_index(spark, tables_dir))
    write_labelled(rows, root, label, ["dt"])
    return read_labelled(spark, root, rows.schema, label).select("poll_id", "position", *REPORT_FIELDS)


# Reference SQL (DuckDB, tables as views under their names).
_VERDICT = """
SELECT *,
  CASE WHEN http_status <> 200 THEN 'http_error'
       WHEN payload IS NULL OR NOT json_valid(payload) THEN 'malformed'
       WHEN json_type(payload) <> 'ARRAY' THEN 'not_array'
       ELSE 'ok' END AS status
FROM feed_polls
"""

FEED_POLL_LANDING_SQL = f"""
SELECT poll_id, job, polled_at, http_status, status,
       CASE WHEN status = 'ok' THEN CAST(json_array_length(payload) AS INTEGER) END AS n_elements
FROM ({_VERDICT})
"""

POLL_HEALTH_SQL = f"""
SELECT job, CAST(timezone('UTC', polled_at) AS DATE) AS day, count(*) AS polls,
       count(*) FILTER (WHERE http_status <> 200) AS http_failures,
       count(*) FILTER (WHERE status IN ('malformed', 'not_array')) AS bad_payloads,
       count(*) FILTER (WHERE n_elements = 0) AS empty_payloads,
       CAST(coalesce(sum(n_elements), 0) AS BIGINT) AS reports
FROM ({FEED_POLL_LANDING_SQL}) GROUP BY 1, 2
"""

# One row per element of every good poll, with its dataId when that is a
# JSON string and its coordinates when they are JSON numbers.
_ELEMENTS = f"""
SELECT poll_id, job, polled_at, position, e,
       CASE WHEN json_type(e, '$.dataId') = 'VARCHAR' THEN json_extract_string(e, '$.dataId') END AS data_id,
       CASE WHEN json_type(e, '$.vhcleLot') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(e, '$.vhcleLot') AS DOUBLE) END AS lon,
       CASE WHEN json_type(e, '$.vhcleLat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(e, '$.vhcleLat') AS DOUBLE) END AS lat
FROM (
  SELECT poll_id, job, polled_at, position, json_extract(payload, '$[' || position || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS position
        FROM ({_VERDICT}) WHERE status = 'ok')
)
"""

POLL_OVERLAP_AUDIT_SQL = f"""
SELECT data_id, count(DISTINCT poll_id) AS n_polls, count(*) AS n_rows,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM ({_ELEMENTS}) WHERE data_id IS NOT NULL GROUP BY data_id HAVING count(DISTINCT poll_id) >= 2
"""

FEED_UNIQUE_REPORTS_SQL = f"""
SELECT data_id,
       arg_max(poll_id, (polled_at, poll_id, -position)) AS poll_id,
       CAST(arg_max(position, (polled_at, poll_id, -position)) AS INTEGER) AS position,
       count(DISTINCT poll_id) AS n_polls, count(*) AS n_rows
FROM ({_ELEMENTS}) WHERE data_id IS NOT NULL GROUP BY data_id
"""

_LOCATED_ELEMENTS = f"""
SELECT x.*, coalesce(len(c.documents), 0) AS n_docs, c.documents AS docs
FROM ({_ELEMENTS}) x LEFT JOIN region_cells c
  ON x.lon >= c.min_lon AND x.lon < c.max_lon AND x.lat >= c.min_lat AND x.lat < c.max_lat
"""
_DROP_REASON = """
CASE WHEN n_docs = 0 THEN 'no_documents' WHEN n_docs = 1 THEN 'one_document'
     WHEN docs[2].region_1depth_name IS DISTINCT FROM '서울특별시' THEN 'outside_seoul' END
"""

UNRESOLVED_POSITIONS_SQL = f"""
SELECT poll_id, CAST(position AS INTEGER) AS position, data_id, {_DROP_REASON} AS reason
FROM ({_LOCATED_ELEMENTS}) WHERE job = 'enriched_15m' AND {_DROP_REASON} IS NOT NULL
"""

ENRICHMENT_SUMMARY_SQL = f"""
SELECT p.poll_id, count(x.position) AS n_in,
       count(x.position) FILTER (WHERE x.reason IS NULL) AS n_kept,
       count(*) FILTER (WHERE x.reason = 'no_documents') AS n_no_documents,
       count(*) FILTER (WHERE x.reason = 'one_document') AS n_one_document,
       count(*) FILTER (WHERE x.reason = 'outside_seoul') AS n_outside_seoul
FROM ({_VERDICT}) p
LEFT JOIN (SELECT poll_id, position, {_DROP_REASON} AS reason FROM ({_LOCATED_ELEMENTS})) x
  ON p.poll_id = x.poll_id
WHERE p.status = 'ok' AND p.job = 'enriched_15m'
GROUP BY p.poll_id
"""

STANDALONE_ADDRESS_LOOKUP_SQL = f"""
SELECT poll_id, CAST(position AS INTEGER) AS position, data_id, address_name,
       address_name = '주소 없음' AS missing
FROM (SELECT *, CASE WHEN n_docs >= 1 THEN coalesce(docs[1].address_name, '주소 없음')
                     ELSE '주소 없음' END AS address_name
      FROM ({_LOCATED_ELEMENTS}))
"""
