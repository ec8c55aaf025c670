"""Speed and district reports over the stored position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import reports as R
from trafficlens.operators import places, trips
from trafficlens.plans.exports import speed_analysis
from trafficlens.sources.sketches import read_sketches, refresh_sketches, vehicles_over_days
from trafficlens.sources.tables import read_table
from trafficlens.workspace import new_run_dir


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reports")


def avg_speed_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reported speed per vehicle type, fastest first."""
    return R.avg_speed_by_type(_reports(spark, tables_dir))


def max_speed_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest reported speed per vehicle type, fastest first."""
    return R.max_speed_by_type(_reports(spark, tables_dir))


def reports_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per district, busiest first."""
    return R.reports_by_district(_reports(spark, tables_dir))


def top_districts(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` districts with most reports."""
    return R.top_districts(_reports(spark, tables_dir), k)


def vehicles_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terminals and reports per district."""
    return R.vehicles_by_district(_reports(spark, tables_dir))


def approx_vehicles_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terminals per district, one small sketch per district."""
    return R.approx_vehicles_by_district(_reports(spark, tables_dir))


def daily_reports_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and terminals per day and district."""
    return R.daily_reports_by_district(_reports(spark, tables_dir))


def daily_speed_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, mean and maximum speed per day and vehicle type."""
    return R.daily_speed_by_type(_reports(spark, tables_dir))


def speed_by_district_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, mean and maximum speed per district and vehicle type."""
    return R.speed_by_district_type(_reports(spark, tables_dir))


def archive_speed_analysis(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """The analysis's three reports (mean and maximum speed per vehicle type,
    the ``k`` busiest districts) computed from the stored reports rather than
    from CSV exports, as one long table: report, rank, key, value."""
    return speed_analysis(_reports(spark, tables_dir), k)


def terminal_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal: volume, first and last sighting, districts and top speed."""
    return R.terminal_activity(_reports(spark, tables_dir))


def standstill_places(spark: SparkSession, tables_dir: str, factor: float = places.BUSY_FACTOR) -> DataFrame:
    """The places where vehicles stand still most: stops, depots and jams."""
    return places.standstill_places(_reports(spark, tables_dir), factor)


def vehicle_encounters(
    spark: SparkSession, tables_dir: str, distance_m: float = places.DISTANCE_M, gap_seconds: float = places.GAP_SECONDS
) -> DataFrame:
    """Pairs of vehicles that came close enough to exchange messages directly."""
    return places.vehicle_encounters(_reports(spark, tables_dir), distance_m, gap_seconds)


def terminal_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's trips with their length and top speed."""
    return trips.terminal_trips(_reports(spark, tables_dir))


def district_terminal_sketches(spark: SparkSession, tables_dir: str, root: str | None = None, days: int = 7) -> DataFrame:
    """Estimated vehicles per day and district, on the day and over the last ``days`` days, from stored sketches."""
    root = root or new_run_dir(spark, "terminal-sketches")
    refresh_sketches(_reports(spark, tables_dir), root)
    return vehicles_over_days(read_sketches(spark, root), days)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# reports return. Speeds that are NaN count as missing.
_SPEED = "CASE WHEN isnan(vhcleSped) THEN NULL ELSE vhcleSped END"
_LABEL = "CASE vhcleTypeCd WHEN '9217' THEN '기타' WHEN '9228' THEN '버스' ELSE vhcleTypeCd END"
_UTC_DAY = "CAST(timezone('UTC', regDt) AS DATE)"

AVG_SPEED_BY_TYPE_SQL = f"""
SELECT {_LABEL} AS vehicle_type, avg({_SPEED}) AS avg_speed
FROM reports WHERE vhcleTypeCd IS NOT NULL
GROUP BY vhcleTypeCd ORDER BY avg_speed DESC NULLS LAST, vehicle_type
"""

MAX_SPEED_BY_TYPE_SQL = f"""
SELECT {_LABEL} AS vehicle_type, max({_SPEED}) AS max_speed
FROM reports WHERE vhcleTypeCd IS NOT NULL
GROUP BY vhcleTypeCd ORDER BY max_speed DESC NULLS LAST, vehicle_type
"""

REPORTS_BY_DISTRICT_SQL = """
SELECT addr AS district, count(vhcleTypeCd) AS report_count
FROM reports WHERE addr IS NOT NULL
GROUP BY addr ORDER BY report_count DESC, district
"""

TOP_DISTRICTS_SQL = REPORTS_BY_DISTRICT_SQL + " LIMIT 8"

VEHICLES_BY_DISTRICT_SQL = """
SELECT addr AS district, count(DISTINCT trmnId) AS vehicles, count(*) AS reports
FROM reports WHERE addr IS NOT NULL GROUP BY addr
"""

DAILY_REPORTS_BY_DISTRICT_SQL = f"""
SELECT {_UTC_DAY} AS day, addr AS district, count(*) AS reports, count(DISTINCT trmnId) AS vehicles
FROM reports WHERE addr IS NOT NULL AND regDt IS NOT NULL GROUP BY 1, 2
"""

DAILY_SPEED_BY_TYPE_SQL = f"""
SELECT {_UTC_DAY} AS day, {_LABEL} AS vehicle_type, count(*) AS reports,
       avg({_SPEED}) AS avg_speed, max({_SPEED}) AS max_speed
FROM reports WHERE regDt IS NOT NULL AND vhcleTypeCd IS NOT NULL
GROUP BY {_UTC_DAY}, vhcleTypeCd
"""

SPEED_BY_DISTRICT_TYPE_SQL = f"""
SELECT addr AS district, {_LABEL} AS vehicle_type, count(*) AS reports,
       avg({_SPEED}) AS avg_speed, max({_SPEED}) AS max_speed
FROM reports WHERE addr IS NOT NULL AND vhcleTypeCd IS NOT NULL
GROUP BY addr, vhcleTypeCd
"""

TERMINAL_ACTIVITY_SQL = f"""
SELECT trmnId AS terminal, count(*) AS reports, count(DISTINCT dataId) AS distinct_ids,
       min(regDt) AS first_seen, max(regDt) AS last_seen, count(DISTINCT addr) AS districts,
       max({_SPEED}) AS max_speed
FROM reports WHERE trmnId IS NOT NULL GROUP BY trmnId
"""

ARCHIVE_SPEED_ANALYSIS_SQL = f"""
WITH by_type AS (
  SELECT {_LABEL} AS key, avg({_SPEED}) AS avg_speed, max({_SPEED}) AS max_speed
  FROM reports WHERE vhcleTypeCd IS NOT NULL GROUP BY vhcleTypeCd
), by_district AS (
  SELECT addr AS key, CAST(count(vhcleTypeCd) AS DOUBLE) AS value
  FROM reports WHERE addr IS NOT NULL GROUP BY addr
), reports_long AS (
  SELECT 'avg_speed' AS report, key, avg_speed AS value FROM by_type
  UNION ALL SELECT 'max_speed', key, max_speed FROM by_type
  UNION ALL SELECT 'top_districts', key, value FROM by_district
)
SELECT report, CAST(rank AS INTEGER) AS rank, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY report ORDER BY value DESC NULLS LAST, key) AS rank
  FROM reports_long
) WHERE report <> 'top_districts' OR rank <= 8
"""
