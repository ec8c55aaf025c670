"""Geocoding jobs over the stored reports and the offline geocoder cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.geo import DEFAULT_GEOCODER_URL, address_gap_reason, resolved_district
from trafficlens.operators import geocode as G
from trafficlens.operators import lookup as L
from trafficlens.sources.tables import read_table


def cell_index(spark: SparkSession, tables_dir: str) -> G.CellIndex:
    """The offline geocoder's cells, keyed by grid tile."""
    return G.build_cell_index(read_table(spark, tables_dir, "region_cells"))


def reverse_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored report with its cell and the reply documents for its point."""
    reports = read_table(spark, tables_dir, "reports").select("dataId", "vhcleLot", "vhcleLat")
    return G.reverse_geocode(reports, cell_index(spark, tables_dir))


def district_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports inside Seoul with the district the geocoder gives; the rest dropped."""
    reports = read_table(spark, tables_dir, "reports").select("dataId", "vhcleLot", "vhcleLat")
    enriched = G.enrich_district(reports, cell_index(spark, tables_dir))
    return enriched.select("dataId", "cell_id", "addr")


def address_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with the full address of element 0, or the default text."""
    reports = read_table(spark, tables_dir, "reports").select("dataId", "vhcleLot", "vhcleLat")
    return G.enrich_address(reports, cell_index(spark, tables_dir)).select("dataId", "address_name")


def address_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that left enrichment gives no full address, and why."""
    reports = read_table(spark, tables_dir, "reports").select("dataId", "vhcleLot", "vhcleLat")
    located = G.locate(reports, cell_index(spark, tables_dir))
    return (
        located.select("dataId", address_gap_reason("documents").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def addr_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived districts that differ from what enrichment gives now."""
    reports = (
        read_table(spark, tables_dir, "reports")
        .select("dataId", "vhcleLot", "vhcleLat", "addr")
        .where(F.col("addr").isNotNull())
    )
    located = G.locate(reports, cell_index(spark, tables_dir))
    checked = located.select("dataId", "addr", resolved_district("documents").alias("expected"))
    return checked.where(F.col("expected").isNull() | (F.col("addr") != F.col("expected")))


def geocode_requests(spark: SparkSession, tables_dir: str, base: str = DEFAULT_GEOCODER_URL) -> DataFrame:
    """One geocoder request per distinct reported coordinate."""
    reports = read_table(spark, tables_dir, "reports").select("vhcleLot", "vhcleLat")
    return L.geocode_requests(reports, base)


# Reference SQL (DuckDB, tables as views under their names): every report
# with the cell whose half-open box holds it. Lists are 1-based in DuckDB,
# so documents[1] is element 0 and documents[2] element 1.
_LOCATED = """
SELECT r.dataId, r.vhcleLot, r.vhcleLat, r.addr, c.cell_id,
       coalesce(len(c.documents), 0) AS n_docs, c.documents AS docs
FROM reports r LEFT JOIN region_cells c
  ON r.vhcleLot >= c.min_lon AND r.vhcleLot < c.max_lon
 AND r.vhcleLat >= c.min_lat AND r.vhcleLat < c.max_lat
"""
_EXPECTED = (
    "CASE WHEN n_docs >= 2 AND docs[2].region_1depth_name = '서울특별시' "
    "THEN coalesce(docs[2].region_2depth_name, '주소 없음') END"
)

DISTRICT_ENRICHMENT_SQL = f"""
SELECT dataId, cell_id, {_EXPECTED} AS addr FROM ({_LOCATED})
WHERE n_docs >= 2 AND docs[2].region_1depth_name = '서울특별시'
"""

ADDRESS_ENRICHMENT_SQL = f"""
SELECT dataId, CASE WHEN n_docs >= 1 THEN coalesce(docs[1].address_name, '주소 없음')
                    ELSE '주소 없음' END AS address_name
FROM ({_LOCATED})
"""

ADDRESS_AUDIT_SQL = f"""
SELECT dataId, CASE WHEN n_docs = 0 THEN 'no_documents' ELSE 'no_address' END AS reason
FROM ({_LOCATED}) WHERE n_docs = 0 OR docs[1].address_name IS NULL
"""

ADDR_CONSISTENCY_AUDIT_SQL = f"""
SELECT dataId, addr, expected FROM (SELECT *, {_EXPECTED} AS expected FROM ({_LOCATED}))
WHERE addr IS NOT NULL AND (expected IS NULL OR addr <> expected)
"""

GEOCODE_REQUESTS_SQL = """
SELECT vhcleLot, vhcleLat,
       'https://geocoder.invalid/v2/coord2region.json?x=' || CAST(vhcleLot AS VARCHAR)
         || '&y=' || CAST(vhcleLat AS VARCHAR) AS url,
       count(*) AS n_reports
FROM reports WHERE vhcleLot IS NOT NULL AND vhcleLat IS NOT NULL GROUP BY vhcleLot, vhcleLat
"""
