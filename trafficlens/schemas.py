"""Record layouts and the fixed values the jobs depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of one position report, in the order the consumer decodes them.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dataId", T.StringType()),
        T.StructField("trsmDy", T.IntegerType()),
        T.StructField("trmnId", T.StringType()),
        T.StructField("trsmUtcTime", T.DoubleType()),
        T.StructField("trsmYear", T.StringType()),
        T.StructField("trsmMt", T.StringType()),
        T.StructField("trsmTm", T.StringType()),
        T.StructField("trsmMs", T.StringType()),
        T.StructField("vhcleLot", T.DoubleType()),  # longitude
        T.StructField("vhcleLat", T.DoubleType()),  # latitude
        T.StructField("vhcleEvt", T.DoubleType()),  # elevation
        T.StructField("trmnTypeCd", T.StringType()),
        T.StructField("gpsUtcTime", T.DoubleType()),
        T.StructField("vhcleDrc", T.DoubleType()),
        T.StructField("vhcleSped", T.DoubleType()),
        T.StructField("trnsmStatCd", T.StringType()),
        T.StructField("lcdtRevisnStatCd", T.StringType()),
        T.StructField("vhcleTypeCd", T.StringType()),
        T.StructField("rgtrId", T.StringType()),
        T.StructField("regDt", T.TimestampType()),
        T.StructField("addr", T.StringType()),
    ]
)

REPORT_FIELDS: list[str] = REPORT_SCHEMA.fieldNames()

# The feed sends every field except the district, which enrichment adds.
FEED_FIELDS: list[str] = [f for f in REPORT_FIELDS if f != "addr"]
FEED_SCHEMA = T.StructType([REPORT_SCHEMA[f] for f in FEED_FIELDS])

# One geocoder reply: element 0 carries the full address, element 1 the
# province (region_1depth_name) and the district (region_2depth_name).
DOCUMENT_TYPE = T.StructType(
    [
        T.StructField("address_name", T.StringType()),
        T.StructField("region_1depth_name", T.StringType()),
        T.StructField("region_2depth_name", T.StringType()),
    ]
)
DOCUMENTS_TYPE = T.ArrayType(DOCUMENT_TYPE)

# Report field -> serving table column, in the table's column order.
SERVING_COLUMNS: list[tuple[str, str]] = [
    ("dataId", "data_id"),
    ("trmnId", "trmncd"),
    ("vhcleLot", "detclot"),
    ("vhcleLat", "detclat"),
    ("gpsUtcTime", "gpsutctime"),
    ("vhcleSped", "vhclesped"),
    ("vhcleTypeCd", "vhcletypecd"),
    ("addr", "addr"),
]

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("data_id", T.StringType()),
        T.StructField("trmncd", T.StringType()),
        T.StructField("detclot", T.DoubleType()),
        T.StructField("detclat", T.DoubleType()),
        T.StructField("gpsutctime", T.LongType()),
        T.StructField("vhclesped", T.IntegerType()),
        T.StructField("vhcletypecd", T.StringType()),
        T.StructField("addr", T.StringType()),
    ]
)

# Character limits of the serving table's VARCHAR columns.
SERVING_LENGTHS: dict[str, int] = {"data_id": 255, "trmncd": 50, "vhcletypecd": 4, "addr": 30}

SERVING_TABLE = "car_info_table"
TOPIC = "car_info"

# Top-level region name that marks a point inside Seoul.
SEOUL = "서울특별시"
# Text used when the geocoder gives no address or district ("no address").
NO_ADDRESS = "주소 없음"
# Vehicle type codes with a display label: 9217 is "other", 9228 is "bus".
TYPE_LABELS: dict[str, str] = {"9217": "기타", "9228": "버스"}

# Feed jobs: polled every 15 minutes and geocoded, or polled daily and sent as is.
ENRICHED_JOB = "enriched_15m"
RAW_JOB = "raw_daily"

# Kafka's record layout as Spark's Kafka source presents it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
