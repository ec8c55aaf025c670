"""A stored table of terminal sketches: one mergeable sketch per UTC day and district.

Layout: ``<root>/day=<date>/batch=sketches/part-*.parquet``. Days are refreshed one by
one, and estimates over any range of days read the sketches alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.labels import utc_date
from trafficlens.operators.reports import terminal_sketches
from trafficlens.sources.archive import read_labelled, write_labelled

SKETCH_SCHEMA = T.StructType(
    [
        T.StructField("district", T.StringType()),
        T.StructField("sketch", T.BinaryType()),
        T.StructField("day", T.DateType()),
    ]
)


def refresh_sketches(reports: DataFrame, root: str, day: _dt.date | None = None) -> None:
    """Sketch the reports of ``day`` (or of every day) anew. Files of other days stay as they are."""
    dated = reports.where(F.col("regDt").isNotNull())
    if day is not None:
        dated = dated.where(utc_date("regDt") == F.lit(day))
    write_labelled(terminal_sketches(dated).repartition("day"), root, "sketches", ["day"])


def read_sketches(spark: SparkSession, root: str) -> DataFrame:
    return read_labelled(spark, root, SKETCH_SCHEMA)


def vehicles_over_days(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimated distinct terminals per day and district, on the day and over ``days`` days that end with it."""
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    ranges = (
        sketches.select("district", "sketch", ends.alias("day"))
        .groupBy("day", "district")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("vehicles_range"))
    )
    own = sketches.select("day", "district", F.hll_sketch_estimate("sketch").cast("double").alias("vehicles"))
    return own.join(ranges, ["day", "district"])
