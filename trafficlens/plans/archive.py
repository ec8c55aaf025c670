"""Jobs over the position archive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.labels import utc_date
from trafficlens.schemas import REPORT_FIELDS
from trafficlens.sources.archive import read_archive


def archive_range_scan(
    spark: SparkSession,
    archive_root: str,
    first_day: _dt.date | str = "2024-08-01",
    last_day: _dt.date | str = "2024-08-07",
) -> DataFrame:
    """The archived reports of an inclusive range of regDt days, 21 fields unchanged.

    The archive must be laid out by regDt's UTC day. Its folders narrow down what
    is read; the reports' own dates decide, with the full year.
    """
    day = utc_date("regDt")
    found = read_archive(spark, archive_root, first_day, last_day).select(*REPORT_FIELDS)
    return found.where((day >= F.lit(str(first_day)).cast("date")) & (day <= F.lit(str(last_day)).cast("date")))
