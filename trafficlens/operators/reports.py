"""The speed and district reports.

All of them are one hash aggregation with map-side partial aggregation, so a
hot key (one district, type or terminal holding a third of the rows) is
reduced inside every input task before anything is shuffled. Group keys are
exact text: a null key is no group, while '', ' x' and 'x' are three groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.labels import type_label, usable, utc_date


def _speed_aggs(speed: str = "vhcleSped") -> list:
    s = usable(speed)
    return [F.avg(s).alias("avg_speed"), F.max(s).alias("max_speed")]


def _rank_order(measure: str, key: str) -> list:
    return [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]


def speed_by_type(reports: DataFrame, code: str = "vhcleTypeCd", speed: str = "vhcleSped") -> DataFrame:
    """Mean and maximum usable speed per vehicle type code, labelled.

    NaN and null speeds are skipped; zeros and huge values count.
    """
    return (
        reports.where(F.col(code).isNotNull())
        .groupBy(code)
        .agg(*_speed_aggs(speed))
        .select(type_label(code).alias("vehicle_type"), "avg_speed", "max_speed")
    )


def avg_speed_by_type(reports: DataFrame) -> DataFrame:
    """Mean speed per vehicle type, fastest first, types without speed last."""
    return speed_by_type(reports).select("vehicle_type", "avg_speed").orderBy(*_rank_order("avg_speed", "vehicle_type"))


def max_speed_by_type(reports: DataFrame) -> DataFrame:
    """Highest speed per vehicle type, fastest first, types without speed last."""
    return speed_by_type(reports).select("vehicle_type", "max_speed").orderBy(*_rank_order("max_speed", "vehicle_type"))


def district_counts(reports: DataFrame, district: str = "addr", code: str = "vhcleTypeCd") -> DataFrame:
    """Per non-null district, the number of its rows that carry a type code.

    This is what the analysis labels its vehicle count: reports, not
    distinct vehicles, with repeated rows counted again.
    """
    return (
        reports.where(F.col(district).isNotNull())
        .groupBy(F.col(district).alias("district"))
        .agg(F.count(code).alias("report_count"))
    )


def reports_by_district(reports: DataFrame) -> DataFrame:
    """Report count per district, busiest first, ties by name."""
    return district_counts(reports).orderBy(*_rank_order("report_count", "district"))


def top_districts(reports: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` busiest districts; a tie at place ``k`` goes to the lower name.

    Planned as a top-k (TakeOrderedAndProject), never a full sort.
    """
    return district_counts(reports).orderBy(*_rank_order("report_count", "district")).limit(k)


def vehicles_by_district(reports: DataFrame) -> DataFrame:
    """Distinct terminals and all reports per district."""
    return (
        reports.where(F.col("addr").isNotNull())
        .groupBy(F.col("addr").alias("district"))
        .agg(F.count_distinct("trmnId").alias("vehicles"), F.count(F.lit(1)).alias("reports"))
    )


def terminal_sketches(reports: DataFrame, lg_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of terminals per UTC day and district.

    Sketches merge, so the table of daily sketches can be kept and extended
    one day at a time instead of rescanning the whole archive.
    """
    return (
        reports.where(F.col("addr").isNotNull())
        .groupBy(utc_date("regDt").alias("day"), F.col("addr").alias("district"))
        # Sketches pass over empty text, which is a terminal id like any other.
        .agg(F.hll_sketch_agg(F.concat(F.lit("="), "trmnId"), lg_k).alias("sketch"))
    )


def estimate_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated distinct terminals per district from daily sketches."""
    return sketches.groupBy("district").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("vehicles")
    )


def approx_vehicles_by_district(reports: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct terminals per district.

    Each group keeps a fixed-size sketch instead of its set of terminals, so
    memory stays flat however many terminals a district sees; ``lg_k`` 14
    keeps estimates well inside 5% of the exact count. The estimate is the
    union of daily sketches, so a kept sketch table serves the whole archive.
    """
    return estimate_from_sketches(terminal_sketches(reports, lg_k))


def daily_reports_by_district(reports: DataFrame) -> DataFrame:
    """Reports and distinct terminals per UTC day of regDt and district."""
    return (
        reports.where(F.col("addr").isNotNull() & F.col("regDt").isNotNull())
        .groupBy(utc_date("regDt").alias("day"), F.col("addr").alias("district"))
        .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("trmnId").alias("vehicles"))
    )


def daily_speed_by_type(reports: DataFrame) -> DataFrame:
    """Reports, mean and maximum speed per UTC day of regDt and vehicle type."""
    return (
        reports.where(F.col("regDt").isNotNull() & F.col("vhcleTypeCd").isNotNull())
        .groupBy(utc_date("regDt").alias("day"), "vhcleTypeCd")
        .agg(F.count(F.lit(1)).alias("reports"), *_speed_aggs())
        .select("day", type_label("vhcleTypeCd").alias("vehicle_type"), "reports", "avg_speed", "max_speed")
    )


def speed_by_district_type(reports: DataFrame) -> DataFrame:
    """Reports, mean and maximum speed per district and vehicle type."""
    return (
        reports.where(F.col("addr").isNotNull() & F.col("vhcleTypeCd").isNotNull())
        .groupBy(F.col("addr").alias("district"), "vhcleTypeCd")
        .agg(F.count(F.lit(1)).alias("reports"), *_speed_aggs())
        .select("district", type_label("vhcleTypeCd").alias("vehicle_type"), "reports", "avg_speed", "max_speed")
    )


def terminal_activity(reports: DataFrame) -> DataFrame:
    """Per terminal: reports, distinct ids, first and last regDt, districts, top speed."""
    return (
        reports.where(F.col("trmnId").isNotNull())
        .groupBy(F.col("trmnId").alias("terminal"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("dataId").alias("distinct_ids"),
            F.min("regDt").alias("first_seen"),
            F.max("regDt").alias("last_seen"),
            F.count_distinct("addr").alias("districts"),
            F.max(usable("vhcleSped")).alias("max_speed"),
        )
    )


# Display names of the report columns: the analysis's Korean headings
# (mean speed, maximum speed, district, number of vehicles) per column.
KOREAN_NAMES: dict[str, str] = {
    "vehicle_type": "vhcleTypeCd",
    "avg_speed": "평균 속도",
    "max_speed": "최대 속도",
    "district": "행정구",
    "report_count": "차량 대수",
}


def report_columns(report: DataFrame, language: str = "en") -> DataFrame:
    """A report with display column names: as they are ('en') or the Korean
    headings ('ko'). Values are unchanged."""
    if language == "en":
        return report
    if language != "ko":
        raise ValueError(f"unknown language {language!r}")
    return report.withColumnsRenamed({c: KOREAN_NAMES[c] for c in report.columns if c in KOREAN_NAMES})


def union_batches(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null and
    repeated rows stay (UNION ALL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
