"""The speed analysis over a folder of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlens.functions.labels import date_bucket, type_label, usable, utc_date
from trafficlens.operators import reports as R
from trafficlens.operators.serving import one_per_key
from trafficlens.schemas import REPORT_FIELDS, REPORT_SCHEMA
from trafficlens.sources.archive import read_archive, run_label, write_archive
from trafficlens.sources.exports import EXPORT_COLUMNS, read_exports, scan_exports, write_exports
from trafficlens.sources.tables import read_table
from trafficlens.workspace import cut_lineage, new_run_dir


def speed_analysis(exports: DataFrame, k: int = 8) -> DataFrame:
    """The three analysis reports as one long table (report, rank, key, value).

    'avg_speed' and 'max_speed' per labelled vehicle type, and
    'top_districts': the ``k`` districts with most reports (rows carrying a
    type code). Each report is ranked by value descending, missing values
    last, ties by key.

    Both groupings come from one scan and one shuffle: a grouping-sets
    aggregate over (type) and (district), with partial aggregation map-side.
    """
    speed = usable("vhcleSped")
    code, addr = F.col("vhcleTypeCd"), F.col("addr")
    agg = exports.groupingSets([[code], [addr]], code, addr).agg(
        F.avg(speed).alias("avg_speed"),
        F.max(speed).alias("max_speed"),
        F.count(code).alias("report_count"),
        F.grouping(addr).alias("by_type"),
    )
    label = type_label(code)

    def row(report: str, key: F.Column, value: F.Column) -> F.Column:
        return F.struct(F.lit(report).alias("report"), key.alias("key"), value.cast("double").alias("value"))

    of_type = F.array(row("avg_speed", label, F.col("avg_speed")), row("max_speed", label, F.col("max_speed")))
    of_district = F.array(row("top_districts", addr, F.col("report_count")))
    by_type = F.col("by_type") == 1
    known = agg.where(F.when(by_type, code.isNotNull()).otherwise(addr.isNotNull()))
    rows = known.select(F.inline(F.when(by_type, of_type).otherwise(of_district)))
    # Each report is aggregated to one row per type or district already, so
    # ranking within a report is a window over small groups.
    order = Window.partitionBy("report").orderBy(F.col("value").desc_nulls_last(), F.col("key").asc())
    ranked = rows.select("report", F.row_number().over(order).cast("int").alias("rank"), "key", "value")
    return ranked.where((F.col("report") != F.lit("top_districts")) | (F.col("rank") <= k))


def export_speed_analysis_of(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every CSV export under ``folder`` and produce the analysis reports."""
    return speed_analysis(scan_exports(spark, folder))


def archive_csv_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write all stored reports as CSV exports and read them back."""
    folder = folder or f"{new_run_dir(spark, 'csv-export')}/files"
    write_exports(read_table(spark, tables_dir, "reports"), folder)
    return read_exports(spark, folder)


def new_export_rows(exports: DataFrame, archive: DataFrame) -> DataFrame:
    """Lines of ``exports`` to load: one per dataId that ``archive`` doesn't hold, of the first file and line."""
    columns = [name for name, _ in EXPORT_COLUMNS]
    first = one_per_key(exports.where(F.col("dataId").isNotNull()), "dataId", ["file_name", "line_no"], columns)
    return first.join(archive.select("dataId").where(F.col("dataId").isNotNull()), "dataId", "left_anti")


def load_exports(spark: SparkSession, folder: str, archive_root: str, results: str) -> DataFrame:
    """Load the CSV exports in ``folder`` into the archive and return the archive.

    Lines without a dataId are written to ``<results>/rejects`` with file name and line
    number. The analysis tables over the whole archive, under the analysis's
    Korean headings, go to ``<results>/speed_by_type`` and ``<results>/top_districts``.
    Loading the same files again adds nothing. Fails when there is no CSV file.
    """
    exports = cut_lineage(scan_exports(spark, folder))
    exports.where(F.col("dataId").isNull()).write.parquet(f"{results}/rejects")
    new = new_export_rows(exports, read_archive(spark, archive_root))
    # Columns that exports lack are null in the archive.
    layout = spark.createDataFrame([], REPORT_SCHEMA)
    rows = R.union_batches(layout, new).withColumn("dt", date_bucket(utc_date("regDt")))
    write_archive(cut_lineage(rows), archive_root, run_label("exports"))
    archive = read_archive(spark, archive_root)
    tables = {"speed_by_type": R.speed_by_type(archive), "top_districts": R.top_districts(archive)}
    for name, table in tables.items():
        R.report_columns(table, "ko").write.parquet(f"{results}/{name}")
    return archive.select(*REPORT_FIELDS, "dt")
