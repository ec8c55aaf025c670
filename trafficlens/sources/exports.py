"""CSV exports: reading a folder of report files by header name.

Export files do not agree on column order, and some lack columns. Spark's
CSV reader aligns files by position, so here every file is read as text
lines and each data line is parsed against its own file's header:

1. Lines are read with their file path and the start of their file split.
   Each line's number is its index within the split plus the line count of
   the file's earlier splits (a running sum over one small row per split),
   so numbering stays distributed however large a file is.
2. Line 0 of each file is its header; headers form a small table with one
   row per file, broadcast (the file count is checked) to that file's lines.
3. Each target column is picked from the parsed fields by its position in
   the line's header, so order and missing columns no longer matter.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from trafficlens.functions.labels import utc_text_timestamp
from trafficlens.workspace import cut_lineage

# Text columns are kept exactly as written; an empty field is null.
TEXT_COLUMNS = ["dataId", "trmnId", "vhcleTypeCd", "addr"]
# Numeric columns; empty, 'NA' and 'NaN' are missing values.
DOUBLE_COLUMNS = ["vhcleLot", "vhcleLat", "gpsUtcTime", "vhcleSped", "vhcleEvt"]
MISSING_NUMBERS = ["", "NA", "NaN"]

EXPORT_COLUMNS = [
    ("dataId", T.StringType()),
    ("trmnId", T.StringType()),
    ("vhcleLot", T.DoubleType()),
    ("vhcleLat", T.DoubleType()),
    ("gpsUtcTime", T.DoubleType()),
    ("vhcleSped", T.DoubleType()),
    ("vhcleTypeCd", T.StringType()),
    ("vhcleEvt", T.DoubleType()),
    ("addr", T.StringType()),
    ("regDt", T.TimestampType()),
]


# Records as written and read back: a quote inside a quoted field is doubled,
# and spaces are part of the text.
RECORDS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "lineSep": "\n"}
RECORDS |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}

# Most file splits, and most files, whose small tables are broadcast to the
# line scan; beyond these the joins shuffle.
BROADCAST_SPLITS = 500_000
BROADCAST_FILES = 200_000


def numbered_lines(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, int, int]:
    """Every line of the given files, with ``file_path``, ``file_name`` and its
    0-based ``line_no``; then the most fields of a header and of any line.

    A first pass counts the lines of every file split (one small row per
    split, materialised in the shared checkpoint folder); the second pass
    numbers each line from its split's offset. The split table is broadcast
    when it is provably small, so the lines themselves are never shuffled.
    """
    raw = (
        spark.read.text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("_row"),
            (F.length("value") - F.length(F.replace("value", F.lit(","))) + 1).alias("_fields"),
        )
    )
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("_row").alias("_first_row"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_fields", "_row").alias("_first_fields"),
        F.max("_fields").alias("_most_fields"),
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = cut_lineage(splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    n_splits, header_fields, most_fields = splits.agg(
        F.count("*"), F.max(F.when(F.col("_offset") == 0, F.col("_first_fields"))), F.max("_most_fields")
    ).first()
    splits = splits.select("file_path", "block_start", "_first_row", "_offset")
    if n_splits <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    joined = raw.join(splits, ["file_path", "block_start"])
    lines = joined.select(
        "file_path",
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first_row")).cast("int").alias("line_no"),
        "line",
    )
    return lines, header_fields or 1, most_fields or 1


def _parse(lines: DataFrame, keep: list[str], width: int, most_fields: int) -> DataFrame:
    """Parse each ``line`` once into an array of ``width`` text fields.

    The parse is one expression in its own projection; the array is then
    built from the parsed struct's attribute, so Catalyst does not copy the
    parser into every expression that reads a field.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    options = {"mode": "PERMISSIVE", "nullValue": "", "emptyValue": "", "escape": '"', "maxColumns": str(most_fields + 1)}
    parsed = lines.select(*keep, F.from_csv(F.col("line"), schema, options).alias("_p"))
    return parsed.select(*keep, F.array(*[F.col("_p")[f"c{i}"] for i in range(width)]).alias("fields"))


def scan_exports(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Read every CSV export under ``folder`` into one typed table of reports.

    Columns are matched by header name; a column a file lacks is null.
    Raises ``FileNotFoundError`` when the folder holds no CSV file.
    """
    listing = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(folder)
    files = listing.inputFiles()
    if not files:
        raise FileNotFoundError(f"no {pattern} file under {folder}")
    # Both passes read this list, so a file that arrives meanwhile can't shift line numbers.
    lines, width, most = numbered_lines(spark, [unquote(f) for f in files])
    headers = _parse(lines.where(F.col("line_no") == 0), ["file_path"], width, most).withColumnRenamed("fields", "header")
    data = _parse(lines.where(F.col("line_no") > 0), ["file_path", "file_name", "line_no"], width, most)
    if len(files) <= BROADCAST_FILES:
        headers = F.broadcast(headers)
    picked = data.join(headers, "file_path").select("file_name", "line_no", F.col("fields").alias("f"), "header")

    def by_name(name: str) -> F.Column:
        pos = F.array_position(F.col("header"), name).cast("int")
        return F.when(pos > 0, F.get(F.col("f"), pos - 1))

    out = []
    for name, dtype in EXPORT_COLUMNS:
        v = by_name(name)
        if dtype == T.DoubleType():
            v = F.when(~v.isin(*MISSING_NUMBERS), v.try_cast("double"))
            v = F.when(~F.isnan(v), v)
        elif dtype == T.TimestampType():
            v = utc_text_timestamp(v)
        else:
            v = F.when(v != F.lit(""), v)
        out.append(v.cast(dtype).alias(name))
    return picked.select("file_name", "line_no", *out)


#: Reports per written file. Readers take a file as a whole, since a record can span lines.
ROWS_PER_FILE = 1_000_000


def write_exports(reports: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write every report as a record of CSV files with header lines, into a new ``folder``.

    Missing values and NaN become empty fields, and ``regDt`` UTC text without fractions of a second.
    """

    def written(name: str, kind: T.DataType) -> F.Column:
        if kind == T.DoubleType():
            return F.nullif(name, F.lit(float("nan")))
        if kind == T.TimestampType():
            seconds = F.floor(F.unix_micros(name) / F.lit(1_000_000))
            return F.date_format(F.timestamp_seconds(seconds).cast("timestamp"), "yyyy-MM-dd HH:mm:ss")
        return F.col(name)

    columns = [written(name, kind).alias(name) for name, kind in EXPORT_COLUMNS]
    reports.select(*columns).write.options(**RECORDS).option("maxRecordsPerFile", str(rows_per_file)).csv(folder)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read what ``write_exports`` wrote, text with line breaks included."""
    text = T.StructType([T.StructField(name, T.StringType()) for name, _ in EXPORT_COLUMNS])
    rows = spark.read.schema(text).options(**RECORDS).option("multiLine", "true").option("enforceSchema", "false").csv(folder)

    def typed(name: str, kind: T.DataType) -> F.Column:
        return utc_text_timestamp(name) if kind == T.TimestampType() else F.col(name).cast(kind)

    return rows.select(*[typed(name, kind).alias(name) for name, kind in EXPORT_COLUMNS])
