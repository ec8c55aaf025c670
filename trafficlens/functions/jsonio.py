"""JSON in and out of the topic and the feed.

Decoding is permissive, as the consumer's ``from_json`` is: a field whose
value does not fit its type becomes null and marks the record corrupt, while
the other fields are kept. On top of that, every message gets one verdict so
that rejects can be routed instead of silently stored as all-null rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.schemas import REPORT_SCHEMA

CORRUPT_FIELD = "_corrupt_record"

# Reasons a message cannot become a stored report, in the order they are tested.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"
NO_DATA_ID = "no_data_id"
REJECT_REASONS = [NOT_JSON, NOT_OBJECT, BAD_FIELD, NO_DATA_ID]

# Feed poll verdicts.
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
NOT_ARRAY = "not_array"
OK = "ok"

# Spark's JSON reader takes more than JSON allows unless told not to.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Text without a zone (regDt as 'yyyy-MM-dd HH:mm:ss') is read as UTC.
DECODE_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "mode": "PERMISSIVE",
    "timeZone": "UTC",
    **STRICT_JSON,
}
# What JSON allows around values.
JSON_BLANKS = " \t\n\r"
ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Binary message value as text (Kafka values are UTF-8 bytes)."""
    return _col(value).cast("string")


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def _first_character(text: Column) -> Column:
    return F.substring(F.ltrim(text, F.lit(JSON_BLANKS)), 1, 1)


def json_shape(text: Column | str) -> Column:
    """What a JSON text is at the top level: 'empty', 'invalid', 'object', 'array' or 'scalar'.

    Spark's JSON reader ignores what follows a value, so the text is read as
    the only element of an array and as the first one of two. Both arrays have
    the expected length only if the text is one whole value.
    """
    t = _col(text)
    head = _first_character(t)

    def elements(end: str) -> Column:
        framed = F.concat(F.lit("["), t, F.lit(end))
        return F.size(F.from_json(framed, T.ArrayType(T.StringType()), STRICT_JSON))

    valid = F.coalesce((elements("]") == 1) & (elements(",0]") == 2), F.lit(False))
    return (
        F.when(t.isNull() | (F.length(t) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(t), F.lit("invalid"))
        .when(~valid, F.lit("invalid"))
        .when(head == F.lit("{"), F.lit("object"))
        .when(head == F.lit("["), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


def json_entries(text: Column | str) -> Column:
    """The top-level keys of a valid JSON object and their values' types, as an array of (key, json_type).

    A type is 'string', 'number', 'boolean', 'null', 'object' or 'array'. A key
    given twice occurs twice, in the order of the text.
    """
    # Spark reads values of any type as text. To tell strings from the rest, a blank is put
    # behind every quote: it starts each key and string, and means nothing between them.
    # Quotes and backslashes inside strings are first written as code points.
    escaped = F.replace(F.replace(_col(text), F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    marked = F.replace(escaped, F.lit('"'), F.lit('" '))
    entries = F.map_entries(F.from_json(marked, T.MapType(T.StringType(), T.StringType()), STRICT_JSON))

    def kind(value: Column) -> Column:
        head = F.substring(value, 1, 1)
        return (
            F.when(value.isNull(), "null")
            .when(head == " ", "string")
            .when(head == "{", "object")
            .when(head == "[", "array")
            .when(head.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    return F.transform(entries, lambda e: F.struct(F.substr(e["key"], F.lit(2)).alias("key"), kind(e["value"]).alias("json_type")))


def with_decoded(
    df: DataFrame,
    text: str,
    schema: T.StructType = REPORT_SCHEMA,
    keep: list[str] | None = None,
) -> DataFrame:
    """``keep`` columns, the fields of ``schema`` parsed from JSON text column
    ``text``, ``corrupt`` and ``_shape`` (see ``json_shape``).

    Fields are matched by exact key name; unknown keys are ignored and missing
    keys are null. A bare number for a string field gives its text, and a
    value that does not fit its field's type makes that field null and the
    record corrupt. Broken JSON and non-objects give all fields null and
    ``corrupt`` true; an empty value gives all fields null and ``corrupt``
    false.

    The text is parsed once per row, whatever is read from it. A generator of one
    row does that, since filters on the fields stay behind it; they would go ahead of
    a plain projection and parse the text again for each field that they name.
    """
    keep = list(df.columns) if keep is None else keep
    parsed = F.from_json(F.col(text), _with_corrupt(schema), DECODE_OPTIONS)
    decoded = F.struct(parsed.alias("_parsed"), json_shape(text).alias("_shape"))
    shaped = df.select(*keep, F.inline_outer(F.array(decoded)))
    whole_object = F.col("_shape") == F.lit("object")
    corrupt = (
        F.when(F.col("_shape") == F.lit("empty"), F.lit(False))
        .when(whole_object, F.col("_parsed")[CORRUPT_FIELD].isNotNull())
        .otherwise(F.lit(True))
    )
    return shaped.select(
        *keep,
        *[F.when(whole_object, F.col("_parsed")[f.name]).alias(f.name) for f in schema.fields],
        corrupt.alias("corrupt"),
        "_shape",
    )


def reason_from(shape: Column | str, corrupt: Column | str, data_id: Column | str) -> Column:
    """First reason a decoded message cannot be stored, or null when it can."""
    sh = _col(shape)
    return (
        F.when(sh.isin("empty", "invalid"), F.lit(NOT_JSON))
        .when(sh != F.lit("object"), F.lit(NOT_OBJECT))
        .when(_col(corrupt), F.lit(BAD_FIELD))
        .when(_col(data_id).isNull(), F.lit(NO_DATA_ID))
    )


def encode_report(cols: list[str]) -> Column:
    """One JSON object holding the report fields ``cols``, nulls written out, as UTF-8 bytes.

    NaN is written as null, since JSON has no such number.
    """
    doubles = {field.name for field in REPORT_SCHEMA if isinstance(field.dataType, T.DoubleType)}
    fields = [F.nullif(c, F.lit(float("nan"))).alias(c) if c in doubles else F.col(c) for c in cols]
    return F.to_json(F.struct(*fields), ENCODE_OPTIONS).cast("binary")


def payload_status(http_status: Column | str, payload: Column | str) -> Column:
    """Verdict on one feed poll: 'http_error', 'malformed', 'not_array' or 'ok'."""
    p = _col(payload)
    shape = json_shape(p)
    array_len = F.json_array_length(p)
    return (
        F.when(_col(http_status) != F.lit(200), F.lit(HTTP_ERROR))
        .when(shape.isin("empty", "invalid"), F.lit(MALFORMED))
        .when(array_len.isNull(), F.lit(NOT_ARRAY))
        .otherwise(F.lit(OK))
    )


def payload_elements(payload: Column | str) -> Column:
    """The elements of a JSON array payload, each as its own JSON text."""
    return F.from_json(_col(payload), T.ArrayType(T.StringType()), STRICT_JSON)


def json_string_field(text: Column | str, key: str) -> Column:
    """``key`` of a JSON object when its value is a JSON string, else null."""
    v = F.try_variant_get(F.try_parse_json(_col(text)), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))
