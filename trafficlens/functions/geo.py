"""Geocoder replies: document access, district rules and request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.schemas import DOCUMENTS_TYPE, NO_ADDRESS, SEOUL

# Why district enrichment drops a report.
NO_DOCUMENTS = "no_documents"
ONE_DOCUMENT = "one_document"
OUTSIDE_SEOUL = "outside_seoul"

# Why left enrichment gives no full address.
NO_ADDRESS_NAME = "no_address"

DEFAULT_GEOCODER_URL = "https://geocoder.invalid/v2/coord2region.json"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def documents_or_empty(docs: Column | str) -> Column:
    """A reply's documents, with a missing reply read as an empty one."""
    return F.coalesce(_col(docs), F.array().cast(DOCUMENTS_TYPE))


def document_field(docs: Column | str, index: int, field: str) -> Column:
    """``docs[index][field]``, null when the array is shorter (no ANSI error)."""
    return F.get(_col(docs), index)[field]


def district_drop_reason(docs: Column | str, region: str = SEOUL) -> Column:
    """Null when the reply resolves to a district of ``region``, else why not.

    The reply must hold at least two documents and element 1 must name
    ``region`` exactly as its top-level region.
    """
    d = documents_or_empty(docs)
    n = F.size(d)
    in_region = F.coalesce(document_field(d, 1, "region_1depth_name") == F.lit(region), F.lit(False))
    return (
        F.when(n == 0, F.lit(NO_DOCUMENTS))
        .when(n == 1, F.lit(ONE_DOCUMENT))
        .when(~in_region, F.lit(OUTSIDE_SEOUL))
    )


def district_name(docs: Column | str, default: str = NO_ADDRESS) -> Column:
    """Element 1's district, or ``default`` when it has none; '' stays ''."""
    return F.coalesce(document_field(docs, 1, "region_2depth_name"), F.lit(default))


def resolved_district(docs: Column | str, region: str = SEOUL, default: str = NO_ADDRESS) -> Column:
    """The district enrichment would set, or null when it drops the report."""
    return F.when(district_drop_reason(docs, region).isNull(), district_name(docs, default))


def full_address(docs: Column | str, default: str = NO_ADDRESS) -> Column:
    """Element 0's full address, or ``default`` when the reply has none."""
    return F.coalesce(document_field(documents_or_empty(docs), 0, "address_name"), F.lit(default))


def address_gap_reason(docs: Column | str) -> Column:
    """Null when element 0 has an address; else 'no_documents' or 'no_address'."""
    d = documents_or_empty(docs)
    return F.when(F.size(d) == 0, F.lit(NO_DOCUMENTS)).when(
        document_field(d, 0, "address_name").isNull(), F.lit(NO_ADDRESS_NAME)
    )


def decimal_text(x: Column | str) -> Column:
    """A double as the shortest decimal text that reads back as the same value,
    always with a digit after the point (127.0 gives '127.0', never 1.27E2).

    Spark writes the shortest digits already, but switches to scientific
    notation outside [1e-3, 1e7); those are spelled out in full here.
    """
    s = _col(x).cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    frac = F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", "")
    digits = F.concat(F.regexp_extract(s, pattern, 2), frac)
    exp = F.regexp_extract(s, pattern, 4).try_cast("int")
    n = F.length(digits)
    int_len = exp + F.lit(1)
    big = F.when(
        n <= int_len, F.concat(F.rpad(digits, int_len, "0"), F.lit(".0"))
    ).otherwise(F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + F.lit(1))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    spelled = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    return F.when(F.instr(s, "E") > 0, spelled).otherwise(s)


def request_url(base: str, lon: Column | str, lat: Column | str) -> Column:
    """The geocoder request for one point: x is longitude and y latitude."""
    return F.concat(F.lit(base), F.lit("?x="), decimal_text(lon), F.lit("&y="), decimal_text(lat))
