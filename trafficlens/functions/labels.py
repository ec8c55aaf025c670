"""Display labels and clean measures for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.schemas import TYPE_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_label(code: Column | str, labels: dict[str, str] | None = None) -> Column:
    """The label of a vehicle type code, or the code itself when it has none."""
    c = _col(code)
    out = None
    for raw, label in (TYPE_LABELS if labels is None else labels).items():
        out = (F.when(c == F.lit(raw), F.lit(label)) if out is None else out.when(c == F.lit(raw), F.lit(label)))
    return c if out is None else out.otherwise(c)


def usable(x: Column | str) -> Column:
    """A measure with NaN read as missing, so averages and maxima skip it."""
    c = _col(x)
    return F.when(~F.isnan(c), c)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def epoch_ms_utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of a time given in epoch milliseconds."""
    c = _col(ms)
    day = F.floor(F.when(~F.isnan(c), c) / F.lit(86_400_000.0)).try_cast("int")
    return F.date_from_unix_date(day)


def date_bucket(day: Column | str) -> Column:
    """A date as the six digits (yyMMdd) that name an archive day folder."""
    return F.date_format(_col(day), "yyMMdd")


def utc_text_timestamp(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as a UTC time, whatever the session zone."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
