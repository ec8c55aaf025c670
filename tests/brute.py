"""Plain-Python versions of the message rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json

from trafficlens.schemas import REPORT_SCHEMA

INT_FIELDS = {f.name for f in REPORT_SCHEMA.fields if f.dataType.simpleString() == "int"}
DOUBLE_FIELDS = {f.name for f in REPORT_SCHEMA.fields if f.dataType.simpleString() == "double"}
TS_FIELDS = {"regDt"}
FIELDS = REPORT_SCHEMA.fieldNames()


def _fit(name, v):
    """(fits, value) for one JSON value of report field ``name``."""
    if v is None:
        return True, None
    if name in INT_FIELDS:
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return True, v
        return False, None
    if name in DOUBLE_FIELDS:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return True, float(v)
        return False, None
    if name in TS_FIELDS:
        if isinstance(v, str):
            try:
                return True, dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return False, None
        return False, None
    if isinstance(v, bool):
        return True, "true" if v else "false"
    if isinstance(v, (int, float)):
        return True, str(v)
    if isinstance(v, str):
        return True, v
    return True, json.dumps(v, separators=(",", ":"))


def decode(value: bytes | None) -> tuple[dict, bool, str | None]:
    """(fields, corrupt, reject reason) of one message value."""
    empty = {f: None for f in FIELDS}
    if value is None or len(value) == 0:
        return empty, False, "not_json"
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return empty, True, "not_json"
    if not isinstance(obj, dict):
        return empty, True, "not_object"
    out, corrupt = {}, False
    for f in FIELDS:
        ok, v = _fit(f, obj.get(f))
        out[f] = v
        corrupt |= not ok
    if corrupt:
        return out, True, "bad_field"
    if out["dataId"] is None:
        return out, False, "no_data_id"
    return out, False, None
