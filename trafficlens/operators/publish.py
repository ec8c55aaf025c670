"""Building outgoing topic messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_addr_key(element: str, addr: str) -> Column:
    """The JSON object text ``element`` with an ``addr`` key appended.

    The original text is kept byte for byte, so every key and value the feed
    sent (nulls and unknown keys included) reaches the topic unchanged.
    """
    e = F.col(element)
    pair = F.regexp_extract(F.to_json(F.struct(F.col(addr).alias("addr")), {"ignoreNullFields": "false"}), r"^\{(.*)\}$", 1)
    body = F.regexp_replace(e, r"\}\s*$", "")
    empty = F.regexp_like(e, F.lit(r"^\s*\{\s*\}\s*$"))
    return F.when(empty, F.concat(F.lit("{"), pair, F.lit("}"))).otherwise(F.concat(body, F.lit(","), pair, F.lit("}")))
