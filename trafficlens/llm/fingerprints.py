"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its five-word shingles, each with its count. Every
shingle draws gamma-distributed values from its own hash, and the draw that
wins a slot depends on shingle and weight alone, so two texts agree in a slot
with a probability near their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones. A shingle takes part in one
slot, which its hash names, so a text is read once for all slots; a heavy one
is cut into parts, so that it fills its share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 128
#: Words per shingle.
WIDTH = 5
#: A larger weight is cut into parts of this size, which take part in slots of their own.
PART = 8

_BLANKS = r"' \t\n\r'"
_SHINGLES = f"""transform(
    sequence(0, greatest(size(words) - {WIDTH}, 0)),
    i -> xxhash64({", ".join(f"get(words, i + {k})" for k in range(WIDTH))}))"""


def _gamma(bits: str) -> str:
    """A gamma(2, 1) draw from the 64 bits of a hash: minus the log of two uniform numbers."""
    return f"({64}D * ln(2D) - ln((({bits}) & 4294967295) + 1D) - ln(shiftrightunsigned({bits}, 32) + 1D))"


def samples(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and its ``samples``: one number per filled slot, which holds slot and sample.

    A text shorter than a shingle is one shingle. A null text, or one without
    words, fills no slot and gives no row. Rows with the same key count as one
    text. Rows that are already partitioned by ``key`` aren't shuffled again.
    """
    words = F.expr(f"split(trim(BOTH {_BLANKS} FROM {text}), '[\\\\x20\\\\x09-\\\\x0D]+')")
    weights = (
        texts.where(F.col(text).isNotNull())
        .select(F.col(key).alias("key"), words.alias("words"))
        .select("key", F.explode(F.expr(_SHINGLES)).alias("id"))
        .where(F.col("id") != F.xxhash64(F.lit("")))
        .groupBy("key", "id")
        .agg(F.count("*").alias("weight"))
        .select("key", "id", "weight", F.explode(F.expr(f"sequence(0, (weight - 1) DIV {PART})")).alias("part"))
        .select(
            "key",
            F.expr("CASE WHEN part = 0 THEN id ELSE xxhash64(id, part) END").alias("id"),
            F.expr(f"least({PART}, weight - {PART} * part)").alias("weight"),
        )
    )
    draws = weights.select(
        "key",
        "id",
        F.log("weight").alias("log_weight"),
        F.expr(_gamma("xxhash64(id, 1)")).alias("r"),
        F.log(F.expr(_gamma("xxhash64(id, 2)"))).alias("log_c"),
        F.expr("(xxhash64(id, 3) & 4294967295) / 4294967296D").alias("b"),
    ).withColumn("t", F.expr("floor(log_weight / r + b)"))
    # The least rank wins a slot. Rank and sample share a number, so that its minimum gives both.
    rank = "CAST(greatest(0D, least(1D, (log_c - r * (t - b + 1) + 200D) / 400D)) * 1125899906842623D AS BIGINT)"
    winners = draws.groupBy("key", F.expr(f"shiftrightunsigned(id, 32) % {SLOTS}").alias("slot")).agg(
        F.min(F.expr(f"shiftleft({rank}, 12) | (xxhash64(id, t) & 4095)")).alias("least")
    )
    return (
        winners.groupBy("key")
        .agg(F.sort_array(F.collect_list(F.expr("CAST(slot * 4096 + (least & 4095) AS INT)"))).alias("samples"))
        .withColumnRenamed("key", key)
    )


def as_text(found: Column) -> Column:
    """A fingerprint as text: five hexadecimal digits per filled slot."""
    return F.array_join(F.transform(found, lambda s: F.lpad(F.hex(s), 5, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of slots, among those that either text fills, with equal samples; 1 for two empty texts."""
    slots = F.size(F.array_union(*(F.transform(x, lambda s: F.shiftright(s, 12)) for x in (a, b))))
    return F.when(slots == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / slots)
