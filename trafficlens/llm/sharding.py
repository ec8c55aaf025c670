"""Sharding by extendible hashing: shards split bit by bit until each fits its byte limit.

Every row has a 64-bit address. A shard is a prefix of addresses; only a shard
that holds too many bytes is split, on its next bit. Sizes are added up for
eight bits at a time, and only rows of shards that are still too large are
looked at again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.workspace import cut_lineage

SHARD_BYTES = 64 << 20
#: Bits that one pass over the sizes can split by.
STEP = 8


def address(keys: list[str], spread: list[str]) -> Column:
    """32 bits from the keys, which keep rows of a key together, then 32 from ``spread``, which part them."""
    low = F.xxhash64(*spread, F.lit(2)) if spread else F.xxhash64(*keys, F.lit(2))
    return F.shiftleft(F.xxhash64(*keys, F.lit(1)), 32).bitwiseOR(low.bitwiseAND(F.lit(0xFFFFFFFF)))


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("address", 64 - bits) if bits else F.lit(0).cast("long")


def directory(sized: DataFrame, limit: int) -> DataFrame:
    """Shards (depth, prefix, shard_bytes) that cover all rows of ``sized`` (address, n_bytes).

    A shard stays over the limit only if all of its rows have one address.
    """
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    root = sized.sparkSession.createDataFrame([(0, 0, total)], "depth int, prefix long, shard_bytes long")
    if total <= limit:
        return root
    shards, large, depth = [], root, 0
    while depth < 64:
        parent, end = _prefix(depth), depth + STEP
        cells = (
            sized.join(large.select(F.col("prefix").alias("parent")), parent == F.col("parent"), "left_semi")
            .groupBy(_prefix(end).alias("cell"))
            .agg(F.sum("n_bytes").alias("n_bytes"))
        )
        levels = cut_lineage(
            cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(depth + 1), F.lit(end))).alias("depth"))
            .groupBy("depth", F.expr(f"shiftrightunsigned(cell, {end} - depth)").alias("prefix"))
            .agg(F.sum("n_bytes").alias("shard_bytes"))
        )
        split = levels.where(F.col("shard_bytes") > limit)
        whole = levels.where(F.col("shard_bytes") <= limit) if end < 64 else levels.where(
            (F.col("shard_bytes") <= limit) | (F.col("depth") == 64)
        )
        parents = split.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        below = whole.withColumn("parent", F.shiftright("prefix", 1)).join(parents, ["depth", "parent"], "left_semi")
        shards += [whole.where(F.col("depth") == depth + 1), below.drop("parent")]
        large, depth = split.where(F.col("depth") == end), end
        if large.isEmpty():
            break
    return cut_lineage(reduce(DataFrame.unionByName, (s.select("depth", "prefix", "shard_bytes") for s in shards)))


def assign_shards(
    docs: DataFrame, keys: list[str], spread: list[str] | None = None, limit: int = SHARD_BYTES
) -> DataFrame:
    """The shard of every document: doc_id, n_bytes, shard, depth and shard_bytes.

    ``shard`` names the address bits that its rows share. Rows with equal
    ``keys`` share a shard as long as they fit; a key with more bytes than
    ``limit`` is split by the columns in ``spread``. Only rows that agree in
    all of these columns can't be parted: repeated rows, or one document that
    is over the limit by itself. Null keys count as equal, a null text has no
    bytes, and no documents give no rows.
    """
    sized = cut_lineage(
        docs.select(
            "doc_id",
            address(keys, spread or []).alias("address"),
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        )
    )
    shards = directory(sized, limit)
    depths = sorted(r["depth"] for r in shards.select("depth").distinct().collect())
    places = F.array(*(F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths))
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    return (
        sized.select("doc_id", "n_bytes", F.inline(places))
        .join(shards, ["depth", "prefix"])
        .select("doc_id", "n_bytes", bits.alias("shard"), "depth", "shard_bytes")
    )
