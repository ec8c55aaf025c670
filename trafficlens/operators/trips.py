"""Vehicles' reports cut into trips: a longer silence ends one.

A vehicle's reports are taken apart into blocks of time, so that a busy one is
shared out over tasks. Blocks are cut into pieces of trips by themselves; only the
pieces, far fewer than reports, are then joined up per vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.labels import usable

GAP_MINUTES = 30
BLOCK_HOURS = 6
EARTH_KM = 6371.0


def has_fix(lon: str, lat: str) -> Column:
    """Whether a position is on Earth; (0, 0) means that the receiver had no fix."""
    x, y = F.col(lon), F.col(lat)
    return x.between(-180, 180) & y.between(-90, 90) & ~((x == 0) & (y == 0))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two points (lon, lat in degrees)."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    across, along = F.sin((lat_b - lat_a) / 2), F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    half = across * across + F.cos(lat_a) * F.cos(lat_b) * along * along
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def terminal_trips(reports: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per trip: terminal, start, end, reports, distance and top speed.

    Reports without a terminal, a time or a position on Earth are left out, and so
    is (0, 0), which means that the receiver had no fix. Reports of one time go by their position.
    """
    lon, lat = F.col("vhcleLot"), F.col("vhcleLat")
    points = reports.where(F.col("trmnId").isNotNull() & F.col("regDt").isNotNull() & has_fix("vhcleLot", "vhcleLat")).select(
        F.col("trmnId").alias("terminal"),
        F.floor(F.unix_micros("regDt") / (BLOCK_HOURS * 3_600_000_000)).alias("block"),
        F.struct(F.col("regDt").alias("at"), lon.alias("lon"), lat.alias("lat")).alias("point"),
        usable("vhcleSped").alias("speed"),
    )
    # The last point before each block, from one row per block.
    blocks = points.groupBy("terminal", "block").agg(F.max("point").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("terminal").orderBy("block"))
    blocks = blocks.select("terminal", "block", earlier.alias("earlier"))

    inside = Window.partitionBy("terminal", "block").orderBy("point")
    before = F.coalesce("inside", "earlier")
    silence = F.unix_micros("point.at") - F.unix_micros(before["at"])
    steps = (
        points.withColumn("inside", F.lag("point").over(inside))
        .join(blocks, ["terminal", "block"])
        .withColumn("starts", before.isNull() | (silence > gap_minutes * 60_000_000))
        .withColumn("km", F.when(F.col("starts"), 0.0).otherwise(distance_km(before, F.col("point"))))
    )
    pieces = (
        # Equal points are summed up together, since their order can differ from that of the lag.
        steps.withColumn("piece", F.sum(F.col("starts").cast("long")).over(inside))
        .groupBy("terminal", "block", "piece")
        .agg(
            F.min("point.at").alias("started_at"),
            F.max("point.at").alias("ended_at"),
            F.count("*").alias("reports"),
            F.sum("km").alias("distance_km"),
            F.max("speed").alias("max_speed"),
            F.bool_or("starts").alias("starts"),
        )
    )
    in_time = Window.partitionBy("terminal").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, 0)
    return (
        pieces.withColumn("trip", F.sum(F.col("starts").cast("long")).over(in_time))
        .groupBy("terminal", "trip")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reports").alias("reports"),
            F.sum("distance_km").alias("distance_km"),
            F.max("max_speed").alias("max_speed"),
        )
        .drop("trip")
    )
