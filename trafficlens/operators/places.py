"""Where vehicles stand still, and which of them meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.components import connected_components
from trafficlens.operators.trips import EARTH_KM, distance_km, has_fix
from trafficlens.workspace import cut_lineage

#: Squares a degree is cut into; a power of two, so that their borders are exact.
SQUARES_PER_DEGREE = 1024
BUSY_FACTOR = 1.5

DISTANCE_M = 1000.0
GAP_SECONDS = 60
#: Side of a search cell in distances (and gaps). Larger ones copy fewer rows and compare more.
CELL_SPAN = 4

#: A square's id is x * ROW + (y - SOUTH), so that ids sort by x, then y.
_ROW = 1 << 20
_SOUTH = -90 * SQUARES_PER_DEGREE


def standstill_places(reports: DataFrame, factor: float = BUSY_FACTOR) -> DataFrame:
    """Areas of any shape in which more vehicles stand still than elsewhere, one row each.

    The map is cut into squares. Those with at least ``factor`` times the mean number
    of standing reports are busy, and busy squares that touch, corners included, are one
    place. It is named by its westernmost square, the southernmost of these. Reports
    without a position on Earth are left out; repeated ones count again, and one
    without a terminal counts as a report but not as a vehicle.
    """
    # Far fewer rows than reports, however long one vehicle stands at a depot.
    visits = cut_lineage(
        reports.where((F.col("vhcleSped") == 0) & has_fix("vhcleLot", "vhcleLat"))
        .select(
            F.floor(F.col("vhcleLot") * SQUARES_PER_DEGREE).alias("x"),
            F.floor(F.col("vhcleLat") * SQUARES_PER_DEGREE).alias("y"),
            "trmnId",
        )
        .groupBy((F.col("x") * _ROW + (F.col("y") - _SOUTH)).alias("square"), "x", "y", "trmnId")
        .agg(F.count("*").alias("reports"))
    )
    squares = visits.groupBy("square", "x", "y").agg(F.sum("reports").alias("reports"))
    total, count = squares.agg(F.sum("reports"), F.count("*")).first()
    busy = cut_lineage(squares.where(F.col("reports") * F.lit(count) >= F.lit(factor * (total or 0))).select("square", "x", "y"))

    # Each pair of neighbours is found from the one with the lower id.
    steps = F.array(*[F.lit(step) for step in (1, _ROW - 1, _ROW, _ROW + 1)])
    links = busy.select(F.col("square").alias("a"), F.explode(F.transform(steps, lambda s: F.col("square") + s)).alias("square"))
    roots = connected_components(links.join(busy.select("square"), "square").select("a", F.col("square").alias("b")))
    placed = busy.join(roots.withColumnRenamed("id", "square"), "square", "left").withColumn("place", F.coalesce("root", "square"))

    extent = placed.groupBy("place").agg(
        F.min(F.struct("x", "y")).alias("first"),
        F.count("*").alias("squares"),
        F.max("x").alias("last_x"),
        F.min("y").alias("first_y"),
        F.max("y").alias("last_y"),
    )
    # One row per place and vehicle first: a place can hold most of the reports.
    seen = visits.join(placed.select("square", "place"), "square").groupBy("place", "trmnId").agg(F.sum("reports").alias("reports"))
    seen = seen.groupBy("place").agg(F.sum("reports").alias("reports"), F.count("trmnId").alias("vehicles"))
    return extent.join(seen, "place").select(
        "first.x",
        "first.y",
        "squares",
        "reports",
        "vehicles",
        (F.col("first.x") / SQUARES_PER_DEGREE).alias("west"),
        ((F.col("last_x") + 1) / SQUARES_PER_DEGREE).alias("east"),
        (F.col("first_y") / SQUARES_PER_DEGREE).alias("south"),
        ((F.col("last_y") + 1) / SQUARES_PER_DEGREE).alias("north"),
    )


def vehicle_encounters(reports: DataFrame, distance_m: float = DISTANCE_M, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Pairs of vehicles that were at most ``distance_m`` apart within ``gap_seconds``, one row each.

    Reports without a terminal, a time or a position on Earth are left out, and
    repeated ones count once.

    Points are compared within cells of space and time. The cells of space are cubes
    through the globe, which are as wide at the poles and the date line as anywhere. A
    point is put into every cell within half its reach, so two points of a contact share
    at least one. Both sides of the comparison are then the same rows, shuffled once.
    """
    points = (
        reports.where(F.col("trmnId").isNotNull() & F.col("regDt").isNotNull() & has_fix("vhcleLot", "vhcleLat"))
        .select("trmnId", "regDt", F.col("vhcleLot").alias("lon"), F.col("vhcleLat").alias("lat"))
        .distinct()
    )
    lon, lat = F.radians("lon"), F.radians("lat")
    radius = EARTH_KM * 1000
    # A hair more than asked for, so that rounding loses no pair; the exact test follows.
    reach = {"i": distance_m + 0.01, "j": distance_m + 0.01, "k": distance_m + 0.01, "t": gap_seconds + 0.01}
    cells = points.select(
        F.col("trmnId").alias("terminal"),
        F.col("regDt").alias("time"),
        "lon",
        "lat",
        (radius * F.cos(lat) * F.cos(lon)).alias("i"),
        (radius * F.cos(lat) * F.sin(lon)).alias("j"),
        (radius * F.sin(lat)).alias("k"),
        (F.unix_micros("regDt") / 1e6).alias("t"),
        F.lit(0).alias("later"),
    )

    def cell(axis: str, offset: float) -> Column:
        return F.floor((F.col(axis) + offset) / (CELL_SPAN * reach[axis]))

    # A point is in one or two cells per axis; ``later`` has a bit for each axis on which this is the second.
    for bit, (axis, far) in enumerate(reach.items()):
        spread = F.posexplode(F.sequence(cell(axis, -far / 2), cell(axis, far / 2))).alias("nth", axis)
        cells = cells.select(*[name for name in cells.columns if name != axis], spread)
        cells = cells.withColumn("later", F.col("later") + F.col("nth") * 2**bit).drop("nth")
    # Two points can share several cells. The first counts, which is on no axis the second of both.
    first_shared = F.col("a.later").bitwiseAND(F.col("b.later")) == 0
    apart = F.abs(F.unix_micros("a.time") - F.unix_micros("b.time"))
    contacts = (
        cells.alias("a")
        .join(cells.alias("b"), list(reach))
        .where((F.col("a.terminal") < F.col("b.terminal")) & (apart <= F.lit(gap_seconds * 1_000_000)) & first_shared)
        .withColumn("metres", 1000 * distance_km(F.struct("a.lon", "a.lat"), F.struct("b.lon", "b.lat")))
        .where(F.col("metres") <= distance_m)
    )
    return contacts.groupBy(F.col("a.terminal").alias("terminal_a"), F.col("b.terminal").alias("terminal_b")).agg(
        F.count("*").alias("contacts"),
        F.min(F.least("a.time", "b.time")).alias("first_at"),
        F.max(F.greatest("a.time", "b.time")).alias("last_at"),
        F.min("metres").alias("nearest_m"),
    )
