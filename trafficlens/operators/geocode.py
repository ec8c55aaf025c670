"""Offline reverse geocoding: a point-in-box lookup join against grid cells.

Each geocoder cell is a half-open box (``min <= x < max``) with the reply the
service would give for any point inside it. A pure range join would plan as
a nested loop, so both sides get an equi-key instead: each cell is filed
under the few tiles that it touches in a grid of its own size, one row per
tile holds its candidate cells, each point computes the tile that it falls
in, and the exact box test runs only against that tile's candidates. A small
cell table is broadcast; a larger one takes the same equi-join with a shuffle,
where adaptive execution splits hot tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.geo import (
    district_drop_reason,
    district_name,
    documents_or_empty,
    full_address,
)
from trafficlens.schemas import DOCUMENTS_TYPE, NO_ADDRESS, SEOUL

# Most cells whose tiles are sent to every executor; beyond this the join shuffles.
BROADCAST_CELLS = 50_000
BOUNDS = ["min_lon", "max_lon", "min_lat", "max_lat"]


@dataclass
class CellIndex:
    """Geocoder cells keyed by grid tile, ready to join against points."""

    tiles: DataFrame
    levels: list[int]
    broadcast: bool


def _tile(value: Column, level: Column) -> Column:
    """Which tile of side 2 ** ``level`` degrees a coordinate is in."""
    return F.floor(value / F.pow(F.lit(2.0), level))


def build_cell_index(cells: DataFrame, broadcast_cells: int = BROADCAST_CELLS) -> CellIndex:
    """File ``cells`` (cell_id, min/max lon/lat, documents) under grid tiles.

    Each cell goes to the grid whose tiles are just as large as the cell or
    larger, so it touches four tiles at most, whatever its size. Raises when
    a bound is not a finite number.
    """
    finite = F.lit(True)
    for b in BOUNDS:
        finite = finite & F.col(b).isNotNull() & ~F.isnan(b) & (F.abs(F.col(b)) < F.lit(float("inf")))
    bad, n_cells = cells.agg(F.count_if(~finite), F.count(F.lit(1))).first()
    if bad:
        raise ValueError(f"{bad} geocoder cells have bounds that are not finite numbers")
    size = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    placed = cells.where("min_lon < max_lon AND min_lat < max_lat").withColumn("level", F.ceil(F.log2(size)).cast("int"))
    levels = sorted(r.level for r in placed.select("level").distinct().collect())
    level = F.col("level")
    tiles = (
        placed.withColumn("documents", F.col("documents").cast(DOCUMENTS_TYPE))
        .withColumn("tile_x", F.explode(F.sequence(_tile(F.col("min_lon"), level), _tile(F.col("max_lon"), level))))
        .withColumn("tile_y", F.explode(F.sequence(_tile(F.col("min_lat"), level), _tile(F.col("max_lat"), level))))
        .groupBy("level", "tile_x", "tile_y")
        .agg(F.sort_array(F.collect_list(F.struct("cell_id", *BOUNDS, "documents"))).alias("candidates"))
    )
    return CellIndex(tiles, levels, n_cells <= broadcast_cells)


def locate(
    points: DataFrame,
    index: CellIndex,
    lon: str = "vhcleLot",
    lat: str = "vhcleLat",
) -> DataFrame:
    """Left-join each point to the cell whose box holds it.

    Adds ``cell_id`` (null when no box holds the point or a coordinate is
    null) and ``documents`` (the cell's reply, an empty array when there is
    none). There is one join per cell size that occurs, as powers of two. A
    tile is one row, so every input row gives exactly one output row; if boxes
    ever overlap, the lowest cell id wins.
    """
    px, py = F.col(lon), F.col(lat)
    both = px.isNotNull() & py.isNotNull()
    none = F.array().cast(index.tiles.schema["candidates"].dataType)
    found = points.withColumn("_found", none)
    for level in index.levels:
        tiles = index.tiles.where(F.col("level") == level).select(
            F.col("tile_x").alias("_cx"), F.col("tile_y").alias("_cy"), F.col("candidates").alias("_cands")
        )
        if index.broadcast:
            tiles = F.broadcast(tiles)
        keyed = found.withColumns({"_tx": F.when(both, _tile(px, F.lit(level))), "_ty": F.when(both, _tile(py, F.lit(level)))})
        joined = keyed.join(tiles, (F.col("_tx") == F.col("_cx")) & (F.col("_ty") == F.col("_cy")), "left")
        holding = F.filter(
            F.coalesce("_cands", none),
            lambda c: (c["min_lon"] <= px) & (px < c["max_lon"]) & (c["min_lat"] <= py) & (py < c["max_lat"]),
        )
        found = joined.select(*points.columns, F.concat("_found", F.slice(holding, 1, 1)).alias("_found"))
    hit = F.get(F.array_sort("_found", lambda a, b: F.when(a["cell_id"] < b["cell_id"], -1).otherwise(1)), F.lit(0))
    if len(index.levels) < 2:
        hit = F.get("_found", F.lit(0))
    return found.select(
        *points.columns,
        hit["cell_id"].alias("cell_id"),
        documents_or_empty(hit["documents"]).alias("documents"),
    )


def reverse_geocode(points: DataFrame, index: CellIndex, lon: str = "vhcleLot", lat: str = "vhcleLat") -> DataFrame:
    """Every point with its cell and reply documents; row count is preserved."""
    return locate(points, index, lon, lat)


def with_district_outcome(geocoded: DataFrame, region: str = SEOUL, default: str = NO_ADDRESS) -> DataFrame:
    """Add ``drop_reason`` (null when kept) and ``district`` (null when dropped)."""
    reason = district_drop_reason("documents", region)
    return geocoded.withColumns(
        {"drop_reason": reason, "district": F.when(reason.isNull(), district_name("documents", default))}
    )


def enrich_district(
    points: DataFrame,
    index: CellIndex,
    region: str = SEOUL,
    default: str = NO_ADDRESS,
    lon: str = "vhcleLot",
    lat: str = "vhcleLat",
) -> DataFrame:
    """Inner enrichment: keep points that resolve to a district of ``region``
    and set ``addr`` to it (``default`` when the reply names none)."""
    located = with_district_outcome(locate(points, index, lon, lat), region, default)
    kept = located.where(F.col("drop_reason").isNull())
    cols = [c for c in points.columns if c != "addr"]
    return kept.select(*cols, "cell_id", F.col("district").alias("addr"))


def enrich_address(
    points: DataFrame,
    index: CellIndex,
    default: str = NO_ADDRESS,
    lon: str = "vhcleLot",
    lat: str = "vhcleLat",
) -> DataFrame:
    """Left enrichment: every point gets element 0's full address, or ``default``."""
    located = locate(points, index, lon, lat)
    return located.withColumn("address_name", full_address("documents", default))
