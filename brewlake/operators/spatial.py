"""Distance joins on the sphere without all-pairs comparisons.

Points are turned into unit vectors and bucketed into cubic cells of side
``c`` (in unit-sphere coordinates). Two points whose straight-line (chord)
distance is at most ``c`` differ by at most ``c`` in every coordinate, so
they fall into neighbouring cells: a probe only needs the 27 cells around
its own, or 14 of them when every unordered pair is wanted once. This holds
uniformly over the sphere, with no special case at the poles or the date line.
The probe side is replicated to those cells and joined to the build side on the
cell key; the candidate set grows with the number of
truly close points, not with the square of the data.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.geo import EARTH_RADIUS_KM, haversine_km

_OFFSETS = [list(o) for o in product((-1, 0, 1), repeat=3)]
# A cell and one of every two opposite neighbours: enough for unordered pairs.
_HALF_OFFSETS = [o for o in _OFFSETS if o >= [0, 0, 0]]
# What lies within half a cell of a point is in eight cells, of which the first
# holds the point moved down by half a cell.
_CORNERS = [list(o) for o in product((0, 1), repeat=3)]


def chord_for_km(km: float) -> float:
    """Unit-sphere chord length of a great-circle distance in km."""
    return 2.0 * math.sin(min(math.pi / 2, km / (2.0 * EARTH_RADIUS_KM)))


def chord_of_km(km: Column) -> Column:
    return F.lit(2.0) * F.sin(km / F.lit(2.0 * EARTH_RADIUS_KM))


def with_unit_vector(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Adds ``__x, __y, __z``: the point as a unit vector."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return df.withColumns(
        {"__x": F.cos(phi) * F.cos(lmb), "__y": F.cos(phi) * F.sin(lmb), "__z": F.sin(phi)}
    )


def with_cell(df: DataFrame, size: float, down: float = 0.0) -> DataFrame:
    """Adds ``__cx, __cy, __cz``: the cell at cell size ``size`` of the point
    moved ``down`` in every coordinate."""
    return df.withColumns({f"__c{a}": F.floor((F.col(f"__{a}") - F.lit(down)) / F.lit(size)).cast("long") for a in "xyz"})


def with_neighbour_cells(df: DataFrame, size: float, offsets: list[list[int]], down: float = 0.0) -> DataFrame:
    """One row per cell at ``offsets`` from the point's own in ``__cx, __cy,
    __cz``; ``__home`` marks its own."""
    offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])
    base = with_cell(df, size, down)
    return (
        base.withColumn("__off", F.explode(offsets))
        .withColumn("__home", F.col("__off") == F.array(F.lit(0), F.lit(0), F.lit(0)))
        .withColumns({f"__c{a}": F.col(f"__c{a}") + F.col("__off")[i] for i, a in enumerate("xyz")})
        .drop("__off")
    )


def candidate_pairs(
    probe: DataFrame, build: DataFrame, size: float, offsets: list[list[int]] = _OFFSETS, down: float = 0.0
) -> DataFrame:
    """All (probe, build) pairs whose cells lie at ``offsets`` (default: are
    neighbours) at ``size``, with their great-circle distance ``distance_km``
    and whether they share a cell (``same_cell``); the offsets count from the cell
    of the probe moved ``down``. Both inputs carry ``id``,
    ``latitude``, ``longitude`` and the unit vector."""
    p = with_neighbour_cells(probe, size, offsets, down).select(
        F.col("id").alias("probe_id"),
        F.col("latitude").alias("__plat"),
        F.col("longitude").alias("__plon"),
        F.col("__home").alias("same_cell"),
        "__cx",
        "__cy",
        "__cz",
    )
    b = with_cell(build, size).select(
        F.col("id").alias("other_id"),
        F.col("latitude").alias("__blat"),
        F.col("longitude").alias("__blon"),
        "__cx",
        "__cy",
        "__cz",
    )
    pairs = p.join(b, ["__cx", "__cy", "__cz"])
    return pairs.select(
        "probe_id",
        "other_id",
        "same_cell",
        haversine_km(F.col("__plat"), F.col("__plon"), F.col("__blat"), F.col("__blon")).alias("distance_km"),
    )


def pairs_within(points: DataFrame, km: float) -> DataFrame:
    """Unordered pairs of points within ``km`` of each other (``left_id``
    smaller by code point). The cell size is the chord of ``km`` plus a
    small margin, so no qualifying pair is missed."""
    pts = with_unit_vector(points)
    size = chord_for_km(km) * (1 + 1e-6) + 1e-12
    cand = candidate_pairs(pts, pts, size, _HALF_OFFSETS)
    # Two points in different cells meet once, in one cell twice.
    once = ~F.col("same_cell") | (F.col("probe_id") < F.col("other_id"))
    return cand.where(once & (F.col("distance_km") <= F.lit(km))).select(
        F.least("probe_id", "other_id").alias("left_id"),
        F.greatest("probe_id", "other_id").alias("right_id"),
        "distance_km",
    )


def nearest_neighbours(points: DataFrame, start_km: float = 0.001, growth: float = 8.0, tie: float = 1e-9):
    """For each point, the nearest other point (``nearest_id``,
    ``distance_km``); ties within relative ``tie`` go to the smallest id.
    Points with no other point get NULLs.

    Points sharing exact coordinates are resolved first by aggregation
    (distance 0, the smallest other id), so a crowded location never
    produces all its pairs. The rest search cells that grow by ``growth``
    per round starting from ``start_km``; a point is settled in the first
    round whose reach, half a cell, exceeds the chord to its best candidate,
    because every closer point must then lie in the cells searched. Candidates
    out of reach are dropped where they are found. Starting from
    cells of about a metre keeps a dense cluster of distinct points from
    comparing all its members at once: they settle in early rounds, while
    the few points still unsettled at a coarse round are far apart from each
    other. Each round works only on unsettled points and its result is
    checkpointed.
    """
    # Every round re-reads the points, so their lineage is cut once here.
    pts = points.select("id", "latitude", "longitude").checkpoint()
    loc = ["latitude", "longitude"]
    # Co-located points: nearest is the smallest other id at the same spot.
    per_loc = pts.groupBy(*loc).agg(
        F.count(F.lit(1)).alias("__n"), F.min("id").alias("__min1"), F.max("id").alias("__max")
    )
    second = (
        pts.join(per_loc.where("__n >= 2").select(*loc, "__min1"), loc)
        .where(F.col("id") != F.col("__min1"))
        .groupBy(*loc)
        .agg(F.min("id").alias("__min2"))
    )
    crowded = pts.join(per_loc.where("__n >= 2"), loc).join(second, loc)
    settled = [
        crowded.select(
            "id",
            F.when(F.col("id") == F.col("__min1"), F.col("__min2")).otherwise(F.col("__min1")).alias("nearest_id"),
            F.lit(0.0).alias("distance_km"),
        )
    ]
    # One build row per distinct location, carrying the smallest id there.
    per_loc = per_loc.checkpoint()
    build = with_unit_vector(per_loc.select(F.col("__min1").alias("id"), *loc))
    pending = with_unit_vector(pts.join(per_loc.where("__n = 1").select(*loc), loc).select("id", *loc))
    size = chord_for_km(start_km)
    while True:
        final = size >= 2.0
        cand = candidate_pairs(pending, build, 2 * size, _CORNERS, size).where(F.col("probe_id") != F.col("other_id"))
        if not final:
            cand = cand.where(chord_of_km(F.col("distance_km")) <= F.lit(size * (1 + 1e-7)))
        least = F.min("distance_km").over(Window.partitionBy("probe_id"))
        near = (
            cand.withColumn("__d", least)
            .where(F.col("distance_km") <= F.col("__d") * F.lit(1 + tie))
            .groupBy("probe_id")
            .agg(F.min("other_id").alias("nearest_id"), F.min("__d").alias("distance_km"))
        )
        if not final:
            near = near.where(chord_of_km(F.col("distance_km")) * F.lit(1 + 1e-8) <= F.lit(size))
        near = near.select(F.col("probe_id").alias("id"), "nearest_id", "distance_km").checkpoint()
        settled.append(near)
        if final:
            break
        pending = pending.join(near.select("id"), "id", "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            break
        size = min(size * growth, 2.0)
    found = settled[0]
    for s in settled[1:]:
        found = found.unionByName(s)
    return pts.select("id").join(found, "id", "left")
