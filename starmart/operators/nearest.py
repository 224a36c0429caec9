"""The nearest of many places on a sphere for each of many points, without comparing all pairs.

Positions are points of the unit sphere in space, where neither the poles nor the 180th meridian are
special.  Space is cut into cubes, each into smaller ones, and a table for each size lists the cubes that
hold places, with one of their places.  The search goes down these tables for all points together: the
listed places bound the distance to the nearest one from above, and a cube that lies farther off is
dropped with all that is in it.  What is left at the end are the few places next to each point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

#: Each size of cube is this many times smaller than the one before; the smallest is about 3 km wide.
SHRINK = 4
DEPTH = 6
#: Down to this depth the cubes are few enough to broadcast, however many places there are: the sphere meets
#: about 19 / w**2 cubes of width w, here at most 20,000.
_BROADCAST_DEPTH = 3
#: Distances closer than this (in millionths of a km) count as equal.
_DIGITS = 6
_AXES = ("x", "y", "z")


def _width(depth: int) -> float:
    return 2.0 / SHRINK**depth


def position(latitude: Column, longitude: Column) -> Column:
    """The point of the unit sphere at a latitude and longitude in degrees; NULL outside their ranges."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    valid = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.when(
        valid, F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    )


def _cube(at: str, depth: int) -> Column:
    """Name of the cube of a depth that a position lies in."""
    if depth == 0:
        return F.lit("")
    return F.concat_ws(",", *(F.floor((F.col(f"{at}.{a}") + 1) / _width(depth)).cast("string") for a in _AXES))


def _square(parts: list[Column]) -> Column:
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def _gap(point: str, at: str, depth: int) -> Column:
    """Squared straight distance of a point from the cube that holds a position."""
    width, parts = _width(depth), []
    for a in _AXES:
        low = F.floor((F.col(f"{at}.{a}") + 1) / width) * width - 1
        parts.append(F.greatest(low - F.col(f"{point}.{a}"), F.col(f"{point}.{a}") - low - width, F.lit(0.0)))
    return _square(parts)


def _straight(point: str, at: str) -> Column:
    return _square([F.col(f"{point}.{a}") - F.col(f"{at}.{a}") for a in _AXES])


def nearest_place(points: DataFrame, places: DataFrame, key: str, label: list[str]) -> DataFrame:
    """`key`, the `label` columns of the nearest place, and `distance_km`, for each point with a position.

    Both tables carry a `position`; `key` is unique.  Places without a position are left out.  Of equally
    near places the one with the smallest label wins.  Points without a position, and all points if there
    are no places, get no row.
    """
    # Places at one position compete by their labels only, so one of them is enough.
    spots = (
        places.where("position IS NOT NULL")
        .groupBy("position")
        .agg(F.min(F.struct(*label)).alias("label"))
        .select(F.col("position").alias("at"), "label")
    )
    found = points.where("position IS NOT NULL").select(key, F.col("position").alias("p"), F.lit("").alias("cube"))
    of_point = Window.partitionBy(key)
    for depth in range(1, DEPTH + 1):
        cubes = spots.groupBy(_cube("at", depth - 1).alias("cube"), _cube("at", depth).alias("inner")).agg(F.min("at").alias("at"))
        if depth <= _BROADCAST_DEPTH:
            cubes = F.broadcast(cubes)
        found = (
            found.join(cubes, "cube")
            .withColumn("bound", F.min(_straight("p", "at")).over(of_point))
            .where(_gap("p", "at", depth) <= F.col("bound") + 1e-12)
            .select(key, "p", F.col("inner").alias("cube"))
        )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(_straight("p", "at")) / 2))
    last = found.join(spots.withColumn("cube", _cube("at", DEPTH)), "cube").withColumn("km", distance)
    best = last.groupBy(key).agg(F.min(F.struct(F.round("km", _DIGITS).alias("r"), "label", "km")).alias("best"))
    return best.select(key, "best.label.*", F.col("best.km").alias("distance_km"))
