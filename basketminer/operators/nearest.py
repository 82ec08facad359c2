"""The nearest points that have something in common, by great-circle distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketminer.session import materialize

EARTH_KM = 6371.0
#: Width of the first grid's cells, as a share of the earth's radius, and how much wider each next grid is.
FIRST_WIDTH = 2e-5
WIDENING = 6
_AXES = ("x", "y", "z")


def valid_position(latitude: Column, longitude: Column) -> Column:
    """Whether both are numbers within -90 to 90 and -180 to 180 degrees."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def nearest_alike(points: DataFrame, tags: DataFrame, n: int = 5) -> DataFrame:
    """For every point, the ``n`` nearest others that share a tag: ``(id, rank, other, distance_km)``.

    ``points`` has id, latitude and longitude in degrees, one row for each id; ``tags`` has id and tag. Points
    without a valid position or a tag are left out. Equal distances go by id. However far the others are, they are listed.

    Points lie on a sphere in space, cut into cubes: whatever is nearer than a cube's width lies in the same or a
    neighbouring cube, also across the poles and the 180th meridian. Points that find ``n`` others within that
    distance are done; the rest, in sparse areas, go on to wider cubes. Where many points share one
    position, only the first few by id can be among anyone's nearest, so only those are met.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    at = points.toDF("id", "latitude", "longitude").where(valid_position(F.col("latitude"), F.col("longitude")))
    at = at.select("id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    space = (F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat"))
    placed = at.withColumns(dict(zip(_AXES, space, strict=True))).join(tags.toDF("id", "tag").dropna().distinct(), "id")
    left = placed = materialize(placed)
    first = F.row_number().over(Window.partitionBy("tag", "lat", "lon").orderBy("id"))
    others = materialize(placed.withColumn("place", first).where(F.col("place") <= n + 1).drop("place"))

    found, width = [], FIRST_WIDTH
    while True:
        cell = {f"c{a}": F.floor(F.col(a) / width) for a in _AXES}
        around = reduce(lambda df, c: df.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1))), cell, left.withColumns(cell))
        a, b = around.alias("a"), others.withColumns(cell).alias("b")
        across = F.pow(F.sin((F.col("a.lat") - F.col("b.lat")) / 2), 2) + F.cos("a.lat") * F.cos("b.lat") * F.pow(
            F.sin((F.col("a.lon") - F.col("b.lon")) / 2), 2
        )
        met = a.join(b, ["tag", *cell]).where("a.id <> b.id")
        met = met.select("a.id", F.col("b.id").alias("other"), F.sqrt(F.least(F.lit(1.0), across)).alias("half")).distinct()
        everywhere = width > 2
        if not everywhere:
            met = met.where(2 * F.col("half") <= width * (1 - 1e-9))
        met = met.withColumn("distance_km", 2 * EARTH_KM * F.asin("half")).drop("half")
        rank = F.row_number().over(Window.partitionBy("id").orderBy("distance_km", "other"))
        met = met.withColumn("rank", rank).where(F.col("rank") <= n)
        met = materialize(met.withColumn("n_found", F.count("*").over(Window.partitionBy("id"))))
        done = met if everywhere else met.where(F.col("n_found") == n)
        found.append(done.select("id", "rank", "other", "distance_km"))
        if everywhere:
            break
        left = materialize(left.join(done.select("id").distinct(), "id", "left_anti"))
        if left.isEmpty():
            break
        width *= WIDENING
    return reduce(DataFrame.unionByName, found)
