"""The nearest neighbour of each place on the globe, found over grid cells.

Places are points in space on a sphere, so neither the date line nor the poles are borders. In
a grid of cubes, all that lies within one side length of a point is in its own cube or in the 26
around it. Each round looks there, with cubes ten times as large as in the last one, for the
places that have no neighbour yet. Crowded regions are settled while cubes are small.

All joins are merge joins: either side grows with the places, and broadcasts would send that side
through the driver in every round.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.io import fresh_dir

RADIUS = 6_371_000.0  # metres
SIDES = [100.0 * 10**i for i in range(5)] + [2 * RADIUS]  # the last one holds the whole globe


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in whole metres."""
    part = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = part(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * part(lon1, lon2)
    return F.round(2 * RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("long")


def written(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "scratch/places")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cube(side: float, dx: int = 0, dy: int = 0, dz: int = 0) -> Column:
    """A number for the cube that a place lies in, or for one next to it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.xxhash64(*[F.floor(RADIUS * c / side) + d for c, d in zip(point, (dx, dy, dz))])


def nearest_places(places: DataFrame) -> DataFrame:
    """Distance and smallest id of the nearest other place, from distinct ``latitude``, ``longitude`` and their ``id``."""
    found, open_ = None, places
    for side in SIDES:
        listed = places.select(cube(side).alias("cube"), F.col("id").alias("near"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        around = F.array(*[cube(side, *d) for d in product((-1, 0, 1), repeat=3)])
        met = open_.withColumn("cube", F.explode(F.array_distinct(around))).join(listed.hint("merge"), "cube").where("near <> id")
        best = met.groupBy("id").agg(F.min(F.struct(distance_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("distance_m"), F.col("near").alias("id"))).alias("near"))
        # Further ones may round to the same metre, so the last metre of a cube doesn't count.
        best = written(best.where((F.col("near.distance_m") < side - 1) | F.lit(side == SIDES[-1])))
        found = best if found is None else found.unionByName(best)
        open_ = written(open_.join(best.select("id").hint("merge"), "id", "left_anti"))
        if open_.isEmpty():
            break
    return found


def nearest_sites(sites: DataFrame) -> DataFrame:
    """The nearest other site of each site; of several at the same distance in metres, that with the smallest id.

    Sites without usable coordinates, and a site without any other, have nulls.
    """
    place, own = ["latitude", "longitude"], sites.select("site_id", "latitude", "longitude")
    usable = own.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    places = written(usable.groupBy(*place).agg(F.min("site_id").alias("id")))
    # The sites of one place are each other's neighbours: the first of them, or the second for the first.
    here = usable.join(places.hint("merge"), place)
    second = here.where("site_id <> id").groupBy("id").agg(F.min("site_id").alias("second"))
    zero = F.lit(0).cast("long").alias("distance_m")
    same = F.when(F.col("site_id") != F.col("id"), F.struct(zero, F.col("id"))).when(F.col("second").isNotNull(), F.struct(zero, F.col("second").alias("id")))
    nearest = here.join(second.hint("merge"), "id", "left").join(nearest_places(places).hint("merge"), "id", "left").select("site_id", F.least(same, "near").alias("near"))
    return sites.select("site_id").join(nearest.hint("merge"), "site_id", "left").select("site_id", F.col("near.id").alias("nearest_site_id"), "near.distance_m")
