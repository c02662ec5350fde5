"""The nearest site to each place on a sphere.

Places and sites are points on the unit sphere, sorted into cubic cells.  A place is compared
with the sites in its own cell and the 26 around it; if the nearest of them is no farther
than a cell is wide, nothing outside can be nearer.  The places left over try again with
cells twice as wide, until the cells hold the whole sphere.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
FIRST_CELL = 1 / 32  # about 200 km on Earth


def has_place() -> Column:
    """Whether latitude and longitude are both known numbers."""
    return ~(F.isnan(F.coalesce("latitude", F.lit(math.nan))) | F.isnan(F.coalesce("longitude", F.lit(math.nan))))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere of Earth's size by the haversine formula."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin((F.radians(lon2) - F.radians(lon1)) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cells(points: DataFrame, width: float, around: int = 0) -> DataFrame:
    """``points`` with the ``cell`` they lie in, or one row for each of the cells around it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    steps = F.array(*[F.lit(i) for i in range(-around, around + 1)])
    out = points
    for name, value in (("x", F.cos(lat) * F.cos(lon)), ("y", F.cos(lat) * F.sin(lon)), ("z", F.sin(lat))):
        out = out.withColumn(f"_{name}", F.explode(steps)).withColumn(
            f"_{name}", F.floor(value / width) + F.col(f"_{name}"))
    return out.withColumn("cell", F.struct("_x", "_y", "_z")).drop("_x", "_y", "_z")


def nearest_sites(places: DataFrame, sites: DataFrame, store: Callable[[DataFrame, str], DataFrame]
                  ) -> DataFrame:
    """For each of ``places`` (place, latitude, longitude): place, site and distance_km of the
    nearest of ``sites`` (site, latitude, longitude), the smallest site if several are.

    Rows without a latitude or longitude take no part.  ``store`` writes what is left over
    between steps and reads it back."""
    left, sites = places.where(has_place()), sites.where(has_place())
    other = sites.select("site", F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"),
                         "latitude", "longitude")
    found, width = [], FIRST_CELL
    while True:
        whole = width >= 2
        near = cells(left, width, 1).join(cells(other, width).drop("latitude", "longitude"), "cell").groupBy("place").agg(
            F.min(F.struct(great_circle_km(F.col("latitude"), F.col("longitude"), F.col("site_lat"), F.col("site_lon"))
                           .alias("distance_km"), "site")).alias("near"))
        reach = math.inf if whole else 2 * EARTH_KM * math.asin(width / 2) * (1 - 1e-9)
        near = store(near.where(F.col("near.distance_km") <= reach).select("place", "near.site", "near.distance_km"),
                     "nearest")
        found.append(near)
        left = store(left.join(near, "place", "left_anti"), "left")
        if whole or left.isEmpty():
            break
        width *= 2
    out = found[0]
    for near in found[1:]:
        out = out.unionByName(near)
    return out
