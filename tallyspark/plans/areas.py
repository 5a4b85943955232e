"""Find areas: meteorite landings that lie close together.

Places are points in space, so neither the date line nor the poles need care,
and a distance along the ground is a straight one a little shorter.  Space is
cut into cubes so small that all landings in one belong together.  Areas are
then the connected components of the cubes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.values import to_number
from tallyspark.operators.components import components
from tallyspark.plans.tables import table
from tallyspark.session import stored

EARTH_KM = 6371.0
REACH_KM = 25.0
SPREAD = 1000  # places of a cube that one task compares with another cube's


def _cube(x: Column, y: Column, z: Column, side: int) -> Column:
    """One number for a cube's three whole coordinates, each below ``side`` / 2."""
    return ((x + side // 2) * side + y + side // 2) * side + z + side // 2


def _near(a: Column, b: Column, chord: float) -> Column:
    return sum((a[i] - b[i]) * (a[i] - b[i]) for i in "xyz") <= chord * chord


def landing_places(df: DataFrame) -> DataFrame:
    """``latitude, longitude, landings, mass`` of every known place.  Rows with
    a missing or impossible coordinate, or with both 0, have none."""
    rows = df.select(to_number("reclat").alias("latitude"), to_number("reclong").alias("longitude"), to_number("mass_g").alias("mass"))
    known = rows.filter("abs(latitude) <= 90 and abs(longitude) <= 180 and not (latitude = 0 and longitude = 0)")
    return known.groupBy("latitude", "longitude").agg(F.count("*").alias("landings"), F.sum("mass").alias("mass"))


def neighbours(cubes: DataFrame, side: int) -> DataFrame:
    """``a, b``: every two cubes that may hold places in reach of each other.

    A cube's diagonal is the reach, so those are at most two steps apart.  Most
    steps lead to empty cubes, many times more than there are places.  Hence
    only ids are paired here, by a merge join, which never holds one side
    in memory however small Spark takes it to be.
    """
    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    step = F.explode(F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(s, "xyz"))) for s in steps)))
    ahead = cubes.select(F.col("cube").alias("a"), "at", step.alias("step"))
    ahead = ahead.select("a", _cube(*(F.col(f"at.{n}") + F.col(f"step.{n}") for n in "xyz"), side).alias("b"))
    return ahead.join(cubes.select(F.col("cube").alias("b")).hint("merge"), "b").select("a", "b")


def areas(places: DataFrame, reach: float = REACH_KM, radius: float = EARTH_KM) -> DataFrame:
    """``latitude, longitude, landings, total_mass_g`` of every area: places
    within ``reach`` km, or linked by a chain of such steps.  The position is
    that of its southernmost place, of several the westernmost.

    Neighbouring cubes are first compared by their outermost places, which
    links nearly all of a dense region.  Only cubes that this leaves in
    different areas are compared place by place, in parts of SPREAD places.
    """
    chord = 2 * radius * math.sin(reach / radius / 2)
    edge = chord / math.sqrt(3) * (1 - 1e-9)
    side = 2 * math.ceil(radius / edge) + 8
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.struct((radius * F.cos(lat) * F.cos(lon)).alias("x"), (radius * F.cos(lat) * F.sin(lon)).alias("y"), (radius * F.sin(lat)).alias("z"))
    points = places.withColumn("p", point)
    at = [F.floor(F.col(f"p.{axis}") / edge) for axis in "xyz"]
    points = stored(points.withColumns({"at": F.struct(*(c.alias(n) for c, n in zip(at, "xyz"))), "cube": _cube(*at, side)}), "places")
    outermost = [f("p", f"p.{axis}") for axis in "xyz" for f in (F.min_by, F.max_by)]
    cubes = stored(points.groupBy("cube").agg(
        F.first("at").alias("at"), F.array(*outermost).alias("ends"), F.count("*").alias("places"), F.min(F.struct("latitude", "longitude")).alias("south"),
        F.sum("landings").alias("landings"), F.sum("mass").alias("mass")), "cubes")

    met = neighbours(cubes, side)
    pairs = met.join(cubes.select(F.col("cube").alias("a"), F.col("ends").alias("ends_a")), "a").join(
        cubes.select(F.col("cube").alias("b"), F.col("ends").alias("ends_b"), "places"), "b")
    linked = F.exists("ends_a", lambda a: F.exists("ends_b", lambda b: _near(a, b, chord)))
    pairs = stored(pairs.select("a", "b", "places", linked.alias("linked")), "neighbours")
    links = pairs.filter("linked").select("a", "b")
    found = components(links)

    of_a, of_b = (found.select(F.col("id").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
    apart = pairs.filter("not linked").join(of_a, "a", "left").join(of_b, "b", "left").filter("coalesce(of_a, a) <> coalesce(of_b, b)")
    parts = apart.select("a", "b", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("places") / SPREAD))).alias("part"))
    sizes = cubes.select("cube", (F.floor(F.col("places") / SPREAD) + 1).alias("parts"))
    dealt = points.join(sizes, "cube").select(F.col("cube").alias("b"), F.pmod(F.xxhash64("latitude", "longitude"), "parts").alias("part"), F.col("p").alias("q"))
    closer = points.select(F.col("cube").alias("a"), "p").join(parts, "a").join(dealt, ["b", "part"]).filter(_near(F.col("p"), F.col("q"), chord))
    found = components(links.union(closer.select("a", "b")))

    joined = cubes.join(found, F.col("cube") == F.col("id"), "left").groupBy(F.coalesce("component", "cube")).agg(
        F.min("south").alias("south"), F.sum("landings").alias("landings"), F.sum("mass").alias("total_mass_g"))
    return joined.select("south.latitude", "south.longitude", "landings", "total_mass_g")


def landing_clusters_table(spark: SparkSession, base: str) -> DataFrame:
    """Find areas of the meteorites table."""
    return areas(landing_places(table(spark, base, "meteorites")))
