"""Nearest neighbours on the globe: boxes of spots against boxes of places, from coarse cells to fine ones."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cells along an axis at each step, as powers of two; cells of the last are about 12 m wide.
STEPS = range(4, 21, 2)
# Spots of one cell are searched one by one once no more places than this can be nearest to any of them.
FEW_PLACES = 500
_AXES = ("x", "y", "z")
_SPOT = ["latitude", "longitude"]
# Squared chords on the unit sphere below this (about 0.2 m) may be rounding.
_ROUNDING = 1e-15


def distance_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance between two places given in degrees (haversine)."""
    up = F.sin((F.radians(lat2) - F.radians(lat1)) / 2)
    across = F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    h = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(spots: DataFrame) -> DataFrame:
    """Add each spot's point on the unit sphere, where no date line or pole needs special care."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return spots.select("*", *[c.alias(a) for a, c in zip(_AXES, point)])


def _cell(bits: int) -> Column:
    """Number of the cube that holds the point, of ``2 ** bits`` along each axis."""
    x, y, z = [F.least(F.floor((F.col(a) + 1) * 2.0 ** (bits - 1)), F.lit(2**bits - 1)).cast("long") for a in _AXES]
    return (x * 2**20 + y) * 2**20 + z


def _box() -> list[Column]:
    """The bounds of a group's points, as aggregates."""
    return [end(a).alias(f"{a}_{name}") for a in _AXES for name, end in (("low", F.min), ("high", F.max))]


def _squared(sides: list[Column]) -> Column:
    return functools.reduce(Column.__add__, [F.pow(s, F.lit(2.0)) for s in sides])


def _gap(part: Column) -> Column:
    """Squared distance between the row's box and the box ``part``."""
    ends = [(F.col(f"{a}_low"), F.col(f"{a}_high"), part[f"{a}_low"], part[f"{a}_high"]) for a in _AXES]
    return _squared([F.greatest(low - p_high, p_low - high, F.lit(0.0)) for low, high, p_low, p_high in ends])


def _span(part: Column) -> Column:
    """Squared distance that no two points of the row's box and the box ``part`` exceed."""
    ends = [(F.col(f"{a}_low"), F.col(f"{a}_high"), part[f"{a}_low"], part[f"{a}_high"]) for a in _AXES]
    return _squared([F.greatest(high - p_low, p_high - low) for low, high, p_low, p_high in ends])


def _possible_parts(elsewhere: bool) -> Column:
    """Of the row's ``parts`` those that can hold the nearest place of a spot in its box.

    Every part holds a place, so none farther away than the least span counts.
    With ``elsewhere``, a part's only place does not count if it may be the spot itself.
    """
    spans = F.transform("parts", lambda p: F.when((p["places"] > 1) | (_gap(p) > _ROUNDING), _span(p)) if elsewhere else _span(p))
    # No two points of the sphere are farther apart than 2.
    return _with_limit(F.coalesce(F.array_min(spans), F.lit(4.0)), lambda limit: F.filter("parts", lambda p: _gap(p) <= limit))


def _with_limit(squared: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a squared distance and a margin for rounding, worked out once for each row."""
    return F.transform(F.array(squared * (1 + 1e-9) + _ROUNDING), use)[0]


def _nearest_of_parts(spots: DataFrame, places: DataFrame, homes: DataFrame, bits: int, elsewhere: bool) -> DataFrame:
    """``(latitude, longitude, far)`` for the spots of ``homes``: the nearest place of every cell that can hold it."""
    # Points follow from the coordinates, so they are worked out again after each exchange instead of taking part in it.
    own = _on_sphere(spots).select(*_SPOT, _cell(bits).alias("home")).join(homes.select("home", "parts"), "home")
    own = _on_sphere(own).select(*_SPOT, "parts", *[F.col(a).alias(f"{a}_{end}") for a in _AXES for end in ("low", "high")])
    own = own.select(*_SPOT, _possible_parts(elsewhere).alias("parts")).select(*_SPOT, F.explode("parts.part").alias("part"))
    # Only cells of few places are asked for, whatever the others hold.
    asked = homes.select(F.explode("parts.part").alias("part")).distinct()
    inside = _on_sphere(places).select("id", *_SPOT, _cell(bits).alias("part")).join(asked, "part", "left_semi")
    inside = _on_sphere(inside).groupBy("part").agg(F.collect_list(F.struct("id", *_SPOT, *_AXES)).alias("places"))

    others = F.col("places")
    if elsewhere:
        others = F.filter("places", lambda p: (p["latitude"] != F.col("latitude")) | (p["longitude"] != F.col("longitude")))
    squared = lambda p: _squared([p[a] - F.col(a) for a in _AXES])
    km = lambda p: distance_km("latitude", "longitude", p["latitude"], p["longitude"])
    far = _with_limit(
        F.array_min(F.transform("places", squared)),
        lambda limit: F.array_min(
            F.transform(F.filter("places", lambda p: squared(p) <= limit), lambda p: F.struct(km(p).alias("km"), p["id"].alias("id")))
        ),
    )
    pairs = _on_sphere(own.join(inside, "part")).withColumn("places", others)
    return pairs.select(*_SPOT, far.alias("far"))


def _nearest(spots: DataFrame, places: DataFrame, elsewhere: bool) -> DataFrame:
    """``(latitude, longitude, far)``: for every spot its nearest place, as ``km`` and ``id``.

    The spots of a cell are searched together. On each step a cell keeps the
    cells that can hold the nearest place of any of its spots; both are cut
    finer until few places are left. So what is exchanged grows with the
    number of occupied cells, no crowded area multiplies rows, and no spot is
    too remote.
    """
    spot_points, place_points = _on_sphere(spots), _on_sphere(places)
    part = F.struct("part", "places", *[f"{a}_{end}" for a in _AXES for end in ("low", "high")])
    found, kept, before = [], None, 0
    for bits in STEPS:
        cells = place_points.groupBy(_cell(before).alias("cell"), _cell(bits).alias("part"))
        cells = cells.agg(F.count(F.lit(1)).alias("places"), *_box())
        parts = cells.groupBy("cell").agg(F.collect_list(part).alias("parts"))
        if kept is None:
            parts = parts.withColumnRenamed("cell", "outer")
        else:
            parts = kept.join(parts, "cell").groupBy("outer").agg(F.flatten(F.collect_list("parts")).alias("parts"))
        homes = spot_points.groupBy(_cell(before).alias("outer"), _cell(bits).alias("home")).agg(*_box())
        near = homes.join(parts, "outer").select("home", _possible_parts(elsewhere).alias("parts"))
        total = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["places"])
        near = near.withColumn("few", (total <= FEW_PLACES) | F.lit(bits == STEPS[-1])).checkpoint()
        left = {r.few for r in near.select("few").distinct().collect()}
        if True in left or not left:
            found.append(_nearest_of_parts(spots, places, near.where("few"), bits, elsewhere))
        if False not in left:
            break
        kept = near.where("NOT few").select(F.col("home").alias("outer"), F.explode("parts.part").alias("cell"))
        before = bits
    return functools.reduce(DataFrame.union, found).groupBy(*_SPOT).agg(F.min("far").alias("far"))


def with_nearest(points: DataFrame, places: DataFrame, other: bool = False) -> DataFrame:
    """Add ``nearest_id`` and ``distance_km``: the nearest row of ``places`` to each row of ``points``.

    Both tables have ``id``, ``latitude`` and ``longitude``; of equally near
    places the lowest id counts. With ``other``, a place is never its own
    neighbour, though another one at the same spot is. Both columns are null
    without a place, or for a point without coordinates. Places need unique
    ids; those without id or coordinates are left out. Each spot is searched
    once, however many rows share it.
    """
    at_spot = places.select("id", *_SPOT).dropna()
    first = at_spot.groupBy(*_SPOT).agg(F.min("id").alias("id")).checkpoint()
    spots = points.select(*_SPOT).dropna().distinct().checkpoint()
    joined = points.join(_nearest(spots, first, elsewhere=other), _SPOT, "left")
    best = F.col("far")
    if other:
        # The two lowest ids at every spot: one of them is another place than the point itself.
        pairs = first.withColumnRenamed("id", "first")
        second = at_spot.join(pairs, _SPOT).where("id > first").groupBy(*_SPOT).agg(F.min("id").alias("second"))
        joined = joined.join(pairs.join(second, _SPOT, "left"), _SPOT, "left")
        here = F.when(F.col("id").eqNullSafe(F.col("first")), F.col("second")).otherwise(F.col("first"))
        best = F.when(here.isNotNull(), F.struct(F.lit(0.0).alias("km"), here.alias("id"))).otherwise(best)
    return joined.select(*points.columns, best["id"].alias("nearest_id"), best["km"].alias("distance_km"))
