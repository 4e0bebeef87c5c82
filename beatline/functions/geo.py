"""Geographic expressions: great-circle distance, state box, fill radius."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# Coordinate box of the state, degrees.
STATE_LAT = (11.0, 19.0)
STATE_LON = (73.0, 79.0)
# Narrower box used for map markers.
MAP_LAT = (11.5, 18.6)
MAP_LON = (74.0, 78.6)
# Fill radius: 0.35 of the district's equivalent-circle radius, in degrees, clamped.
JITTER_SHRINK = 0.35
JITTER_MIN_DEG = 0.01
JITTER_MAX_DEG = 0.08
KM_PER_DEGREE = 111.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def in_box(lat: Column, lon: Column, lat_range=STATE_LAT, lon_range=STATE_LON) -> Column:
    return (lat.isNotNull() & lon.isNotNull()
            & lat.between(lat_range[0], lat_range[1])
            & lon.between(lon_range[0], lon_range[1]))


def jitter_radius_deg(area_km2: Column) -> Column:
    raw = F.lit(JITTER_SHRINK) * F.sqrt(area_km2 / F.lit(math.pi)) / F.lit(KM_PER_DEGREE)
    return F.least(F.greatest(raw, F.lit(JITTER_MIN_DEG)), F.lit(JITTER_MAX_DEG))


def box_distances_m(a: dict[str, Column], b: dict[str, Column]) -> tuple[Column, Column]:
    """Bounds of the distances between the places in two boxes: none is nearer, none is farther.

    A box has lo_lat, hi_lat, lo_lon and hi_lon.  The bounds hold for boxes north of the equator and
    up to some hundred kilometres apart; there they are close to the true distances.
    """
    def length(far: bool, lat: Column) -> Column:
        spans = []
        for axis in ("lat", "lon"):
            gaps = [b[f"hi_{axis}"] - a[f"lo_{axis}"], a[f"hi_{axis}"] - b[f"lo_{axis}"]]
            spans.append(F.radians(F.greatest(*gaps) if far else F.greatest(F.lit(0.0), *(-gap for gap in gaps))))
        return EARTH_RADIUS_M * F.hypot(spans[0], F.cos(F.radians(lat)) * spans[1])

    # No path on the map is shorter than the great circle; the margins cover rounding and its bend.
    return (length(False, F.greatest(a["hi_lat"], b["hi_lat"])) * 0.999,
            length(True, F.least(a["lo_lat"], b["lo_lat"])) * 1.000001)


BOX = ("lo_lat", "hi_lat", "lo_lon", "hi_lon")


def box_of(lat: str, lon: str) -> list[Column]:
    """Aggregates that give the box of a group of places."""
    return [f(c).alias(f"{n}_{axis}") for axis, c in (("lat", lat), ("lon", lon)) for n, f in (("lo", F.min), ("hi", F.max))]
