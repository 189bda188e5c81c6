"""Points and lines as WKT text, and distances.

Coordinates print with a fixed number of decimals (rounded half up), so a
line is stable text. Latitudes beyond +-90 fail the query; longitudes beyond
+-180 wrap around. Consecutive points that print alike collapse into one,
and a line left with one point prints as POINT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 5
#: Radius of the sphere on which distances are measured.
EARTH_KM = 6371


def _fixed(x: Column, decimals: int) -> Column:
    return F.round(x, decimals).cast(f"decimal({18 + decimals},{decimals})").cast("string")


def point_text(lng: Column, lat: Column, decimals: int = DECIMALS) -> Column:
    """'x y' text of one point, longitude first."""
    checked_lat = F.when(
        F.abs(lat) > 90, F.raise_error(F.concat(F.lit("latitude out of range: "), lat.cast("string")))
    ).otherwise(lat)
    wrapped_lng = F.when(F.abs(lng) > 180, F.pmod(lng + 180, F.lit(360.0)) - 180).otherwise(lng)
    return F.concat(_fixed(wrapped_lng, decimals), F.lit(" "), _fixed(checked_lat.cast("double"), decimals))


def previous_elements(items: Column) -> Column:
    """An array of strings shifted right by one: element i holds item i - 1 (NULL first)."""
    head = F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(0)))
    return F.concat(F.array(F.lit(None).cast("string")), head)


def line_text(points: Column) -> Column:
    """WKT of an ordered array of point texts: repeats collapse, one point is a POINT.

    Each point is compared with its predecessor by zipping the array with a
    shifted copy, so the work is linear in the number of points.
    """
    marked = F.zip_with(points, previous_elements(points), lambda x, p: F.when(p.isNull() | (x != p), x))
    kept = F.filter(marked, lambda x: x.isNotNull())
    return (
        F.when(F.size(kept) == 1, F.concat(F.lit("POINT("), F.element_at(kept, 1), F.lit(")")))
        .when(F.size(kept) > 1, F.concat(F.lit("LINESTRING("), F.array_join(kept, ", "), F.lit(")")))
    )


def segment_text(current: Column, previous: Column) -> Column:
    """WKT of the segment from one point text back to the previous one."""
    return line_text(F.array(current, previous))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance between two points along the surface."""
    half_north = F.sin(F.radians(lat_b - lat_a) / 2)
    half_east = F.sin(F.radians(lng_b - lng_a) / 2)
    h = half_north * half_north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_east * half_east
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
