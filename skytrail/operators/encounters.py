"""Pairs of aircraft that were near each other in space, height and time.

Positions are dealt to cells of a grid over the globe and time. Each position then looks for partners
only in the cells that its reach touches. Rows of equal content are counted once with their number. A cell
with many positions is split: its positions are dealt to parts, and those that look into it are sent to all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrail.functions.geo import EARTH_KM, great_circle_km
from skytrail.functions.timetext import fact_datetime

REACH_KM = 9.26
REACH_FEET = 1000
REACH_SECONDS = 5
#: Positions of a cell that one task compares with those around it.
CELL_ROWS = 2000


def _cells_around(band: Column, degrees: float) -> Column:
    """Number of cells into which a band of latitude is cut; each is at least ``degrees`` of arc wide."""
    south = band * degrees - 90
    farthest = F.least(F.greatest(F.abs(south), F.abs(south + degrees)), F.lit(90.0))
    return F.greatest(F.floor(F.cos(F.radians(farthest)) * 360 / degrees), F.lit(1)).cast("long")


def _cell(x: Column, count: Column) -> Column:
    return F.floor(x * count / 360).cast("long")


def _reached(lat: Column, x: Column, reach: float, degrees: float) -> Column:
    """Every (band, cell) that holds a point within ``reach`` degrees of arc; ``x`` counts eastwards from 180 degrees west."""
    cosine = F.cos(F.radians(lat))
    # Near a pole the reach goes all the way round.
    wide = F.when(F.abs(lat) + reach >= 90, F.lit(360.0)).otherwise(F.degrees(F.asin(F.least(math.sin(math.radians(reach)) / cosine, F.lit(1.0)))))
    bands = F.sequence(F.floor((lat + 90 - reach) / degrees), F.floor((lat + 90 + reach) / degrees))

    def cells(band: Column) -> Column:
        count = _cells_around(band, degrees)
        first, last = _cell(x - wide, count), _cell(x + wide, count)
        numbers = F.sequence(first, F.least(last, first + count - 1))
        return F.transform(numbers, lambda n: F.struct(band.alias("band"), F.pmod(n, count).alias("cell")))

    return F.flatten(F.transform(bands, cells))


def close_encounters(
    facts: DataFrame,
    reach_km: float = REACH_KM,
    reach_feet: float = REACH_FEET,
    reach_seconds: float = REACH_SECONDS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Pairs of aircraft with positions closer than ``reach_km`` and ``reach_feet`` within ``reach_seconds``.

    Returns per day of the earlier position and pair: icao24_a and icao24_b (lower case, a first), encounters (pairs of
    positions), first_time and last_time of the positions in them, and closest_km. Rows without address, time,
    height or place, or with an impossible latitude, are left out.
    """
    positions = (
        facts.where("Hex IS NOT NULL AND DMG IS NOT NULL AND TMG IS NOT NULL AND Alt IS NOT NULL AND Lng IS NOT NULL AND abs(Lat) <= 90")
        .groupBy(F.lower("Hex").alias("icao24"), "DMG", "TMG", "Alt", "Lat", "Lng")
        .agg(F.count("*").alias("n"))
        .select("icao24", "DMG", F.unix_micros(fact_datetime(F.col("DMG"), F.col("TMG")).cast("timestamp")).alias("t"), "Alt", "Lat", "Lng", "n")
        .where("t IS NOT NULL")
    )
    # Slightly too far, so that rounding loses no pair; the exact distance decides.
    reach = math.degrees(reach_km / EARTH_KM) * (1 + 1e-6) + 1e-9
    degrees, micros = 2 * reach, int(round(reach_seconds * 1_000_000))
    span = max(2 * micros, 1)
    x = F.pmod(F.col("Lng") + 180, F.lit(360.0))
    band = F.floor((F.col("Lat") + 90) / degrees)
    count = _cells_around(band, degrees)
    cell = ["slot", "band", "cell"]
    homes = positions.select("*", F.floor(F.col("t") / span).alias("slot"), band.alias("band"), F.pmod(_cell(x, count), count).alias("cell"))
    crowded = homes.groupBy(*cell).agg(F.count("*").alias("size")).where(F.col("size") > cell_rows)
    # At most one row per ``cell_rows`` positions, so it goes to the positions and they stay where they are.
    crowded = F.broadcast(crowded.select(*cell, F.ceil(F.col("size") / cell_rows).alias("parts")))
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    homes = homes.join(crowded, cell, "left").withColumn("part", F.pmod(F.xxhash64("icao24", "t", "Lat"), parts)).drop("parts")
    # The later of two positions looks for the earlier one, so each pair is found once.
    slots = F.sequence(F.floor((F.col("t") - micros) / span), F.floor(F.col("t") / span))
    seeking = positions.withColumn("slot", F.explode(slots)).withColumn("_at", F.explode(_reached(F.col("Lat"), x, reach, degrees)))
    seeking = seeking.select(*positions.columns, "slot", "_at.band", "_at.cell").join(crowded, cell, "left")
    seeking = seeking.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    later = seeking.select(*cell, "part", *(F.col(c).alias(f"{c}_b") for c in positions.columns if c != "DMG"))
    km = great_circle_km(F.col("Lat"), F.col("Lng"), F.col("Lat_b"), F.col("Lng_b"))
    pairs = (
        homes.join(later, [*cell, "part"])
        .where((F.col("icao24") != F.col("icao24_b")) & (F.abs(F.col("Alt") - F.col("Alt_b")) < reach_feet))
        .where((F.col("t_b") - F.col("t")).between(0, micros) & ((F.col("t") < F.col("t_b")) | (F.col("icao24") < F.col("icao24_b"))))
        .withColumn("km", km)
        .where(F.col("km") < reach_km)
    )
    return pairs.groupBy(
        F.col("DMG").alias("day"), F.least("icao24", "icao24_b").alias("icao24_a"), F.greatest("icao24", "icao24_b").alias("icao24_b")
    ).agg(
        F.sum(F.col("n") * F.col("n_b")).alias("encounters"),
        F.timestamp_micros(F.min("t")).alias("first_time"),
        F.timestamp_micros(F.max("t_b")).alias("last_time"),
        F.min("km").alias("closest_km"),
    )
