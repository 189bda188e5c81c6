"""Traffic statistics over the flat fact rows: operators, unregistered aircraft and density.

Counts are exact. Rows are first reduced to one per aircraft and day, session or cell, before the shuffle,
so a busy aircraft, operator or cell costs few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.functions.geo import great_circle_km
from skytrail.functions.timetext import fact_datetime
from skytrail.operators.sequence import previous_row, time_bucket

BUCKET_SECONDS = 300
CELL_DEGREES = 0.25


def flown_legs(facts: DataFrame, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Distance from each position of a session to the next: icao24, SessionID, DMG (day of the later one) and km."""
    points = facts.where("Hex IS NOT NULL AND SessionID != '' AND DMG IS NOT NULL AND TMG IS NOT NULL AND Lng IS NOT NULL AND abs(Lat) <= 90").select(
        F.lower("Hex").alias("icao24"), "SessionID", "DMG", "TMG", "Lat", "Lng", fact_datetime(F.col("DMG"), F.col("TMG")).cast("timestamp").alias("_at")
    )
    linked = previous_row(
        points,
        keys=["icao24", "SessionID"],
        order=[F.col(c) for c in ("DMG", "TMG", "Lng", "Lat")],
        carry={"lat": F.col("Lat"), "lng": F.col("Lng")},
        bucket=time_bucket(F.unix_micros("_at"), bucket_seconds),
    ).where("_prev IS NOT NULL")
    km = great_circle_km(F.col("_prev.lat"), F.col("_prev.lng"), F.col("Lat"), F.col("Lng"))
    return linked.select("icao24", "SessionID", "DMG", km.alias("km"))


def operator_activity(facts: DataFrame, registry: DataFrame, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """What each operator flew per day: aircraft, sessions, messages and flown_km.

    An aircraft counts for every operator that a registry record names for exactly its lower-case address,
    however often it is recorded. Rows without a day are left out, and unnamed sessions aren't counted.
    """
    keys = ["DMG", "icao24", "SessionID"]
    messages = facts.where("DMG IS NOT NULL").groupBy("DMG", F.lower("Hex").alias("icao24"), "SessionID").agg(F.count("*").alias("messages"))
    legs = flown_legs(facts, bucket_seconds).groupBy(*keys).agg(F.sum("km").alias("km"))
    flown = messages.join(legs, keys, "left")
    operators = registry.where(F.length("operator") > 0).select("icao24", "operator").distinct()
    named = F.when(F.col("SessionID") != "", F.col("SessionID"))
    return (
        flown.join(operators, "icao24")
        .groupBy(F.col("DMG").alias("day"), "operator")
        .agg(
            F.countDistinct("icao24").alias("aircraft"),
            F.countDistinct(named).alias("sessions"),
            F.sum("messages").alias("messages"),
            F.coalesce(F.sum("km"), F.lit(0.0)).alias("flown_km"),
        )
    )


def unregistered_aircraft(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Aircraft that no registry record names an operator for, and why.

    reason is ``no operator`` if there is a record of exactly the lower-case address (icao24), ``key case`` if there is
    one in other letters, else ``no record``. Also returns the aircraft's messages, positions, first_day and last_day.
    """
    positioned = F.col("Lat").isNotNull() & F.col("Lng").isNotNull()
    aircraft = (
        facts.where("Hex IS NOT NULL")
        .groupBy(F.lower("Hex").alias("icao24"))
        .agg(
            F.count("*").alias("messages"),
            F.count(F.when(positioned, 1)).alias("positions"),
            F.min("DMG").alias("first_day"),
            F.max("DMG").alias("last_day"),
        )
    )
    exact = registry.groupBy("icao24").agg(F.coalesce(F.max(F.length("operator") > 0), F.lit(False)).alias("operated"))
    any_case = registry.select(F.lower("icao24").alias("icao24"), F.lit(True).alias("recorded")).distinct()
    reason = F.when(F.col("operated").isNotNull(), "no operator").when(F.col("recorded"), "key case").otherwise("no record")
    return (
        aircraft.join(exact, "icao24", "left")
        .where(~F.coalesce("operated", F.lit(False)))
        .join(any_case, "icao24", "left")
        .select("icao24", reason.alias("reason"), "messages", "positions", "first_day", "last_day")
    )


def traffic_density(facts: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Positions, aircraft and lowest altitude per hour and grid cell, named by its south and west edges.

    Longitudes outside -180 to 180 wrap around. Positions without a time or with an impossible latitude are left out.
    """
    lng = F.when(F.col("Lng").between(-180, 180) & (F.col("Lng") < 180), F.col("Lng")).otherwise(F.pmod(F.col("Lng") + 180, F.lit(360.0)) - 180)

    def edge(x):
        return F.floor(x / cell_degrees) * F.lit(float(cell_degrees))

    placed = facts.where("DMG IS NOT NULL AND TMG IS NOT NULL AND Lng IS NOT NULL AND abs(Lat) <= 90").select(
        F.date_trunc("hour", fact_datetime(F.col("DMG"), F.col("TMG")).cast("timestamp")).alias("hour"),
        edge(F.col("Lat")).alias("south"),
        edge(lng).alias("west"),
        F.lower("Hex").alias("icao24"),
        "Alt",
    )
    cell = ["hour", "south", "west"]
    by_aircraft = placed.groupBy(*cell, "icao24").agg(F.count("*").alias("n"), F.min("Alt").alias("low"))
    return by_aircraft.groupBy(*cell).agg(
        F.sum("n").alias("positions"), F.count("icao24").alias("aircraft"), F.min("low").alias("lowest")
    )
