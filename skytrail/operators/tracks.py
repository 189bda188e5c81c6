"""Trajectory reports over the fact tables: positions, paths and low segments.

* positions of a day, with a combined timestamp, lower-cased address, point;
* the day's positions joined to registry records with a known operator;
* per session and registry identity: lowest altitude, the time-ordered path
  as WKT and its point count; and the top k of those by point count;
* segments between consecutive low positions of each session.

Paths are built per (session, address) *before* the registry join, then
multiplied by the number of identical registry records: a record listed
twice doubles the point count and leaves the printed line unchanged, since
repeated consecutive points collapse. So the position rows are never
shuffled for the join, only one row per session is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrail.functions.geo import line_text, point_text, previous_elements, segment_text
from skytrail.functions.timetext import fact_datetime
from skytrail.operators.sequence import last_known, previous_row, time_bucket

DAY = "2026-05-12"
CEILING = 6500
TOP_K = 100
BUCKET_SECONDS = 300

PATH_KEYS = ["SessionID", "icao24", "operator", "manufacturername", "model"]
PATH_COLUMNS = ["icao24", "SessionID", "operator", "lowest", "manufacturername", "model", "flightpath", "path_length"]


def _day(day: str | _dt.date) -> Column:
    return F.lit(str(day)).cast("date")


def day_rows(facts: DataFrame, day: str | _dt.date, column: str = "DMG") -> DataFrame:
    """Rows of one day; on a day-partitioned table this prunes to one partition."""
    return facts.where(F.col(column) == _day(day))


def positions_for_day(facts: DataFrame, day: str | _dt.date = DAY) -> DataFrame:
    """Positioned messages of one day, with a combined timestamp, lower-cased address and point."""
    return day_rows(facts, day).where(F.col("Lat").isNotNull() & F.col("Lng").isNotNull()).select(
        fact_datetime(F.col("DMG"), F.col("TMG")).alias("DateTimeG"),
        F.lower("Hex").alias("icao24"),
        "SessionID",
        F.col("Lng").alias("lng"),
        F.col("Lat").alias("lat"),
        "Alt",
    )


def known_operators(registry: DataFrame) -> DataFrame:
    """Registry records with a non-empty operator, keyed by their exact icao24."""
    return registry.where(F.length("operator") > 0).select("icao24", "operator", "manufacturername", "model")


def positions_with_registry(positions: DataFrame, registry: DataFrame) -> DataFrame:
    """Pair each position with every registry record of its address that has an operator."""
    return positions.join(known_operators(registry), "icao24").select(
        "icao24", "SessionID", "DateTimeG", "lng", "lat", "Alt", "operator", "manufacturername", "model"
    )


def _ordered_points(df: DataFrame, keys: list[str], point: Column, time_micros: Column, bucket_seconds: int):
    """Per key: lowest altitude, point count and the points sorted ascending.

    Sorting happens per (key, time bucket) first, then sorted pieces are
    concatenated in bucket order, so a very long path is not sorted in one task.
    """
    pieces = (
        df.withColumn("_piece", time_bucket(time_micros, bucket_seconds))
        .groupBy(*keys, "_piece")
        .agg(
            F.min("Alt").alias("_low"),
            F.count(F.lit(1)).alias("_n"),
            F.array_sort(F.collect_list(point)).alias("_sorted"),
        )
    )
    return pieces.groupBy(*keys).agg(
        F.min("_low").alias("lowest"),
        F.sum("_n").alias("_n"),
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("_piece", "_sorted"))), lambda p: p["_sorted"])
        ).alias("_points"),
    )


def _points_by_path(positions: DataFrame, keys: list[str], bucket_seconds: int) -> DataFrame:
    point = F.struct(F.col("DateTimeG"), F.col("lng"), F.col("lat"), F.col("Alt"))
    return _ordered_points(positions, keys, point, F.unix_micros(F.col("DateTimeG").cast("timestamp")), bucket_seconds)


def _identified(paths: DataFrame, registry: DataFrame) -> DataFrame:
    """Paths with their point count ``_n`` for each registry identity with a known operator."""
    identities = known_operators(registry).groupBy("icao24", "operator", "manufacturername", "model").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return paths.join(identities, "icao24").withColumn("path_length", (F.col("_n") * F.col("_copies")).cast("bigint"))


def _with_lines(paths: DataFrame) -> DataFrame:
    return paths.select(
        "icao24",
        "SessionID",
        "operator",
        F.col("lowest").cast("bigint").alias("lowest"),
        "manufacturername",
        "model",
        line_text(F.transform(F.col("_points"), lambda p: point_text(p["lng"], p["lat"]))).alias("flightpath"),
        "path_length",
    )


def session_paths(positions: DataFrame, registry: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every path of the positions: one row per session and registry identity."""
    return _with_lines(_identified(_points_by_path(positions, ["SessionID", "icao24"], bucket_seconds), registry))


def longest_session_paths(
    positions: DataFrame, registry: DataFrame, k: int = TOP_K, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """The k paths with the most points. Points are only counted until the paths are chosen, then theirs are sorted."""
    counted = positions.groupBy("SessionID", "icao24").agg(F.count(F.lit(1)).alias("_n"))
    best = top_paths(_identified(counted, registry), k).select(*PATH_KEYS, "path_length")
    # At most k rows.
    chosen = F.broadcast(best.withColumnsRenamed({"SessionID": "_session", "icao24": "_aircraft"}))
    own = F.col("SessionID").eqNullSafe(F.col("_session")) & (F.col("icao24") == F.col("_aircraft"))
    points = positions.join(chosen, own).drop("_session", "_aircraft")
    return top_paths(_with_lines(_points_by_path(points, [*PATH_KEYS, "path_length"], bucket_seconds)), k)


def top_paths(paths: DataFrame, k: int = TOP_K, keys: list[str] = PATH_KEYS) -> DataFrame:
    """The k paths with the most points; ties ranked by the group keys, NULLs first."""
    return paths.orderBy(F.desc("path_length"), *[F.asc_nulls_first(c) for c in keys]).limit(k)


def low_segments(
    facts: DataFrame,
    day: str | _dt.date = DAY,
    ceiling: int = CEILING,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Segments between consecutive low positions of each session on one day.

    Points at or above the ceiling are dropped first, so a segment may bridge
    them. NULL and empty session names are each one group.
    """
    points = day_rows(facts, day).where(
        F.col("Lat").isNotNull() & F.col("Lng").isNotNull() & (F.col("Alt") < ceiling)
    ).select(
        F.col("SessionID").isNull().alias("_null_session"),
        F.coalesce(F.col("SessionID"), F.lit("")).alias("_session"),
        fact_datetime(F.col("DMG"), F.col("TMG")).alias("_at"),
        "Lng",
        "Lat",
        "Alt",
    )
    linked = previous_row(
        points,
        keys=["_null_session", "_session"],
        order=[F.col("_at"), F.col("Lng"), F.col("Lat"), F.col("Alt")],
        carry={"_p": point_text(F.col("Lng"), F.col("Lat"))},
        bucket=time_bucket(F.unix_micros(F.col("_at").cast("timestamp")), bucket_seconds),
    )
    return linked.where(F.col("_prev").isNotNull()).select(
        F.col("Alt").cast("bigint").alias("Alt"),
        segment_text(point_text(F.col("Lng"), F.col("Lat")), F.col("_prev")["_p"]).alias("line"),
    )


#: Values that a transponder sends in turns, so that a position comes without most of them.
CARRIED = ["Alt", "CS", "GS", "Trk", "VR", "Sq"]


def completed_positions(session_rows: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every position of flat session rows with the values last reported in its session.

    Returns SessionID, Hex, MG, Lat, Lng and the ``CARRIED`` fields. Each of these is the row's own value or else the
    session's latest one up to then, NULL if there is none; of several at that instant the greatest.
    """
    rows = session_rows.select(
        "SessionID", "Hex", fact_datetime(F.col("DMG"), F.col("TMG")).cast("timestamp").alias("MG"), "Lat", "Lng", *CARRIED
    )
    filled = last_known(rows, ["SessionID"], F.col("MG"), CARRIED, bucket_seconds)
    return filled.where(F.col("Lat").isNotNull() & F.col("Lng").isNotNull())


def nested_for_day(nested: DataFrame, day: str | _dt.date = DAY) -> DataFrame:
    """Nested sessions that start on a day (UTC); prunes by ``window_date`` when present."""
    rows = nested
    if "window_date" in nested.columns:
        rows = rows.where(F.col("window_date") == _day(day))
    return rows.where(F.to_date(F.col("window_start")) == _day(day))


def _sorted_children(children: Column) -> Column:
    return F.array_sort(
        F.transform(children, lambda c: F.struct(c["MG"].alias("MG"), c["Lng"].alias("Lng"), c["Lat"].alias("Lat"), c["Alt"].alias("Alt")))
    )


def top_paths_nested(
    nested: DataFrame, registry: DataFrame, day: str | _dt.date = DAY, k: int = TOP_K
) -> DataFrame:
    """Top k paths from nested sessions: each session counts whole under its start day.

    The points of a session already sit in one row, so paths are computed in
    place without any shuffle; only one row per session meets the registry.
    """
    pts = F.filter(F.col("transponder"), lambda c: c["Lat"].isNotNull() & c["Lng"].isNotNull())
    paths = (
        nested_for_day(nested, day)
        .select(F.lower("Hex").alias("icao24"), "window_start", pts.alias("_pts"))
        .where(F.size("_pts") > 0)
        .select(
            "icao24",
            "window_start",
            F.array_min(F.transform("_pts", lambda c: c["Alt"])).alias("lowest"),
            F.size("_pts").alias("_n"),
            "_pts",
        )
    )
    identities = known_operators(registry).groupBy("icao24", "operator", "manufacturername", "model").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    joined = paths.join(identities, "icao24").select(
        "icao24",
        "window_start",
        "operator",
        F.col("lowest").cast("bigint").alias("lowest"),
        "manufacturername",
        "model",
        "_pts",
        (F.col("_n") * F.col("_copies")).cast("bigint").alias("path_length"),
    )
    best = top_paths(joined, k, ["icao24", "window_start", "operator", "manufacturername", "model"])
    line = line_text(F.transform(_sorted_children(F.col("_pts")), lambda p: point_text(p["Lng"], p["Lat"])))
    return best.select(*(line.alias("flightpath") if c == "_pts" else c for c in best.columns))


def low_segments_nested(nested: DataFrame, day: str | _dt.date = DAY, ceiling: int = CEILING) -> DataFrame:
    """Low segments from nested sessions, computed inside each session row.

    Each low child is paired with its predecessor by zipping the sorted
    points with a shifted copy of their texts: linear in the session length.
    """
    low = F.filter(
        F.col("transponder"),
        lambda c: c["Lat"].isNotNull() & c["Lng"].isNotNull() & (c["Alt"] < ceiling),
    )
    rows = nested_for_day(nested, day).select("Hex", "window_start", _sorted_children(low).alias("_pts"))
    rows = rows.withColumn("_txt", F.transform("_pts", lambda p: point_text(p["Lng"], p["Lat"])))
    segments = F.filter(
        F.zip_with(
            F.arrays_zip(F.col("_pts"), F.col("_txt")),
            previous_elements(F.col("_txt")),
            lambda cur, prev: F.struct(
                prev.isNotNull().alias("has_prev"),
                cur["_pts"]["Alt"].alias("Alt"),
                segment_text(cur["_txt"], prev).alias("line"),
            ),
        ),
        lambda s: s["has_prev"],
    )
    return rows.select("Hex", "window_start", F.inline(segments)).select(
        "Hex", "window_start", F.col("Alt").cast("bigint").alias("Alt"), "line"
    )


def traffic_by_day(facts: DataFrame) -> DataFrame:
    """Per day of the flat fact table: aircraft, sessions, messages and positioned messages.

    Counts are exact. Rows are first reduced per (day, address, session) with
    map-side partial aggregation, so a hot aircraft costs one small row per
    session, not a shuffle of its messages.
    """
    positioned = F.col("Lat").isNotNull() & F.col("Lng").isNotNull()
    per_session = facts.groupBy("DMG", "Hex", "SessionID").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(positioned, 1)).alias("_p")
    )
    return per_session.groupBy("DMG").agg(
        F.countDistinct("Hex").alias("aircraft"),
        F.countDistinct("SessionID").alias("sessions"),
        F.sum("_n").alias("messages"),
        F.sum("_p").alias("positions"),
    )
