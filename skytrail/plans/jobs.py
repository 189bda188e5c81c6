"""The library's jobs, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` holds the input tables as Parquet: ``sbs_feed`` (raw queue
deliveries), ``flight_history`` (exported flat rows), ``registry_csv`` and
``type_csv`` (lookup files as line tables). Jobs that write tables put them
in fresh folders under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.operators import encounters, messages, sessions, tracks, traffic
from skytrail.plans import repair
from skytrail.plans import warehouse as wh
from skytrail.runtime import fresh_dir, use_utc
from skytrail.sources import feed, history, lookups, tables

DAY = tracks.DAY


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return messages.classify(feed.read_feed(spark, f"{data_dir}/sbs_feed.parquet"))


def _classified_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every queue message once, classified.

    Redeliveries repeat the whole row, so whole-row ``distinct`` removes them:
    a hash aggregate keyed on the row, combined map-side before the shuffle.
    """
    use_utc(spark)
    return messages.classify(feed.read_feed(spark, f"{data_dir}/sbs_feed.parquet").distinct())


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payloads, one row per queue message: (msg_id, message)."""
    return messages.accepted(_classified_once(spark, data_dir)).select("msg_id", "message")


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused payloads, one row per queue message, with bytes and reason."""
    rej = messages.rejected(_classified(spark, data_dir)).select("msg_id", "publish_time", "value", "reason")
    return rej.distinct()


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refused payloads to a quarantine table and return it."""
    path = fresh_dir(spark, "quarantine")
    rejected_payloads(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages split into their 22 typed fields plus MG and ML."""
    return messages.accepted(_classified_once(spark, data_dir)).select("msg_id", *messages.PARSED_COLUMNS)


def _replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.assign_sessions(messages.accepted(_classified(spark, data_dir)))


def flat_sessions_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed replayed into 60 s sessions: one flat row per accepted message."""
    return sessions.flat_rows(_replay(spark, data_dir))


def nested_sessions_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed replayed into one nested row per session."""
    return sessions.nest(_replay(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per session: address, start, last message, message and position counts."""
    return sessions.summarize(_replay(spark, data_dir))


def sessions_first_message_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat session rows named by the first message's date and millisecond time."""
    return sessions.first_message_names(_replay(spark, data_dir))


def messages_without_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted message as a flat row with an empty session name."""
    return sessions.without_sessions(messages.accepted(_classified_once(spark, data_dir)))


def late_message_report(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: float = wh.GAP_SECONDS,
    delay_seconds: float = wh.DELAY_SECONDS,
) -> DataFrame:
    """Accepted messages published more than gap + delay after they were generated."""
    acc = messages.accepted(_classified_once(spark, data_dir))
    return wh.late(acc, gap_seconds, delay_seconds).select(
        "msg_id",
        "Hex",
        "MG",
        "publish_time",
        ((F.unix_micros("publish_time") - F.unix_micros("MG")) / F.lit(1_000_000.0)).alias("late_seconds"),
    )


def aircraft_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the aircraft type file into a stored lookup table."""
    return lookups.load_types(spark, f"{data_dir}/type_csv.parquet", fresh_dir(spark, "aircraft_types"))


def registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant load of the aircraft registry file into a stored lookup table."""
    return lookups.load_registry(spark, f"{data_dir}/registry_csv.parquet", fresh_dir(spark, "registry"))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the exported history to the flat schema and append it to a fresh flat table."""
    use_utc(spark)
    root = fresh_dir(spark, "backfill")
    flat, _ = tables.declare_fact_tables(spark, f"backfill_{root.rsplit('-', 1)[-1]}", root)
    rows = history.cast_history(spark.read.parquet(f"{data_dir}/flight_history.parquet"))
    tables.append_flat(spark, flat, rows)
    return tables.read_flat(spark, flat)


def recluster_day(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Rewrite one day of the flat fact table clustered on Hex; returns that day's rows."""
    return tables.recluster_day(spark, wh.warehouse(spark, data_dir, "flat")["flat"], day)


def positions_for_day(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Positioned messages of one day from the flat fact table."""
    return tracks.positions_for_day(wh.flat_facts(spark, data_dir), day)


def positions_with_registry(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """A day's positions paired with registry records that name an operator."""
    return tracks.positions_with_registry(positions_for_day(spark, data_dir, day), wh.registry(spark, data_dir))


def session_paths(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Every flight path of a day, per session and registry identity."""
    return tracks.session_paths(positions_for_day(spark, data_dir, day), wh.registry(spark, data_dir))


def top_flight_paths(spark: SparkSession, data_dir: str, day: str = DAY, k: int = tracks.TOP_K) -> DataFrame:
    """The day's k flight paths with the most points."""
    return tracks.longest_session_paths(positions_for_day(spark, data_dir, day), wh.registry(spark, data_dir), k)


def low_altitude_segments(
    spark: SparkSession, data_dir: str, day: str = DAY, ceiling: int = tracks.CEILING
) -> DataFrame:
    """Segments between consecutive low positions of each session on one day."""
    return tracks.low_segments(wh.flat_facts(spark, data_dir), day, ceiling)


def top_flight_paths_nested(spark: SparkSession, data_dir: str, day: str = DAY, k: int = tracks.TOP_K) -> DataFrame:
    """The day's k longest paths from the nested table; sessions count whole under their start day."""
    return tracks.top_paths_nested(wh.nested_facts(spark, data_dir), wh.registry(spark, data_dir), day, k)


def low_altitude_segments_nested(
    spark: SparkSession, data_dir: str, day: str = DAY, ceiling: int = tracks.CEILING
) -> DataFrame:
    """Low-altitude segments from the nested table, each session whole under its start day."""
    return tracks.low_segments_nested(wh.nested_facts(spark, data_dir), day, ceiling)


def traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the flat fact table: aircraft, sessions, messages and positions."""
    return tracks.traffic_by_day(wh.flat_facts(spark, data_dir))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the silences between consecutive sessions of each aircraft in the whole feed."""
    return sessions.session_gaps(sessions.summarize(_replay(spark, data_dir)))


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the exported history: rows, exact repeats, unnamed rows, lower-case addresses."""
    return history.history_quality(spark.read.parquet(f"{data_dir}/flight_history.parquet"))


def completed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed position with the altitude, callsign, speed, track, climb and squawk last reported in its session."""
    return tracks.completed_positions(sessions.flat_rows(wh.ingested_sessions(spark, data_dir)))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the pairs of aircraft that flew close to each other, for airspace safety review."""
    return encounters.close_encounters(wh.flat_facts(spark, data_dir))


def operator_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and operator: aircraft, sessions, messages and kilometres flown."""
    return traffic.operator_activity(wh.flat_facts(spark, data_dir), wh.registry(spark, data_dir))


def unregistered_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft that the path reports leave out for want of a registry record with an operator, and why."""
    return traffic.unregistered_aircraft(wh.flat_facts(spark, data_dir), wh.registry(spark, data_dir))


def traffic_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions, aircraft and lowest altitude per hour and grid cell, for heat maps and receiver coverage."""
    return traffic.traffic_density(wh.flat_facts(spark, data_dir))


def late_session_repair(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: float = wh.GAP_SECONDS,
    delay_seconds: float = wh.DELAY_SECONDS,
) -> DataFrame:
    """Fold the feed's late messages into a flat table of its on-time sessions; returns the sessions that change."""
    use_utc(spark)
    root = fresh_dir(spark, "repair")
    flat, _ = tables.declare_fact_tables(spark, f"repair_{root.rsplit('-', 1)[-1]}", root)
    accepted = wh.accepted_feed(spark, data_dir)
    on_time = sessions.assign_sessions(wh.on_time(accepted, gap_seconds, delay_seconds), gap_seconds)
    tables.append_flat(spark, flat, sessions.flat_rows(on_time, keep=("msg_id",)))
    return repair.fold_late_messages(spark, flat, wh.late(accepted, gap_seconds, delay_seconds), gap_seconds)
