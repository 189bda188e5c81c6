"""Folds late messages into the sessions of the flat fact table.

The session streams set late messages aside, so a stored session may be too short, start too late, or
be two that belong together. The repair compares one small row per stored session with the late
messages, works out the sessions as they should be, and rewrites only the partitions
that hold a session that changes. Readers see the table as it was until the last step shows all
corrections at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.functions.timetext import fact_datetime, session_name
from skytrail.operators import sessions
from skytrail.runtime import fresh_dir
from skytrail.schemas import MESSAGE_FIELDS
from skytrail.sources import tables


def _stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def regroup(held: DataFrame, late: DataFrame, gap_seconds: float = sessions.GAP_SECONDS) -> DataFrame:
    """The sessions that late messages change.

    ``held`` has SessionID, Hex, first and last (epoch microseconds) and n, its number of messages; ``late`` has Hex and
    MG. Returns Hex, the start of the corrected session, and either the SessionID and n of a stored session that
    goes into it or the slice and n of late messages that do.
    """
    t = F.unix_micros("MG")
    slices = late.groupBy("Hex", F.col("_slice")).agg(F.min(t).alias("first"), F.max(t).alias("last"), F.count("*").alias("n"))
    near = held.join(slices.select("Hex").distinct(), "Hex", "left_semi")
    merged = sessions.merge_spans(near.unionByName(slices, allowMissingColumns=True), gap_seconds)
    changed = merged.where("_slice is not null").select("Hex", "session_start").distinct()
    return merged.join(changed, ["Hex", "session_start"], "left_semi")


def fold_late_messages(spark: SparkSession, table: str, late: DataFrame, gap_seconds: float = sessions.GAP_SECONDS) -> DataFrame:
    """Put late messages into the flat fact table and correct the sessions that they touch.

    ``late`` has typed messages with their ``msg_id``. One whose id the table already holds in a session is skipped,
    so a repair can be repeated, and one that was interrupted can be started again. Rows from other
    sources than the feed stay as they are, whatever their session name. Returns one row per SessionID
    whose number of feed rows changes: SessionID, Hex, messages_before and messages_after, 0 where there is none.
    """
    rows = tables.read_stored(spark, table)
    in_session = F.col("msg_id").isNotNull() & (F.col("SessionID") != "")
    known = rows.where(in_session).select("DMG", "msg_id")
    columns = ["msg_id", "MG", *MESSAGE_FIELDS]
    fresh = late.select(*columns, sessions.slice_of(gap_seconds)).distinct().join(known, ["DMG", "msg_id"], "left_anti")
    fresh = _stored(spark, fresh, "late")

    at = F.unix_micros(fact_datetime(F.col("DMG"), F.col("TMG")).cast("timestamp"))
    held = rows.where(in_session).groupBy("SessionID", "Hex").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))
    name = session_name(F.col("Hex"), F.timestamp_micros("session_start"))
    changed = _stored(spark, regroup(held, fresh, gap_seconds).withColumn("new_name", name), "changed_sessions")

    before = changed.where("SessionID is not null").select("SessionID", "Hex", F.col("n").alias("before"), F.lit(0).alias("after"))
    after = changed.select(F.col("new_name").alias("SessionID"), "Hex", F.lit(0).alias("before"), F.col("n").alias("after"))
    report = before.union(after).groupBy("SessionID", "Hex").agg(F.sum("before").alias("messages_before"), F.sum("after").alias("messages_after"))
    report = _stored(spark, report, "repair_report")
    if changed.isEmpty():
        return report

    renamed = changed.where("SessionID is not null").select("SessionID", "new_name")
    touched = rows.where(in_session).join(renamed, "SessionID", "left_semi").select(tables.partition_name("DMG").alias("name"))
    partitions = [r.name for r in touched.distinct().collect()]  # no more than the table has
    kept = rows.where(tables.partition_name("DMG").isin(partitions)).join(renamed, "SessionID", "left")
    kept = kept.withColumn("SessionID", F.when(in_session, F.coalesce("new_name", "SessionID")).otherwise(F.col("SessionID")))
    added = fresh.join(changed.where("SessionID is null").select("Hex", "_slice", "new_name"), ["Hex", "_slice"])
    stored = ["SessionID", *MESSAGE_FIELDS, "msg_id"]
    tables.replace_flat(spark, table, partitions, kept.select(*stored).union(added.withColumn("SessionID", F.col("new_name")).select(*stored)))
    return report
