"""Build the warehouse tables once per session from an input folder.

The trajectory reports read the fact tables and the registry table. Given an
input folder, this module fills them the way production does: the flat and
nested fact tables receive the closed sessions of the feed (the rows the
ingest streams write: every accepted message that is not late) plus the
backfilled history, and the registry file is loaded once as Parquet. The
tables live in a fresh database under the shared folder and are reused by
later jobs in the same session. Each is filled when a job first reads it, so a
report over the flat table does not wait for the nested one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.operators import messages, sessions
from skytrail.runtime import fresh_dir, use_utc
from skytrail.sources import feed, history, lookups, tables
from skytrail.sources.tables import append_flat, append_nested, declare_fact_tables

GAP_SECONDS = 60
DELAY_SECONDS = 120

_declared: dict[tuple[str, str], tuple[str, str]] = {}
_built: dict[tuple[str, str], dict[str, str]] = {}


def on_time(accepted: DataFrame, gap_seconds: float = GAP_SECONDS, delay_seconds: float = DELAY_SECONDS) -> DataFrame:
    """Accepted messages the session streams keep: published within gap + delay of MG."""
    lateness = F.unix_micros("publish_time") - F.unix_micros("MG")
    return accepted.where(lateness <= F.lit(int((gap_seconds + delay_seconds) * 1_000_000)))


def late(accepted: DataFrame, gap_seconds: float = GAP_SECONDS, delay_seconds: float = DELAY_SECONDS) -> DataFrame:
    """Accepted messages the session streams drop as late."""
    lateness = F.unix_micros("publish_time") - F.unix_micros("MG")
    return accepted.where(lateness > F.lit(int((gap_seconds + delay_seconds) * 1_000_000)))


def accepted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, typed messages of the feed; redeliveries still present."""
    return messages.accepted(messages.classify(feed.read_feed(spark, f"{data_dir}/sbs_feed.parquet")))


def ingested_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessioned messages as the ingest streams store them, once the input has ended."""
    return sessions.assign_sessions(on_time(accepted_feed(spark, data_dir)))


def _fill(spark: SparkSession, data_dir: str, kind: str, flat: str, nested: str) -> str:
    """Fill one table and return its name. After a failure it can be repeated."""
    if kind == "registry":
        path = fresh_dir(spark, "registry")
        lookups.load_registry(spark, f"{data_dir}/registry_csv.parquet", path)
        return path
    if kind == "nested":
        append_nested(spark, nested, sessions.nest(ingested_sessions(spark, data_dir)), "sessions", True)
        return nested
    append_flat(spark, flat, sessions.flat_rows(ingested_sessions(spark, data_dir), keep=("msg_id",)), "sessions")
    append_flat(spark, flat, history.cast_history(spark.read.parquet(f"{data_dir}/flight_history.parquet")), "history")
    return flat


def warehouse(spark: SparkSession, data_dir: str, *kinds: str) -> dict[str, str]:
    """Names of the tables built from ``data_dir``: ``flat``, ``nested`` and ``registry``, or those in ``kinds``.

    Each is built on first use.
    """
    use_utc(spark)
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _declared:
        root = fresh_dir(spark, "warehouse")
        _declared[key] = declare_fact_tables(spark, f"flights_{uuid.uuid4().hex[:10]}", root)
    names = _built.setdefault(key, {})
    for kind in kinds or ("flat", "nested", "registry"):
        if kind not in names:
            names[kind] = _fill(spark, data_dir, kind, *_declared[key])
    return names


def flat_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_flat(spark, warehouse(spark, data_dir, "flat")["flat"])


def nested_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_nested(spark, warehouse(spark, data_dir, "nested")["nested"])


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(warehouse(spark, data_dir, "registry")["registry"])
