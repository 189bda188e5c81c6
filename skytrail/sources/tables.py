"""The flat and nested fact tables.

Each fact table is a view over a stored Parquet table, ``<name>_batches``, which is partitioned by the
batch that wrote the rows and by day (``DMG`` for flat rows, ``window_date`` - the UTC day of
``window_start`` - for nested rows). Writers range-partition and sort each day's rows on ``Hex``, so Parquet
min/max statistics skip files on address filters, and a filter on the day prunes partitions.

* An append overwrites its own batch only, so repeating it under the same name writes its rows once.
* To replace partitions, the new rows are first written as a batch that the view leaves out. One
  change of the view then shows them and hides what they replace, so readers see the old rows or the new
  ones. Batches that arrive in between are in neither list and stay.

Replaced partitions leave the catalog, but their files stay for readers that still use them. Flat rows
from the message feed keep their queue id in the stored column ``msg_id``, which the view does not show.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from skytrail.schemas import FLAT_COLUMNS, FLAT_SCHEMA, NESTED_SCHEMA

FLAT_TABLE = "transponder"
NESTED_TABLE = "transponder_v2"
LABEL = "flightdata"

_MESSAGE_ID = StructField("msg_id", LongType(), True, {"comment": "Queue id of a message from the feed"})
_WINDOW_DATE = StructField("window_date", DateType(), True, {"comment": "UTC day of window_start"})
_BATCH = StructField("batch", StringType(), True, {"comment": "Name of the append that wrote the row"})


def stored_name(table: str) -> str:
    """The stored table behind a fact table."""
    return f"{table}_batches"


def _declare(spark: SparkSession, table: str, path: str, stored: StructType, shown: list[str], day: str, about: str) -> None:
    columns = []
    for f in stored.fields:
        comment = (f.metadata or {}).get("comment", "").replace("'", "\\'")
        columns.append(f"`{f.name}` {f.dataType.simpleString()} COMMENT '{comment}'")
    properties = f"TBLPROPERTIES ('label' = '{LABEL}', 'clustering' = 'Hex')"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {stored_name(table)} ({", ".join(columns)}) USING parquet
PARTITIONED BY (batch, {day}) LOCATION '{path}' COMMENT '{about}, by batch' {properties}"""
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {table} COMMENT '{about}' {properties} AS SELECT {', '.join(shown)} FROM {stored_name(table)}"
    )


def declare_flat(spark: SparkSession, table: str, path: str) -> None:
    """Create the flat fact table at ``path`` if it does not exist."""
    stored = StructType([*FLAT_SCHEMA.fields, _MESSAGE_ID, _BATCH])
    _declare(spark, table, path, stored, FLAT_COLUMNS, "DMG", "Transponder messages, one row per message, named by session")


def declare_nested(spark: SparkSession, table: str, path: str) -> None:
    """Create the nested fact table at ``path`` if it does not exist."""
    stored = StructType([*NESTED_SCHEMA.fields, _WINDOW_DATE, _BATCH])
    shown = [*NESTED_SCHEMA.fieldNames(), "window_date"]
    _declare(spark, table, path, stored, shown, "window_date", "Transponder sessions, one row per session with its messages nested")


def declare_fact_tables(spark: SparkSession, database: str, root: str) -> tuple[str, str]:
    """Create the database and both empty fact tables if they do not exist.

    Returns the qualified names (flat, nested).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    flat, nested = f"{database}.{FLAT_TABLE}", f"{database}.{NESTED_TABLE}"
    declare_flat(spark, flat, f"{root}/{FLAT_TABLE}")
    declare_nested(spark, nested, f"{root}/{NESTED_TABLE}")
    return flat, nested


def new_batch(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


def _write(spark: SparkSession, table: str, rows: DataFrame, batch: str | None, day: str, order: list[str], is_new: bool = False, is_dealt: bool = False) -> None:
    names = [c for c in spark.table(stored_name(table)).columns if c != "batch"]
    # Range bounds on (day, Hex, time) keep each file's addresses contiguous while a
    # hot aircraft can still spread over several files.
    dealt = rows.select(*names) if is_dealt else rows.select(*names).repartitionByRange(day, *order)
    clustered = dealt.sortWithinPartitions(day, *order)
    # A new batch has nothing to overwrite, and its rows may come from this table.
    insert = "INTO" if is_new or batch is None else "OVERWRITE"
    batch = batch or new_batch("append")
    spark.sql(f"INSERT {insert} TABLE {stored_name(table)} PARTITION (batch = '{batch}', {day}) SELECT * FROM {{rows}}", rows=clustered)


def append_flat(spark: SparkSession, table: str, rows: DataFrame, batch: str | None = None, is_new: bool = False) -> None:
    """Append flat rows (the 23 fact columns, and ``msg_id`` if they have one), clustered on Hex.

    A repeated append under the same ``batch`` name replaces the rows of the first, unless the caller knows that
    the batch ``is_new``. Names consist of ASCII letters, digits and hyphens.
    """
    if "msg_id" not in rows.columns:
        rows = rows.withColumn("msg_id", F.lit(None).cast("long"))
    _write(spark, table, rows, batch, "DMG", ["Hex", "TMG"], is_new)


def append_nested(spark: SparkSession, table: str, rows: DataFrame, batch: str | None = None, is_dealt: bool = False) -> None:
    """Append nested session rows by day of window_start, clustered on Hex; ``batch`` as for flat rows.

    Rows that come straight from :func:`skytrail.operators.sessions.nest` are dealt to tasks in that order already.
    """
    rows = rows.withColumn("window_date", F.to_date("window_start"))
    _write(spark, table, rows, batch, "window_date", ["Hex", "window_start"], is_dealt=is_dealt)


def _hidden(spark: SparkSession, table: str) -> list[str]:
    """What the view leaves out: names of batches, and partitions as ``day/batch``."""
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'View Text'").first().data_type
    listed = re.search(r"batch NOT IN \(([^)]*)\)", text)
    return re.findall(r"'([^']+)'", listed[1]) if listed else []


def partition_name(day: str) -> Column:
    """``day/batch`` of a stored row; the day may be missing."""
    return F.concat(F.coalesce(F.col(day).cast("string"), F.lit("")), F.lit("/"), "batch")


def _hide(spark: SparkSession, table: str, hidden: list[str]) -> None:
    """Changes in one step what the view leaves out."""
    stored = stored_name(table)
    day = spark.table(stored).columns[-1]
    where = ""
    if hidden:
        listed = ", ".join(f"'{name}'" for name in sorted(hidden))
        where = f" WHERE batch NOT IN ({listed}) AND concat(coalesce(CAST({day} AS STRING), ''), '/', batch) NOT IN ({listed})"
    spark.sql(f"ALTER VIEW {table} AS SELECT {', '.join(spark.table(table).columns)} FROM {stored}{where}")


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The rows that the fact table shows, with their stored columns ``batch`` and, if flat, ``msg_id``."""
    spark.catalog.refreshTable(stored_name(table))
    rows, hidden = spark.table(stored_name(table)), _hidden(spark, table)
    if not hidden:
        return rows
    return rows.where(~F.col("batch").isin(hidden) & ~partition_name(rows.columns[-1]).isin(hidden))


def replace_flat(spark: SparkSession, table: str, partitions: list[str], rows: DataFrame) -> None:
    """Replace partitions of the flat table, named ``day/batch``, by ``rows`` in one step for readers.

    Stopped before that step it changes nothing that readers see, so it can be started again. One
    replacement may run on a table at a time; appends may go on meanwhile.
    """
    batch = new_batch("replaced")
    # Partitions that were replaced earlier have left the catalog and need no hiding.
    listed = [r.partition.split("/") for r in spark.sql(f"SHOW PARTITIONS {stored_name(table)}").collect()]
    days = ((day.removeprefix("DMG=").replace("__HIVE_DEFAULT_PARTITION__", ""), old.removeprefix("batch=")) for old, day in listed)
    present = {f"{day}/{old}" for day, old in days}
    hidden = [name for name in _hidden(spark, table) if name in present or "/" not in name]
    _hide(spark, table, [*hidden, batch])
    append_flat(spark, table, rows, batch, is_new=True)
    _hide(spark, table, [*hidden, *partitions])
    for name in partitions:
        day, _, old = name.rpartition("/")
        spec = f"DMG = DATE'{day}'" if day else "DMG = NULL"
        spark.sql(f"ALTER TABLE {stored_name(table)} DROP IF EXISTS PARTITION (batch = '{old}', {spec})")


def read_flat(spark: SparkSession, table: str) -> DataFrame:
    """The flat fact rows, in fact column order.

    The table is refreshed first: streams append from their own session, so a
    file listing cached here may be out of date.
    """
    spark.catalog.refreshTable(stored_name(table))
    return spark.table(table)


def read_nested(spark: SparkSession, table: str) -> DataFrame:
    """The nested session rows, with their ``window_date`` partition column."""
    spark.catalog.refreshTable(stored_name(table))
    return spark.table(table)


def recluster_day(spark: SparkSession, table: str, day: str) -> DataFrame:
    """Rewrite one day of the flat table sorted on Hex, in one batch, and return the day's rows.

    Readers see the day as it was or as it is now. Rows that other jobs append meanwhile stay.
    """
    rows = read_stored(spark, table).where(F.col("DMG") == F.lit(day).cast("date"))
    batches = [r.batch for r in rows.select("batch").distinct().collect()]
    if batches:
        # Batches that arrive from here on are not copied, so they must not be read either.
        replace_flat(spark, table, [f"{day}/{b}" for b in batches], rows.where(F.col("batch").isin(batches)))
    return read_flat(spark, table).where(F.col("DMG") == F.lit(day).cast("date"))
