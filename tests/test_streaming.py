"""Ingest streams over small feeds written file by file."""

import datetime as dt
import json
import random
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from skytrail.operators import messages
from skytrail.sources import tables

T0 = dt.datetime(2026, 5, 12, 10, 0, 0)


def line(hexa, seconds, alt=1000):
    t = T0 + dt.timedelta(seconds=seconds)
    d, tm = t.strftime("%Y/%m/%d"), t.strftime("%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
    return f"MSG,3,1,1,{hexa},1,{d},{tm},{d},{tm},,{alt},,,45.00000,7.00000,,,0,0,0,0"


def session_ids(spark, flat):
    return sorted((r.SessionID, r.TMG) for r in tables.read_flat(spark, flat).collect())


def test_kafka_records_map_to_feed_rows(spark):
    from skytrail.sources.feed import kafka_records_to_feed

    # Made-up Kafka records: a redelivery repeats partition and offset.
    records = spark.createDataFrame(
        [(0, 5, T0, bytearray(b"x")), (3, 5, T0, bytearray(b"y")), (3, 5, T0, bytearray(b"y"))],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    rows = kafka_records_to_feed(records).collect()
    assert [r.msg_id for r in rows] == [5, (3 << 40) + 5, (3 << 40) + 5]
    assert kafka_records_to_feed(records).columns == ["msg_id", "publish_time", "value"]


PRINTING = """
from pyspark.sql import SparkSession
from skytrail.streaming import ingest

spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").getOrCreate()
records = spark.range(0, 400, 1, 8).selectExpr("to_json(struct(id, repeat('x', 50000) AS filler))")
ingest._print_in_tasks(records)
spark.stop()
"""
