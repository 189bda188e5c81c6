"""Validation and typing of single payloads (hand-worked cases)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytrail.operators import messages

# A made-up but well-formed SBS line; each case below changes it.
BASE = "MSG,3,1,1,A00001,1,2020/12/02,10:00:00.000,2020/12/02,10:00:00.050,,3000,,,33.00000,-117.00000,,,0,0,0,0"
FIELDS = BASE.split(",")


def with_field(i, value):
    f = list(FIELDS)
    f[i] = value
    return ",".join(f)


def classify(spark, payloads):
    rows = [(i, dt.datetime(2020, 12, 2, 10), bytearray(p)) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_id long, publish_time timestamp, value binary")
    return {r["msg_id"]: r for r in messages.classify(df).collect()}


CASES = [
    # (payload bytes, expected reason, check on accepted row)
    (BASE.encode() + b"\r\n", None, lambda r: r.message == BASE),
    (BASE.encode() + b",extra", None, lambda r: r.message == BASE),
    (BASE.encode() + b"\n" + BASE.encode(), None, lambda r: r.message == BASE),
    (with_field(21, "-1").encode(), None, lambda r: r.Gnd is None),
    (b" " + BASE.encode(), "grammar", None),
    (",".join(FIELDS[:21]).encode(), "grammar", None),
    (with_field(16, "-64").encode(), "grammar", None),
    (with_field(11, "-25").encode(), "grammar", None),
    (with_field(19, "-1").encode(), "grammar", None),
    (with_field(12, "250.5").encode(), "grammar", None),
    (with_field(4, "a00001").encode(), "grammar", None),
    (with_field(1, "").encode(), "grammar", None),
    (with_field(2, "").encode(), "grammar", None),
    (with_field(1, "9").encode(), None, lambda r: r.TT == 9),
    (with_field(0, "XYZ").encode(), None, lambda r: r.MT == "XYZ"),
    (with_field(10, " ").encode(), None, lambda r: r.CS == " "),
    (with_field(10, 'A"B').encode(), None, lambda r: r.CS == 'A"B'),
    (with_field(17, "0123").encode(), None, lambda r: r.Sq == 123),
    (with_field(2, "007").encode(), None, lambda r: r.SID == "007"),
    (with_field(14, "33.").encode(), None, lambda r: r.Lat == 33.0),
    (with_field(14, "-.5").encode(), None, lambda r: r.Lat == -0.5),
    (with_field(11, "٣٠٠٠").encode(), "grammar", None),
    (with_field(14, "-").encode(), "value", None),
    (with_field(6, "2020/13/02").encode(), "value", None),
    (with_field(7, "25:00:00.000").encode(), "value", None),
    (with_field(11, "98765432109876543210").encode(), "value", None),
    (with_field(3, "98765432109876543210").encode(), "value", None),
    (BASE.encode()[:20] + b"\xff\xfe" + BASE.encode()[20:], "encoding", None),
    (b"", "grammar", None),
]


def test_verdicts(spark):
    got = classify(spark, [c[0] for c in CASES])
    for i, (payload, reason, check) in enumerate(CASES):
        row = got[i]
        assert row.reason == reason, (payload, row.reason)
        if reason is None:
            assert check(row), (payload, row)


def test_typed_fields(spark):
    row = classify(spark, [BASE.encode()])[0]
    assert row.MG == dt.datetime(2020, 12, 2, 10, 0, 0)
    assert row.ML == dt.datetime(2020, 12, 2, 10, 0, 0, 50000)
    assert row.TMG == "10:00:00.000000" and row.TML == "10:00:00.050000"
    assert row.DMG == dt.date(2020, 12, 2)
    assert row.CS is None and row.Alt == 3000 and row.Lng == -117.0 and row.Sq is None


def test_one_row_per_message_id(spark):
    rows = [(7, dt.datetime(2020, 12, 2), bytearray(BASE.encode()))] * 3 + [(8, dt.datetime(2020, 12, 2), bytearray(BASE.encode()))]
    df = spark.createDataFrame(rows, "msg_id long, publish_time timestamp, value binary")
    kept = messages.one_per_message(messages.accepted(messages.classify(df)))
    assert sorted(r.msg_id for r in kept.collect()) == [7, 8]


def test_no_python_in_plan(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), bytearray(BASE.encode()))], "msg_id long, publish_time timestamp, value binary")
    plan = messages.accepted(messages.classify(df))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
