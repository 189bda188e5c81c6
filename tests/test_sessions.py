"""Sessions: the worked example, gap edges, and a brute-force comparison."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytrail.operators import messages, sessions

# Made-up example lines: sessions of three aircraft around midnight.
EXAMPLE = [
    "MSG,3,1,1,A00001,1,2020/12/02,10:00:00.000,2020/12/02,10:00:00.050,,3000,,,33.00000,-117.00000,,,0,0,0,0",
    "MSG,1,1,1,A00001,1,2020/12/02,10:00:20.000,2020/12/02,10:00:20.050,TEST123 ,,,,,,,,,,,0",
    "MSG,3,1,1,A00001,1,2020/12/02,10:00:40.000,2020/12/02,10:00:40.050,,7000,,,33.01000,-117.01000,,,0,0,0,0",
    "MSG,3,1,1,A00001,2,2020/12/02,10:01:39.999,2020/12/02,10:01:40.049,,6000,,,33.02000,-117.02000,,,0,0,0,0",
    "MSG,3,1,1,A00001,2,2020/12/02,10:02:39.999,2020/12/02,10:02:40.049,,5000,,,33.03000,-117.03000,,,0,0,0,0",
    "MSG,3,1,2,A00002,3,2020/12/01,23:59:50.000,2020/12/01,23:59:50.050,,1000,,,32.50000,-116.50000,,,0,0,0,0",
    "MSG,3,1,2,A00002,3,2020/12/02,00:00:10.000,2020/12/02,00:00:10.050,,1200,,,32.51000,-116.51000,,,0,0,0,0",
    "MSG,3,1,3,A00003,4,2020/12/02,10:00:00.000,2020/12/02,10:00:00.050,,2000,,,34.00000,-118.00000,,,0,0,0,0",
]


def example_messages(spark, lines=EXAMPLE):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "msg_id long, line string")
    return messages.accepted(messages.classify(df, payload="line"))


def test_worked_example_flat(spark):
    flat = sessions.flat_rows(sessions.assign_sessions(example_messages(spark)))
    names = sorted(r.SessionID for r in flat.collect())
    assert names == sorted(
        ["A00001 2020-12-02 10:00:00.000000"] * 4
        + ["A00001 2020-12-02 10:02:39.999000", "A00003 2020-12-02 10:00:00.000000"]
        + ["A00002 2020-12-01 23:59:50.000000"] * 2
    )


def test_worked_example_nested(spark):
    nested = sessions.nest(sessions.assign_sessions(example_messages(spark))).collect()
    assert len(nested) == 4
    by_start = {(r.Hex, r.window_start): r for r in nested}
    first = by_start[("A00001", dt.datetime(2020, 12, 2, 10, 0, 0))]
    assert first.FID == 2 and first.SID == 1 and len(first.transponder) == 4
    assert [c.MG for c in first.transponder] == sorted(c.MG for c in first.transponder)
    midnight = by_start[("A00002", dt.datetime(2020, 12, 1, 23, 59, 50))]
    assert len(midnight.transponder) == 2


def test_first_message_names(spark):
    rows = sessions.first_message_names(sessions.assign_sessions(example_messages(spark))).collect()
    assert "A00002 2020-12-01 23:59:50.000" in {r.SessionID for r in rows}


def test_summary(spark):
    s = {r.SessionID: r for r in sessions.summarize(sessions.assign_sessions(example_messages(spark))).collect()}
    first = s["A00001 2020-12-02 10:00:00.000000"]
    assert first.messages == 4 and first.positions == 3
    assert first.last_message == dt.datetime(2020, 12, 2, 10, 1, 39, 999000)


def test_redeliveries_counted_once(spark):
    lines = EXAMPLE[:2] + [EXAMPLE[1]]
    df = spark.createDataFrame([(0, lines[0]), (1, lines[1]), (1, lines[1]), (2, lines[1])], "msg_id long, line string")
    acc = messages.accepted(messages.classify(df, payload="line"))
    rows = sessions.assign_sessions(acc).collect()
    assert sorted(r.msg_id for r in rows) == [0, 1, 2]


def brute_force(df, gap_seconds):
    w = Window.partitionBy("Hex").orderBy("MG")
    gap = F.unix_micros("MG") - F.unix_micros(F.lag("MG").over(w))
    opens = df.withColumn("_o", F.when(gap.isNull() | (gap >= int(gap_seconds * 1_000_000)), F.col("MG")))
    return opens.withColumn("session_start", F.max("_o").over(w.rowsBetween(Window.unboundedPreceding, 0)))


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["A00001", "B00002", "C00003"]), st.integers(0, 4 * 3600 * 1000)),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([60, 45.5, 600]),
)
def test_matches_brute_force(spark, events, gap):
    # Made-up messages at random times; times are often exactly 60 s apart.
    base = dt.datetime(2026, 5, 11, 23, 0, 0)
    lines = []
    for i, (hexa, ms) in enumerate(events):
        if i % 3 == 0 and lines:
            ms = events[i - 1][1] + 60_000
        t = base + dt.timedelta(milliseconds=ms)
        d, tm = t.strftime("%Y/%m/%d"), t.strftime("%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
        lines.append(f"MSG,3,1,1,{hexa},1,{d},{tm},{d},{tm},,100,,,1.0,2.0,,,0,0,0,0")
    random.Random(len(lines)).shuffle(lines)
    msgs = example_messages(spark, lines)
    got = sessions.assign_sessions(msgs, gap).select("msg_id", "session_start")
    want = brute_force(msgs, gap).select("msg_id", "session_start")
    assert sorted(got.collect()) == sorted(want.collect())


def test_unnest_positions(spark):
    nested = sessions.nest(sessions.assign_sessions(example_messages(spark)))
    children = sessions.unnest(nested).collect()
    assert len(children) == 8
    first = sorted(c.position for c in children if c.Hex == "A00001" and c.window_start == dt.datetime(2020, 12, 2, 10))
    assert first == [1, 2, 3, 4]


def test_text_file_replay(spark, tmp_path):
    from skytrail.sources.feed import read_lines

    path = tmp_path / "lines.txt"
    path.write_text("\n".join(EXAMPLE + [EXAMPLE[0], "junk line"]) + "\n")
    acc = messages.accepted(messages.classify(read_lines(spark, str(path))))
    flat = sessions.flat_rows(sessions.assign_sessions(acc, id_col=None)).collect()
    assert len(flat) == 9
    assert sum(r.SessionID == "A00001 2020-12-02 10:00:00.000000" for r in flat) == 5


def test_sessions_come_out_clustered_after_two_shuffles(spark):
    # The first sorts each piece of a session, the second brings its pieces together in the order of storage.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sessioned = example_messages(spark).withColumn("session_start", F.col("MG"))
        plan = sessions.nest(sessioned)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert len(exchanges) == 2 and "rangepartitioning" in exchanges[0]
    # The texts that break ties stay behind.
    assert "_text" not in exchanges[0]


def test_messages_of_equal_times_are_ordered_by_text(spark):
    # Made-up messages of one instant that differ in a field before or after the times.
    numbers = [("1", "20", "3"), ("1", "2", "3"), ("12", "1", "3"), ("01", "9", "3"), ("1", "2", "30"), ("1", "2", "03")]
    when = "2026/05/12,10:00:00.000"
    lines = [f"MSG,3,{sid},{aid},A00001,{fid},{when},{when},{cs},{alt},,,,,,,0,0,0,0" for sid, aid, fid in numbers for cs in ("", "B", "AB") for alt in (5, 40)]
    alts = {text: (text.split(",")[10] or None, int(text.split(",")[11])) for text in lines}
    df = spark.createDataFrame(list(enumerate(lines)), "msg_id long, line string")
    nested = sessions.nest(sessions.assign_sessions(messages.accepted(messages.classify(df, payload="line")))).collect()
    assert [[(c.CS, c.Alt) for c in r.transponder] for r in nested] == [[alts[text] for text in sorted(lines)]]
    assert str(nested[0].SID) == str(int(max(lines).split(",")[2]))
