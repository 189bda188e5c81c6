"""Folding late messages into stored sessions."""

import random
import uuid

from skytrail.operators import messages, sessions
from skytrail.plans import repair
from skytrail.sources import tables


def made_up_messages(spark, rows):
    """Typed messages from (msg_id, aircraft, seconds after 23:00)."""
    lines = []
    for i, hexa, at in rows:
        day, time = (12, at + 23 * 3600) if at < 3600 else (13, at - 3600)
        d, t = f"2026/05/{day}", f"{time // 3600:02d}:{time // 60 % 60:02d}:{time % 60:02d}.000"
        lines.append((i, f"MSG,3,1,1,{hexa},1,{d},{t},{d},{t},,100,,,1.0,2.0,,,0,0,0,0"))
    return messages.accepted(messages.classify(spark.createDataFrame(lines, "msg_id long, line string"), payload="line"))


def new_table(spark, tmp_path, on_time):
    flat, _ = tables.declare_fact_tables(spark, f"r_{uuid.uuid4().hex[:8]}", str(tmp_path / uuid.uuid4().hex))
    tables.append_flat(spark, flat, sessions.flat_rows(sessions.assign_sessions(on_time), keep=("msg_id",)))
    return flat


def report_of(rows):
    return {(r.SessionID, r.messages_before, r.messages_after) for r in rows.collect()}


def test_late_messages_extend_rename_merge_and_start_sessions(spark, tmp_path):
    on_time = [(1, "A00001", 0), (2, "A00001", 100), (3, "B00002", 3590), (4, "C00003", 500), (5, "D00004", 10)]
    # 6 joins two sessions, 7 and 8 together give one an earlier start, 9 lengthens one past midnight, 10 starts one.
    late = [(6, "A00001", 50), (7, "C00003", 400), (8, "C00003", 450), (9, "B00002", 3610), (10, "E00005", 5)]
    flat = new_table(spark, tmp_path, made_up_messages(spark, on_time))
    # A row from another source under the name of a session that changes.
    foreign = tables.read_flat(spark, flat).where("Hex = 'A00001'").limit(1)
    tables.append_flat(spark, flat, foreign)
    foreign = tables.read_stored(spark, flat).where("msg_id IS NULL").collect()
    untouched = tables.read_flat(spark, flat).where("Hex = 'D00004'").collect()
    got = report_of(repair.fold_late_messages(spark, flat, made_up_messages(spark, late)))
    day = "2026-05-12"
    assert got == {
        (f"A00001 {day} 23:00:00.000000", 1, 3), (f"A00001 {day} 23:01:40.000000", 1, 0), (f"B00002 {day} 23:59:50.000000", 1, 2),
        (f"C00003 {day} 23:08:20.000000", 1, 0), (f"C00003 {day} 23:06:40.000000", 0, 3), (f"E00005 {day} 23:00:05.000000", 0, 1),
    }
    assert tables.read_stored(spark, flat).where("msg_id IS NULL").collect()[0].SessionID == foreign[0].SessionID
    assert tables.read_flat(spark, flat).where("Hex = 'D00004'").collect() == untouched
    assert tables.read_flat(spark, flat).count() == 11
    assert repair.fold_late_messages(spark, flat, made_up_messages(spark, late)).count() == 0
    assert tables.read_flat(spark, flat).count() == 11


def test_repaired_tables_equal_sessions_of_all_messages(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    rows = [(i, f"A0000{rng.randrange(3)}", rng.randrange(0, 7000)) for i in range(300)]
    every = made_up_messages(spark, rows)
    flat = new_table(spark, tmp_path, every.where("msg_id % 3 > 0"))
    before = sorted(tables.read_flat(spark, flat).collect())

    # Interrupted just before the corrections show, a repair changes nothing.
    hide, calls = tables._hide, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("lost")
        hide(*args)

    monkeypatch.setattr(tables, "_hide", stop)
    try:
        repair.fold_late_messages(spark, flat, every.where("msg_id % 3 = 0"))
    except RuntimeError:
        pass
    monkeypatch.setattr(tables, "_hide", hide)
    assert sorted(tables.read_flat(spark, flat).collect()) == before

    # The messages come in two lots that overlap.
    for late in ("msg_id % 6 = 0", "msg_id % 3 = 0"):
        report = repair.fold_late_messages(spark, flat, every.where(late))
        assert report.where("messages_before = messages_after").count() == 0
    assert sorted(tables.read_flat(spark, flat).collect()) == sorted(sessions.flat_rows(sessions.assign_sessions(every)).collect())
