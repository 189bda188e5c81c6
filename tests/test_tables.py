"""Fact tables: declaration, appends and atomic reclustering of a day."""

import uuid

from pyspark.sql import functions as F

from skytrail.operators import sessions
from skytrail.sources import tables
from test_sessions import example_messages


def test_declare_append_recluster(spark, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    flat, nested = tables.declare_fact_tables(spark, db, str(tmp_path / "wh"))
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {flat}").collect()}
    assert props["label"] == tables.LABEL and props["clustering"] == "Hex"
    comments = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE TABLE {flat}").collect()}
    assert comments["Hex"].startswith("Aircraft address")

    sessioned = sessions.assign_sessions(example_messages(spark))
    rows = sessions.flat_rows(sessioned)
    tables.append_flat(spark, flat, rows)
    tables.append_flat(spark, flat, rows)
    tables.append_nested(spark, nested, sessions.nest(sessioned))
    assert tables.read_flat(spark, flat).count() == 16
    assert tables.read_nested(spark, nested).where(F.col("window_date") == "2020-12-01").count() == 1

    day = tables.read_flat(spark, flat).where(F.col("DMG") == "2020-12-02")
    before = sorted(day.collect())
    other_before = sorted(tables.read_flat(spark, flat).where(F.col("DMG") != "2020-12-02").collect())
    after = tables.recluster_day(spark, flat, "2020-12-02")
    assert sorted(after.collect()) == before
    assert sorted(tables.read_flat(spark, flat).where(F.col("DMG") != "2020-12-02").collect()) == other_before
    stored = tables.read_stored(spark, flat).where("DMG = DATE'2020-12-02'")
    assert stored.select("batch").distinct().count() == 1
    files = stored.select("Hex", F.spark_partition_id().alias("p")).collect()
    assert [r.Hex for r in files] == sorted(r.Hex for r in files) or len({r.p for r in files}) > 1


def test_day_filter_prunes_partitions(spark, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    flat, _ = tables.declare_fact_tables(spark, db, str(tmp_path / "wh"))
    tables.append_flat(spark, flat, sessions.flat_rows(sessions.assign_sessions(example_messages(spark))))
    plan = tables.read_flat(spark, flat).where(F.col("DMG") == F.lit("2020-12-02").cast("date"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(DMG" in text


def test_recluster_keeps_rows_appended_in_between(spark, tmp_path, monkeypatch):
    flat, _ = tables.declare_fact_tables(spark, f"t_{uuid.uuid4().hex[:8]}", str(tmp_path / "wh"))
    rows = sessions.flat_rows(sessions.assign_sessions(example_messages(spark)))
    day = str(rows.select("DMG").first()[0])
    one = rows.where(f"DMG = DATE'{day}'").count()
    for times in (1, 2):
        tables.append_flat(spark, flat, rows)
        assert tables.recluster_day(spark, flat, day).count() == times * one

    append, calls = tables.append_flat, []

    def append_before_the_copy_shows(*args, **how):
        calls.append(args)
        append(spark, flat, rows)
        seen = tables.read_flat(spark, flat).where(f"DMG = DATE'{day}'")
        append(*args, **how)
        assert seen.count() == 3 * one  # neither the copy nor a gap is seen yet

    monkeypatch.setattr(tables, "append_flat", append_before_the_copy_shows)
    assert tables.recluster_day(spark, flat, day).count() == 3 * one
    assert len(calls) == 1


def test_repeated_append_and_stopped_replacement_change_nothing(spark, tmp_path, monkeypatch):
    flat, _ = tables.declare_fact_tables(spark, f"t_{uuid.uuid4().hex[:8]}", str(tmp_path / "wh"))
    rows = sessions.flat_rows(sessions.assign_sessions(example_messages(spark)))
    undated = rows.withColumn("DMG", F.lit(None).cast("date"))
    for _ in range(2):
        tables.append_flat(spark, flat, rows.union(undated), "import-1")
    before = sorted(tables.read_flat(spark, flat).collect(), key=str)
    assert len(before) == 16

    hide, calls = tables._hide, []

    def stop_at_the_last_step(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("lost")
        hide(*args)

    monkeypatch.setattr(tables, "_hide", stop_at_the_last_step)
    try:
        tables.replace_flat(spark, flat, ["/import-1"], undated.limit(3))
    except RuntimeError:
        pass
    assert sorted(tables.read_flat(spark, flat).collect(), key=str) == before
    monkeypatch.setattr(tables, "_hide", hide)
    tables.replace_flat(spark, flat, ["/import-1"], undated.limit(3))
    assert tables.read_flat(spark, flat).where("DMG IS NULL").count() == 3
    assert tables.read_flat(spark, flat).count() == 11
