"""Trajectory reports on the worked example."""

import pytest
from pyspark.sql import functions as F

from skytrail.operators import sessions, tracks
from test_sessions import EXAMPLE, example_messages

DAY = "2020-12-02"


def facts(spark, lines=EXAMPLE):
    return sessions.flat_rows(sessions.assign_sessions(example_messages(spark, lines)))


def registry(spark, rows=None):
    # Made-up registry records.
    rows = rows or [("a00001", "Acme", "M1", "Alpha Air"), ("a00002", "Acme", "M2", "Beta Air")]
    return spark.createDataFrame(rows, "icao24 string, manufacturername string, model string, operator string")


def paths(spark, reg_rows=None, lines=EXAMPLE):
    pos = tracks.positions_for_day(facts(spark, lines), DAY)
    return {r.SessionID: r for r in tracks.session_paths(pos, registry(spark, reg_rows)).collect()}


def test_top_paths(spark):
    got = paths(spark)
    assert len(got) == 3
    a = got["A00001 2020-12-02 10:00:00.000000"]
    assert (a.lowest, a.path_length) == (3000, 3)
    assert a.flightpath == "LINESTRING(-117.00000 33.00000, -117.01000 33.01000, -117.02000 33.02000)"
    b = got["A00001 2020-12-02 10:02:39.999000"]
    assert (b.lowest, b.path_length, b.flightpath) == (5000, 1, "POINT(-117.03000 33.03000)")
    c = got["A00002 2020-12-01 23:59:50.000000"]
    assert (c.lowest, c.path_length, c.flightpath) == (1200, 1, "POINT(-116.51000 32.51000)")


def test_repeated_registry_record_doubles_points(spark):
    rows = [("a00001", "Acme", "M1", "Alpha Air")] * 2
    a = paths(spark, rows)["A00001 2020-12-02 10:00:00.000000"]
    assert a.path_length == 6
    assert a.flightpath.startswith("LINESTRING(-117.00000 33.00000, -117.01000")


def test_unknown_operator_or_upper_case_key_is_absent(spark):
    rows = [("A00001", "Acme", "M1", "Alpha Air"), ("a00002", "Acme", "M2", ""), ("a00003", "Acme", "M3", None)]
    assert paths(spark, rows) == {}


def test_top_k_tie_break(spark):
    pos = tracks.positions_for_day(facts(spark), DAY)
    top = tracks.top_paths(tracks.session_paths(pos, registry(spark)), k=2).collect()
    assert [r.SessionID for r in top] == ["A00001 2020-12-02 10:00:00.000000", "A00001 2020-12-02 10:02:39.999000"]


def test_low_segments(spark):
    got = tracks.low_segments(facts(spark), DAY, 6500).collect()
    assert [(r.Alt, r.line) for r in got] == [(6000, "LINESTRING(-117.02000 33.02000, -117.00000 33.00000)")]


def test_low_segments_bridge_buckets(spark):
    got = tracks.low_segments(facts(spark), DAY, 7500, bucket_seconds=30).collect()
    assert sorted((r.Alt, r.line) for r in got) == [
        (6000, "LINESTRING(-117.02000 33.02000, -117.01000 33.01000)"),
        (7000, "LINESTRING(-117.01000 33.01000, -117.00000 33.00000)"),
    ]


def test_latitude_out_of_range_fails(spark):
    bad = EXAMPLE[0].replace("33.00000", "95.00000")
    with pytest.raises(Exception, match="latitude"):
        list(paths(spark, lines=[bad] + EXAMPLE[1:]).values())


def test_longitude_wraps(spark):
    east = EXAMPLE[4].replace("-117.03000", "190.00000")
    b = paths(spark, lines=EXAMPLE[:4] + [east] + EXAMPLE[5:])["A00001 2020-12-02 10:02:39.999000"]
    assert b.flightpath == "POINT(-170.00000 33.03000)"


def test_nested_reports(spark):
    nested = sessions.nest(sessions.assign_sessions(example_messages(spark)))
    top = tracks.top_paths_nested(nested, registry(spark), DAY).collect()
    assert sorted((r.icao24, r.path_length) for r in top) == [("a00001", 1), ("a00001", 3)]
    low = tracks.low_segments_nested(nested, DAY, 6500).collect()
    assert [(r.Hex, r.Alt) for r in low] == [("A00001", 6000)]
    # The session crossing midnight counts whole under its start day.
    prev = tracks.top_paths_nested(nested, registry(spark), "2020-12-01").collect()
    assert [(r.icao24, r.path_length) for r in prev] == [("a00002", 2)]


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["S1", "S2", None, ""]), st.integers(0, 7200), st.integers(0, 8000)),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([60, 3600]),
)
def test_low_segments_match_brute_force(spark, points, bucket):
    from pyspark.sql import Window

    # Made-up positions of a day, some sharing a session name, some without one.
    rows = [
        (sid, "A00001", f"{t // 3600:02d}:{t % 3600 // 60:02d}:{t % 60:02d}.000000", alt, 45.0 + t / 1e4, 7.0 + t / 1e4)
        for sid, t, alt in points
    ]
    facts = spark.createDataFrame(rows, "SessionID string, Hex string, TMG string, Alt long, Lat double, Lng double")
    facts = facts.withColumn("DMG", F.lit(DAY).cast("date"))
    got = sorted((r.Alt, r.line) for r in tracks.low_segments(facts, DAY, 6500, bucket_seconds=bucket).collect())
    low = facts.where(F.col("Alt") < 6500).withColumn("_at", F.concat(F.col("DMG").cast("string"), F.lit(" "), "TMG"))
    w = Window.partitionBy("SessionID").orderBy("_at", "Lng", "Lat", "Alt")
    pt = F.format_string("%.5f %.5f", "Lng", "Lat")
    linked = low.withColumn("pt", pt).withColumn("prev", F.lag("pt").over(w)).where(F.col("prev").isNotNull())
    want = sorted(
        (r.Alt, f"POINT({r.pt})" if r.pt == r.prev else f"LINESTRING({r.pt}, {r.prev})") for r in linked.collect()
    )
    assert got == want


def test_bad_latitude_fails_only_for_known_aircraft(spark):
    pos = tracks.positions_for_day(facts(spark), DAY)
    pos = pos.withColumn("lat", F.when(F.col("icao24") == "a00002", 95.0).otherwise(F.col("lat")))
    known = registry(spark, [("a00001", "Acme", "M1", "Alpha Air")])
    assert tracks.session_paths(pos, known).count() == len(tracks.session_paths(pos, known).collect()) == 2
    assert len(tracks.longest_session_paths(pos, known).collect()) == 2
    for report in (tracks.session_paths, tracks.longest_session_paths):
        with pytest.raises(Exception, match="(?i)latitude"):
            report(pos, registry(spark)).collect()
