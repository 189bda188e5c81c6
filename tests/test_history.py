"""Strict backfill casts of exported history rows."""

import pytest
from skytrail.sources import history

SCHEMA = (
    "SessionID string, MT string, TT string, SID string, AID string, Hex string, FID string, DMG string, "
    "TMG string, DML string, TML string, CS string, Alt double, GS double, Trk double, Lat double, Lng double, "
    "VR double, Sq string, Alrt string, Emer string, SPI string, Gnd string"
)


def test_avro_round_trip(spark, tmp_path):
    from skytrail.operators import sessions
    from test_sessions import example_messages

    flat = sessions.flat_rows(sessions.assign_sessions(example_messages(spark)))
    history.write_export(flat, str(tmp_path / "export"))
    back = history.cast_history(history.read_export(spark, str(tmp_path / "export") + "/*.avro"))
    assert sorted(back.collect()) == sorted(flat.collect())
