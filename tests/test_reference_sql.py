"""Jobs against their reference SQL, as multisets, on the shared tables and the odd copy."""

import os

import pytest

import compare
from conftest import data_root
from skytrail.plans import jobs
from skytrail.plans import reference_sql as R

DAY = "2026-05-12"

CASES = {
    "message_validation": R.ACCEPTED_MESSAGES,
    "rejected_payloads": R.REJECTED_PAYLOADS,
    "message_parse": R.PARSED_MESSAGES,
    "messages_without_sessions": R.UNSESSIONED_ROWS,
    "late_message_report": R.LATE_MESSAGES,
    "flat_sessions_replay": R.FLAT_SESSION_ROWS,
    "sessions_first_message_id": R.FIRST_MESSAGE_NAMED_ROWS,
    "session_summary": R.SESSION_SUMMARY,
    "history_backfill": R.HISTORY_ROWS,
    "positions_for_day": R.positions_for_day(DAY),
    "positions_with_registry": R.positions_with_registry(DAY),
    "session_paths": R.session_paths(DAY),
    "top_flight_paths": R.top_flight_paths(DAY),
    "low_altitude_segments": R.low_altitude_segments(DAY),
    "recluster_day": R.recluster_rows(DAY),
    "traffic_by_day": R.TRAFFIC_BY_DAY,
    "session_gaps": R.SESSION_GAPS,
    "history_quality": R.HISTORY_QUALITY,
    "late_session_repair": R.LATE_SESSION_REPAIR,
    "completed_positions": R.COMPLETED_POSITIONS,
    "close_encounters": R.CLOSE_ENCOUNTERS,
    "operator_activity": R.OPERATOR_ACTIVITY,
    "unregistered_aircraft": R.UNREGISTERED_AIRCRAFT,
    "traffic_density_map": R.TRAFFIC_DENSITY,
    "top_flight_paths_nested": R.top_flight_paths_nested(DAY),
    "low_altitude_segments_nested": R.low_altitude_segments_nested(DAY),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, folder, name):
    got = compare.spark_rows(getattr(jobs, name)(spark, folder))
    want = compare.duck_rows(compare.duck(folder), CASES[name])
    assert got == want, compare.diff(got, want)


def test_nested_children_match_flat_rows(spark):
    folder = os.path.join(data_root(), "sf0.01")
    from skytrail.operators import sessions

    nested = jobs.nested_sessions_replay(spark, folder)
    children = sessions.unnest(nested).count()
    assert children == jobs.flat_sessions_replay(spark, folder).count()
    assert nested.select("Hex", "window_start").distinct().count() == nested.count()
