"""The live board while its stream runs, stops and starts again."""

import os
import uuid

import compare
from conftest import data_root
from skytrail.plans import reference_sql
from skytrail.streaming import board
from test_streaming import line


def test_board_matches_reference(spark):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root(), name)
        got = compare.spark_rows(board.live_aircraft_board(spark, folder))
        want = compare.duck_rows(compare.duck(folder), reference_sql.LIVE_AIRCRAFT_BOARD)
        assert got == want, compare.diff(got, want)
