"""Time and date text used in table columns and session names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
MILLIS_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def sbs_instant(date_text: Column, time_text: Column) -> Column:
    """UTC instant of an SBS date (yyyy/MM/dd) and time (HH:mm:ss.SSS); NULL if impossible."""
    return F.try_to_timestamp(
        F.concat(date_text, F.lit(" "), time_text, F.lit(" +0000")),
        F.lit("yyyy/MM/dd HH:mm:ss.SSS Z"),
    )


def session_name(hex_col: Column, start: Column, pattern: str = MICROS_TEXT) -> Column:
    """Session name: the aircraft address, a space, and the start instant as UTC text."""
    return F.concat(hex_col, F.lit(" "), F.date_format(start, pattern))


def fact_datetime(date_col: Column, time_text: Column) -> Column:
    """A stored date and time-of-day text combined into a timestamp without zone."""
    return F.to_timestamp_ntz(
        F.concat(date_col.cast("string"), F.lit(" "), time_text),
        F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"),
    )
