"""Per-aircraft sessions: a new session starts after a silence of at least the gap.

* per aircraft, messages are ordered by generated time ``MG``;
* a message opens a session when it is the aircraft's first or comes at
  least ``gap`` after the previous one (exactly the gap splits; equal times
  join);
* the session start is the ``MG`` of the message that opened it.

Messages of one aircraft less than a gap apart always share a session. So time is cut into slices
of half a gap, and each slice of an aircraft is first reduced to its earliest and latest time, before
any shuffle. Sessions are then found among these few spans, whose number grows with time but not
with the messages in it, and each message takes the session of its slice. The messages themselves move
once, keyed by aircraft and slice, which spreads even the busiest aircraft over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail.functions.timetext import MICROS_TEXT, MILLIS_TEXT, session_name
from skytrail.operators.sequence import time_bucket
from skytrail.schemas import CHILD_COLUMNS, MESSAGE_FIELDS

GAP_SECONDS = 60
#: Time covered by one piece of a long session while its messages are sorted.
BUCKET_SECONDS = 300


def slice_of(gap_seconds: float) -> Column:
    """``_slice``: number of a message's slice of half a gap. An aircraft's messages in it share a session."""
    return time_bucket(F.unix_micros("MG"), gap_seconds / 2).alias("_slice")


def merge_spans(spans: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Add ``session_start`` to spans of an aircraft's time (Hex, first, last), all in epoch microseconds.

    Spans less than the gap apart share a session. They may overlap. The window runs over an aircraft's
    spans, so there should be few of them for each of its messages.
    """
    order = Window.partitionBy("Hex").orderBy("first", "last")
    silence = F.col("first") - F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(silence.isNull() | (silence >= int(round(gap_seconds * 1_000_000))), F.col("first"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.withColumn("_opens", opens).withColumn("session_start", F.max("_opens").over(so_far)).drop("_opens")


def time_spans(messages: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Earliest and latest time of each aircraft in slices of half a gap: Hex, _slice, first, last."""
    t = F.unix_micros("MG")
    return messages.groupBy("Hex", slice_of(gap_seconds)).agg(F.min(t).alias("first"), F.max(t).alias("last"))


def assign_sessions(messages: DataFrame, gap_seconds: float = GAP_SECONDS, id_col: str | None = "msg_id") -> DataFrame:
    """Add ``session_start`` (TIMESTAMP) to each typed message.

    With ``id_col``, rows repeating an id (queue redeliveries, which repeat
    the whole message) are kept once. Without it every row counts.
    """
    starts = merge_spans(time_spans(messages, gap_seconds), gap_seconds)
    rows = messages.withColumn("_slice", slice_of(gap_seconds))
    if id_col:
        before = F.lag(id_col).over(Window.partitionBy("Hex", "_slice").orderBy(id_col))
        rows = rows.withColumn("_repeats", F.coalesce(before == F.col(id_col), F.lit(False))).where("not _repeats").drop("_repeats")
    joined = rows.join(starts.select("Hex", "_slice", "session_start"), ["Hex", "_slice"])
    return joined.select(*messages.columns, F.timestamp_micros("session_start").alias("session_start"))


def flat_rows(sessioned: DataFrame, name_pattern: str = MICROS_TEXT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat fact rows: the session name, then the 22 message fields and the columns to ``keep``.

    The name is the address, a space and the session start in UTC with six
    fraction digits; ``name_pattern`` picks another text form of the start.
    """
    name = session_name(F.col("Hex"), F.col("session_start"), name_pattern)
    return sessioned.select(name.alias("SessionID"), *MESSAGE_FIELDS, *keep)


def first_message_names(sessioned: DataFrame) -> DataFrame:
    """Flat rows named by the session's first message as received: millisecond text."""
    return flat_rows(sessioned, MILLIS_TEXT)


def without_sessions(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat rows with an empty session name, for loads that skip session forming."""
    return messages.select(F.lit("").alias("SessionID"), *MESSAGE_FIELDS, *keep)


def summarize(sessioned: DataFrame) -> DataFrame:
    """One row per session: who, when it started, its last message and its size."""
    positioned = F.col("Lat").isNotNull() & F.col("Lng").isNotNull()
    return (
        sessioned.groupBy("Hex", "session_start")
        .agg(
            F.max("MG").alias("last_message"),
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(positioned, 1)).alias("positions"),
        )
        .select(
            session_name(F.col("Hex"), F.col("session_start")).alias("SessionID"),
            "Hex",
            F.col("session_start"),
            "last_message",
            "messages",
            "positions",
        )
    )


def order_text(text_col: str) -> Column:
    """A message's text without its address and times.

    It orders messages that agree in these as the whole text does, and takes half the room.
    """
    comma = F.lit(",")
    return F.concat(F.substring_index(text_col, ",", 4), comma, "FID", comma, F.substring_index(text_col, ",", -12))


def nest(sessioned: DataFrame, text_col: str = "message", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per session: header from its last message, children in time order.

    Messages are ordered by generated time, logged time, then message text.
    The ordered list is built in two steps: each time bucket of a session
    is sorted by itself, then the session's sorted pieces are
    concatenated in bucket order, so no single task sorts a whole long session.
    Only the children and one header per piece move to the second step. They are dealt by
    day, address and start, so the sessions come out clustered as the fact table stores them.
    """
    text = order_text(text_col).alias("_text")
    children = [F.col(c) for c in CHILD_COLUMNS if c not in ("MG", "ML")]
    header = ["MT", "SID", "AID", "FID"]
    pieces = (
        sessioned.withColumn("_piece", time_bucket(F.unix_micros(F.col("MG")), bucket_seconds))
        .groupBy("Hex", "session_start", "_piece")
        .agg(
            F.array_sort(F.collect_list(F.struct("MG", "ML", text, *children))).alias("_sorted"),
            F.max(F.struct("MG", "ML", text, *header)).alias("_last"),
        )
        .select(
            F.to_date("session_start").alias("_day"),
            "Hex",
            "session_start",
            "_piece",
            F.struct("_piece", *[F.col("_last")[c].alias(c) for c in header]).alias("_header"),
            F.transform("_sorted", lambda c: F.struct(*[c[n].alias(n) for n in CHILD_COLUMNS])).alias("_children"),
        )
    )
    whole = (
        pieces.repartitionByRange("_day", "Hex", "session_start")
        .groupBy("_day", "Hex", "session_start")
        .agg(F.array_sort(F.collect_list(F.struct("_piece", "_children"))).alias("_parts"), F.max("_header").alias("_last"))
    )
    return whole.select(
        F.col("session_start").alias("window_start"),
        "Hex",
        F.col("_last.MT").alias("MT"),
        *[F.col("_last")[c].cast("bigint").alias(c) for c in header[1:]],
        F.flatten(F.transform("_parts", lambda p: p["_children"])).alias("transponder"),
    )


def unnest(nested: DataFrame) -> DataFrame:
    """One row per child message of the nested rows, with its 1-based position."""
    return nested.select(
        "Hex", "window_start", F.posexplode("transponder").alias("_pos", "_c")
    ).select(
        "Hex",
        "window_start",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col("_c")[n].alias(n) for n in CHILD_COLUMNS],
    )


__all__ = [
    "assign_sessions",
    "session_gaps",
    "first_message_names",
    "flat_rows",
    "merge_spans",
    "nest",
    "order_text",
    "summarize",
    "time_spans",
    "unnest",
    "without_sessions",
]


def session_gaps(summary: DataFrame, near_seconds: float = 120) -> DataFrame:
    """Per day, the silences between consecutive sessions of the same aircraft.

    Reads :func:`summarize` output (one row per session). A gap runs from a
    session's last message to the start of the aircraft's next session and is
    filed under the day the next session starts. ``near_splits`` counts gaps
    shorter than ``near_seconds``: sessions a longer gap setting would merge.
    The window runs over sessions, not messages, so a busy aircraft costs one
    row per session.
    """
    w = Window.partitionBy("Hex").orderBy("session_start")
    gap = (F.unix_micros("session_start") - F.unix_micros(F.lag("last_message").over(w))) / F.lit(1_000_000.0)
    gaps = summary.select(F.to_date("session_start").alias("day"), gap.alias("gap")).where(F.col("gap").isNotNull())
    return gaps.groupBy("day").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap").alias("shortest_gap_s"),
        F.avg("gap").alias("mean_gap_s"),
        F.max("gap").alias("longest_gap_s"),
        F.count(F.when(F.col("gap") < near_seconds, 1)).alias("near_splits"),
    )
