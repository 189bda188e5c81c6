"""Validate, quarantine and type raw SBS payloads.

Every payload gets one verdict, computed with column expressions only:

* ``encoding`` - the bytes are not valid UTF-8;
* ``grammar``  - the text does not begin with a well-formed 22-field message;
* ``value``    - it does, but a non-blank field fails its type (an impossible
  date or time, a coordinate of only '-' or '.', an integer beyond 64 bits);
* NULL         - accepted; the typed fields and instants are filled.

The verdict is a per-row projection, so it runs map-side inside whole-stage
codegen and works unchanged on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrail.functions.grammar import MESSAGE_PATTERN
from skytrail.functions.timetext import sbs_instant
from skytrail.schemas import MESSAGE_FIELDS

# Fields typed as 64-bit integers, and text fields that must still fit one.
_LONG_FIELDS = ["TT", "Alt", "GS", "Trk", "VR", "Sq", "Alrt", "Emer", "SPI", "Gnd"]
_ID_FIELDS = ["SID", "AID", "FID"]
_DOUBLE_FIELDS = ["Lat", "Lng"]

PARSED_COLUMNS = MESSAGE_FIELDS + ["MG", "ML"]


def classify(feed: DataFrame, payload: str = "value") -> DataFrame:
    """Add ``message`` (accepted text), ``reason`` and the typed fields to each payload row.

    ``payload`` is a BINARY or STRING column holding one delivery.
    """
    text = F.col(payload).cast("string")
    staged = feed.withColumn("_utf8", F.is_valid_utf8(text)).withColumn(
        "_match", F.when(F.col("_utf8"), F.regexp_extract(text, MESSAGE_PATTERN, 1))
    )
    staged = staged.withColumn(
        "_parts", F.when(F.col("_match") != "", F.split(F.col("_match"), ",", -1))
    )

    def raw(name: str) -> Column:
        return F.nullif(F.get(F.col("_parts"), MESSAGE_FIELDS.index(name)), F.lit(""))

    typed: dict[str, Column] = {}
    for name in MESSAGE_FIELDS:
        if name in _LONG_FIELDS:
            typed[name] = raw(name).try_cast("bigint")
        elif name in _DOUBLE_FIELDS:
            typed[name] = raw(name).try_cast("double")
        elif name in ("DMG", "DML"):
            typed[name] = F.try_to_date(raw(name), "yyyy/MM/dd")
        elif name in ("TMG", "TML"):
            typed[name] = F.concat(raw(name), F.lit("000"))
        else:
            typed[name] = raw(name)
    typed["MG"] = sbs_instant(raw("DMG"), raw("TMG"))
    typed["ML"] = sbs_instant(raw("DML"), raw("TML"))
    staged = staged.select(
        *feed.columns,
        "_utf8",
        "_match",
        *[typed[n].alias(n) for n in PARSED_COLUMNS],
        *[
            (raw(n).isNotNull() & raw(n).try_cast("bigint").isNull()).alias(f"_bad_{n}")
            for n in _ID_FIELDS
        ],
        *[(raw(n).isNotNull()).alias(f"_has_{n}") for n in _LONG_FIELDS + _DOUBLE_FIELDS],
    )

    # A non-blank field whose typed value is NULL makes the whole message a value reject.
    bad = [F.col(f"_has_{n}") & F.col(n).isNull() for n in _LONG_FIELDS + _DOUBLE_FIELDS]
    bad += [F.col(f"_bad_{n}") for n in _ID_FIELDS]
    bad += [F.col(n).isNull() for n in ("DMG", "DML", "MG", "ML")]
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    reason = (
        F.when(~F.col("_utf8"), F.lit("encoding"))
        .when(F.col("_match") == "", F.lit("grammar"))
        .when(any_bad, F.lit("value"))
    )
    verdict = F.struct(
        *[F.col(c) for c in feed.columns],
        F.when(reason.isNull(), F.col("_match")).alias("message"),
        reason.alias("reason"),
        *[F.col(n) for n in PARSED_COLUMNS],
    )
    # One row in, one row out. The generator keeps later filters on the verdict
    # from being inlined back into the parse, so each payload is parsed once.
    return staged.select(F.inline(F.array(verdict)))


def accepted(classified: DataFrame) -> DataFrame:
    """Rows whose payload passed validation and typing."""
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    """Rows refused by validation, with their reason."""
    return classified.where(F.col("reason").isNotNull())


def one_per_message(df: DataFrame, key: str = "msg_id") -> DataFrame:
    """Keep one row per queue message id; redeliveries repeat the row exactly."""
    return df.dropDuplicates([key])
