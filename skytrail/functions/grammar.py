"""The SBS message grammar.

A payload is accepted when, from its first character, it begins with 22
comma-separated fields that each match their pattern below. Only the
matched text is kept: line endings, extra fields or a second line that
follow it are cut off. There is no end anchor, so the last field takes all
the digits that follow and stops at the first other character.

Digits and letters are ASCII only.
"""

from __future__ import annotations

_DATE = r"[0-9]{4}/[0-9]{2}/[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
_DIGITS = r"[0-9]*"
_COORD = r"-?[0-9]*\.?[0-9]*"

# Accepted text of each field, in line order (the per-field grammar).
FIELD_PATTERNS = [
    ("MT", r"[A-Za-z0-9_]{1,3}"),
    ("TT", r"[0-9]"),
    ("SID", r"[0-9]+"),
    ("AID", r"[0-9]+"),
    ("Hex", r"[0-9A-F]{6}"),
    ("FID", r"[0-9]+"),
    ("DMG", _DATE),
    ("TMG", _TIME),
    ("DML", _DATE),
    ("TML", _TIME),
    ("CS", r"[^,]*"),
    ("Alt", _DIGITS),
    ("GS", _DIGITS),
    ("Trk", _DIGITS),
    ("Lat", _COORD),
    ("Lng", _COORD),
    ("VR", _DIGITS),
    ("Sq", _DIGITS),
    ("Alrt", _DIGITS),
    ("Emer", _DIGITS),
    ("SPI", _DIGITS),
    ("Gnd", _DIGITS),
]

# Java regular expression: group 1 is the accepted message text.
MESSAGE_PATTERN = "^(" + ",".join(p for _, p in FIELD_PATTERNS) + ")"
