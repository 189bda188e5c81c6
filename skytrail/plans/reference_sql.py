"""Reference SQL (DuckDB dialect) stating what the jobs of :mod:`skytrail.plans.jobs` return.

Each constant reads the input tables registered as views under their own
names (``sbs_feed``, ``flight_history``, ``registry_csv``, ``type_csv``) and
computes the job's rows the straightforward way: one window over a whole
aircraft, one string aggregate per path. Tests run them in DuckDB and
compare the results with the Spark jobs as multisets.
"""

from __future__ import annotations

from skytrail.functions.grammar import MESSAGE_PATTERN

_RAW = "nullif(f[{i}], '')"
_LONGS = {2: "TT", 12: "Alt", 13: "GS", 14: "Trk", 17: "VR", 18: "Sq", 19: "Alrt", 20: "Emer", 21: "SPI", 22: "Gnd"}
_DOUBLES = {15: "Lat", 16: "Lng"}
_IDS = {3: "SID", 4: "AID", 6: "FID"}

FIELDS_22 = "MT, TT, SID, AID, Hex, FID, DMG, TMG, DML, TML, CS, Alt, GS, Trk, Lat, Lng, VR, Sq, Alrt, Emer, SPI, Gnd"

# Each distinct queue message as (msg_id, publish_time, value, txt); txt is NULL for bad UTF-8.
FEED_SOURCE = "SELECT DISTINCT msg_id, publish_time, value, try(decode(value)) AS txt FROM sbs_feed"


def classified_cte(source: str) -> str:
    """CTEs ``classified`` (every payload with its verdict) and ``accepted`` over a payload source."""
    return _CLASSIFIED.replace("{source}", source)


# Every payload of the source with its verdict and typed fields.
_CLASSIFIED = f"""
decoded AS ({{source}}),
matched AS (
  SELECT *, CASE WHEN txt IS NOT NULL THEN regexp_extract(txt, '{MESSAGE_PATTERN}', 1) END AS msg
  FROM decoded),
split AS (SELECT *, string_split(msg, ',') AS f FROM matched),
typed AS (
  SELECT msg_id, publish_time, value, txt, msg, f,
    nullif(f[1], '') AS MT, try_cast(nullif(f[2], '') AS BIGINT) AS TT, nullif(f[3], '') AS SID,
    nullif(f[4], '') AS AID, nullif(f[5], '') AS Hex, nullif(f[6], '') AS FID,
    CAST(try_strptime(f[7], '%Y/%m/%d') AS DATE) AS DMG, f[8] || '000' AS TMG,
    CAST(try_strptime(f[9], '%Y/%m/%d') AS DATE) AS DML, f[10] || '000' AS TML,
    nullif(f[11], '') AS CS,
    {", ".join(f"try_cast({_RAW.format(i=i)} AS BIGINT) AS {n}" for i, n in _LONGS.items() if n != "TT")},
    {", ".join(f"try_cast({_RAW.format(i=i)} AS DOUBLE) AS {n}" for i, n in _DOUBLES.items())},
    try_strptime(f[7] || ' ' || f[8], '%Y/%m/%d %H:%M:%S.%g') AS MG,
    try_strptime(f[9] || ' ' || f[10], '%Y/%m/%d %H:%M:%S.%g') AS ML
  FROM split),
classified AS (
  SELECT *, CASE
    WHEN txt IS NULL THEN 'encoding'
    WHEN msg = '' THEN 'grammar'
    WHEN {" OR ".join([f"({_RAW.format(i=i)} IS NOT NULL AND {n} IS NULL)" for i, n in {**_LONGS, **_DOUBLES}.items()]
                      + [f"({_RAW.format(i=i)} IS NOT NULL AND try_cast(f[{i}] AS BIGINT) IS NULL)" for i in _IDS]
                      + ["DMG IS NULL", "DML IS NULL", "MG IS NULL", "ML IS NULL"])}
      THEN 'value' END AS reason
  FROM typed),
accepted AS (SELECT * FROM classified WHERE reason IS NULL)"""

CLASSIFIED_CTE = classified_cte(FEED_SOURCE)

ACCEPTED_MESSAGES = f"WITH {CLASSIFIED_CTE}\nSELECT msg_id, msg AS message FROM accepted"

REJECTED_PAYLOADS = f"WITH {CLASSIFIED_CTE}\nSELECT msg_id, publish_time, value, reason FROM classified WHERE reason IS NOT NULL"

PARSED_MESSAGES = f"WITH {CLASSIFIED_CTE}\nSELECT msg_id, {FIELDS_22}, MG, ML FROM accepted"

UNSESSIONED_ROWS = f"WITH {CLASSIFIED_CTE}\nSELECT '' AS SessionID, {FIELDS_22} FROM accepted"

LATE_MESSAGES = f"""WITH {CLASSIFIED_CTE}
SELECT msg_id, Hex, MG, publish_time, (epoch_us(publish_time) - epoch_us(MG)) / 1e6 AS late_seconds
FROM accepted WHERE epoch_us(publish_time) - epoch_us(MG) > 180000000"""

# Sessions over one window per aircraft; {where} limits the messages (e.g. to on-time ones).
_SESSIONS = """
kept AS (SELECT * FROM accepted {where}),
gaps AS (SELECT *, lag(MG) OVER (PARTITION BY Hex ORDER BY MG) AS prev FROM kept),
opens AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(MG) - epoch_us(prev) >= 60000000 THEN MG END AS o FROM gaps),
sessioned AS (
  SELECT *, max(o) OVER (PARTITION BY Hex ORDER BY MG ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM opens)"""



def sessions_cte(classified: str, where: str = "") -> str:
    """Adds CTE ``sessioned``: accepted messages with their ``session_start``."""
    return classified + "," + _SESSIONS.replace("{where}", where)


SESSIONS_CTE = sessions_cte(CLASSIFIED_CTE)
ON_TIME_SESSIONS_CTE = sessions_cte(CLASSIFIED_CTE, "WHERE epoch_us(publish_time) - epoch_us(MG) <= 180000000")
SESSION_NAME = "Hex || ' ' || strftime(session_start, '%Y-%m-%d %H:%M:%S.%f')"

FLAT_SESSION_ROWS = f"""WITH {SESSIONS_CTE}
SELECT Hex || ' ' || strftime(session_start, '%Y-%m-%d %H:%M:%S.%f') AS SessionID, {FIELDS_22} FROM sessioned"""

FLAT_INGESTED_ROWS = f"""WITH {ON_TIME_SESSIONS_CTE}
SELECT Hex || ' ' || strftime(session_start, '%Y-%m-%d %H:%M:%S.%f') AS SessionID, {FIELDS_22} FROM sessioned"""

FIRST_MESSAGE_NAMED_ROWS = f"""WITH {SESSIONS_CTE}
SELECT Hex || ' ' || strftime(session_start, '%Y-%m-%d %H:%M:%S.%g') AS SessionID, {FIELDS_22} FROM sessioned"""

SESSION_SUMMARY = f"""WITH {SESSIONS_CTE}
SELECT Hex || ' ' || strftime(session_start, '%Y-%m-%d %H:%M:%S.%f') AS SessionID, Hex, session_start,
  max(MG) AS last_message, count(*) AS messages,
  count(*) FILTER (WHERE Lat IS NOT NULL AND Lng IS NOT NULL) AS positions
FROM sessioned GROUP BY Hex, session_start"""

# The exported history cast to the flat schema.
HISTORY_ROWS = """
SELECT SessionID, MT, CAST(TT AS BIGINT) AS TT, SID, AID, Hex, FID, CAST(DMG AS DATE) AS DMG,
  split_part(TMG, '.', 1) || '.' || rpad(split_part(TMG, '.', 2), 6, '0') AS TMG,
  CAST(DML AS DATE) AS DML,
  split_part(TML, '.', 1) || '.' || rpad(split_part(TML, '.', 2), 6, '0') AS TML,
  CS, CAST(round(Alt) AS BIGINT) AS Alt, CAST(round(GS) AS BIGINT) AS GS, CAST(round(Trk) AS BIGINT) AS Trk,
  Lat, Lng, CAST(round(VR) AS BIGINT) AS VR, CAST(Sq AS BIGINT) AS Sq, CAST(Alrt AS BIGINT) AS Alrt,
  CAST(Emer AS BIGINT) AS Emer, CAST(SPI AS BIGINT) AS SPI, CAST(Gnd AS BIGINT) AS Gnd
FROM flight_history"""

# The flat fact table: closed on-time sessions of the feed plus the backfilled history.
FACTS_CTE = f"""{ON_TIME_SESSIONS_CTE},
facts AS (
  SELECT Hex || ' ' || strftime(session_start, '%Y-%m-%d %H:%M:%S.%f') AS SessionID, {FIELDS_22} FROM sessioned
  UNION ALL {HISTORY_ROWS})"""

# Registry records parsed from the line table: quote parity joins lines into records.
REGISTRY_CTE = """
reg_lines AS (SELECT line_no, text, (length(text) - length(replace(text, '"', ''))) % 2 AS odd FROM registry_csv),
reg_parity AS (SELECT *, sum(odd) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) - odd AS before FROM reg_lines),
reg_starts AS (
  SELECT *, max(CASE WHEN before % 2 = 0 THEN line_no END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec
  FROM reg_parity),
reg_records AS (SELECT rec, string_agg(text, chr(10) ORDER BY line_no) AS text FROM reg_starts GROUP BY rec),
reg_fields AS (
  SELECT rec, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM reg_records WHERE rec > 1 AND text <> ''),
registry AS (
  SELECT {cols} FROM reg_fields)"""

_REGISTRY_POS = {"icao24": 1, "manufacturername": 4, "model": 5, "operator": 10}


def _unquote(i: int) -> str:
    return (
        f"nullif(CASE WHEN starts_with(f[{i}], '\"') THEN replace(f[{i}][2:-2], '\"\"', '\"') ELSE f[{i}] END, '')"
    )


REGISTRY_FOUR_CTE = REGISTRY_CTE.replace(
    "{cols}", ", ".join(f"{_unquote(i)} AS {n}" for n, i in _REGISTRY_POS.items())
)

_POINT = """CAST(round(CASE WHEN abs({lng}) > 180 THEN (({lng} + 180) % 360 + 360) % 360 - 180 ELSE {lng} END, 5)
    AS DECIMAL(23,5))::VARCHAR || ' ' ||
  CAST(round(CASE WHEN abs({lat}) > 90 THEN error('latitude out of range') ELSE {lat} END, 5) AS DECIMAL(23,5))::VARCHAR"""


def _positions(day: str) -> str:
    return f"""positions AS (
  SELECT strptime(CAST(DMG AS VARCHAR) || ' ' || TMG, '%Y-%m-%d %H:%M:%S.%f') AS DateTimeG,
    lower(Hex) AS icao24, SessionID, Lng AS lng, Lat AS lat, Alt
  FROM facts WHERE DMG = DATE '{day}' AND Lat IS NOT NULL AND Lng IS NOT NULL)"""


def positions_for_day(day: str, facts: str = FACTS_CTE) -> str:
    return f"WITH {facts},\n{_positions(day)}\nSELECT * FROM positions"


def _paths(day: str, facts: str, registry: str) -> str:
    point = _POINT.format(lng="lng", lat="lat")
    return f"""WITH {facts},
{_positions(day)}, {registry},
pairs AS (
  SELECT p.*, r.operator, r.manufacturername, r.model, {point} AS pt
  FROM positions p JOIN registry r ON p.icao24 = r.icao24 WHERE length(r.operator) > 0),
grouped AS (
  SELECT icao24, SessionID, operator, min(Alt) AS lowest, manufacturername, model, count(*) AS path_length,
    list(pt ORDER BY DateTimeG ASC NULLS FIRST, lng ASC NULLS FIRST, lat ASC NULLS FIRST, Alt ASC NULLS FIRST) AS pts
  FROM pairs GROUP BY SessionID, icao24, operator, manufacturername, model),
collapsed AS (SELECT *, list_filter(pts, lambda x, i: i = 1 OR x <> pts[i - 1]) AS kept FROM grouped),
paths AS (
  SELECT icao24, SessionID, operator, lowest, manufacturername, model,
    CASE WHEN len(kept) = 1 THEN 'POINT(' || kept[1] || ')' ELSE 'LINESTRING(' || array_to_string(kept, ', ') || ')' END
      AS flightpath,
    path_length
  FROM collapsed)"""


def session_paths(day: str, facts: str = FACTS_CTE, registry: str = REGISTRY_FOUR_CTE) -> str:
    """Every path of a day; ``facts`` defines CTE ``facts``, ``registry`` CTE ``registry``."""
    return _paths(day, facts, registry) + "\nSELECT * FROM paths"


def top_flight_paths(day: str, k: int = 100, facts: str = FACTS_CTE, registry: str = REGISTRY_FOUR_CTE) -> str:
    return _paths(day, facts, registry) + f"""
SELECT * FROM paths
ORDER BY path_length DESC, SessionID ASC NULLS FIRST, icao24 ASC NULLS FIRST, operator ASC NULLS FIRST,
  manufacturername ASC NULLS FIRST, model ASC NULLS FIRST
LIMIT {k}"""


def low_altitude_segments(day: str, ceiling: int = 6500, facts: str = FACTS_CTE) -> str:
    point = _POINT.format(lng="Lng", lat="Lat")
    return f"""WITH {facts},
pts AS (
  SELECT SessionID, Alt, Lng, Lat,
    strptime(CAST(DMG AS VARCHAR) || ' ' || TMG, '%Y-%m-%d %H:%M:%S.%f') AS ts_at, {point} AS pt
  FROM facts WHERE DMG = DATE '{day}' AND Lat IS NOT NULL AND Lng IS NOT NULL AND Alt < {ceiling}),
linked AS (
  SELECT Alt, pt, lag(pt) OVER (PARTITION BY SessionID
    ORDER BY ts_at ASC NULLS FIRST, Lng ASC NULLS FIRST, Lat ASC NULLS FIRST, Alt ASC NULLS FIRST) AS prev
  FROM pts)
SELECT Alt, CASE WHEN pt = prev THEN 'POINT(' || pt || ')' ELSE 'LINESTRING(' || pt || ', ' || prev || ')' END AS line
FROM linked WHERE prev IS NOT NULL"""


def recluster_rows(day: str) -> str:
    """The flat fact rows of one day."""
    return f"WITH {FACTS_CTE}\nSELECT * FROM facts WHERE DMG = DATE '{day}'"


def positions_with_registry(day: str) -> str:
    return f"""WITH {FACTS_CTE},
{_positions(day)}, {REGISTRY_FOUR_CTE}
SELECT p.icao24, p.SessionID, p.DateTimeG, p.lng, p.lat, p.Alt, r.operator, r.manufacturername, r.model
FROM positions p JOIN registry r ON p.icao24 = r.icao24 WHERE length(r.operator) > 0"""


TRAFFIC_BY_DAY = f"""WITH {FACTS_CTE}
SELECT DMG, count(DISTINCT Hex) AS aircraft, count(DISTINCT SessionID) AS sessions, count(*) AS messages,
  count(*) FILTER (WHERE Lat IS NOT NULL AND Lng IS NOT NULL) AS positions
FROM facts GROUP BY DMG"""


SESSION_GAPS = f"""WITH {SESSIONS_CTE},
per_session AS (SELECT Hex, session_start, max(MG) AS last_message FROM sessioned GROUP BY Hex, session_start),
session_silences AS (
  SELECT CAST(session_start AS DATE) AS day,
    (epoch_us(session_start) - epoch_us(lag(last_message) OVER (PARTITION BY Hex ORDER BY session_start))) / 1e6 AS gap
  FROM per_session)
SELECT day, count(*) AS gaps, min(gap) AS shortest_gap_s, avg(gap) AS mean_gap_s, max(gap) AS longest_gap_s,
  count(*) FILTER (WHERE gap < 120) AS near_splits
FROM session_silences WHERE gap IS NOT NULL GROUP BY day"""


HISTORY_QUALITY = """WITH copies AS (SELECT *, count(*) AS n FROM flight_history GROUP BY ALL)
SELECT DMG AS day, sum(n) AS rows, sum(n - 1) AS repeated_rows,
  sum(CASE WHEN SessionID IS NULL OR SessionID = '' THEN n ELSE 0 END) AS unnamed,
  sum(CASE WHEN Hex <> upper(Hex) THEN n ELSE 0 END) AS lower_case_hex
FROM copies GROUP BY DMG"""


# Sessions of the on-time messages and of all messages, where their sizes differ.
LATE_SESSION_REPAIR = f"""
WITH before_repair AS (SELECT SessionID, Hex, count(*) AS n FROM ({FLAT_INGESTED_ROWS}) GROUP BY ALL),
after_repair AS (SELECT SessionID, Hex, count(*) AS n FROM ({FLAT_SESSION_ROWS}) GROUP BY ALL)
SELECT SessionID, Hex, coalesce(b.n, 0) AS messages_before, coalesce(a.n, 0) AS messages_after
FROM before_repair b FULL JOIN after_repair a USING (SessionID, Hex) WHERE b.n IS DISTINCT FROM a.n"""


def _latest(field: str) -> str:
    return f"""coalesce({field}, (max(CASE WHEN {field} IS NOT NULL THEN {{'at': MG, 'v': {field}}} END)
    OVER (PARTITION BY SessionID ORDER BY MG RANGE UNBOUNDED PRECEDING)).v) AS {field}"""


_AT = "strptime(CAST(DMG AS VARCHAR) || ' ' || TMG, '%Y-%m-%d %H:%M:%S.%f')"

COMPLETED_POSITIONS = f"""
WITH session_rows AS (SELECT *, {_AT} AS MG FROM ({FLAT_INGESTED_ROWS})),
completed AS (SELECT SessionID, Hex, MG, Lat, Lng, {", ".join(map(_latest, ["Alt", "CS", "GS", "Trk", "VR", "Sq"]))} FROM session_rows)
SELECT * FROM completed WHERE Lat IS NOT NULL AND Lng IS NOT NULL"""


def _km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """Great-circle distance on a sphere of radius 6371 km."""
    return f"""2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
    + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2))))"""


_PLACED = f"""placed AS (
  SELECT *, {_AT} AS MG, lower(Hex) AS icao24 FROM facts
  WHERE DMG IS NOT NULL AND TMG IS NOT NULL AND Lng IS NOT NULL AND Lat BETWEEN -90 AND 90)"""

# Every position against every other within 5 seconds.
CLOSE_ENCOUNTERS = f"""WITH {FACTS_CTE}, {_PLACED},
pairs AS (
  SELECT CAST(least(a.MG, b.MG) AS DATE) AS day, a.icao24 AS icao24_a, b.icao24 AS icao24_b, a.MG AS at_a, b.MG AS at_b,
    {_km("a.Lat", "a.Lng", "b.Lat", "b.Lng")} AS km
  FROM placed a JOIN placed b ON b.MG BETWEEN a.MG - INTERVAL 5 SECOND AND a.MG + INTERVAL 5 SECOND
  WHERE a.icao24 < b.icao24 AND abs(a.Alt - b.Alt) < 1000)
SELECT day, icao24_a, icao24_b, count(*) AS encounters, min(least(at_a, at_b)) AS first_time,
  max(greatest(at_a, at_b)) AS last_time, min(km) AS closest_km
FROM pairs WHERE km < 9.26 GROUP BY day, icao24_a, icao24_b"""

OPERATOR_ACTIVITY = f"""WITH {FACTS_CTE}, {_PLACED}, {REGISTRY_FOUR_CTE},
operators AS (SELECT DISTINCT icao24, operator FROM registry WHERE operator <> ''),
linked AS (
  SELECT icao24, DMG, Lat, Lng, lag(Lat) OVER w AS lat_before, lag(Lng) OVER w AS lng_before
  FROM placed WHERE SessionID <> '' WINDOW w AS (PARTITION BY icao24, SessionID ORDER BY DMG, TMG, Lng, Lat)),
flown AS (
  SELECT DMG, operator, sum({_km("lat_before", "lng_before", "Lat", "Lng")}) AS km
  FROM linked JOIN operators USING (icao24) WHERE lat_before IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT DMG, operator, count(DISTINCT lower(Hex)) AS aircraft, count(DISTINCT nullif(SessionID, '')) AS sessions, count(*) AS messages
  FROM facts JOIN operators ON icao24 = lower(Hex) WHERE DMG IS NOT NULL GROUP BY ALL)
SELECT DMG AS day, operator, aircraft, sessions, messages, coalesce(km, 0) AS flown_km
FROM counted LEFT JOIN flown USING (DMG, operator)"""

UNREGISTERED_AIRCRAFT = f"""WITH {FACTS_CTE}, {REGISTRY_FOUR_CTE},
seen AS (
  SELECT lower(Hex) AS icao24, count(*) AS messages, count(*) FILTER (WHERE Lat IS NOT NULL AND Lng IS NOT NULL) AS positions,
    min(DMG) AS first_day, max(DMG) AS last_day
  FROM facts WHERE Hex IS NOT NULL GROUP BY ALL)
SELECT icao24, CASE WHEN icao24 IN (SELECT icao24 FROM registry WHERE icao24 IS NOT NULL) THEN 'no operator'
    WHEN icao24 IN (SELECT lower(icao24) FROM registry WHERE icao24 IS NOT NULL) THEN 'key case' ELSE 'no record' END AS reason,
  messages, positions, first_day, last_day
FROM seen WHERE icao24 NOT IN (SELECT icao24 FROM registry WHERE operator <> '' AND icao24 IS NOT NULL)"""

TRAFFIC_DENSITY = f"""WITH {FACTS_CTE}, {_PLACED}
SELECT date_trunc('hour', MG) AS hour, floor(Lat / 0.25) * 0.25 AS south,
  floor((CASE WHEN Lng >= -180 AND Lng < 180 THEN Lng ELSE ((Lng + 180) % 360 + 360) % 360 - 180 END) / 0.25) * 0.25 AS west,
  count(*) AS positions, count(DISTINCT icao24) AS aircraft, min(Alt) AS lowest
FROM placed GROUP BY ALL"""


def _newest(field: str) -> str:
    return f"(max(CASE WHEN {field} IS NOT NULL THEN {{'at': MG, 'id': msg_id, 'v': {field}}} END)).v AS {field}"


# Messages dated more than a minute after their publish time are ignored.
LIVE_AIRCRAFT_BOARD = f"""WITH {CLASSIFIED_CTE},
positioned AS (SELECT *, CASE WHEN Lat IS NOT NULL AND Lng IS NOT NULL THEN {{'MG': MG, 'Lat': Lat, 'Lng': Lng}} END AS position FROM accepted
  WHERE epoch_us(MG) - epoch_us(publish_time) <= 60000000),
latest AS (
  SELECT Hex, max(MG) AS last_seen, {", ".join(map(_newest, ["CS", "Alt", "GS", "Trk", "Sq", "position"]))}
  FROM positioned GROUP BY Hex)
SELECT Hex, last_seen, CS, Alt, GS, Trk, Sq, position.MG AS position_time, position.Lat AS Lat, position.Lng AS Lng FROM latest"""


def low_altitude_segments_nested(day: str, ceiling: int = 6500) -> str:
    """Segments of the streamed sessions that start on a day, each session whole."""
    return f"""WITH {ON_TIME_SESSIONS_CTE},
pts AS (
  SELECT Hex, session_start AS window_start, MG, Lng, Lat, Alt, {_POINT.format(lng="Lng", lat="Lat")} AS pt FROM sessioned
  WHERE CAST(session_start AS DATE) = DATE '{day}' AND Lat IS NOT NULL AND Lng IS NOT NULL AND Alt < {ceiling}),
linked AS (SELECT *, lag(pt) OVER (PARTITION BY Hex, window_start ORDER BY MG, Lng, Lat, Alt) AS prev FROM pts)
SELECT Hex, window_start, Alt, CASE WHEN pt = prev THEN 'POINT(' || pt || ')' ELSE 'LINESTRING(' || pt || ', ' || prev || ')' END AS line
FROM linked WHERE prev IS NOT NULL"""


def top_flight_paths_nested(day: str, k: int = 100) -> str:
    """The longest paths of the streamed sessions that start on a day, each session whole."""
    return f"""WITH {ON_TIME_SESSIONS_CTE}, {REGISTRY_FOUR_CTE},
pairs AS (
  SELECT icao24, session_start AS window_start, operator, manufacturername, model, MG, Lng, Lat, Alt, {_POINT.format(lng="Lng", lat="Lat")} AS pt
  FROM sessioned JOIN registry ON icao24 = lower(Hex)
  WHERE CAST(session_start AS DATE) = DATE '{day}' AND Lat IS NOT NULL AND Lng IS NOT NULL AND operator <> ''),
grouped AS (
  SELECT icao24, window_start, operator, min(Alt) AS lowest, manufacturername, model, count(*) AS path_length,
    list(pt ORDER BY MG, Lng, Lat, Alt ASC NULLS FIRST) AS pts
  FROM pairs GROUP BY icao24, window_start, operator, manufacturername, model),
collapsed AS (SELECT *, list_filter(pts, lambda x, i: i = 1 OR x <> pts[i - 1]) AS kept FROM grouped)
SELECT icao24, window_start, operator, lowest, manufacturername, model,
  CASE WHEN len(kept) = 1 THEN 'POINT(' || kept[1] || ')' ELSE 'LINESTRING(' || array_to_string(kept, ', ') || ')' END AS flightpath, path_length
FROM collapsed
ORDER BY path_length DESC, icao24, window_start, operator, manufacturername ASC NULLS FIRST, model ASC NULLS FIRST LIMIT {k}"""
