r"""Reference SQL (DuckDB dialect) stating what a job returns, for tests that compare
the Spark job with an independent formulation. Each query runs over the tables
registered as views under their own names (sensor_topic, polls, landing_files,
stations). Timestamps come out as naive UTC.

The shared fragments spell out the feed rules once: UTF-8 repair (each invalid
byte becomes U+FFFD), the strict event-time pattern, the measure pattern, and the
permissive typing of payload fields.
"""

from __future__ import annotations

# A valid UTF-8 sequence (as hex digit pairs), or any other byte.
_UTF8_SEQ = (
    r"((?:[0-7][0-9A-F])|(?:(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F])"
    r"|(?:(?:E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F])[89AB][0-9A-F])"
    r"|(?:(?:F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]))|([0-9A-F]{2})"
)


def _repair_utf8(blob: str) -> str:
    """Blob -> text, each invalid byte replaced by U+FFFD (EF BF BD)."""
    marked = f"regexp_replace(hex({blob}), '{_UTF8_SEQ}', '\\1x\\2y', 'g')"
    fixed = f"regexp_replace(regexp_replace({marked}, 'x([0-9A-F]{{2}})y', 'EFBFBD', 'g'), 'xy', '', 'g')"
    return f"decode(unhex({fixed}))"


INSTANT_RE = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
MEASURE_RE = (
    r"\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan)|[+-]?(?i:inf|infinity))\s*"
)


def instant_tz(text: str) -> str:
    """Feed time text -> TIMESTAMPTZ, NULL unless it matches the pattern."""
    def g(i: int) -> str:
        return f"regexp_extract({text}, '^{INSTANT_RE}$', {i})"

    norm = (
        f"CASE WHEN {g(2)} = '' THEN {g(1)} || 'T00:00:00Z' "
        f"ELSE {g(1)} || 'T' || {g(2)} || CASE WHEN {g(3)} = '' THEN 'Z' ELSE {g(3)} END END"
    )
    return f"CASE WHEN regexp_full_match({text}, '{INSTANT_RE}') THEN TRY_CAST({norm} AS TIMESTAMPTZ) END"


def measure(text: str) -> str:
    """Measure text -> FLOAT, NULL unless it matches the pattern."""
    return (
        f"CASE WHEN regexp_full_match({text}, '{MEASURE_RE}') "
        f"THEN TRY_CAST(regexp_replace({text}, '^\\s+|\\s+$', '', 'g') AS FLOAT) END"
    )


def finite(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}))"


def _string_field(txt: str, key: str) -> str:
    return (
        f"CASE json_type({txt}, '$.{key}') WHEN 'VARCHAR' THEN json_extract_string({txt}, '$.{key}') "
        f"WHEN 'NULL' THEN NULL ELSE json_extract({txt}, '$.{key}')::VARCHAR END"
    )


_STRING_FIELDS = ["created_at", "field1", "field2", "field3", "field4", "field5", "field6"]

# Every topic row decoded, parsed and timed (one row per input row).
MESSAGES_CTE = f"""
decoded AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, key, value,
         {_repair_utf8('key')} AS key_text,
         {_repair_utf8('value')} AS value_text
  FROM sensor_topic
),
valid AS (
  SELECT *, CASE WHEN json_valid(value_text) THEN value_text END AS vj FROM decoded
),
objects AS (
  SELECT *, coalesce(json_type(vj) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS obj
  FROM valid
),
messages AS (
  SELECT *,
         CASE WHEN regexp_full_match(key_text, '[0-9]+') THEN TRY_CAST(key_text AS BIGINT) END AS channel_id,
         {instant_tz('created_at')} AS event_tz
  FROM (
    SELECT *,
      {", ".join(f"{_string_field('obj', k)} AS {k}" for k in _STRING_FIELDS)},
      CASE WHEN json_type(obj, '$.entry_id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract(obj, '$.entry_id')::VARCHAR AS BIGINT) END AS entry_id
    FROM objects
  )
),
timed AS (
  SELECT *, timezone('UTC', event_tz) AS event_time FROM messages
  WHERE channel_id IS NOT NULL AND event_tz IS NOT NULL
)"""

_CAL = """year(timezone('America/Belem', event_tz))::INT AS "Year",
       strftime(timezone('America/Belem', event_tz), '%b') AS "Month",
       day(timezone('America/Belem', event_tz))::INT AS "Day",
       strftime(timezone('America/Belem', event_tz), '%-H:%M:%-S') AS "Time\""""

SENSORS = [("field3", "Humidity"), ("field4", "Temperature"), ("field6", "Pressure")]

PAYLOAD_PARSE_SQL = f"""WITH {MESSAGES_CTE}
SELECT "partition", "offset", created_at, entry_id, field1, field2, field3, field4, field5, field6
FROM messages"""

READINGS_WIDE_SQL = f"""WITH {MESSAGES_CTE}
SELECT {_CAL},
       {measure('field3')} AS "Humidity", {measure('field4')} AS "Temperature", {measure('field6')} AS "Pressure"
FROM messages"""

READINGS_LONG_SQL = f"""WITH {MESSAGES_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT {_CAL}, '{name}' AS \"Sensor\", {measure(field)} AS \"Value\" FROM messages"
    for field, name in SENSORS
)

TOPIC_READ_SQL = f"""WITH {MESSAGES_CTE}
SELECT topic, "partition", "offset", any_value(key_text) AS key_text,
       any_value(value_text) AS value_text, any_value(ts) AS "timestamp"
FROM messages GROUP BY topic, "partition", "offset\""""

ENTRY_DEDUP_SQL = f"""WITH {MESSAGES_CTE},
ranked AS (
  SELECT channel_id, entry_id, "partition", "offset", ts, created_at,
         row_number() OVER (PARTITION BY channel_id, entry_id ORDER BY ts, "partition", "offset") AS rn,
         count(DISTINCT ("partition", "offset")) OVER (PARTITION BY channel_id, entry_id) AS deliveries
  FROM messages WHERE channel_id IS NOT NULL AND entry_id IS NOT NULL
)
SELECT channel_id, entry_id, "partition", "offset", ts AS "timestamp", created_at, deliveries
FROM ranked WHERE rn = 1"""

# Kept entries (first arrival) with a readable event time, as readings.
_KEPT_CTE = f"""{MESSAGES_CTE},
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id, entry_id ORDER BY ts, "partition", "offset") AS rn
    FROM messages WHERE channel_id IS NOT NULL AND entry_id IS NOT NULL
  ) WHERE rn = 1 AND event_tz IS NOT NULL
),
kept_values AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT channel_id, entry_id, timezone('UTC', event_tz) AS event_time, event_tz, '{name}' AS \"Sensor\", "
    f"{field} AS raw_text, {measure(field)} AS \"Value\" FROM kept"
    for field, name in SENSORS
) + """
),
elements AS (
  SELECT channel_id, "Sensor", entry_id, event_time, event_tz, "Value" FROM kept_values
  WHERE """ + finite('"Value"') + """
)"""

HOURLY_SENSOR_STATS_SQL = f"""WITH {_KEPT_CTE}
SELECT channel_id, "Sensor", date_trunc('hour', event_time) AS hour, count(*) AS n,
       min("Value") AS min_value, max("Value") AS max_value, avg("Value"::DOUBLE) AS mean_value
FROM elements GROUP BY ALL"""

SENSOR_DELTAS_SQL = f"""WITH {_KEPT_CTE}
SELECT channel_id, "Sensor", entry_id, event_time, "Value",
  lag("Value") OVER w AS prev_value,
  "Value"::DOUBLE - (lag("Value") OVER w)::DOUBLE AS delta,
  (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS dt_s
FROM elements
WINDOW w AS (PARTITION BY channel_id, "Sensor" ORDER BY event_time, entry_id)"""

ROLLING_MEAN_SMOOTHING_SQL = f"""WITH {_KEPT_CTE}
SELECT channel_id, "Sensor", entry_id, event_time,
  (count(*) OVER w)::INT AS window_n, avg("Value"::DOUBLE) OVER w AS smoothed
FROM elements
WINDOW w AS (PARTITION BY channel_id, "Sensor" ORDER BY event_time, entry_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)"""

STUCK_SENSOR_RUNS_SQL = f"""WITH {_KEPT_CTE},
flagged AS (
  SELECT *, CASE WHEN lag("Value") OVER w IS NULL OR lag("Value") OVER w <> "Value" THEN 1 ELSE 0 END AS s
  FROM elements WINDOW w AS (PARTITION BY channel_id, "Sensor" ORDER BY event_time, entry_id)
),
runs AS (
  SELECT *, sum(s) OVER (PARTITION BY channel_id, "Sensor" ORDER BY event_time, entry_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flagged
)
SELECT channel_id, "Sensor", min(event_time) AS run_start, max(event_time) AS run_end,
       count(*) AS run_length, arg_min("Value", epoch_us(event_time)) AS "Value"
FROM runs GROUP BY channel_id, "Sensor", run_id HAVING count(*) >= 10"""

TEMPERATURE_HISTOGRAM_SQL = f"""WITH {_KEPT_CTE}
SELECT channel_id, floor("Value")::BIGINT AS bin, count(*) AS n
FROM elements WHERE "Sensor" = 'Temperature' GROUP BY ALL"""

EXACT_SENSOR_MEDIAN_SQL = f"""WITH {_KEPT_CTE}
SELECT channel_id, "Sensor", count(*) AS n, quantile_cont("Value"::DOUBLE, 0.5) AS median
FROM elements GROUP BY ALL"""

LATEST_READING_PER_SENSOR_SQL = f"""WITH {MESSAGES_CTE},
vals AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT channel_id, event_time, ts, \"partition\", \"offset\", '{name}' AS \"Sensor\", {measure(field)} AS \"Value\" FROM timed"
    for field, name in SENSORS
) + f"""
)
SELECT channel_id, "Sensor", event_time, "Value" FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id, "Sensor"
            ORDER BY event_time DESC, ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM vals WHERE {finite('"Value"')}
) WHERE rn = 1"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {MESSAGES_CTE},
d AS (
  SELECT DISTINCT "partition", "offset", channel_id, ts, event_time FROM timed
),
l AS (SELECT channel_id, (epoch_us(ts) - epoch_us(event_time)) / 1e6 AS x FROM d)
SELECT channel_id, count(*) AS messages, count(*) FILTER (WHERE x > 600) AS late_10m,
       count(*) FILTER (WHERE x > 86400) AS late_1d, count(*) FILTER (WHERE x < 0) AS ahead,
       max(x) AS max_lateness_s, min(x) AS min_lateness_s
FROM l GROUP BY channel_id"""

OUT_OF_ORDER_MESSAGES_SQL = f"""WITH {MESSAGES_CTE},
d AS (SELECT DISTINCT topic, "partition", "offset", channel_id, event_time FROM timed),
m AS (
  SELECT *, max(event_time) OVER (PARTITION BY topic, "partition", channel_id ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM d
)
SELECT channel_id, "partition", "offset", event_time,
       (epoch_us(prev_max) - epoch_us(event_time)) / 1e6 AS behind_s
FROM m WHERE prev_max > event_time"""

REPORTING_GAPS_SQL = f"""WITH {MESSAGES_CTE},
d AS (SELECT DISTINCT channel_id, event_time FROM timed),
g AS (SELECT channel_id, lag(event_time) OVER (PARTITION BY channel_id ORDER BY event_time) AS gap_start,
             event_time AS gap_end FROM d)
SELECT channel_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM g WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 3600"""

ENTRY_GAP_COUNT_SQL = f"""WITH {MESSAGES_CTE}
SELECT channel_id, count(DISTINCT entry_id) AS entries, min(entry_id) AS min_entry_id,
       max(entry_id) AS max_entry_id,
       max(entry_id) - min(entry_id) + 1 - count(DISTINCT entry_id) AS missing
FROM messages WHERE channel_id IS NOT NULL AND entry_id IS NOT NULL GROUP BY channel_id"""

TOP_BUSY_CHANNELS_SQL = f"""WITH {MESSAGES_CTE},
c AS (
  SELECT channel_id, count(DISTINCT ("partition", "offset")) AS messages
  FROM messages WHERE channel_id IS NOT NULL GROUP BY channel_id
),
r AS (SELECT *, row_number() OVER (ORDER BY messages DESC, channel_id) AS rank FROM c)
SELECT r.rank::INT AS rank, r.channel_id, r.messages, s.name
FROM r LEFT JOIN stations s ON s.channel_id = r.channel_id WHERE r.rank <= 20"""

FIELD_CAST_FAILURES_SQL = f"""WITH {MESSAGES_CTE},
d AS (SELECT DISTINCT "partition", "offset", channel_id, field3, field4, field6 FROM messages),
u AS (
  SELECT channel_id, 'field3' AS field, field3 AS raw FROM d UNION ALL
  SELECT channel_id, 'field4', field4 FROM d UNION ALL
  SELECT channel_id, 'field6', field6 FROM d
)
SELECT channel_id, field, count(*) AS messages, count(raw) AS present,
  count(*) FILTER (WHERE raw IS NOT NULL AND {measure('raw')} IS NULL) AS unparsable,
  count(*) FILTER (WHERE {measure('raw')} IS NOT NULL AND NOT {finite(measure('raw'))}) AS not_finite
FROM u GROUP BY channel_id, field"""

UNKNOWN_CHANNEL_MESSAGES_SQL = f"""WITH {MESSAGES_CTE},
d AS (SELECT DISTINCT "partition", "offset", key_text, channel_id, ts FROM messages),
r AS (
  SELECT d.*, CASE WHEN key_text IS NULL THEN 'no_key' WHEN NOT regexp_full_match(key_text, '[0-9]+') THEN 'bad_key'
                   WHEN s.channel_id IS NULL THEN 'unregistered' END AS reason
  FROM d LEFT JOIN stations s ON s.channel_id = d.channel_id
)
SELECT key_text, reason, count(*) AS messages, min(ts) AS first_arrival, max(ts) AS last_arrival
FROM r WHERE reason IS NOT NULL GROUP BY key_text, reason"""

SILENT_STATIONS_SQL = f"""WITH {MESSAGES_CTE},
last AS (SELECT channel_id, max(event_time) AS last_event FROM timed GROUP BY channel_id),
now AS (SELECT max(event_time) AS now FROM timed)
SELECT s.channel_id, s.name, s.is_active, l.last_event
FROM stations s LEFT JOIN last l ON l.channel_id = s.channel_id, now
WHERE l.last_event IS NULL OR l.last_event <= now.now - INTERVAL 7 DAY"""

SCHEMA_DRIFT_REPORT_SQL = f"""WITH {MESSAGES_CTE},
d AS (SELECT DISTINCT "partition", "offset", channel_id, obj FROM messages WHERE is_obj),
k AS (SELECT DISTINCT "partition", "offset", channel_id, unnest(json_keys(obj)) AS key_name FROM d)
SELECT key_name, count(DISTINCT ("partition", "offset")) AS messages, count(DISTINCT channel_id) AS channels,
       key_name IN ('created_at', 'entry_id', 'field1', 'field2', 'field3', 'field4', 'field5', 'field6') AS declared
FROM k GROUP BY key_name"""

MEASURE_VALIDATION_SQL = f"""WITH {MESSAGES_CTE},
v AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT \"partition\", \"offset\", '{name}' AS \"Sensor\", {field} AS raw_text, {measure(field)} AS \"Value\" FROM messages"
    for field, name in SENSORS
) + f"""
)
SELECT "partition", "offset", "Sensor", raw_text, "Value",
  CASE WHEN raw_text IS NULL THEN 'missing' WHEN "Value" IS NULL THEN 'unparsable'
       WHEN NOT {finite('"Value"')} THEN 'not_finite'
       WHEN ("Sensor" = 'Humidity' AND "Value" BETWEEN 0 AND 100)
         OR ("Sensor" = 'Temperature' AND "Value" BETWEEN -40 AND 60)
         OR ("Sensor" = 'Pressure' AND "Value" BETWEEN 800 AND 1100) THEN 'ok'
       ELSE 'out_of_range' END AS status
FROM v"""

_ALERTS_CTE = f"""{_KEPT_CTE},
ok AS (
  SELECT * FROM kept_values WHERE raw_text IS NOT NULL AND {finite('"Value"')} AND (
    ("Sensor" = 'Humidity' AND "Value" BETWEEN 0 AND 100)
    OR ("Sensor" = 'Temperature' AND "Value" BETWEEN -40 AND 60)
    OR ("Sensor" = 'Pressure' AND "Value" BETWEEN 800 AND 1100))
),
judged AS (
  SELECT channel_id, entry_id, event_time, "Sensor", "Value",
    CASE WHEN "Sensor" = 'Humidity' AND "Value" < 30 THEN 'low_humidity'
         WHEN "Sensor" = 'Temperature' AND "Value" > 35 THEN 'high_temperature'
         WHEN "Sensor" = 'Temperature' AND "Value" < 15 THEN 'low_temperature' END AS alert
  FROM ok
)"""

THRESHOLD_ALERTS_SQL = f"""WITH {_ALERTS_CTE}
SELECT * FROM judged WHERE alert IS NOT NULL"""

ALERT_INCIDENTS_SQL = f"""WITH {_ALERTS_CTE},
ordered AS (
  SELECT *, row_number() OVER w AS rn, lead(event_time) OVER w AS next_at,
    (row_number() OVER w = 1 OR lag(alert) OVER w IS DISTINCT FROM alert)::INT AS opens
  FROM judged WINDOW w AS (PARTITION BY channel_id, "Sensor" ORDER BY event_time, entry_id)
),
spells AS (
  SELECT *, sum(opens) OVER (PARTITION BY channel_id, "Sensor" ORDER BY rn) AS spell FROM ordered
)
SELECT channel_id, alert, arg_min(entry_id, rn) AS first_entry_id, min(event_time) AS opened_at,
  max(event_time) AS last_alert_at, CASE WHEN NOT bool_or(next_at IS NULL) THEN max(next_at) END AS cleared_at,
  count(*) AS readings, CASE WHEN alert LIKE 'low%' THEN min("Value") ELSE max("Value") END AS extreme
FROM spells WHERE alert IS NOT NULL GROUP BY channel_id, "Sensor", alert, spell"""

_POLLS_CTE = """p0 AS (SELECT DISTINCT ON (poll_id) * FROM polls),
p AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS obj
  FROM p0
)"""

POLL_OUTCOME_DAILY_SQL = f"""WITH {_POLLS_CTE},
o AS (
  SELECT channel_id, (timezone('UTC', polled_at))::DATE AS poll_date,
    CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
         WHEN coalesce(list_contains(json_keys(obj), 'created_at'), false) THEN 'ok'
         WHEN regexp_replace(body, '^\\s+|\\s+$', '', 'g') = '-1' THEN 'no_data'
         ELSE 'bad_body' END AS o
  FROM p
)
SELECT channel_id, poll_date, count(*) AS polls,
  count(*) FILTER (WHERE o = 'ok') AS ok, count(*) FILTER (WHERE o = 'no_data') AS no_data,
  count(*) FILTER (WHERE o = 'bad_body') AS bad_body, count(*) FILTER (WHERE o = 'http_error') AS http_error,
  count(*) FILTER (WHERE o = 'no_response') AS no_response
FROM o GROUP BY ALL"""

POLL_LATENCY_STATS_SQL = """WITH p AS (SELECT DISTINCT ON (poll_id) * FROM polls),
d AS (SELECT (timezone('UTC', polled_at))::DATE AS poll_date, http_status, elapsed_ms FROM p),
r AS (
  SELECT poll_date, elapsed_ms,
         row_number() OVER (PARTITION BY poll_date ORDER BY elapsed_ms) AS rn,
         count(*) OVER (PARTITION BY poll_date) AS n
  FROM d WHERE http_status IS NOT NULL
),
q AS (
  SELECT poll_date,
    min(elapsed_ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms,
    min(elapsed_ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms,
    min(elapsed_ms) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_ms,
    max(elapsed_ms) AS max_ms
  FROM r GROUP BY poll_date
),
t AS (SELECT poll_date, count(*) AS polls, count(http_status) AS responded FROM d GROUP BY poll_date)
SELECT t.poll_date, t.polls, t.responded, q.p50_ms::INT AS p50_ms, q.p95_ms::INT AS p95_ms,
       q.p99_ms::INT AS p99_ms, q.max_ms::INT AS max_ms
FROM t LEFT JOIN q USING (poll_date)"""

POLL_ERROR_CATALOG_SQL = """WITH p AS (SELECT DISTINCT ON (poll_id) * FROM polls WHERE error IS NOT NULL)
SELECT regexp_replace(regexp_replace(split_part(error, chr(10), 1), '^\\s+|\\s+$', '', 'g'), '[0-9]+', '#', 'g') AS error_kind,
       count(*) AS polls, count(DISTINCT channel_id) AS channels,
       timezone('UTC', min(polled_at)) AS first_seen, timezone('UTC', max(polled_at)) AS last_seen
FROM p GROUP BY 1"""

_KEPT_POLLS_CTE = _POLLS_CTE + """,
kp AS (
  SELECT *, 'data-sensor-' || CASE json_type(obj, '$.created_at') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.created_at')
              WHEN 'NULL' THEN 'None' ELSE json_extract(obj, '$.created_at')::VARCHAR END || '.json' AS object_key
  FROM p
  WHERE http_status = 200 AND coalesce(list_contains(json_keys(obj), 'created_at'), false)
)"""

BRONZE_LAST_WRITE_WINS_SQL = f"""WITH {_KEPT_POLLS_CTE}
SELECT channel_id, object_key, poll_seq, value, polls FROM (
  SELECT channel_id, object_key, poll_seq, body AS value,
    row_number() OVER (PARTITION BY channel_id, object_key ORDER BY poll_seq DESC, polled_at DESC, poll_id DESC) AS rn,
    count(*) OVER (PARTITION BY channel_id, object_key) AS polls
  FROM kp
) WHERE rn = 1"""

LANDING_OVERWRITE_REPORT_SQL = f"""WITH {_KEPT_POLLS_CTE}
SELECT channel_id, object_key, count(*) AS writes, count(DISTINCT body) AS distinct_bodies,
       min(poll_seq) AS first_poll_seq, max(poll_seq) AS last_poll_seq,
       count(DISTINCT body) > 1 AS conflicting
FROM kp GROUP BY channel_id, object_key HAVING count(*) >= 2"""

_LANDING_CTE = f"""scan AS (
  SELECT path,
    CASE WHEN regexp_full_match(regexp_extract(path, '([^/]*)/[^/]*$', 1), '[0-9]+')
         THEN TRY_CAST(regexp_extract(path, '([^/]*)/[^/]*$', 1) AS BIGINT) END AS channel_id,
    regexp_extract(path, '[^/]*$') AS object_name,
    {_repair_utf8('content')} AS value,
    length, timezone('UTC', "modificationTime") AS modification_time
  FROM landing_files
),
scanned AS (
  SELECT *, coalesce(json_type(vj) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS obj
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS vj FROM scan)
)"""

LANDING_SCAN_SQL = f"""WITH {_LANDING_CTE}
SELECT path, channel_id, object_name, value, length, modification_time,
  (timezone('UTC', {instant_tz("CASE WHEN json_type(obj, '$.created_at') = 'VARCHAR' THEN json_extract_string(obj, '$.created_at') END")}))::DATE AS event_date
FROM scanned"""

LATEST_OBJECT_SQL = f"""WITH {_LANDING_CTE}
SELECT channel_id, path, object_name, modification_time FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY modification_time DESC, path DESC) AS rn
  FROM scanned WHERE channel_id IS NOT NULL
) WHERE rn = 1"""

OBJECT_KEY_COLLISIONS_SQL = f"""WITH {_LANDING_CTE}
SELECT object_name, count(DISTINCT channel_id) AS channels, count(*) AS files
FROM scanned WHERE channel_id IS NOT NULL GROUP BY object_name HAVING count(DISTINCT channel_id) >= 2"""

NEAREST_STATIONS_SQL = """WITH s AS (SELECT channel_id, latitude, longitude FROM stations
                           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT a.channel_id, b.channel_id AS neighbor_id,
    2 * 6371.0088 * asin(sqrt(least(1.0,
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
      AS distance_km
  FROM s a JOIN s b ON a.channel_id <> b.channel_id
)
SELECT channel_id, rank::INT AS rank, neighbor_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY distance_km, neighbor_id) AS rank FROM d
) WHERE rank <= 3"""


_ZONES_CTE = """zone_names AS (
  SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name = 'UTC'
),
zones AS (
  SELECT s.channel_id, z.name AS valid_zone, coalesce(z.name, 'America/Belem') AS zone
  FROM stations s LEFT JOIN zone_names z ON z.name = regexp_replace(s.zone, '^\\s+|\\s+$', '', 'g')
)"""

READINGS_STATION_LOCAL_SQL = f"""WITH {MESSAGES_CTE}, {_ZONES_CTE},
mz AS (
  SELECT m.*, coalesce(z.zone, 'America/Belem') AS zone FROM messages m LEFT JOIN zones z USING (channel_id)
)
""" + "\nUNION ALL\n".join(
    f"SELECT channel_id, \"partition\", \"offset\", zone, timezone('UTC', event_tz) AS event_time, "
    f"timezone(zone, event_tz) AS local_time, '{name}' AS \"Sensor\", {measure(field)} AS \"Value\" FROM mz"
    for field, name in SENSORS
)

READINGS_BY_FIELD_NAMES_SQL = f"""WITH {MESSAGES_CTE},
names AS (
  SELECT channel_id, i, regexp_replace(field_names[i], '^\\s+|\\s+$', '', 'g') AS sensor
  FROM stations, generate_series(1, 6) t(i)
  WHERE len(field_names) >= i AND field_names[i] IS NOT NULL
),
raw AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT channel_id, \"partition\", \"offset\", {i} AS i, field{i} AS raw FROM messages WHERE channel_id IS NOT NULL"
    for i in range(1, 7)
) + f"""
)
SELECT r.channel_id, r."partition", r."offset", 'field' || r.i AS field, n.sensor, {measure('r.raw')} AS value
FROM raw r JOIN names n ON n.channel_id = r.channel_id AND n.i = r.i"""

_QUARANTINE_CTE = f"""{MESSAGES_CTE},
q AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                 WHEN NOT is_obj THEN 'not_json_object'
                 WHEN created_at IS NULL THEN 'missing_created_at'
                 WHEN event_tz IS NULL THEN 'bad_created_at'
                 WHEN entry_id IS NULL THEN 'bad_entry_id' END AS reason
  FROM messages
)"""

MESSAGE_QUARANTINE_SQL = f"""WITH {_QUARANTINE_CTE}
SELECT "partition", "offset", reason, value_text FROM q WHERE reason IS NOT NULL"""

CHANNEL_ACTIVITY_SUMMARY_SQL = f"""WITH {_QUARANTINE_CTE}
SELECT q.channel_id, count(*) AS row_count, count(DISTINCT ("partition", "offset")) AS messages,
  count(DISTINCT entry_id) AS entries, timezone('UTC', min(event_tz)) AS first_event,
  timezone('UTC', max(event_tz)) AS last_event, min(ts) AS first_arrival, max(ts) AS last_arrival,
  count(DISTINCT ("partition", "offset")) FILTER (WHERE reason IS NOT NULL) AS malformed,
  bool_or(s.channel_id IS NOT NULL) AS registered
FROM q LEFT JOIN stations s ON s.channel_id = q.channel_id GROUP BY q.channel_id"""

_DAILY_CTE = f"""{_KEPT_CTE}, {_ZONES_CTE},
kz AS (
  SELECT k.channel_id, (timezone(coalesce(z.zone, 'America/Belem'), k.event_tz))::DATE AS local_date,
    {measure('field3')} AS h, {measure('field4')} AS t, {measure('field6')} AS p
  FROM kept k LEFT JOIN zones z USING (channel_id)
),
daily AS (
  SELECT channel_id, local_date, count(*) AS messages,
    min(t) FILTER (WHERE {finite('t')}) AS t_min, max(t) FILTER (WHERE {finite('t')}) AS t_max,
    avg(t::DOUBLE) FILTER (WHERE {finite('t')}) AS t_mean, avg(h::DOUBLE) FILTER (WHERE {finite('h')}) AS h_mean,
    avg(p::DOUBLE) FILTER (WHERE {finite('p')}) AS p_mean
  FROM kz GROUP BY channel_id, local_date
)"""

DAILY_STATION_SUMMARY_SQL = f"""WITH {_DAILY_CTE}
SELECT * FROM daily"""

DAILY_SUMMARY_RESTATEMENTS_SQL = f"""WITH {_KEPT_CTE}, {_ZONES_CTE},
local AS (
  SELECT k.channel_id, coalesce(z.zone, 'America/Belem') AS zone, timezone('UTC', k.ts) AS arrived,
    (timezone(coalesce(z.zone, 'America/Belem'), k.event_tz))::DATE AS local_date,
    {measure('field3')} AS h, {measure('field4')} AS t, {measure('field6')} AS p
  FROM kept k LEFT JOIN zones z USING (channel_id)
),
timed_days AS (
  SELECT channel_id, local_date,
    arrived <= timezone(zone, (local_date + 1)::TIMESTAMP) + INTERVAL 1 HOUR AS on_time,
    CASE WHEN {finite('h')} THEN h END AS h, CASE WHEN {finite('t')} THEN t END AS t, CASE WHEN {finite('p')} THEN p END AS p
  FROM local
)
SELECT channel_id, local_date, count(*) FILTER (on_time) AS messages_closed, count(*) AS messages_final,
  min(t) FILTER (on_time) AS t_min_closed, min(t) AS t_min_final,
  max(t) FILTER (on_time) AS t_max_closed, max(t) AS t_max_final,
  avg(t::DOUBLE) FILTER (on_time) AS t_mean_closed, avg(t::DOUBLE) AS t_mean_final,
  avg(h::DOUBLE) FILTER (on_time) AS h_mean_closed, avg(h::DOUBLE) AS h_mean_final,
  avg(p::DOUBLE) FILTER (on_time) AS p_mean_closed, avg(p::DOUBLE) AS p_mean_final
FROM timed_days GROUP BY channel_id, local_date HAVING count(*) FILTER (NOT on_time) > 0"""

TOP_HOT_STATIONS_DAILY_SQL = f"""WITH {_DAILY_CTE}
SELECT local_date, rank::INT AS rank, channel_id, t_max FROM (
  SELECT local_date, channel_id, t_max,
    row_number() OVER (PARTITION BY local_date ORDER BY t_max DESC, channel_id) AS rank
  FROM daily WHERE t_max IS NOT NULL
) WHERE rank <= 10"""

HOURLY_CLIMATOLOGY_SQL = f"""WITH {_KEPT_CTE}, {_ZONES_CTE}
SELECT e.channel_id, e."Sensor", hour(timezone(coalesce(z.zone, 'America/Belem'), e.event_tz))::INT AS local_hour,
  count(*) AS n, avg(e."Value"::DOUBLE) AS mean_value, stddev_samp(e."Value"::DOUBLE) AS stddev
FROM elements e LEFT JOIN zones z USING (channel_id) GROUP BY ALL"""

GAP_INTERPOLATION_SQL = f"""WITH {_KEPT_CTE},
cands AS (SELECT channel_id, "Sensor", entry_id, event_time FROM kept_values WHERE NOT {finite('"Value"')}),
pn AS (
  SELECT c.*, p.event_time AS pt, p."Value" AS pv, n.event_time AS nt, n."Value" AS nv
  FROM cands c
  LEFT JOIN LATERAL (SELECT e.event_time, e."Value" FROM elements e
      WHERE e.channel_id = c.channel_id AND e."Sensor" = c."Sensor" AND e.event_time < c.event_time
      ORDER BY e.event_time DESC, e.entry_id DESC LIMIT 1) p ON true
  LEFT JOIN LATERAL (SELECT e.event_time, e."Value" FROM elements e
      WHERE e.channel_id = c.channel_id AND e."Sensor" = c."Sensor" AND e.event_time > c.event_time
      ORDER BY e.event_time, e.entry_id LIMIT 1) n ON true
)
SELECT channel_id, "Sensor", entry_id, event_time,
  CASE WHEN pt IS NOT NULL AND nt IS NOT NULL
        AND epoch_us(event_time) - epoch_us(pt) <= 3600000000 AND epoch_us(nt) - epoch_us(event_time) <= 3600000000
       THEN pv::DOUBLE + (nv::DOUBLE - pv::DOUBLE) * (epoch_us(event_time) - epoch_us(pt))::DOUBLE
            / (epoch_us(nt) - epoch_us(pt))::DOUBLE END AS filled
FROM pn"""

REGULAR_GRID_RESAMPLE_SQL = f"""WITH {_KEPT_CTE},
last_at AS (
  SELECT channel_id, "Sensor", event_time, arg_max("Value", entry_id) AS v FROM elements GROUP BY ALL
),
bounds AS (
  SELECT channel_id, "Sensor", time_bucket(INTERVAL 10 MINUTE, min(event_time)) AS g0,
         time_bucket(INTERVAL 10 MINUTE, max(event_time)) AS g1
  FROM elements GROUP BY ALL
),
grid AS (SELECT channel_id, "Sensor", unnest(generate_series(g0, g1, INTERVAL 10 MINUTE)) AS t FROM bounds),
j AS (
  SELECT g.channel_id, g."Sensor", g.t, l.event_time AS src, l.v
  FROM grid g ASOF LEFT JOIN last_at l
    ON g.channel_id = l.channel_id AND g."Sensor" = l."Sensor" AND g.t >= l.event_time
)
SELECT channel_id, "Sensor", t,
  CASE WHEN epoch_us(t) - epoch_us(src) <= 3600000000 THEN src END AS source_time,
  CASE WHEN epoch_us(t) - epoch_us(src) <= 3600000000 THEN v END AS value
FROM j"""

SPIKE_DETECTION_SQL = f"""WITH {_KEPT_CTE},
nb AS (
  SELECT *,
    list_concat(list("Value"::DOUBLE) OVER (PARTITION BY channel_id, "Sensor" ORDER BY event_time, entry_id
                                           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
                list("Value"::DOUBLE) OVER (PARTITION BY channel_id, "Sensor" ORDER BY event_time, entry_id
                                           ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)) AS ns
  FROM elements
),
m AS (
  SELECT channel_id, "Sensor", entry_id, event_time, "Value", len(ns) AS k,
         list_aggregate(ns, 'median') AS neighbour_median FROM nb
)
SELECT channel_id, "Sensor", entry_id, event_time, "Value", neighbour_median,
       "Value"::DOUBLE - neighbour_median AS deviation
FROM m WHERE k >= 4 AND abs("Value"::DOUBLE - neighbour_median) >
  CASE "Sensor" WHEN 'Temperature' THEN 8 WHEN 'Humidity' THEN 25 WHEN 'Pressure' THEN 15 END"""

STATION_REGISTRY_VALIDATION_SQL = f"""WITH {_ZONES_CTE},
c AS (
  SELECT s.channel_id, [
    CASE WHEN s.zone IS NULL THEN 'zone_missing' END,
    CASE WHEN s.zone IS NOT NULL AND z.valid_zone IS NULL THEN 'zone_invalid' END,
    CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN 'no_coordinates' END,
    CASE WHEN coalesce(s.latitude NOT BETWEEN -90 AND 90, false) OR coalesce(s.longitude NOT BETWEEN -180 AND 180, false)
         THEN 'coordinates_out_of_range' END,
    CASE WHEN NOT (list_contains(list_transform(s.field_names, lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), 'humidity')
              AND list_contains(list_transform(s.field_names, lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), 'temperature')
              AND list_contains(list_transform(s.field_names, lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), 'pressure'))
         THEN 'sensor_field_missing' END,
    CASE WHEN s.name <> regexp_replace(s.name, '^\\s+|\\s+$', '', 'g') THEN 'name_untrimmed' END,
    CASE WHEN NOT coalesce(contains(s.url, '/channels/' || s.channel_id::VARCHAR || '/'), false) THEN 'url_mismatch' END
  ] AS all_issues
  FROM stations s LEFT JOIN zones z USING (channel_id)
)
SELECT channel_id, list_filter(all_issues, lambda x: x IS NOT NULL) AS issues
FROM c WHERE len(list_filter(all_issues, lambda x: x IS NOT NULL)) > 0"""

REPEATED_POLL_RATE_SQL = f"""WITH {_KEPT_POLLS_CTE},
t AS (
  SELECT channel_id, body,
    CASE json_type(obj, '$.created_at') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.created_at')
         WHEN 'NULL' THEN 'None' ELSE json_extract(obj, '$.created_at')::VARCHAR END AS c,
    poll_seq, polled_at, poll_id
  FROM kp
),
l AS (
  SELECT *, lag(c) OVER w AS pc, lag(body) OVER w AS pb FROM t
  WINDOW w AS (PARTITION BY channel_id ORDER BY poll_seq, polled_at, poll_id)
)
SELECT channel_id, count(*) AS kept, count(DISTINCT c) AS distinct_created_at,
  count(*) FILTER (WHERE c = pc) AS repeats, count(*) FILTER (WHERE c = pc AND body <> pb) AS changed_payload
FROM l GROUP BY channel_id"""

TOPIC_LANDING_RECONCILIATION_SQL = f"""WITH {MESSAGES_CTE}, {_LANDING_CTE},
t AS (
  SELECT channel_id, created_at, count(DISTINCT ("partition", "offset")) AS topic_messages
  FROM messages WHERE channel_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
),
l AS (
  SELECT channel_id, json_extract_string(obj, '$.created_at') AS created_at, count(*) AS landing_files
  FROM scanned WHERE channel_id IS NOT NULL AND json_type(obj, '$.created_at') = 'VARCHAR' GROUP BY ALL
)
SELECT coalesce(t.channel_id, l.channel_id) AS channel_id, coalesce(t.created_at, l.created_at) AS created_at,
  t.channel_id IS NOT NULL AS in_topic, l.channel_id IS NOT NULL AS in_landing,
  coalesce(t.topic_messages, 0) AS topic_messages, coalesce(l.landing_files, 0) AS landing_files
FROM t FULL OUTER JOIN l ON t.channel_id = l.channel_id AND t.created_at = l.created_at"""

TOPIC_BACKFILL_SQL = f"""WITH {MESSAGES_CTE}, {_LANDING_CTE},
landed AS (
  SELECT channel_id, json_extract_string(obj, '$.created_at') AS created_at, path, value, modification_time
  FROM scanned WHERE channel_id IS NOT NULL AND json_type(obj, '$.created_at') = 'VARCHAR'
)
SELECT channel_id, created_at, path, value FROM landed
WHERE (channel_id, created_at) NOT IN (
  SELECT (channel_id, created_at) FROM messages WHERE channel_id IS NOT NULL AND created_at IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY channel_id, created_at ORDER BY modification_time DESC, path DESC) = 1"""

_ARCHIVE_CTE = f"""{_LANDING_CTE},
archived AS (
  SELECT path, channel_id, object_name AS object_key, value, length, obj,
    (timezone('UTC', {instant_tz("CASE WHEN json_type(obj, '$.created_at') = 'VARCHAR' THEN json_extract_string(obj, '$.created_at') END")}))::DATE AS event_date
  FROM scanned WHERE is_obj AND object_name LIKE '%.json'
)"""

BRONZE_ARCHIVE_SQL = f"""WITH {_ARCHIVE_CTE}
SELECT path, channel_id, object_key, event_date, value FROM archived"""

BRONZE_PARTITION_INVENTORY_SQL = f"""WITH {_ARCHIVE_CTE}
SELECT event_date, count(*) AS files, sum(length) AS bytes, count(DISTINCT channel_id) AS channels
FROM archived GROUP BY event_date"""

LANDING_REPLAY_READINGS_SQL = f"""WITH {_ARCHIVE_CTE},
f AS (
  SELECT path, channel_id, {", ".join(f"{_string_field('obj', k)} AS {k}" for k in _STRING_FIELDS)}
  FROM archived
),
ft AS (SELECT *, {instant_tz('created_at')} AS event_tz FROM f)
""" + "\nUNION ALL\n".join(
    f"SELECT path, channel_id, {_CAL}, '{name}' AS \"Sensor\", {measure(field)} AS \"Value\" FROM ft"
    for field, name in SENSORS
)

INGEST_FANOUT_SQL = f"""WITH {_KEPT_POLLS_CTE}
SELECT poll_id, channel_id, poll_seq, object_key, body AS value,
  (timezone('UTC', {instant_tz("CASE WHEN json_type(obj, '$.created_at') = 'VARCHAR' THEN json_extract_string(obj, '$.created_at') ELSE json_extract(obj, '$.created_at')::VARCHAR END")}))::DATE AS event_date
FROM kp"""

_TIMED_VALUES_CTE = f"""{MESSAGES_CTE},
tv AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT channel_id, entry_id, event_time, ts, \"partition\", \"offset\", '{name}' AS \"Sensor\", {measure(field)} AS \"Value\" FROM timed"
    for field, name in SENSORS
) + """
)"""

WINDOWED_SENSOR_STREAM_SQL = f"""WITH {_TIMED_VALUES_CTE}
SELECT channel_id, "Sensor", time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
  time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
  count(*) AS n, avg("Value"::DOUBLE) AS mean_value, max("Value") AS max_value
FROM tv WHERE {finite('"Value"')} GROUP BY ALL"""

DAILY_EXTREMES_STREAM_SQL = f"""WITH {_TIMED_VALUES_CTE}
SELECT channel_id, event_time::DATE AS event_date, min("Value") AS t_min, max("Value") AS t_max
FROM tv WHERE "Sensor" = 'Temperature' AND {finite('"Value"')} GROUP BY ALL"""

SILVER_READINGS_UPSERT_SQL = f"""WITH {MESSAGES_CTE},
v AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT channel_id, entry_id, '{name}' AS \"Sensor\", timezone('UTC', event_tz) AS event_time, "
    f"{measure(field)} AS \"Value\", \"partition\", \"offset\", ts FROM messages "
    f"WHERE channel_id IS NOT NULL AND entry_id IS NOT NULL"
    for field, name in SENSORS
) + """
)
SELECT channel_id, entry_id, "Sensor", event_time, "Value", "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id, entry_id, "Sensor"
            ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn FROM v
) WHERE rn = 1"""

ACTIVITY_SESSIONS_SQL = f"""WITH {MESSAGES_CTE},
d AS (SELECT DISTINCT channel_id, event_time FROM timed),
f AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM d WINDOW w AS (PARTITION BY channel_id ORDER BY event_time)
),
g AS (SELECT *, sum(s) OVER (PARTITION BY channel_id ORDER BY event_time) AS sid FROM f)
SELECT channel_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM g GROUP BY channel_id, sid"""

HEAVY_HITTER_CHANNELS_SQL = f"""WITH {MESSAGES_CTE},
c AS (SELECT key_text, count(*) AS est_count FROM messages GROUP BY key_text)
SELECT key_text, est_count FROM c WHERE est_count >= 0.01 * (SELECT sum(est_count) FROM c)"""

ENTRY_DEDUP_STREAM_KEYS_SQL = f"""WITH {MESSAGES_CTE}
SELECT DISTINCT channel_id, entry_id FROM messages WHERE channel_id IS NOT NULL AND entry_id IS NOT NULL"""


PRESSURE_UNIT_SUSPECTS_SQL = f"""WITH {_KEPT_CTE}
SELECT * FROM (
  SELECT channel_id, count(*) AS readings,
    count(*) FILTER (WHERE "Value" BETWEEN 800 AND 1100) AS in_mbar_range,
    count(*) FILTER (WHERE "Value" BETWEEN 80000 AND 110000) AS in_pa_range,
    count(*) FILTER (WHERE "Value" BETWEEN 80000 AND 110000) / count(*) AS pa_share
  FROM elements WHERE "Sensor" = 'Pressure' GROUP BY channel_id
) WHERE in_pa_range > 0"""

SENSOR_AVAILABILITY_DAILY_SQL = f"""WITH {_KEPT_CTE}
SELECT channel_id, event_time::DATE AS event_date, "Sensor", count(*) AS messages,
  count(*) FILTER (WHERE {finite('"Value"')}) AS finite,
  count(*) FILTER (WHERE {finite('"Value"')}) / count(*) AS availability
FROM kept_values GROUP BY ALL"""


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "payload_parse": PAYLOAD_PARSE_SQL,
        "readings_wide": READINGS_WIDE_SQL,
        "readings_long": READINGS_LONG_SQL,
        "topic_read": TOPIC_READ_SQL,
        "entry_dedup": ENTRY_DEDUP_SQL,
        "hourly_sensor_stats": HOURLY_SENSOR_STATS_SQL,
        "sensor_deltas": SENSOR_DELTAS_SQL,
        "rolling_mean_smoothing": ROLLING_MEAN_SMOOTHING_SQL,
        "stuck_sensor_runs": STUCK_SENSOR_RUNS_SQL,
        "temperature_histogram": TEMPERATURE_HISTOGRAM_SQL,
        "exact_sensor_median": EXACT_SENSOR_MEDIAN_SQL,
        "latest_reading_per_sensor": LATEST_READING_PER_SENSOR_SQL,
        "latest_state_stream": LATEST_READING_PER_SENSOR_SQL,
        "measure_validation": MEASURE_VALIDATION_SQL,
        "threshold_alerts": THRESHOLD_ALERTS_SQL,
        "poll_outcome_daily": POLL_OUTCOME_DAILY_SQL,
        "poll_latency_stats": POLL_LATENCY_STATS_SQL,
        "poll_error_catalog": POLL_ERROR_CATALOG_SQL,
        "bronze_last_write_wins": BRONZE_LAST_WRITE_WINS_SQL,
        "landing_overwrite_report": LANDING_OVERWRITE_REPORT_SQL,
        "alert_incidents": ALERT_INCIDENTS_SQL,
        "daily_summary_restatements": DAILY_SUMMARY_RESTATEMENTS_SQL,
        "topic_backfill": TOPIC_BACKFILL_SQL,
        "landing_scan": LANDING_SCAN_SQL,
        "latest_object": LATEST_OBJECT_SQL,
        "object_key_collisions": OBJECT_KEY_COLLISIONS_SQL,
        "nearest_stations": NEAREST_STATIONS_SQL,
        "readings_station_local": READINGS_STATION_LOCAL_SQL,
        "readings_by_field_names": READINGS_BY_FIELD_NAMES_SQL,
        "message_quarantine": MESSAGE_QUARANTINE_SQL,
        "daily_station_summary": DAILY_STATION_SUMMARY_SQL,
        "top_hot_stations_daily": TOP_HOT_STATIONS_DAILY_SQL,
        "hourly_climatology": HOURLY_CLIMATOLOGY_SQL,
        "gap_interpolation": GAP_INTERPOLATION_SQL,
        "regular_grid_resample": REGULAR_GRID_RESAMPLE_SQL,
        "spike_detection": SPIKE_DETECTION_SQL,
        "station_registry_validation": STATION_REGISTRY_VALIDATION_SQL,
        "repeated_poll_rate": REPEATED_POLL_RATE_SQL,
        "topic_landing_reconciliation": TOPIC_LANDING_RECONCILIATION_SQL,
        "bronze_archive": BRONZE_ARCHIVE_SQL,
        "bronze_partition_inventory": BRONZE_PARTITION_INVENTORY_SQL,
        "landing_replay_readings": LANDING_REPLAY_READINGS_SQL,
        "ingest_fanout": INGEST_FANOUT_SQL,
        "windowed_sensor_stream": WINDOWED_SENSOR_STREAM_SQL,
        "daily_extremes_stream": DAILY_EXTREMES_STREAM_SQL,
        "silver_readings_upsert": SILVER_READINGS_UPSERT_SQL,
        "activity_sessions": ACTIVITY_SESSIONS_SQL,
        "heavy_hitter_channels": HEAVY_HITTER_CHANNELS_SQL,
        "stream_resume": READINGS_LONG_SQL,
        "pressure_unit_suspects": PRESSURE_UNIT_SUSPECTS_SQL,
        "sensor_availability_daily": SENSOR_AVAILABILITY_DAILY_SQL,
    }
