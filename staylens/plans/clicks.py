"""Clickstream: decode topic records, enrich clicks, windowed tables and dashboards.

Inputs are frames in the topic record layout (``key``, ``value`` JSON
text, ``partition``, ``offset``, ``rowtime``) for clicks, and changelog
frames for users and status codes.  Event time is the record time
``rowtime``.  Every windowed table works on batch and streaming frames;
the session tables are batch plans (see ``streaming.clicks`` for streams).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.json_fields import integer, json_object, text_field
from staylens.operators.changelog import asof_lookup, asof_values, latest_by_key, version_intervals
from staylens.operators.lookup import MAX_BROADCAST_BYTES, bounded_broadcast, lookup_size
from staylens.operators.rollups import DEFAULT_END, DEFAULT_START, bucket_series, in_range, nested_top, series_summary
from staylens.operators.windows import hopping_count, sessionize, windowed_agg
from staylens.workspace import materialize

USER_VALUES = ["registered_at", "username", "first_name", "last_name", "city", "level"]
CODE_VALUES = ["definition"]
CLICK_FIELDS = ["_time", "time", "ip", "request", "status", "userid", "bytes", "agent"]
CLICK_COLUMNS = ["partition", "offset", "event_ts", "userid", "username", "ip", "city", "request", "status", "bytes"]
# Status codes are a small fixed lookup; broadcast it only below this many rows.
CODE_BROADCAST_ROWS = 100_000


def decode_clicks(records: DataFrame) -> DataFrame:
    """Typed click rows from topic records; NULL, broken and non-object values are dropped.

    Field names match ignoring case; ``status``, ``bytes``, ``userid`` and
    ``_time`` accept a JSON number or integer text, else NULL.
    """
    # Exploding a list of one object or none parses every value once; a filter on the object would parse it again.
    objects = F.array_compact(F.array(json_object(F.col("value"))))
    parsed = records.select("partition", "offset", "rowtime", F.explode(objects).alias("_object"))
    text = {n: text_field(F.col("_object"), n) for n in CLICK_FIELDS}
    return parsed.select(
        "partition",
        "offset",
        "rowtime",
        integer(text["_time"], "bigint").alias("_time"),
        text["time"].alias("time"),
        text["ip"].alias("ip"),
        text["request"].alias("request"),
        integer(text["status"], "int").alias("status"),
        integer(text["userid"], "bigint").alias("userid"),
        integer(text["bytes"], "bigint").alias("bytes"),
        text["agent"].alias("agent"),
    )


def clicks(records: DataFrame) -> DataFrame:
    """Decoded clicks with ``event_ts`` (the record time) and the columns the tables use."""
    return decode_clicks(records).select(
        "partition", "offset", F.col("rowtime").alias("event_ts"), "userid", "ip", "request", "status", "bytes"
    )


def current_users(user_updates: DataFrame) -> DataFrame:
    """Current row of every user: newest offset per user_id, deleted users dropped."""
    return latest_by_key(user_updates, ["user_id"], ["offset"], USER_VALUES)


def current_codes(status_codes: DataFrame) -> DataFrame:
    """Current definition of every status code: newest offset per code, deletions dropped."""
    return latest_by_key(status_codes, ["code"], ["offset"], CODE_VALUES)


def user_clickstream(records: DataFrame, user_updates: DataFrame) -> DataFrame:
    """Every click with the current user's name and city (NULL when unknown).

    The user table grows with the data, so the join strategy is left to
    adaptive execution: broadcast while the snapshot is small, otherwise a
    shuffle join whose skewed partitions (one very active user) are split.
    """
    users = current_users(user_updates).select(F.col("user_id"), "username", "city")
    joined = clicks(records).join(users, F.col("userid") == F.col("user_id"), "left")
    return joined.select(*CLICK_COLUMNS)


def enriched_error_codes(records: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Every click with its status as ``code`` and the code's current definition."""
    codes = bounded_broadcast(current_codes(status_codes), CODE_BROADCAST_ROWS)
    c = clicks(records)
    joined = c.join(codes, c["status"] == codes["code"], "left")
    return joined.select("partition", "offset", "event_ts", c["status"].alias("code"), "definition")


def asof_user_clickstream(records: DataFrame, user_updates: DataFrame) -> DataFrame:
    """Every click with the user's name and city as they stood at the click's time."""
    enriched = asof_values(clicks(records), "userid", "event_ts", user_updates, "user_id", "rowtime", "offset", ["username", "city"])
    return enriched.select(*CLICK_COLUMNS)


def asof_error_codes(records: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Every click with its status as ``code`` and the code's definition as it stood at the click's time.

    The status-code table changes while clicks arrive (definitions are
    reworded, codes deleted and re-added); this replays each click against
    the version current at its own time instead of today's snapshot.
    """
    c = clicks(records)
    versions = version_intervals(status_codes, "code", "rowtime", "offset", CODE_VALUES)
    rows, size = lookup_size(versions, CODE_BROADCAST_ROWS)
    if rows <= CODE_BROADCAST_ROWS and size <= MAX_BROADCAST_BYTES:
        enriched = asof_lookup(c, "status", "event_ts", F.broadcast(versions), "code", CODE_VALUES)
    else:
        enriched = asof_values(c, "status", "event_ts", status_codes, "code", "rowtime", "offset", CODE_VALUES)
    return enriched.select("partition", "offset", "event_ts", F.col("status").alias("code"), "definition")


def events_per_min(click_rows: DataFrame, watermark: str | None = None) -> DataFrame:
    """Clicks per user in 60 s tumbling windows."""
    src = click_rows.where(F.col("userid").isNotNull()).select("userid", "event_ts")
    return windowed_agg(src, ["userid"], "event_ts", 60, [F.count(F.lit(1)).alias("events")], watermark=watermark)


def pages_per_min(click_rows: DataFrame, watermark: str | None = None) -> DataFrame:
    """Requests containing 'html' per user in 60 s windows every 5 s."""
    src = click_rows.where(F.col("userid").isNotNull() & F.col("request").contains("html")).select("userid", "event_ts")
    return hopping_count(src, ["userid"], "event_ts", 60, 5, "pages", watermark=watermark)


def error_alerts(click_rows: DataFrame, threshold: int = 5, watermark: str | None = None) -> DataFrame:
    """Status codes above 400 seen more than ``threshold`` times in 60 s windows every 20 s."""
    src = click_rows.where(F.col("status") > 400).select("status", "event_ts")
    counts = hopping_count(src, ["status"], "event_ts", 60, 20, "errors", watermark=watermark)
    return counts.where(F.col("errors") > threshold)


def errors_per_min(click_rows: DataFrame, watermark: str | None = None) -> DataFrame:
    """Clicks per status code above 400 in 60 s windows every 5 s."""
    src = click_rows.where(F.col("status") > 400).select("status", "event_ts")
    return hopping_count(src, ["status"], "event_ts", 60, 5, "errors", watermark=watermark)


def code_counts(coded_clicks: DataFrame, watermark: str | None = None) -> DataFrame:
    """(code, definition) pairs seen more than once in 30 s tumbling windows."""
    src = coded_clicks.where(F.col("code").isNotNull() & F.col("definition").isNotNull())
    counts = windowed_agg(src, ["code", "definition"], "event_ts", 30, [F.count(F.lit(1)).alias("count")], watermark=watermark)
    return counts.where(F.col("count") > 1)


def user_ip_activity(user_clicks: DataFrame, watermark: str | None = None) -> DataFrame:
    """(username, ip, city) seen more than once in 60 s tumbling windows."""
    src = user_clicks.where(F.col("username").isNotNull() & F.col("ip").isNotNull() & F.col("city").isNotNull())
    counts = windowed_agg(src, ["username", "ip", "city"], "event_ts", 60, [F.count(F.lit(1)).alias("count")], watermark=watermark)
    return counts.where(F.col("count") > 1)


def traffic_per_level(level_clicks: DataFrame) -> DataFrame:
    """Clicks, distinct users, errors and bytes per membership level and ``hour``; no level is a level of its own."""
    return level_clicks.groupBy("level", "hour").agg(
        F.count("*").alias("clicks"),
        F.count_distinct("userid").alias("users"),
        F.count_if(F.col("status") > 400).alias("errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
    )


def user_sessions(user_clicks: DataFrame, gap_s: int = 30) -> DataFrame:
    """Clicks per username session; ``event_ts`` is the session's last click."""
    src = user_clicks.where(F.col("username").isNotNull()).select("username", "event_ts")
    sessions = sessionize(src, ["username"], "event_ts", gap_s)
    return sessions.select("username", F.col("session_end").alias("event_ts"), "events")


def malicious_user_sessions(user_clicks: DataFrame, min_kbytes: float = 1024.0, gap_s: int = 30) -> DataFrame:
    """(username, ip) sessions that moved more than ``min_kbytes`` kilobytes."""
    src = user_clicks.where(F.col("username").isNotNull() & F.col("ip").isNotNull()).select("username", "ip", "event_ts", "bytes")
    sessions = sessionize(src, ["username", "ip"], "event_ts", gap_s, sum_cols=["bytes"])
    out = sessions.select(
        "username", "ip", F.col("session_end").alias("event_ts"), "events", (F.col("sum_bytes") / F.lit(1024.0)).alias("kbytes")
    )
    return out.where(F.col("kbytes") > min_kbytes)


def open_sessions_since(
    records: DataFrame, user_updates: DataFrame, start: dt.datetime = DEFAULT_START, gap_s: int = 30, step: dt.timedelta = dt.timedelta(hours=1)
) -> dt.datetime:
    """A time from which on the clicks hold every session that is still open at ``start`` from its first click.

    Looks back by ``step``, then twice as far each time, until no open
    session begins at the very edge of what was read. So a range in the
    middle of a long history costs a look at the hours before it, not at all
    of them. Sessions per username and address are parts of those per
    username, so the time holds for them too.
    """
    gap = dt.timedelta(seconds=gap_s)
    while True:
        since = start - step
        before = user_clickstream(in_range(records, "rowtime", since, start), user_updates).where("username is not null")
        sessions = sessionize(before, ["username"], "event_ts", gap_s)
        at_edge = in_range(in_range(sessions, "session_start", since, since + gap), "session_end", start - gap, start)
        if at_edge.isEmpty():
            return since
        step *= 2


def alert_series(alerts: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Peak alert count per top-ten status in 60 s buckets."""
    return bucket_series(alerts, "event_ts", "errors", F.max, "max_errors", 60, start, end, top=["status"])


def user_ip_rollup(activity: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Activity rows per kept (ip, username, city): top ten ips, usernames within, cities within."""
    rows = materialize(in_range(activity, "event_ts", start, end))
    keys = nested_top(rows, ["ip", "username", "city"])
    kept = rows.join(F.broadcast(keys), ["ip", "username", "city"], "left_semi")
    return kept.groupBy("ip", "username", "city").agg(F.count(F.lit(1)).alias("rows"))


def session_series(sessions: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Largest session per top-ten username in 10 s buckets."""
    return bucket_series(sessions, "event_ts", "events", F.max, "max_events", 10, start, end, top=["username"])


def page_view_series(pages: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Mean pages of the per-user hopping windows in 10 s buckets."""
    return bucket_series(pages, "event_ts", "pages", F.avg, "avg_pages", 10, start, end)


def code_rollup(counts: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Peak windowed count per kept (code, definition): top ten codes, definitions within."""
    rows = materialize(in_range(counts, "event_ts", start, end))
    keys = nested_top(rows, ["code", "definition"])
    kept = rows.join(F.broadcast(keys), ["code", "definition"], "left_semi")
    return kept.groupBy("code", "definition").agg(F.max("count").alias("max_count"))


def event_series(events: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Peak per-user clicks per minute in 10 s buckets."""
    return bucket_series(events, "event_ts", "events", F.max, "max_events", 10, start, end)


def heavy_session_series(heavy: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Peak kilobytes per kept (username, ip) in 60 s buckets."""
    return bucket_series(heavy, "event_ts", "kbytes", F.max, "max_kbytes", 60, start, end, top=["username", "ip"])


def session_series_summary(series: DataFrame) -> DataFrame:
    """Min, max, mean, total and latest value of each username's session series."""
    return series_summary(series, "username", "bucket_start", "max_events")


# Reference SQL (DuckDB, tables as views under their own names).  Fields are
# looked up ignoring case; numbers come from JSON numbers or integer text.
def _sql_field(name: str) -> str:
    match = f"list_filter(json_keys(j), lambda x: lower(x) = '{name}' AND json_extract_string(j, '$.\"' || x || '\"') IS NOT NULL)[1]"
    return f"json_extract_string(j, '$.\"' || {match} || '\"')"


def _sql_int(name: str, dtype: str) -> str:
    text = _sql_field(name)
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {dtype}) END"


DECODED_CLICKS_SQL = f"""
SELECT partition, "offset", rowtime AT TIME ZONE 'UTC' AS rowtime,
       {_sql_int('_time', 'BIGINT')} AS _time, {_sql_field('time')} AS time, {_sql_field('ip')} AS ip,
       {_sql_field('request')} AS request, {_sql_int('status', 'INTEGER')} AS status,
       {_sql_int('userid', 'BIGINT')} AS userid, {_sql_int('bytes', 'BIGINT')} AS bytes, {_sql_field('agent')} AS agent
FROM (SELECT partition, "offset", rowtime, CAST(value AS JSON) AS j FROM clickstream
      WHERE value IS NOT NULL AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT')
"""

CLICKS_SQL = f"""
SELECT partition, "offset", rowtime AS event_ts, userid, ip, request, status, bytes FROM ({DECODED_CLICKS_SQL})
"""

CURRENT_USERS_SQL = """
SELECT user_id, registered_at, username, first_name, last_name, city, level FROM user_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC) = 1
  AND NOT (registered_at IS NULL AND username IS NULL AND first_name IS NULL AND last_name IS NULL
           AND city IS NULL AND level IS NULL)
"""

CURRENT_CODES_SQL = """
SELECT code, definition FROM status_codes
QUALIFY row_number() OVER (PARTITION BY code ORDER BY "offset" DESC) = 1 AND definition IS NOT NULL
"""

USER_CLICKSTREAM_SQL = f"""
SELECT c.partition, c."offset", c.event_ts, c.userid, u.username, c.ip, u.city, c.request, c.status, c.bytes
FROM ({CLICKS_SQL}) c LEFT JOIN ({CURRENT_USERS_SQL}) u ON c.userid = u.user_id
"""

ENRICHED_ERROR_CODES_SQL = f"""
SELECT c.partition, c."offset", c.event_ts, c.status AS code, s.definition
FROM ({CLICKS_SQL}) c LEFT JOIN ({CURRENT_CODES_SQL}) s ON c.status = s.code
"""

ASOF_USER_CLICKSTREAM_SQL = f"""
WITH c AS ({CLICKS_SQL}),
v AS (SELECT user_id, rowtime AT TIME ZONE 'UTC' AS vt, "offset" AS vo, username, city FROM user_updates),
m AS (SELECT c.partition, c."offset", arg_max(struct_pack(username := v.username, city := v.city), struct_pack(t := v.vt, o := v.vo)) AS s
      FROM c JOIN v ON c.userid = v.user_id AND v.vt <= c.event_ts GROUP BY 1, 2)
SELECT c.partition, c."offset", c.event_ts, c.userid, m.s.username AS username, c.ip, m.s.city AS city, c.request, c.status, c.bytes
FROM c LEFT JOIN m ON c.partition = m.partition AND c."offset" = m."offset"
"""

LEVEL_TRAFFIC_SQL = f"""
WITH c AS ({CLICKS_SQL}),
m AS (SELECT c.partition, c."offset", arg_max(struct_pack(level := v.level), struct_pack(t := v.rowtime, o := v."offset")) AS s
      FROM c JOIN user_updates v ON c.userid = v.user_id AND v.rowtime AT TIME ZONE 'UTC' <= c.event_ts GROUP BY 1, 2)
SELECT m.s.level AS level, date_trunc('hour', c.event_ts) AS event_ts, count(*) AS clicks, count(DISTINCT c.userid) AS users,
       count(*) FILTER (c.status > 400) AS errors, coalesce(sum(c.bytes), 0)::BIGINT AS bytes
FROM c LEFT JOIN m ON c.partition = m.partition AND c."offset" = m."offset" GROUP BY 1, 2
"""

ASOF_ERROR_CODES_SQL = f"""
WITH c AS ({CLICKS_SQL}),
v AS (SELECT code, rowtime AT TIME ZONE 'UTC' AS vt, "offset" AS vo, definition FROM status_codes),
m AS (SELECT c.partition, c."offset", arg_max(struct_pack(definition := v.definition), struct_pack(t := v.vt, o := v.vo)) AS s
      FROM c JOIN v ON c.status = v.code AND v.vt <= c.event_ts GROUP BY 1, 2)
SELECT c.partition, c."offset", c.event_ts, c.status AS code, m.s.definition AS definition
FROM c LEFT JOIN m ON c.partition = m.partition AND c."offset" = m."offset"
"""


def _sql_windows(src: str, keys: str, length_s: int, slide_s: int, agg: str) -> str:
    n = length_s // slide_s
    step = slide_s * 1_000_000
    return f"""
SELECT {keys}, make_timestamp(floor(epoch_us(event_ts) / {step})::BIGINT * {step} - i * {step}) AS event_ts, {agg}
FROM ({src}) s, range(0, {n}) AS r(i)
GROUP BY ALL
"""


EVENTS_PER_MIN_SQL = _sql_windows(f"SELECT * FROM ({CLICKS_SQL}) WHERE userid IS NOT NULL", "userid", 60, 60, "count(*) AS events")
PAGES_PER_MIN_SQL = _sql_windows(
    f"SELECT * FROM ({CLICKS_SQL}) WHERE userid IS NOT NULL AND contains(request, 'html')", "userid", 60, 5, "count(*) AS pages"
)
ERROR_ALERTS_SQL = f"""SELECT * FROM ({_sql_windows(f"SELECT * FROM ({CLICKS_SQL}) WHERE status > 400", "status", 60, 20, "count(*) AS errors")}) WHERE errors > 5"""
ERRORS_PER_MIN_SQL = _sql_windows(f"SELECT * FROM ({CLICKS_SQL}) WHERE status > 400", "status", 60, 5, "count(*) AS errors")
CODE_COUNTS_SQL = f"""SELECT * FROM ({_sql_windows(
    f"SELECT * FROM ({ENRICHED_ERROR_CODES_SQL}) WHERE code IS NOT NULL AND definition IS NOT NULL",
    "code, definition", 30, 30, "count(*) AS count")}) WHERE count > 1"""
USER_IP_ACTIVITY_SQL = f"""SELECT * FROM ({_sql_windows(
    f"SELECT * FROM ({USER_CLICKSTREAM_SQL}) WHERE username IS NOT NULL AND ip IS NOT NULL AND city IS NOT NULL",
    "username, ip, city", 60, 60, "count(*) AS count")}) WHERE count > 1"""


def _sql_sessions(keys: str, extra_filter: str, sums: str) -> str:
    return f"""
WITH u AS (SELECT * FROM ({USER_CLICKSTREAM_SQL}) WHERE {extra_filter}),
f AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 SECOND THEN 1 ELSE 0 END AS new
      FROM u WINDOW w AS (PARTITION BY {keys} ORDER BY event_ts)),
g AS (SELECT *, sum(new) OVER (PARTITION BY {keys} ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT {keys}, max(event_ts) AS event_ts, count(*) AS events{sums} FROM g GROUP BY {keys}, sid
"""


USER_SESSIONS_SQL = _sql_sessions("username", "username IS NOT NULL", "")
MALICIOUS_USER_SESSIONS_SQL = f"""
SELECT * FROM ({_sql_sessions("username, ip", "username IS NOT NULL AND ip IS NOT NULL", ", sum(bytes) / 1024.0 AS kbytes")})
WHERE kbytes > 1024
"""

RANGE_SQL = "event_ts >= TIMESTAMP '2026-03-02 00:00:00' AND event_ts < TIMESTAMP '2026-03-09 00:00:00'"


def _sql_spine(width_s: int) -> str:
    return f"""SELECT unnest(generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-09 00:00:00' - INTERVAL {width_s} SECOND,
    INTERVAL {width_s} SECOND)) AS bucket_start"""


def _sql_bucket(width_s: int) -> str:
    step = width_s * 1_000_000
    return f"make_timestamp(floor(epoch_us(event_ts) / {step})::BIGINT * {step})"


ALERT_SERIES_SQL = f"""
WITH a AS (SELECT * FROM ({ERROR_ALERTS_SQL}) WHERE {RANGE_SQL}),
k AS (SELECT DISTINCT status FROM a ORDER BY status DESC LIMIT 10),
m AS (SELECT status, {_sql_bucket(60)} AS bucket_start, max(errors) AS max_errors FROM a GROUP BY 1, 2)
SELECT k.status, s.bucket_start, m.max_errors FROM k CROSS JOIN ({_sql_spine(60)}) s
LEFT JOIN m ON m.status = k.status AND m.bucket_start = s.bucket_start
"""

USER_IP_ROLLUP_SQL = f"""
WITH a AS (SELECT * FROM ({USER_IP_ACTIVITY_SQL}) WHERE {RANGE_SQL}),
k1 AS (SELECT DISTINCT ip FROM a ORDER BY ip DESC LIMIT 10),
a1 AS (SELECT * FROM a WHERE ip IN (SELECT ip FROM k1)),
k2 AS (SELECT ip, username FROM (SELECT DISTINCT ip, username FROM a1)
       QUALIFY dense_rank() OVER (PARTITION BY ip ORDER BY username DESC) <= 10),
a2 AS (SELECT a1.* FROM a1 JOIN k2 USING (ip, username)),
k3 AS (SELECT ip, username, city FROM (SELECT DISTINCT ip, username, city FROM a2)
       QUALIFY dense_rank() OVER (PARTITION BY ip, username ORDER BY city DESC) <= 10)
SELECT ip, username, city, count(*) AS rows FROM a2 JOIN k3 USING (ip, username, city) GROUP BY ALL
"""

SESSION_SERIES_SQL = f"""
WITH a AS (SELECT * FROM ({USER_SESSIONS_SQL}) WHERE {RANGE_SQL}),
k AS (SELECT DISTINCT username FROM a ORDER BY username DESC LIMIT 10),
m AS (SELECT username, {_sql_bucket(10)} AS bucket_start, max(events) AS max_events FROM a GROUP BY 1, 2)
SELECT k.username, s.bucket_start, m.max_events FROM k CROSS JOIN ({_sql_spine(10)}) s
LEFT JOIN m ON m.username = k.username AND m.bucket_start = s.bucket_start
"""

PAGE_VIEW_SERIES_SQL = f"""
WITH a AS (SELECT * FROM ({PAGES_PER_MIN_SQL}) WHERE {RANGE_SQL}),
m AS (SELECT {_sql_bucket(10)} AS bucket_start, avg(pages) AS avg_pages FROM a GROUP BY 1)
SELECT s.bucket_start, m.avg_pages FROM ({_sql_spine(10)}) s LEFT JOIN m USING (bucket_start)
"""

CODE_ROLLUP_SQL = f"""
WITH a AS (SELECT * FROM ({CODE_COUNTS_SQL}) WHERE {RANGE_SQL}),
k1 AS (SELECT DISTINCT code FROM a ORDER BY code DESC LIMIT 10),
a1 AS (SELECT * FROM a WHERE code IN (SELECT code FROM k1)),
k2 AS (SELECT code, definition FROM (SELECT DISTINCT code, definition FROM a1)
       QUALIFY dense_rank() OVER (PARTITION BY code ORDER BY definition DESC) <= 10)
SELECT code, definition, max(count) AS max_count FROM a1 JOIN k2 USING (code, definition) GROUP BY ALL
"""

EVENT_SERIES_SQL = f"""
WITH a AS (SELECT * FROM ({EVENTS_PER_MIN_SQL}) WHERE {RANGE_SQL}),
m AS (SELECT {_sql_bucket(10)} AS bucket_start, max(events) AS max_events FROM a GROUP BY 1)
SELECT s.bucket_start, m.max_events FROM ({_sql_spine(10)}) s LEFT JOIN m USING (bucket_start)
"""

HEAVY_SESSION_SERIES_SQL = f"""
WITH a AS (SELECT * FROM ({MALICIOUS_USER_SESSIONS_SQL}) WHERE {RANGE_SQL}),
k1 AS (SELECT DISTINCT username FROM a ORDER BY username DESC LIMIT 10),
a1 AS (SELECT * FROM a WHERE username IN (SELECT username FROM k1)),
k2 AS (SELECT username, ip FROM (SELECT DISTINCT username, ip FROM a1)
       QUALIFY dense_rank() OVER (PARTITION BY username ORDER BY ip DESC) <= 10),
a2 AS (SELECT a1.* FROM a1 JOIN k2 USING (username, ip)),
m AS (SELECT username, ip, {_sql_bucket(60)} AS bucket_start, max(kbytes) AS max_kbytes FROM a2 GROUP BY 1, 2, 3)
SELECT k2.username, k2.ip, s.bucket_start, m.max_kbytes FROM k2 CROSS JOIN ({_sql_spine(60)}) s
LEFT JOIN m ON m.username = k2.username AND m.ip = k2.ip AND m.bucket_start = s.bucket_start
"""

SERIES_SUMMARY_SQL = f"""
WITH s AS (SELECT * FROM ({SESSION_SERIES_SQL}) WHERE max_events IS NOT NULL)
SELECT username, min(max_events) AS min_value, max(max_events) AS max_value, avg(max_events) AS avg_value,
       sum(max_events)::BIGINT AS total, arg_max(max_events, bucket_start) AS current
FROM s GROUP BY username
"""


def click_lateness(records: DataFrame, block: int = 100_000) -> DataFrame:
    """Per topic partition: records stamped earlier than a record before them, and the largest such delay.

    A record is late when some record with a smaller offset in the same
    partition has a later ``rowtime``; its delay is the difference to the
    latest such time.  The running maximum is computed within blocks of
    ``block`` offsets and carried across blocks from one row per block, so
    a large partition is never ordered in one task.  The largest delay is a
    lower bound for a watermark that would keep every record.
    """
    src = records.select("partition", "offset", "rowtime", F.floor(F.col("offset") / F.lit(block)).alias("_block"))
    before = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = src.withColumn("_prev_max", F.max("rowtime").over(before))
    block_max = src.groupBy("partition", "_block").agg(F.max("rowtime").alias("_bmax"))
    earlier = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("partition", "_block", F.max("_bmax").over(earlier).alias("_carry"))
    joined = with_prev.join(carried, ["partition", "_block"], "left")
    latest_before = F.greatest(F.col("_prev_max"), F.col("_carry"))
    delay = F.unix_micros(latest_before) - F.unix_micros(F.col("rowtime"))
    flagged = joined.select("partition", F.when(delay > 0, F.ceil(delay / 1000)).alias("_delay"))
    return flagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_delay").alias("late_records"),
        F.coalesce(F.max("_delay"), F.lit(0)).alias("max_delay_ms"),
    )


CLICK_LATENESS_SQL = """
WITH r AS (SELECT partition, epoch_us(rowtime) AS t,
                  max(epoch_us(rowtime)) OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
           FROM clickstream)
SELECT partition, count(*) AS records, count(*) FILTER (WHERE prev > t) AS late_records,
       coalesce(max(CASE WHEN prev > t THEN ceil((prev - t) / 1000)::BIGINT END), 0) AS max_delay_ms
FROM r GROUP BY partition
"""
