"""DuckDB reference SQL for the `session_history` queries."""

from daybook.queries.shared_sql import CURRENT_SESSIONS_CTE, JOINED_CTE, RUN_TS

_LATEST_FIRST_ORDER = (
    "ts DESC NULLS LAST, userid DESC NULLS LAST, channel DESC NULLS LAST"
)


def snapshot(deleted_at: str) -> str:
    """Build the SCD Type 2 snapshot query, using `deleted_at` to close sessions deleted from the source."""
    return f"""
WITH {CURRENT_SESSIONS_CTE},
kept AS (
    SELECT h.* REPLACE (CASE WHEN valid_to IS NOT NULL THEN valid_to WHEN s.sessionid IS NULL THEN {deleted_at}
        WHEN h.ts < s.ts THEN s.ts END AS valid_to)
    FROM session_snapshot h LEFT JOIN source s ON h.sessionid = s.sessionid)
SELECT * FROM kept
UNION ALL
SELECT *, greatest(ts, (SELECT max(valid_to) FROM kept k WHERE k.sessionid = s.sessionid)), NULL FROM source s
WHERE sessionid NOT IN (SELECT sessionid FROM kept WHERE valid_to IS NULL)"""


SESSION_MODELS_SNAPSHOT = snapshot(RUN_TS)

SESSION_HISTORY_BACKFILL = f"""
WITH {JOINED_CTE},
days AS (SELECT DISTINCT sessionid, available_on AS recorded_on FROM joined),
states AS (
    SELECT * FROM days JOIN joined USING (sessionid) WHERE available_on <= recorded_on AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sessionid, recorded_on ORDER BY {_LATEST_FIRST_ORDER}) = 1),
versions AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY sessionid, ts ORDER BY recorded_on) = 1)
SELECT userid, sessionid, channel, ts, ts AS valid_from,
    lead(ts) OVER (PARTITION BY sessionid ORDER BY ts) AS valid_to, recorded_on
FROM versions"""

SESSION_HISTORY_AS_OF = """
WITH probes AS (SELECT DISTINCT sessionid, ts FROM session_timestamp WHERE sessionid IS NOT NULL AND ts IS NOT NULL),
matching AS (
    SELECT sessionid, p.ts, count(*) OVER probe AS matches, userid, channel, valid_from
    FROM probes p JOIN session_snapshot USING (sessionid)
    WHERE valid_from <= p.ts AND (valid_to IS NULL OR valid_to > p.ts)
    WINDOW probe AS (PARTITION BY sessionid, p.ts)
    QUALIFY row_number() OVER (probe ORDER BY valid_from DESC, userid DESC NULLS LAST, channel DESC NULLS LAST) = 1)
SELECT * REPLACE (coalesce(matches, 0) AS matches) FROM probes LEFT JOIN matching USING (sessionid, ts)"""

SESSION_HISTORY_CHANGES = """
WITH versions AS (
    SELECT *, row_number() OVER chain > 1 AND coalesce(lag(valid_to) OVER chain >= valid_from, true) AS continues,
        coalesce(valid_to >= lead(valid_from) OVER chain, false) AS is_continued,
        lag(userid) OVER chain AS earlier_userid, lag(channel) OVER chain AS earlier_channel
    FROM (SELECT DISTINCT * EXCLUDE (ts) FROM session_snapshot WHERE valid_from IS NOT NULL)
    WINDOW chain AS (
        PARTITION BY sessionid ORDER BY valid_from, valid_to NULLS LAST, userid NULLS FIRST, channel NULLS FIRST))
SELECT sessionid, valid_from AS changed_at, if(continues, 'update', 'insert') AS change_type,
    if(continues, earlier_userid, NULL) AS old_userid, if(continues, earlier_channel, NULL) AS old_channel,
    userid AS new_userid, channel AS new_channel
FROM versions
UNION ALL
SELECT sessionid, valid_to, 'delete', userid, channel, NULL, NULL FROM versions
WHERE valid_to IS NOT NULL AND NOT is_continued"""

SESSION_HISTORY_AUDIT = """
WITH compared AS (
    SELECT *, lag(valid_from) OVER chain IS NOT NULL AS follows, lag(valid_to) OVER chain AS earlier_end
    FROM session_snapshot
    WINDOW chain AS (PARTITION BY sessionid, valid_from IS NULL ORDER BY valid_from, valid_to NULLS LAST))
SELECT sessionid, count(*) AS versions, count(*) - count(valid_to) AS open_versions,
    count(*) - count(valid_from) AS undated, count(*) FILTER (valid_to <= valid_from) AS inverted,
    count(*) FILTER (follows AND (earlier_end IS NULL OR earlier_end > valid_from)) AS overlap_count,
    count(*) FILTER (follows AND earlier_end < valid_from) AS gap_count
FROM compared GROUP BY sessionid HAVING open_versions > 1 OR undated + inverted + overlap_count + gap_count > 0"""

SESSION_SNAPSHOT_MISSED_CHANGES = f"""
WITH {CURRENT_SESSIONS_CTE},
held AS (
    SELECT * FROM session_snapshot WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY sessionid ORDER BY {_LATEST_FIRST_ORDER}) = 1)
SELECT sessionid, h.userid AS stored_userid, s.userid AS source_userid, h.channel AS stored_channel,
    s.channel AS source_channel, h.ts AS stored_ts, s.ts AS source_ts
FROM held h JOIN source s USING (sessionid)
WHERE (h.userid IS DISTINCT FROM s.userid OR h.channel IS DISTINCT FROM s.channel OR h.ts IS DISTINCT FROM s.ts)
    AND NOT coalesce(s.ts > h.ts, false)"""
