"""DuckDB reference SQL for the `session_loads` queries."""

from daybook.queries.shared_sql import (
    CSV_LINES,
    CSV_RECORDS,
    JOINED_CTE,
    RUN_TS,
    parse_integer_sql,
    lower,
    trim_sql,
)

SESSION_CSV_IMPORT = f"""
WITH {CSV_RECORDS}
SELECT replace(file_name, '.csv', '') AS target, drop_id, userid, sessionid, channel, ts FROM records
WHERE drop_id IN (SELECT drop_id FROM files GROUP BY drop_id HAVING count(*) = 2)
    AND drop_id NOT IN (SELECT drop_id FROM records WHERE reason IS NOT NULL)"""

SESSION_APPEND_DEFAULTS = f"""
WITH {CSV_LINES},
headers AS (
    SELECT drop_id, file_name, list_transform(fields, lambda name: {lower("name")}) AS names
    FROM csv_lines WHERE line_no = 1 AND file_name = 'user_session_channel.csv'),
named AS (
    SELECT drop_id, fields[list_position(names, 'userid')] AS userid_text,
        fields[list_position(names, 'sessionid')] AS sessionid,
        if(list_position(names, 'channel') IS NULL, 'direct', fields[list_position(names, 'channel')]) AS channel
    FROM csv_lines JOIN headers USING (drop_id, file_name) WHERE line_no > 1 AND len(fields) = len(names))
SELECT drop_id, {parse_integer_sql("userid_text")} AS userid, sessionid, channel, {RUN_TS} AS load_ts FROM named
WHERE (userid_text IS NULL OR userid IS NOT NULL) AND greatest(length(sessionid), length(channel), 0) <= 64"""

SESSION_CSV_REJECTS = f"""
WITH {CSV_RECORDS}
SELECT drop_id, file_name, line_no, reason, line AS record_text FROM records WHERE reason IS NOT NULL"""

SESSION_FILES_TO_SUMMARY = f"""
WITH {CSV_RECORDS},
pairs AS (
    SELECT DISTINCT u.userid, sessionid, u.channel, t.ts FROM records u JOIN records t USING (sessionid)
    WHERE u.is_channel AND NOT t.is_channel AND u.reason IS NULL AND t.reason IS NULL)
SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY sessionid) = 1"""

SESSION_SUMMARY_PUBLISH = f"""
WITH {JOINED_CTE},
builds AS (
    SELECT 1 AS run, * FROM joined WHERE available_on <= DATE '2025-06-30' UNION ALL SELECT 2, * FROM joined),
passed AS (SELECT run FROM builds GROUP BY run HAVING count(*) = count(DISTINCT sessionid))
SELECT if(run = (SELECT max(run) FROM passed), 'live', 'staging') AS slot, userid, sessionid, channel, ts
FROM builds WHERE run = 2 OR run IN (FROM passed)"""

SESSION_SUMMARY_LATEST_WINS = """
WITH u AS (
    SELECT *, count(*) OVER (PARTITION BY sessionid) AS copies FROM user_session_channel
    QUALIFY row_number() OVER (
        PARTITION BY sessionid ORDER BY loaded_on DESC, userid DESC NULLS LAST, channel DESC NULLS LAST) = 1),
t AS (
    SELECT *, count(*) OVER (PARTITION BY sessionid) AS copies FROM session_timestamp
    QUALIFY row_number() OVER (PARTITION BY sessionid ORDER BY loaded_on DESC, ts DESC NULLS LAST) = 1)
SELECT userid, sessionid, channel, ts, u.copies + t.copies - 2 AS superseded FROM u JOIN t USING (sessionid)"""

SESSION_SUMMARY_INCREMENTAL = f"""
WITH {JOINED_CTE}
SELECT *, CASE WHEN available_on <= DATE '2025-08-31' THEN 1 WHEN available_on <= DATE '2025-09-30' THEN 2
    ELSE 3 END AS load_no
FROM joined"""

SESSION_KEY_CHECKS = f"""
WITH {JOINED_CTE},
relations AS (
    SELECT 'user_session_channel' AS relation_name, sessionid, userid, channel, NULL AS ts FROM user_session_channel
    UNION ALL SELECT 'session_timestamp', sessionid, NULL, NULL, ts FROM session_timestamp
    UNION ALL SELECT 'session_summary', sessionid, NULL, NULL, ts FROM joined),
ids AS (SELECT relation_name, sessionid, count(*) AS size FROM relations GROUP BY ALL),
failing AS (
    SELECT *, 'primary_key' AS check_name FROM ids WHERE size > 1
    UNION ALL SELECT *, 'unique' FROM ids WHERE size > 1 AND sessionid IS NOT NULL
    UNION ALL SELECT *, 'not_null' FROM ids WHERE sessionid IS NULL
    UNION ALL SELECT relation_name, sessionid, count(*), 'duplicate_rows' FROM relations
        GROUP BY relation_name, sessionid, userid, channel, ts HAVING count(*) > 1),
checks AS (
    FROM unnest(['user_session_channel', 'session_timestamp', 'session_summary']) r(relation_name),
        unnest(['primary_key', 'unique', 'not_null', 'duplicate_rows']) c(check_name))
SELECT relation_name, check_name, count(size) AS failing_groups, CAST(coalesce(sum(size), 0) AS BIGINT) AS failing_rows,
    first(sessionid ORDER BY size DESC, sessionid NULLS FIRST) AS worst_sessionid,
    coalesce(max(size), 0) AS worst_count, count(size) = 0 AS passed
FROM checks LEFT JOIN failing USING (relation_name, check_name) GROUP BY relation_name, check_name"""

SESSION_DUPLICATE_KEYS = """
WITH u AS (
    SELECT sessionid, count(*) AS copies, count(DISTINCT (userid, channel)) AS variants
    FROM user_session_channel GROUP BY sessionid),
t AS (SELECT sessionid, count(*) AS copies, count(DISTINCT [ts]) AS variants FROM session_timestamp GROUP BY sessionid)
SELECT sessionid, coalesce(u.copies, 0) AS channel_rows, coalesce(u.variants, 0) AS channel_variants,
    coalesce(t.copies, 0) AS timestamp_rows, coalesce(t.variants, 0) AS timestamp_variants,
    channel_rows * timestamp_rows AS joined_rows, channel_variants > 1 OR timestamp_variants > 1 AS conflicting
FROM u FULL JOIN t USING (sessionid) WHERE sessionid IS NOT NULL AND (channel_rows > 1 OR timestamp_rows > 1)"""

SESSION_ORPHANS = f"""
WITH sightings AS (
    SELECT sessionid, loaded_on, 'user_session_channel' AS found_in FROM user_session_channel
    UNION ALL SELECT sessionid, loaded_on, 'session_timestamp' FROM session_timestamp),
ids AS (
    SELECT sessionid, found_in, count(*) AS row_count, min(loaded_on) AS first_loaded_on,
        {lower(trim_sql("sessionid"))} AS folded
    FROM sightings WHERE sessionid IS NOT NULL GROUP BY sessionid, found_in)
SELECT * EXCLUDE (folded), EXISTS (FROM ids o WHERE o.found_in <> i.found_in AND o.folded = i.folded) AS near_match
FROM ids i WHERE NOT EXISTS (FROM ids o WHERE o.found_in <> i.found_in AND o.sessionid = i.sessionid)"""

SESSION_ARRIVAL_LAG = """
WITH lags AS (
    SELECT CAST(ts AS DATE) AS session_date, CAST(loaded_on - session_date AS INTEGER) AS days
    FROM session_timestamp WHERE ts IS NOT NULL)
SELECT session_date, count(*) AS row_count, count(*) FILTER (days > 1) AS late_rows,
    count(*) FILTER (days < 0) AS early_rows, list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_lag,
    max(days) AS max_lag
FROM lags GROUP BY session_date"""
