"""DuckDB reference SQL for the `audience` queries."""

from daybook.queries.shared_sql import JOINED_CTE

VISITS_CTE = f"""{JOINED_CTE},
visits AS (
    SELECT *, CAST(ts AS DATE) AS day, CAST(date_trunc('week', ts) AS DATE) AS week_start,
        CAST(date_trunc('month', ts) AS DATE) AS month_start
    FROM joined WHERE ts IS NOT NULL),
known AS (SELECT * FROM visits WHERE userid IS NOT NULL),
user_months AS (SELECT DISTINCT userid, month_start FROM known)"""

MONTHLY_ACTIVE_USERS = f"""
WITH {VISITS_CTE},
kinds AS (
    SELECT *, CASE
        WHEN month_start = min(month_start) OVER (PARTITION BY userid) THEN 'new'
        WHEN EXISTS (FROM user_months e WHERE e.userid = m.userid AND e.month_start = m.month_start - INTERVAL 1 MONTH)
            THEN 'retained' ELSE 'returning' END AS kind
    FROM user_months m)
SELECT month_start, count(DISTINCT userid) AS active_users, count(DISTINCT sessionid) AS sessions,
    count(DISTINCT userid) FILTER (kind = 'new') AS new_users,
    count(DISTINCT userid) FILTER (kind = 'retained') AS retained_users,
    count(DISTINCT userid) FILTER (kind = 'returning') AS returning_users
FROM known JOIN kinds USING (userid, month_start) GROUP BY month_start"""

WEEKLY_ACTIVE_USERS = f"""
WITH {VISITS_CTE},
weeks AS (
    SELECT week_start, channel, count(DISTINCT userid) AS active_users, count(DISTINCT sessionid) AS sessions
    FROM visits GROUP BY ALL)
SELECT w.*, w.active_users - coalesce(e.active_users, 0) AS user_change
FROM weeks w LEFT JOIN weeks e ON e.week_start = w.week_start - 7 AND e.channel IS NOT DISTINCT FROM w.channel"""

ROLLING_ACTIVE_USERS = f"""
WITH {VISITS_CTE},
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM known)
SELECT activity_date, count(DISTINCT userid) FILTER (day = activity_date) AS users_1d,
    count(DISTINCT userid) FILTER (day > activity_date - 7) AS users_7d, count(DISTINCT userid) AS users_30d,
    users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar LEFT JOIN (SELECT DISTINCT userid, day FROM known) ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date"""

CHANNEL_MONTH_CUBE = f"""
WITH {VISITS_CTE}
SELECT ['month_channel', 'month', 'channel', 'total'][grouping(month_start, channel) + 1] AS grain, month_start,
    channel, count(DISTINCT sessionid) AS sessions, count(DISTINCT userid) AS users,
    count(DISTINCT sessionid) FILTER (userid IS NULL) AS anonymous_sessions
FROM visits GROUP BY CUBE (month_start, channel) HAVING count(*) > 0"""

COHORT_RETENTION = f"""
WITH {VISITS_CTE},
placed AS (
    SELECT userid, min(month_start) OVER (PARTITION BY userid) AS cohort_month,
        date_diff('month', cohort_month, month_start) AS months_since
    FROM user_months),
grid AS (
    SELECT *, CAST(unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(month_start) FROM known)))) AS INTEGER) AS months_since
    FROM (SELECT cohort_month, count(DISTINCT userid) AS cohort_users FROM placed GROUP BY cohort_month))
SELECT cohort_month, grid.months_since, cohort_users, count(userid) AS active_users,
    active_users / cohort_users AS retention
FROM grid LEFT JOIN placed USING (cohort_month, months_since) GROUP BY 1, 2, 3"""

USER_FIRST_LAST_CHANNEL = f"""
WITH {VISITS_CTE},
favourites AS (
    SELECT userid, channel AS top_channel FROM known WHERE channel IS NOT NULL GROUP BY userid, channel
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(DISTINCT sessionid) DESC, channel) = 1)
SELECT userid, count(DISTINCT sessionid) AS sessions, count(DISTINCT day) AS active_days, min(ts) AS first_ts,
    first(channel ORDER BY ts, sessionid, channel NULLS FIRST) AS first_channel, max(ts) AS last_ts,
    last(channel ORDER BY ts, sessionid, channel NULLS FIRST) AS last_channel, top_channel
FROM known LEFT JOIN favourites USING (userid) GROUP BY userid, top_channel"""

CHANNEL_TRANSITIONS = f"""
WITH {VISITS_CTE},
once AS (
    SELECT * FROM known WHERE channel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, sessionid ORDER BY ts, channel) = 1),
moves AS (
    SELECT userid, lag(channel) OVER (PARTITION BY userid ORDER BY ts, sessionid) AS from_channel, channel AS to_channel
    FROM once)
SELECT from_channel, to_channel, count(*) AS transitions, count(DISTINCT userid) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share
FROM moves WHERE from_channel IS NOT NULL GROUP BY from_channel, to_channel"""

LINKED_USER_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.userid, b.userid AS other
    FROM user_session_channel a JOIN user_session_channel b ON a.sessionid = b.sessionid AND a.userid <> b.userid),
reached AS (
    SELECT userid, userid AS member FROM user_session_channel WHERE userid IS NOT NULL
    UNION
    SELECT r.userid, other FROM reached r JOIN links l ON l.userid = r.member)
SELECT userid, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY userid"""

USER_VISITS = f"""
WITH {JOINED_CTE},
kept AS (
    SELECT * FROM joined WHERE userid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, sessionid ORDER BY ts, channel NULLS FIRST) = 1),
marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER own) > 1800000000, true) AS begins
    FROM kept WINDOW own AS (PARTITION BY userid ORDER BY ts, sessionid))
SELECT userid, visit_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS sessions,
    max(channel) FILTER (begins) AS entry_channel
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY userid ORDER BY ts, sessionid) AS visit_no FROM marked)
GROUP BY ALL"""
