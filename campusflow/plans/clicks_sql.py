"""Expected results stated in SQL (DuckDB dialect) for the click analytics jobs."""

# Messages of the click topic, once per position, with typed fields and validity.
CLICK_EVENTS_CTE = r"""
WITH msgs AS (
  SELECT DISTINCT partition, "offset", ts, value FROM topic_messages WHERE topic = 'user_events'
), objs AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM msgs
), fields AS (
  SELECT partition, "offset", ts, value,
    CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN json_extract_string(j, '$.uid') END AS uid,
    CASE WHEN json_type(j, '$.click_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(trunc(CAST(json_extract(j, '$.click_count') AS DOUBLE)) AS BIGINT)
         WHEN json_type(j, '$.click_count') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.click_count'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.click_count') AS BIGINT) END AS click_count,
    CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(trunc(CAST(json_extract(j, '$.event_time') AS DOUBLE)) AS BIGINT)
         WHEN json_type(j, '$.event_time') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.event_time'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.event_time') AS BIGINT) END AS event_ms,
    CASE WHEN json_type(j, '$.os_type') = 'VARCHAR' THEN json_extract_string(j, '$.os_type') END AS os_type
  FROM objs
), valid AS (
  SELECT partition, "offset", ts, uid, click_count, event_ms, os_type,
         epoch_ms(event_ms) AS event_utc, timezone('UTC', epoch_ms(event_ms)) AS event_time
  FROM fields WHERE uid IS NOT NULL AND uid <> '' AND click_count IS NOT NULL
), timed AS (
  SELECT *, CAST(event_utc AS DATE) AS day FROM valid WHERE event_ms IS NOT NULL
)
"""

CLICK_EVENT_PARSE_SQL = CLICK_EVENTS_CTE + """
SELECT partition, "offset", ts, uid, event_time, os_type, click_count FROM valid
"""

CLICK_TOTALS_MAP_SQL = CLICK_EVENTS_CTE + """
SELECT uid, MAP {'clickCount': CAST(sum(click_count) AS VARCHAR), 'rowCount': CAST(count(*) AS VARCHAR)} AS counters
FROM valid GROUP BY uid
"""

CLICK_WINDOW_TOTALS_SQL = CLICK_EVENTS_CTE + """
SELECT uid, timezone('UTC', time_bucket(INTERVAL 5 SECOND, event_utc)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 5 SECOND, event_utc) + INTERVAL 5 SECOND) AS window_end,
       CAST(sum(click_count) AS BIGINT) AS clicks, count(*) AS events
FROM timed GROUP BY 1, 2, 3
"""

CLICK_DAILY_TOTALS_SQL = CLICK_EVENTS_CTE + """
SELECT day, CAST(sum(click_count) AS BIGINT) AS clicks, count(*) AS events, count(DISTINCT uid) AS users
FROM timed GROUP BY day
"""

CLICK_CALENDAR_REPORT_SQL = CLICK_EVENTS_CTE + """
SELECT d.year, d.month, d.week, CAST(sum(click_count) AS BIGINT) AS clicks, count(*) AS events,
       count(DISTINCT uid) AS users
FROM timed t JOIN dim_date d ON d.date = CAST(strftime(t.day, '%Y%m%d') AS BIGINT)
GROUP BY d.year, d.month, d.week
"""

HOURS_BETWEEN_SQL = CLICK_EVENTS_CTE + """
, spans AS (
  SELECT uid, day, min(CAST(floor(event_ms / 1000) AS BIGINT) % 86400) AS a,
         max(CAST(floor(event_ms / 1000) AS BIGINT) % 86400) AS b
  FROM timed GROUP BY uid, day
)
SELECT uid, day,
       printf('%02d:%02d:%02d', a // 3600, (a % 3600) // 60, a % 60) AS first_time,
       printf('%02d:%02d:%02d', b // 3600, (b % 3600) // 60, b % 60) AS last_time,
       CAST(round_even(CAST(b - a AS DECIMAL(18, 0)) / 36, 0) / 100 AS DOUBLE) AS hours
FROM spans
"""

PREVIOUS_DAY_SLICE_SQL = CLICK_EVENTS_CTE + """
SELECT partition, "offset", uid, event_time, click_count FROM timed WHERE day = (SELECT max(day) FROM timed)
"""

WEEK_BOUNDS_SQL = CLICK_EVENTS_CTE + """
SELECT day, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(date_trunc('week', day) + INTERVAL 6 DAY AS DATE) AS week_end, count(*) AS events
FROM timed GROUP BY day
"""

MONTH_BOUNDS_SQL = CLICK_EVENTS_CTE + """
SELECT day, CAST(date_trunc('month', day) AS DATE) AS month_start, last_day(day) AS month_end, count(*) AS events
FROM timed GROUP BY day
"""

EPOCH_TO_DATE_TIME_SQL = CLICK_EVENTS_CTE + """
SELECT partition, "offset", strftime(to_timestamp(floor(event_ms / 1000))::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y-%m-%d') AS event_date,
       strftime(to_timestamp(floor(event_ms / 1000))::TIMESTAMPTZ AT TIME ZONE 'UTC', '%H:%M:%S') AS event_clock
FROM timed
"""

USER_CLICK_PROFILE_SQL = CLICK_EVENTS_CTE + """
SELECT uid, CAST(sum(click_count) AS BIGINT) AS clicks, count(*) AS events,
       min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT CAST(event_utc AS DATE)) AS active_days, count(DISTINCT os_type) AS os_types
FROM valid GROUP BY uid
"""

# Exact answers that the estimating jobs are measured against.
EXACT_DAILY_USERS_SQL = CLICK_EVENTS_CTE + "SELECT day, count(DISTINCT uid) AS users FROM timed GROUP BY day"

EXACT_CLICK_COUNTS_SQL = CLICK_EVENTS_CTE + "SELECT os_type, click_count FROM valid"

RUNNING_TOTALS_SQL = CLICK_EVENTS_CTE + """
SELECT uid, CAST(sum(click_count) AS BIGINT) AS click_count, count(*) AS row_count FROM valid GROUP BY uid
"""

CLICK_REJECT_SUMMARY_SQL = CLICK_EVENTS_CTE + """
, reasons AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
         CASE WHEN value IS NULL THEN 'null_value' WHEN uid IS NULL OR uid = '' THEN 'missing_uid'
              WHEN click_count IS NULL THEN 'bad_click_count' END AS reason
  FROM fields
)
SELECT day, reason, count(*) AS messages FROM reasons WHERE reason IS NOT NULL GROUP BY day, reason
"""

USER_STORE_SQL = CLICK_EVENTS_CTE + """
SELECT uid, CAST(sum(click_count) AS BIGINT) AS click_count, count(*) AS row_count,
       min(CAST(timezone('UTC', ts) AS DATE)) AS first_day, max(CAST(timezone('UTC', ts) AS DATE)) AS last_day
FROM valid GROUP BY uid
"""

BOUNDED_WINDOW_TOTALS_SQL = CLICK_EVENTS_CTE + """
, windows AS (
  SELECT uid, click_count, ts, timezone('UTC', time_bucket(INTERVAL 5 SECOND, event_utc)) AS window_start FROM timed
)
SELECT uid, window_start, window_start + INTERVAL 5 SECOND AS window_end, CAST(sum(click_count) AS BIGINT) AS clicks, count(*) AS events
FROM windows WHERE ts < window_start + INTERVAL 605 SECOND GROUP BY uid, window_start
"""

SESSIONS_SQL = CLICK_EVENTS_CTE + """
, marked AS (
  SELECT uid, event_time, event_ms, partition, "offset", click_count,
         CASE WHEN event_ms - lag(event_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS begins
  FROM timed WINDOW w AS (PARTITION BY uid ORDER BY event_ms, partition, "offset")
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY uid ORDER BY event_ms, partition, "offset") AS session FROM marked
)
SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events, CAST(sum(click_count) AS BIGINT) AS clicks
FROM numbered GROUP BY uid, session
"""

WEEKLY_RETENTION_SQL = CLICK_EVENTS_CTE + """
, active AS (SELECT DISTINCT uid, CAST(date_trunc('week', day) AS DATE) AS week FROM timed
), cohorts AS (SELECT uid, min(week) AS cohort_week FROM active GROUP BY uid
), sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, week, cohort_users, count(*) AS users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (uid) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

BURSTS_SQL = CLICK_EVENTS_CTE + """
, counted AS (
  SELECT uid, event_time, count(*) OVER (PARTITION BY uid ORDER BY event_ms RANGE BETWEEN CURRENT ROW AND 3599999 FOLLOWING) AS n FROM timed
), peaks AS (SELECT uid, count(*) AS events, max(n) AS peak_events FROM counted GROUP BY uid)
SELECT uid, events, peak_events, min(event_time) AS peak_start
FROM peaks JOIN counted USING (uid) WHERE n = peak_events GROUP BY uid, events, peak_events
"""
