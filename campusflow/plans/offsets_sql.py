"""Expected results stated in SQL (DuckDB dialect) for the message log and consumer offset reports."""

LOG_ENDS_CTE = """
WITH ends AS (
  SELECT topic, partition, min("offset") AS start_offset, max("offset") + 1 AS end_offset,
         count(DISTINCT "offset") AS messages
  FROM topic_messages GROUP BY topic, partition
), saved AS (
  SELECT group_id, topic, partition, arg_max("offset", (committed_at, "offset")) AS saved_offset
  FROM consumer_offsets GROUP BY group_id, topic, partition
)
"""

MESSAGE_REDELIVERY_DEDUP_SQL = """
SELECT topic, partition, "offset", any_value(ts) AS ts, any_value(value) AS value, count(*) AS copies
FROM topic_messages GROUP BY topic, partition, "offset"
"""

LOG_END_OFFSETS_SQL = LOG_ENDS_CTE + "SELECT topic, partition, start_offset, end_offset, messages FROM ends"

CONSUMER_LAG_SQL = LOG_ENDS_CTE + """
SELECT s.group_id, s.topic, s.partition, s.saved_offset, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL THEN greatest(e.end_offset - s.saved_offset, 0) END AS lag
FROM saved s LEFT JOIN ends e ON s.topic = e.topic AND s.partition = e.partition
"""

CONSUMER_RESUME_OFFSETS_SQL = LOG_ENDS_CTE + """
, candidates AS (
  SELECT g.group_id, g.topic, e.partition, e.end_offset
  FROM (SELECT DISTINCT group_id, topic FROM saved) g JOIN ends e ON g.topic = e.topic
), both_sides AS (
  SELECT coalesce(c.group_id, s.group_id) AS group_id, coalesce(c.topic, s.topic) AS topic,
         coalesce(c.partition, s.partition) AS partition, c.end_offset, s.saved_offset
  FROM candidates c FULL JOIN saved s
    ON c.group_id = s.group_id AND c.topic = s.topic AND c.partition = s.partition
)
SELECT group_id, topic, partition,
       CASE WHEN end_offset IS NULL THEN NULL WHEN saved_offset IS NULL THEN end_offset
            WHEN saved_offset > end_offset THEN 0 ELSE saved_offset END AS resume_from,
       CASE WHEN end_offset IS NULL THEN 'missing' WHEN saved_offset IS NULL THEN 'latest'
            WHEN saved_offset > end_offset THEN 'reset' ELSE 'saved' END AS source
FROM both_sides
"""

CONSUMER_BACKLOG_MESSAGES_SQL = LOG_ENDS_CTE + """
, msgs AS (SELECT DISTINCT topic, partition, "offset", ts, value FROM topic_messages)
SELECT s.group_id, m.topic, m.partition, m."offset", m.ts, m.value
FROM msgs m JOIN saved s ON m.topic = s.topic AND m.partition = s.partition AND m."offset" >= s.saved_offset
"""

CONSUMER_COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, partition, committed_at, "offset" FROM consumer_offsets),
o AS (
  SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, "offset") AS previous_offset
  FROM c
)
SELECT group_id, topic, partition, committed_at, "offset", previous_offset FROM o WHERE "offset" < previous_offset
"""

CONSUMER_LAG_OVER_TIME_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, partition, committed_at, "offset" FROM consumer_offsets),
m AS (SELECT DISTINCT topic, partition, "offset", ts FROM topic_messages),
e AS (
  SELECT c.group_id, c.topic, c.partition, c.committed_at, c."offset", max(m."offset") + 1 AS end_offset
  FROM c LEFT JOIN m ON m.topic = c.topic AND m.partition = c.partition AND m.ts <= c.committed_at
  GROUP BY ALL
)
SELECT group_id, topic, partition, committed_at, "offset", end_offset,
       CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - "offset", 0) END AS lag
FROM e
"""

DAILY_ARCHIVE_SQL = """
WITH delivered AS (
  SELECT topic, partition, "offset", CAST(timezone('UTC', ts) AS DATE) AS day, any_value(value) AS value, count(*) AS n
  FROM topic_messages GROUP BY 1, 2, 3, 4
), ordered AS (
  SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") - 1 AS skipped FROM delivered
)
SELECT topic, partition, day, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       CAST(sum(n - 1) AS BIGINT) AS copies, count(*) FILTER (value IS NULL) AS null_values, CAST(coalesce(sum(skipped), 0) AS BIGINT) AS missing
FROM ordered GROUP BY topic, partition, day
"""

CONSUMER_READ_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM m GROUP BY topic, partition),
c AS (SELECT DISTINCT group_id, topic, partition, committed_at, "offset" FROM consumer_offsets),
o AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, "offset") AS previous FROM c),
stretches AS (
  SELECT o.*, CASE WHEN previous > end_offset THEN 0 ELSE previous END AS start
  FROM o JOIN ends e ON o.topic = e.topic AND o.partition = e.partition WHERE "offset" <= end_offset
), seen AS (
  SELECT g.group_id, m.topic, m.partition, m."offset", count(s.start) AS n
  FROM (SELECT DISTINCT group_id, topic, partition FROM c) g JOIN m ON m.topic = g.topic AND m.partition = g.partition
  LEFT JOIN stretches s ON s.group_id = g.group_id AND s.topic = m.topic AND s.partition = m.partition
    AND m."offset" >= s.start AND m."offset" < s."offset"
  GROUP BY ALL
)
SELECT group_id, topic, partition, count(*) AS messages, count(*) FILTER (n = 0) AS unread, count(*) FILTER (n = 1) AS read_once,
       count(*) FILTER (n > 1) AS repeated, CAST(sum(n) AS BIGINT) AS reads
FROM seen GROUP BY group_id, topic, partition
"""
