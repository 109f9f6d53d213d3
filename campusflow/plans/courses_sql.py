"""Expected results stated in SQL (DuckDB dialect) for the course report jobs, used by the tests as an
independent statement of what each job returns. Views are named after the site's tables."""

# Valid lines of the snapshot area's data files, with their file, line number and fields.
SNAPSHOT_LINES_CTE = r"""
WITH files AS (
  SELECT file_path, string_split(content, chr(10)) AS pieces
  FROM course_files
  WHERE starts_with(file_path, '/landing/courses/')
    AND starts_with(regexp_extract(file_path, '[^/]*$'), 'part-')
), pieces AS (
  SELECT file_path, unnest(range(1, len(pieces) + 1)) AS line_no, unnest(pieces) AS piece FROM files
), lines AS (
  SELECT file_path, line_no,
         CASE WHEN ends_with(piece, chr(13)) THEN piece[1:len(piece) - 1] ELSE piece END AS line
  FROM pieces
), parsed AS (
  SELECT file_path, line_no, line, string_split(line, ',') AS f FROM lines WHERE line <> ''
), valid AS (
  SELECT file_path, CAST(line_no AS INTEGER) AS line_no,
         f[1] AS type, f[2] AS level, f[3] AS title, f[4] AS url, f[5] AS image_path, f[6] AS image_url,
         CAST(f[7] AS BIGINT) AS student, f[8] AS introduction, f[9] AS in_time,
         TRY_CAST(regexp_extract(file_path, '/in_time=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS snapshot_day
  FROM parsed
  WHERE len(f) = 9 AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
), detail AS (
  SELECT type, level, CAST(sum(student) AS BIGINT) AS students, count(*) AS courses
  FROM valid GROUP BY type, level
), levels AS (
  SELECT level, CAST(sum(students) AS BIGINT) AS level_students, CAST(sum(courses) AS BIGINT) AS level_courses
  FROM detail GROUP BY level
), extras AS (
  SELECT * FROM (VALUES ('未知', 123::BIGINT, 456::BIGINT), ('未知1', 1231::BIGINT, 4561::BIGINT))
         AS t(level, level_students, level_courses)
), levels_plus AS (
  SELECT * FROM levels UNION ALL SELECT * FROM extras
)
"""

COURSE_LINES_PARSE_SQL = SNAPSHOT_LINES_CTE + """
SELECT file_path, line_no, type, level, title, url, image_path, image_url, student, introduction, in_time, snapshot_day
FROM valid
"""

LEVEL_RANKING_SQL = SNAPSHOT_LINES_CTE + """
SELECT level, CAST(row_number() OVER (PARTITION BY level ORDER BY students DESC, type) AS INTEGER) AS rank, type, students,
       courses, CAST(sum(students) OVER (PARTITION BY level) AS BIGINT) AS level_students,
       students / nullif(sum(students) OVER (PARTITION BY level), 0)::DOUBLE AS share
FROM detail
"""

TYPE_LEVEL_TOTALS_SQL = SNAPSHOT_LINES_CTE + "SELECT type, level, students, courses FROM detail"

LEVEL_TOTALS_SQL = SNAPSHOT_LINES_CTE + "SELECT level, level_students, level_courses FROM levels"

LEVEL_TOTALS_WITH_EXTRAS_SQL = SNAPSHOT_LINES_CTE + "SELECT level, level_students, level_courses FROM levels_plus"

LEVEL_INNER_JOIN_SQL = SNAPSHOT_LINES_CTE + """
SELECT d.type, d.level, d.students, d.courses, l.level_students, l.level_courses
FROM detail d JOIN levels_plus l ON d.level = l.level
"""

LEVEL_LEFT_JOIN_SQL = SNAPSHOT_LINES_CTE + """
SELECT d.type, d.level, d.students, d.courses, l.level_students, l.level_courses, l.level IS NOT NULL AS matched
FROM detail d LEFT JOIN levels_plus l ON d.level = l.level
"""

LEVEL_RIGHT_JOIN_SQL = SNAPSHOT_LINES_CTE + """
SELECT d.type, l.level, d.students, d.courses, l.level_students, l.level_courses, d.level IS NOT NULL AS matched
FROM detail d RIGHT JOIN levels_plus l ON d.level = l.level
"""

LEVEL_LOOKUP_SQL = SNAPSHOT_LINES_CTE + """
, lookup AS (
  SELECT level, arg_max(level_students, priority) AS level_students, arg_max(level_courses, priority) AS level_courses
  FROM (SELECT *, 0 AS priority FROM levels UNION ALL SELECT *, 1 AS priority FROM extras)
  GROUP BY level
)
SELECT d.type, d.level, d.students, d.courses, l.level_students, l.level_courses, l.level IS NOT NULL AS matched
FROM detail d LEFT JOIN lookup l ON d.level = l.level
"""

TOP_GROUPS_SQL = SNAPSHOT_LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY type DESC, students DESC, level ASC) AS INTEGER) AS rank,
       type, level, students, courses
FROM detail
ORDER BY type DESC, students DESC, level ASC
LIMIT 20
"""

TYPE_DAILY_TREND_SQL = SNAPSHOT_LINES_CTE + """
SELECT regexp_replace(type, '[0-9]+$', '') AS base_type, snapshot_day, CAST(sum(student) AS BIGINT) AS students,
       count(*) AS courses
FROM valid GROUP BY ALL
"""

DAILY_TYPE_TOTALS_SQL = SNAPSHOT_LINES_CTE + """
SELECT snapshot_day, type, level, CAST(sum(student) AS BIGINT) AS students, count(*) AS courses
FROM valid GROUP BY snapshot_day, type, level
"""

NORMALIZE_TIMESTAMPS_SQL = r"""
WITH pieces AS (
  SELECT unnest(string_split(content, chr(10))) AS piece FROM course_files
  WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'part-')
), fields AS (
  SELECT string_split(CASE WHEN ends_with(piece, chr(13)) THEN piece[1:len(piece) - 1] ELSE piece END, ',') AS f
  FROM pieces
), raws AS (SELECT DISTINCT f[9] AS raw FROM fields WHERE len(f) = 9),
parsed AS (
  SELECT raw, CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN coalesce(try_strptime(raw, '%Y-%m-%d %H:%M:%S'), try_strptime(raw, '%Y-%m-%d')) END AS wall
  FROM raws
)
SELECT raw, timezone('UTC', wall) AS ts, strftime(wall, '%Y-%m-%d %H:%M:%S') AS normalized FROM parsed
"""

COURSE_LINE_REJECTS_SQL = SNAPSHOT_LINES_CTE + """
SELECT file_path, CAST(line_no AS INTEGER) AS line_no, line AS raw,
       CASE WHEN len(f) < 9 THEN 'too_few_fields' WHEN len(f) > 9 THEN 'too_many_fields'
            ELSE 'bad_student' END AS reason
FROM parsed
WHERE NOT (len(f) = 9 AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL)
"""

COURSE_HISTORY_SQL = SNAPSHOT_LINES_CTE + """
, days AS (
  SELECT url, snapshot_day, list_sort(list(DISTINCT type)) AS types, list_sort(list(DISTINCT level)) AS levels, list_sort(list(DISTINCT title)) AS titles
  FROM valid WHERE url NOT IN ('', 'null') AND snapshot_day IS NOT NULL GROUP BY url, snapshot_day
), marked AS (
  SELECT *, CASE WHEN types = lag(types) OVER w AND levels = lag(levels) OVER w AND titles = lag(titles) OVER w THEN 0 ELSE 1 END AS changed
  FROM days WINDOW w AS (PARTITION BY url ORDER BY snapshot_day)
), numbered AS (SELECT *, sum(changed) OVER (PARTITION BY url ORDER BY snapshot_day) AS version FROM marked)
SELECT url, min(snapshot_day) AS valid_from, lead(min(snapshot_day)) OVER (PARTITION BY url ORDER BY version) AS valid_to,
       types, levels, titles, count(*) AS snapshots
FROM numbered GROUP BY url, version, types, levels, titles
"""
