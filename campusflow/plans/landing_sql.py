"""Expected results stated in SQL (DuckDB dialect) for the landing-area jobs."""

# Lines of data files: split at LF, one trailing CR dropped, the empty piece after a final LF skipped.
_LINES = r"""
pieces AS (
  SELECT file_path, unnest(range(1, len(p) + 1)) AS line_no, unnest(p) AS piece, len(p) AS n
  FROM (SELECT file_path, string_split(content, chr(10)) AS p FROM picked)
), lines AS (
  SELECT file_path, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN ends_with(piece, chr(13)) THEN piece[1:len(piece) - 1] ELSE piece END AS value
  FROM pieces WHERE NOT (line_no = n AND piece = '')
)
"""

_DATA = "starts_with(regexp_extract(file_path, '[^/]*$'), 'part-')"

INGEST_BY_PATH_TOKEN_SQL = f"""
WITH picked AS (SELECT * FROM course_files WHERE {_DATA} AND contains(file_path, 'in_time=2018-')),
{_LINES}
SELECT file_path, line_no, value FROM lines
"""

INGEST_INCREMENTAL_SQL = f"""
WITH picked AS (
  SELECT * FROM course_files WHERE {_DATA} AND modified <= (SELECT max(modified) FROM course_files WHERE {_DATA})
),
{_LINES}
SELECT file_path, line_no, value FROM lines
"""

CONSOLIDATE_DATASET_SQL = f"""
WITH picked AS (SELECT * FROM course_files WHERE {_DATA} AND starts_with(file_path, '/staging/course-export/')),
{_LINES}
SELECT 'consolidated' AS tag, regexp_extract(file_path, '/(run-[^/]*)', 1) AS run, file_path, line_no, value FROM lines
"""

FILE_INVENTORY_SQL = """
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS files,
       count(*) FILTER (WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'part-')) AS data_files,
       bool_or(regexp_extract(file_path, '[^/]*$') = '_SUCCESS') AS has_marker,
       CAST(sum(size) AS BIGINT) AS bytes, min(modified) AS first_modified, max(modified) AS last_modified
FROM course_files GROUP BY 1
"""

# Export runs at RUN/attempt-N/NAME: the data files of each run's latest finished attempt, and their lines' fields.
COURSE_EXPORT_PUBLISH_SQL = r"""
WITH export AS (
  SELECT *, CAST(regexp_extract(file_path, '/attempt-([0-9]+)/', 1) AS INTEGER) AS attempt, split_part(file_path, '/', 4) AS run,
         split_part(file_path, '/', 6) AS name
  FROM course_files WHERE regexp_full_match(file_path, '/staging/course-export/[^/]+/attempt-[0-9]+/[^/]+')
), runs AS (
  SELECT run, max(attempt) FILTER (WHERE name = '_SUCCESS') AS attempt FROM export GROUP BY run
), parts AS (
  SELECT run, content FROM export JOIN runs USING (run, attempt) WHERE starts_with(name, 'part-')
), lines AS (
  SELECT run, string_split(line, ',') AS f
  FROM (SELECT run, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line FROM parts) WHERE line <> ''
), checked AS (
  SELECT run, CASE WHEN len(f) = 9 AND regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS student FROM lines
)
SELECT run, attempt, (SELECT count(*) FROM parts p WHERE p.run = r.run) AS files,
       (SELECT count(student) FROM checked c WHERE c.run = r.run) AS courses,
       (SELECT CAST(coalesce(sum(student), 0) AS BIGINT) FROM checked c WHERE c.run = r.run) AS students,
       (SELECT count(*) - count(student) FROM checked c WHERE c.run = r.run) AS rejects
FROM runs r
"""
