"""Expected results stated in SQL (DuckDB dialect) for the catalog jobs."""

# The JVM split rule for the comma-separated type column, as a DuckDB list expression.
_TYPE_ITEMS = (
    "CASE WHEN type = '' THEN [''] WHEN rtrim(type, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(type, ','), ',') END"
)

# Naive expansion: every (row, day, item) materialised, then totalled.
SNAPSHOT_TOTALS_SQL = f"""
WITH valid AS (
  SELECT type, level, CAST(student AS BIGINT) AS student FROM courses
  WHERE regexp_full_match(student, '-?[0-9]+') AND TRY_CAST(student AS BIGINT) IS NOT NULL
), items AS (
  SELECT unnest({_TYPE_ITEMS}) AS item, level, student FROM valid WHERE type IS NOT NULL
), expanded AS (
  SELECT item || CAST(i % 50 AS VARCHAR) AS type, level || CAST(i % 10 AS VARCHAR) AS level, student
  FROM items, range(1001) r(i)
)
SELECT type, level, CAST(sum(student) AS BIGINT) AS students, count(*) AS courses FROM expanded GROUP BY type, level
"""

EXPLODE_MULTIVALUE_SQL = f"""
WITH t AS (SELECT {_TYPE_ITEMS} AS items, level, title, url, student, in_time FROM courses WHERE type IS NOT NULL)
SELECT unnest(items) AS item, CAST(unnest(range(len(items))) AS INTEGER) AS pos, level, title, url, student, in_time
FROM t
"""


def _field(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN regexp_matches({c}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END")


JOIN_FIELDS_SQL = "SELECT concat_ws(',', {}) AS line FROM courses".format(
    ", ".join([_field(c) for c in ("type", "level", "title", "url", "image_path", "image_url", "student", "introduction")]
              + [_field("strftime(timezone('UTC', in_time), '%Y-%m-%d %H:%M:%S')")])
)

# One UTC calendar day is exactly 24 hours; adding hours keeps the result independent of the
# session time zone.
SHIFT_ONE_DAY_SQL = "SELECT url, in_time, in_time + INTERVAL 24 HOUR AS shifted FROM courses"

CALENDAR_FIELDS_SQL = """
WITH k AS (
  SELECT url, in_time, CAST(strftime(timezone('UTC', in_time), '%Y%m%d') AS BIGINT) AS date_key FROM courses
)
SELECT k.url, k.in_time, k.date_key, d.year, d.month, d.week, d.quarter
FROM k LEFT JOIN dim_date d ON d.date = k.date_key
"""

SNAPSHOT_EXPANSION_SQL = f"""
WITH items AS (
  SELECT unnest({_TYPE_ITEMS}) AS item, level, title, url, image_path, image_url, student, introduction
  FROM courses WHERE type IS NOT NULL
)
SELECT item || CAST(i % 50 AS VARCHAR) AS type, level || CAST(i % 10 AS VARCHAR) AS level,
       title || CAST(i AS VARCHAR) AS title, url || CAST(i AS VARCHAR) AS url,
       image_path || CAST(i AS VARCHAR) AS image_path, image_url || CAST(i AS VARCHAR) AS image_url,
       student, introduction, CAST(DATE '2017-01-01' + CAST(i AS INTEGER) AS DATE) AS in_time
FROM items, range(1001) r(i)
"""

CATALOG_OVERVIEW_SQL = """
WITH unique_courses AS (SELECT DISTINCT * FROM courses), cleaned AS (
  SELECT list_distinct(list_filter(list_transform(string_split(coalesce(type, ''), ','),
           lambda x: translate(trim(x, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), lambda x: x <> '')) AS types,
         nullif(translate(trim(level, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS level,
         CASE WHEN regexp_full_match(trim(student, ' '), '-?[0-9]+') THEN TRY_CAST(trim(student, ' ') AS BIGINT) END AS student
  FROM unique_courses
), single AS (SELECT unnest(CASE WHEN len(types) = 0 THEN [NULL] ELSE types END) AS type, level, student FROM cleaned)
SELECT type, level, count(*) AS courses, CAST(coalesce(sum(student), 0) AS BIGINT) AS students, count(*) FILTER (student IS NULL) AS unreadable
FROM single GROUP BY type, level
"""

SEARCH_INDEX_SQL = r"""
WITH pages AS (SELECT DISTINCT * FROM courses WHERE url IS NOT NULL), found AS (
  SELECT url, unnest(regexp_extract_all(coalesce(title, ''), '[\p{L}\p{M}\p{N}]+')) AS term, 1 AS t, 0 AS i FROM pages
  UNION ALL
  SELECT url, unnest(regexp_extract_all(coalesce(introduction, ''), '[\p{L}\p{M}\p{N}]+')), 0, 1 FROM pages
), counted AS (
  SELECT translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, url,
         CAST(sum(t) AS BIGINT) AS in_title, CAST(sum(i) AS BIGINT) AS in_introduction
  FROM found GROUP BY 1, 2
)
SELECT *, (in_title + in_introduction) * ln((SELECT count(DISTINCT url) FROM pages) / count(*) OVER (PARTITION BY term)) AS weight FROM counted
"""
