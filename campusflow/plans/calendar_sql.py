"""Expected results stated in SQL (DuckDB dialect) for the date dimension jobs."""

_INT = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"

CALENDAR_TEXT_CTE = """
WITH parts AS (
  SELECT file_path, line_no, value, string_split(value, ',') AS f FROM date_text WHERE replace(value, ' ', '') <> ''
), checked AS (
  SELECT *, {i1} AND {i2} AND {i5} AND {i6} AS ints_ok FROM parts
)
""".format(i1=_INT.format(x="f[1]"), i2=_INT.format(x="f[2]"), i5=_INT.format(x="f[5]"), i6=_INT.format(x="f[6]"))

_TYPED = ("CAST(f[1] AS INTEGER) AS time_day, CAST(f[2] AS INTEGER) AS year, f[3] AS month, f[4] AS day, "
          "CAST(f[5] AS INTEGER) AS week, CAST(f[6] AS INTEGER) AS quarter")

TEXT_TO_PARQUET_SQL = CALENDAR_TEXT_CTE + f"SELECT {_TYPED} FROM checked WHERE len(f) = 6 AND ints_ok"

TYPED_QUARTER_SQL = CALENDAR_TEXT_CTE + f"""
SELECT * FROM (SELECT {_TYPED} FROM checked WHERE len(f) >= 6 AND ints_ok) WHERE quarter = 1
"""

DYNAMIC_QUARTER_SQL = """
WITH parts AS (SELECT string_split(value, ',') AS f FROM date_text WHERE replace(value, ' ', '') <> '')
SELECT f[1] AS time_day, f[2] AS year, f[3] AS month, f[4] AS day, f[5] AS week, f[6] AS quarter
FROM parts
WHERE len(f) >= 6 AND regexp_full_match(trim(f[6], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(f[6], ' ') AS INTEGER) = 1
"""

QUARTER_QUERY_SQL = "SELECT date FROM dim_date WHERE quarter = 1"

QUARTER_PARTITIONS_SQL = "SELECT date, year, month, day, week, quarter FROM dim_date"

MONTH_STATS_SQL = """
SELECT r.month, CAST(sum(l.date) AS BIGINT) AS sum_date, count(r.month) AS cnt, avg(l.date) AS date_avg
FROM dim_date l JOIN dim_date r ON l.date = r.date GROUP BY r.month
"""

MONTH_FIRST_SQL = """
SELECT min(date) AS date, month, CAST(sum(date) AS BIGINT) AS month_sum_date, 1 AS rn FROM dim_date GROUP BY month
"""

JSON_APPEND_SQL = "SELECT count(*) AS cnt FROM dim_date"

HIVE_LOAD_SQL = "SELECT date, year, month, day, week, quarter FROM dim_date"

DERIVED_COLUMNS_SQL = "SELECT date, month, date + 1 AS date1, date + month AS date_plus_month FROM dim_date"

PIPE_EXPORT_SQL = """
SELECT concat_ws('|', date, year, month, day, week, quarter) AS line FROM dim_date
"""

WHOLE_CALENDAR_SQL = r"""
WITH fields AS (
  SELECT list_transform(string_split(value, ','), lambda x: trim(x, ' ')) AS f FROM date_text
), text_days AS (
  SELECT DISTINCT CAST(try_strptime(f[1], '%Y%m%d') AS DATE) AS known FROM fields
  WHERE len(f) = 6 AND len(list_filter(f, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0 AND length(f[1]) = 8
), table_days AS (
  SELECT DISTINCT CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS known FROM dim_date WHERE length(CAST(date AS VARCHAR)) = 8
), span AS (
  SELECT min(known) AS a, max(known) AS b FROM (SELECT * FROM text_days UNION ALL SELECT * FROM table_days)
), days AS (
  SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(ceil(day(d) / 7) AS INTEGER) AS week, CAST(quarter(d) AS INTEGER) AS quarter,
       CASE WHEN d IN (SELECT known FROM table_days) THEN 'table' WHEN d IN (SELECT known FROM text_days) THEN 'text' ELSE 'filled' END AS source
FROM days
"""
