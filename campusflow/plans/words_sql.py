"""Expected results stated in SQL (DuckDB dialect) for the word count jobs."""

# The JVM split rule at single spaces, as a DuckDB list expression over column ``value``.
_TOKENS = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

LINES_CTE = """
WITH lines AS (
  SELECT DISTINCT partition, "offset", value FROM topic_messages WHERE topic = 'word_lines' AND value IS NOT NULL
)
"""

TOKENIZE_SQL = LINES_CTE + f"""
, toks AS (SELECT partition, "offset", {_TOKENS} AS t FROM lines)
SELECT partition, "offset", CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token FROM toks
"""

WORD_COUNT_SQL = LINES_CTE + f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM lines) GROUP BY word
"""

TEXT_FILE_WORD_COUNT_SQL = f"""
WITH pieces AS (
  SELECT string_split(regexp_replace(content, '\\r\\n|\\r', chr(10), 'g'), chr(10)) AS p, content FROM course_files
), lines AS (
  SELECT unnest(CASE WHEN content = '' THEN []::VARCHAR[]
                     WHEN regexp_matches(content, '[\\r\\n]$') THEN p[1:len(p) - 1] ELSE p END) AS value
  FROM pieces
)
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM lines) GROUP BY word
"""
