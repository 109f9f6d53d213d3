"""A search index of the course catalog: for every word, the courses that hold it, with a weight.

The index is stored in order of term, so looking up one term reads the few row groups around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.text import lower_ascii
from ..session import new_work_dir
from ..sinks.files import write_parquet

INDEX_SCHEMA = "term string, url string, in_title bigint, in_introduction bigint, weight double"


def terms(text: str) -> Column:
    """The longest runs of letters, marks and numbers in a text, A-Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def term_counts(courses: DataFrame) -> DataFrame:
    """How often each term stands in the titles and in the introductions of each url. Equal rows count once."""
    unique = courses.distinct().where("url IS NOT NULL").select("url", "title", "introduction")
    empty = F.array().cast("array<string>")
    found = F.concat(
        F.transform(F.coalesce(terms("title"), empty), lambda t: F.struct(t.alias("term"), F.lit(1).alias("title"), F.lit(0).alias("introduction"))),
        F.transform(F.coalesce(terms("introduction"), empty), lambda t: F.struct(t.alias("term"), F.lit(0).alias("title"), F.lit(1).alias("introduction"))))
    return unique.select("url", F.inline(found)).groupBy("term", "url").agg(
        F.sum("title").alias("in_title"), F.sum("introduction").alias("in_introduction"))


def write_index(courses: DataFrame, path: str) -> None:
    """Write the index of ``courses`` to ``path``. A term's weight for a course is its number of
    occurrences times the logarithm of all courses over those that hold it."""
    counts = term_counts(courses).checkpoint(eager=True)
    pages = courses.select(F.countDistinct("url")).first()[0]
    holding = counts.groupBy("term").agg(F.count("*").alias("holding"))
    weight = (F.col("in_title") + F.col("in_introduction")) * F.ln(F.lit(pages) / F.col("holding"))
    index = counts.join(holding, "term").select("term", "url", "in_title", "in_introduction", weight.alias("weight"))
    write_parquet(index.repartitionByRange("term", "url").sortWithinPartitions("term", "url"), path, mode="overwrite")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def search(index: DataFrame, query: str) -> DataFrame:
    """Courses that hold a term of ``query``, with the sum of the terms' weights, best first."""
    wanted = index.sparkSession.range(1).select(F.explode(F.array_distinct(terms(F.lit(query)))).alias("term"))
    words = [r["term"] for r in wanted.collect()]
    return index.where(F.col("term").isin(words)).groupBy("url").agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), "url")


def course_search_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or new_work_dir(spark, "course_search")
    write_index(tables.load(spark, folder, "courses"), path)
    return read_index(spark, path)
