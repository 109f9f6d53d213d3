"""Word counts over the text-line topic and over whole files.

Tokens come from splitting each line at every single space with the JVM rule for empty pieces
(:func:`campusflow.functions.text.split_like_jvm`); case, punctuation, tabs and other
characters are kept exactly. A frequent token is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.text import split_like_jvm, split_lines_any_terminator
from ..sources.messages import load_messages, topic_messages

WORD_TOPIC = "word_lines"


def line_messages(messages: DataFrame, topic: str = WORD_TOPIC) -> DataFrame:
    """Text lines of the word topic, once per log position; null values carry no line."""
    return topic_messages(messages, topic).where(F.col("value").isNotNull()).select("partition", "offset", "value")


def tokens(lines: DataFrame, text: str = "value", *keep: str) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select(*keep, F.posexplode(split_like_jvm(text, " ")).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int"))


def count_words(lines: DataFrame, text: str = "value") -> DataFrame:
    words = lines.select(F.explode(split_like_jvm(text, " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return tokens(line_messages(load_messages(spark, folder)), "value", "partition", "offset").select(
        "partition", "offset", "pos", "token")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return count_words(line_messages(load_messages(spark, folder)))


def file_text_lines(files: DataFrame) -> DataFrame:
    """Lines of every file, split at LF, CRLF or CR as a text reader does."""
    return files.select(F.explode(split_lines_any_terminator("content")).alias("value"))


def text_file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts over every line of every course file, markers included."""
    return count_words(file_text_lines(tables.load(spark, folder, "course_files")))


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Lines of text files under ``paths`` (LF, CRLF and CR all end a line), with their file."""
    return spark.read.option("recursiveFileLookup", "true").text(paths).select(
        "value", F.col("_metadata.file_path").alias("file_path"))


def word_count_files(spark: SparkSession, paths) -> DataFrame:
    """Token counts over text files read straight from storage."""
    return count_words(read_text_lines(spark, paths))
