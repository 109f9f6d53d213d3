"""File tables: one row per file of a landing area, with its path, time, size and content.

Jobs that care about file boundaries (line numbers, folder names, modification times) work on a
file table rather than on a line-oriented text scan. :func:`read_file_table` builds one from
storage; the site's ``course_files`` table already has this shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import file_name, split_at_newline, strip_one_cr

FILE_TABLE_COLUMNS = ("file_path", "modified", "size", "content")


LISTING_SCHEMA = "file_path string, modified timestamp, size bigint"


def read_file_listing(spark: SparkSession, root: str, glob: str | None = None, include_hidden: bool = False) -> DataFrame:
    """List files under ``root`` recursively with path, size and modification time.

    The ``content`` column of the binary file source is never selected, so no file is read,
    and Spark lists large trees in parallel. Spark's file sources skip names starting with
    ``_`` or ``.``, such as ``_SUCCESS`` markers; with ``include_hidden`` the tree is listed
    through the Hadoop file system API instead, which sees them (metadata only, listed by the
    driver, for trees of moderate size).
    """
    if include_hidden:
        return _hadoop_listing(spark, root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        F.col("path").alias("file_path"), F.col("modificationTime").alias("modified"), F.col("length").alias("size")
    )


def _hadoop_listing(spark: SparkSession, root: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(path, True)
    rows = []
    while files.hasNext():
        status = files.next()
        rows.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    listed = spark.createDataFrame(rows, "file_path string, modified_ms bigint, size bigint")
    return listed.select("file_path", F.timestamp_millis("modified_ms").alias("modified"), "size")


def read_file_table(
    spark: SparkSession,
    root: str,
    glob: str | None = None,
    modified_after: str | None = None,
    modified_before: str | None = None,
) -> DataFrame:
    """Read every file under ``root`` as one row with its UTF-8 text in ``content``.

    ``modified_after`` / ``modified_before`` let the source skip files by time before reading them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    if modified_before:
        reader = reader.option("modifiedBefore", modified_before)
    return reader.load(root).select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified"),
        F.col("length").alias("size"),
        F.decode("content", "UTF-8").alias("content"),
    )


def data_files(files: DataFrame, under: str | None = None) -> DataFrame:
    """Keep data files (name starting ``part-``), optionally only those under a path prefix.

    Marker files such as ``_SUCCESS`` are skipped. The prefix test reaches the Parquet scan as a
    pushed ``StringStartsWith`` filter.
    """
    out = files
    if under:
        out = out.where(F.col("file_path").startswith(under))
    return out.where(file_name("file_path").startswith("part-"))


def file_pieces(files: DataFrame, *keep: str) -> DataFrame:
    """Split each file's content at every LF into numbered pieces, dropping one trailing CR.

    Returns ``keep`` columns plus ``line_no`` (1-based, counting every piece), ``line`` and
    ``final_empty``, which marks the empty piece that follows a final LF.
    """
    arrays = files.select(*keep, split_at_newline("content").alias("_pieces"))
    pieces = arrays.select(*keep, F.size("_pieces").alias("_n"), F.posexplode("_pieces").alias("_pos", "_raw"))
    return pieces.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        strip_one_cr("_raw").alias("line"),
        ((F.col("_pos") + 1 == F.col("_n")) & (F.col("_raw") == "")).alias("final_empty"),
    )


def file_lines(files: DataFrame, *keep: str) -> DataFrame:
    """Lines of each file: pieces at LF with one trailing CR dropped.

    The empty piece after a final LF is not a line; other empty lines are kept.
    Returns ``keep`` columns, ``line_no`` and ``value``.
    """
    pieces = file_pieces(files, *keep)
    return pieces.where(~F.col("final_empty")).select(*keep, "line_no", F.col("line").alias("value"))
