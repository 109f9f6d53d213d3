"""Loading the site's tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SITE_TABLES = (
    "courses",
    "course_files",
    "topic_messages",
    "consumer_offsets",
    "categories",
    "dim_date",
    "date_text",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def register(spark: SparkSession, folder: str, names=SITE_TABLES) -> None:
    """Register tables as temporary views under their own names, for SQL text."""
    for name in names:
        load(spark, folder, name).createOrReplaceTempView(name)
