"""Catalog tables: creation, loading by position, copies and reads by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_parquet_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Create a Parquet-backed catalog table with a declared schema at ``location``."""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")


def insert_overwrite_from_view(spark: SparkSession, table: str, view: str) -> None:
    """Replace all rows of ``table`` with the rows of ``view``; columns match by position."""
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT * FROM {view}")


def create_table_as(spark: SparkSession, name: str, query: str, location: str, fmt: str = "parquet") -> None:
    """Copy a query result into a new catalog table stored as ``fmt`` at ``location``."""
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{location}' AS {query}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
