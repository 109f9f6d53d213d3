"""Calendar jobs: save modes, partition layouts, database and catalog round trips, pushdown."""

from campusflow import tables
from campusflow.session import unique_name
from campusflow.sources import catalog


def test_insert_overwrite_replaces_all_rows(spark, scratch):
    name, view = unique_name("filled"), unique_name("new_rows")
    catalog.create_parquet_table(spark, name, "n BIGINT", f"{scratch}/filled")
    for n in (5, 3):
        spark.range(n).createOrReplaceTempView(view)
        catalog.insert_overwrite_from_view(spark, name, view)
    assert spark.table(name).count() == 3
