"""Maintenance jobs for warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.operators.differences import changed_keys
from courtbook.sources.warehouse import Warehouse


def compare_warehouses(
    spark: SparkSession, old_dir: str, new_dir: str, table: str, key: str
) -> DataFrame:
    """Diff a table between two warehouses, listing the changed keys and columns.

    Use this to review a fix built into a second warehouse before deploying it. ``key`` is a column
    name or a comma-separated list of column names.
    """
    old_df, new_df = (
        Warehouse(spark, path).table(table).read() for path in (old_dir, new_dir)
    )
    return changed_keys(old_df, new_df, key.split(","))


def compact_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """Compact a table's accumulated appends and merges into a single version.

    Do not run this concurrently with other writes to the table.
    """
    stored_table = Warehouse(spark, warehouse_dir).table(table)
    stored_table.compact()
    return stored_table.read()


def list_unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the superseded and orphaned versions of all tables so storage can be reclaimed.

    A listed folder is safe to delete once any jobs that were reading the table have finished.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    unused_folders = [
        (name, folder)
        for name in warehouse.table_names()
        for folder in warehouse.table(name).unused_folders()
    ]
    return spark.createDataFrame(unused_folders, "table_name string, folder string")
