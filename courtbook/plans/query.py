"""Query a built warehouse with SQL."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import STAGING_VIEWS, Staging


def open_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str) -> None:
    """Register the staging views and the current snapshot of each stored table in this session."""
    staging = Staging(spark, source_dir)
    for view in STAGING_VIEWS:
        staging.publish(view)
    warehouse = Warehouse(spark, warehouse_dir)
    for name in warehouse.table_names():
        warehouse.table(name).read().createOrReplaceTempView(name)


def query_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str, sql: str
) -> DataFrame:
    """Run a Spark SQL query over the staging views and the stored tables."""
    open_warehouse(spark, source_dir, warehouse_dir)
    return spark.sql(sql)
