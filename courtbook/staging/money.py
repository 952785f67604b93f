"""Convert monetary columns to the unit used in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.numbers import dollars
from courtbook.sources.tables import read_table


def cents_to_dollars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each order's total from cents to dollars with two decimals."""
    return read_table(spark, source_dir, "orders").select(
        F.col("o_orderkey").alias("order_key"),
        dollars(F.col("o_totalprice")).alias("dollars"),
    )
