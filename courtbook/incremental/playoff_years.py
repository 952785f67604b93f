"""Incrementally refresh a single year of the playoff mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.marts.playoffs import playoff_trends
from courtbook.operators.reshape import union_all
from courtbook.sources.tables import read_table
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import Staging


def replace_playoff_year(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    playoff_year: int | None = None,
) -> DataFrame:
    """Rebuild one year of the playoff mart (default: latest) and return a before/after summary.

    Each year depends only on its own season, so only that season is read and only that year is
    overwritten. Files for other years are untouched, and the refresh is idempotent.
    The year must have series in the source: a refresh replaces rows but cannot delete a year.
    """
    if playoff_year is None:
        playoff_year = get_latest_playoff_year(Staging(spark, source_dir))
    season_tables = {
        table: read_table(spark, source_dir, table).filter(
            F.col("year") == F.lit(playoff_year) - 1
        )
        for table in ("playoff_results", "team_results", "coaches")
    }
    mart = Warehouse(spark, warehouse_dir).table("mart_playoff_trends")
    before = mart.read()
    mart.merge(playoff_trends(Staging(spark, source_dir, **season_tables)))
    return _compare_years(before, mart.read(), playoff_year)


def get_latest_playoff_year(staged: Staging) -> int | None:
    return staged.playoffs.agg(F.max("playoff_year")).first()[0]


def _compare_years(
    before: DataFrame, after: DataFrame, refreshed_year: int | None
) -> DataFrame:
    combined = union_all([before.withColumn("is_old", F.lit(True)), after])
    is_old = F.isnotnull("is_old")
    is_new = F.isnull("is_old")
    champion = F.when(F.col("won_championship"), F.col("team_id"))
    max_round_order = F.col("max_round_order_that_year")
    return combined.groupBy("playoff_year").agg(
        F.col("playoff_year").eqNullSafe(refreshed_year).alias("refreshed"),
        F.count_if(is_old).alias("rows_before"),
        F.count_if(is_new).alias("row_count"),
        F.count_distinct(F.when(is_old, champion)).alias("champions_before"),
        F.count_distinct(F.when(is_new, champion)).alias("champions"),
        F.max(F.when(is_old, max_round_order)).alias("max_order_before"),
        F.max(F.when(is_new, max_round_order)).alias("max_order"),
    )
