"""Maintain the coach career table incrementally, one batch of seasons at a time.

Distinct season and team counts are not additive, so ``coach_seasons`` stores each coach's totals
per team, season and stint alongside ``coach_careers``. A batch overwrites these totals instead of
incrementing them. Merges are therefore idempotent, even when retried after a failure between the
two table writes, and a corrected stint can simply be resent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.marts.coaches import career_span_aggs, career_win_pct
from courtbook.operators.joins import lookup
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import Staging

_METRIC_COLUMNS = ("season_wins", "season_losses", "games_coached")


def build_coach_careers(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Write the coach career table from the full coaching history in ``source_dir``."""
    return overwrite_careers(
        Warehouse(spark, warehouse_dir), Staging(spark, source_dir).coach_info
    )


def merge_coach_delivery(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Merge the new batch of coaching rows in ``source_dir`` into the coach career table.

    A batch must contain all rows for each stint it covers. Only those stints are replaced, so a
    stint may arrive later than the rest of its season. The merge is idempotent.
    """
    return upsert_careers(
        Warehouse(spark, warehouse_dir), Staging(spark, source_dir).coach_info
    )


def overwrite_careers(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Overwrite the season and career tables from the staged coaching rows in ``history``."""
    seasons = warehouse.table("coach_seasons").replace(_aggregate_seasons(history))
    return warehouse.table("coach_careers").replace(
        _aggregate_careers(seasons, F.lit("unchanged"))
    )


def upsert_careers(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert the careers of the coaches in the staged ``batch`` and return all careers.

    ``last_change`` records how the latest batch affected each career.
    """
    seasons_table = warehouse.table("coach_seasons")
    careers_table = warehouse.table("coach_careers")
    previously_changed = careers_table.read().filter(
        F.col("last_change") != "unchanged"
    )
    batch_seasons = _aggregate_seasons(batch)
    seasons_table.merge(batch_seasons)

    coach_ids = batch_seasons.select("coach_id").distinct()
    recomputed = _aggregate_careers(
        lookup(seasons_table.read(), coach_ids, ["coach_id"], "semi"), F.lit("inserted")
    )
    career_struct = F.struct(*recomputed.columns)
    existing = careers_table.read().select("coach_id", career_struct.alias("stored"))
    # An existing row marked "inserted" with identical values means this batch is being replayed.
    is_new = F.isnull("stored") | F.col("stored").eqNullSafe(career_struct)
    change_type = F.when(is_new, "inserted").otherwise("updated")
    changed = recomputed.join(existing, "coach_id", "left").withColumn(
        "last_change", change_type
    )
    rows_to_reset = previously_changed.join(coach_ids, "coach_id", "anti")
    unchanged = rows_to_reset.withColumn("last_change", F.lit("unchanged"))
    careers_table.merge(changed.drop("stored").unionByName(unchanged))
    return careers_table.read()


def _aggregate_seasons(stints: DataFrame) -> DataFrame:
    seasons = stints.groupBy("coach_id", "team_id", "season_year", "stint")
    return seasons.agg(*[F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS])


def _aggregate_careers(seasons: DataFrame, last_change: Column) -> DataFrame:
    careers = seasons.groupBy("coach_id").agg(
        *career_span_aggs(),
        F.sum("season_wins").alias("career_wins"),
        F.sum("season_losses").alias("career_losses"),
        F.sum("games_coached").alias("career_games_coached"),
        last_change.alias("last_change"),
    )
    *career_columns, change_column = careers.columns
    return careers.select(
        *career_columns, career_win_pct().alias("career_win_pct"), change_column
    )
