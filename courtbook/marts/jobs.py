"""Jobs that rebuild one mart each: overwrite the table, then run and log its data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.scoring import COACH_WEIGHTS, PLAYER_WEIGHTS, Weights
from courtbook.marts.coaches import coach_performance
from courtbook.marts.drafts import draft_performance
from courtbook.marts.players import player_accolades
from courtbook.marts.playoffs import playoff_trends
from courtbook.quality.checks import log_results, run_checks
from courtbook.quality.suite import DECLARED_CHECKS
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import Staging


def mart_coach_performance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    weights: Weights = COACH_WEIGHTS,
) -> DataFrame:
    """Rebuild the coach mart: career totals, team statistics, honours and a weighted score.

    One row per coach, repeated for each additional name or induction in the sources. A team's
    statistics and playoff results are attributed to the coach who started the season.
    """
    mart_df = coach_performance(Staging(spark, source_dir), weights)
    return _write_and_validate(
        Warehouse(spark, warehouse_dir), "mart_coach_performance", mart_df
    )


def mart_player_accolades(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the player mart: award counters, all-star totals, draft entry and induction.

    One row per biography of an award winner, all-star or drafted player. An award may increment
    several counters, and always counts towards ``total_awards``.
    """
    mart_df = player_accolades(Staging(spark, source_dir))
    return _write_and_validate(
        Warehouse(spark, warehouse_dir), "mart_player_accolades", mart_df
    )


def mart_draft_performance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    weights: Weights = PLAYER_WEIGHTS,
) -> DataFrame:
    """Rebuild the player mart and the downstream draft mart: scores with class and pick statistics.

    One row per drafted player, or n * n rows for a player with n biographies. The notable players
    are the names on the three highest-scoring rows of the pick number or class.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    accolades = mart_player_accolades(spark, source_dir, warehouse.folder)
    mart_df = draft_performance(Staging(spark, source_dir), accolades, weights)
    return _write_and_validate(warehouse, "mart_draft_performance", mart_df)


def mart_playoff_trends(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the playoff mart: each playoff run with its regular season, coach and league size.

    One row per team and playoff year, repeated for each additional season row or opening coach.
    ``deepest_round_normalized`` is 7 for the deepest round played that year, regardless of format.
    """
    mart_df = playoff_trends(Staging(spark, source_dir))
    return _write_and_validate(
        Warehouse(spark, warehouse_dir), "mart_playoff_trends", mart_df
    )


def _write_and_validate(
    warehouse: Warehouse, mart_name: str, mart_df: DataFrame
) -> DataFrame:
    stored_df = warehouse.table(mart_name).replace(mart_df)
    checks = [check for check in DECLARED_CHECKS if check.model == mart_name]
    log_results(run_checks(checks, {mart_name: stored_df}))
    return stored_df
