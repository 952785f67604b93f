"""Player career analyses based on all-star box scores and season accolades."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtbook.functions.numbers import rounded_ratio
from courtbook.functions.scoring import ON_COURT_WEIGHTS, weighted_score
from courtbook.marts.players import aggregate_season_honours
from courtbook.operators.ranking import first_row
from courtbook.staging.layer import Staging


def allstar_career_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate all-star box scores per player, with shooting percentages and the best game.

    A selection counts as a game played only if its minutes are positive. The best game is the one
    with the most points, with ties broken by earliest season.
    """
    games = Staging(spark, source_dir).allstars
    best_game = first_row([F.isnull("points"), -F.col("points")], ["season_year"])
    return games.groupBy("player_id").agg(
        F.count("*").alias("appearances"),
        F.count_if(F.col("minutes") > 0).alias("games_played"),
        *[
            F.sum(stat).alias(stat)
            for stat in ("minutes", "points", "total_rebounds", "assists")
        ],
        _shooting_pct("field_goals").alias("field_goal_pct"),
        _shooting_pct("free_throws").alias("free_throw_pct"),
        _shooting_pct("three_pointers").alias("three_point_pct"),
        F.max("points").alias("best_points"),
        F.when(F.count("points") > 0, best_game["season_year"]).alias("best_season"),
    )


def player_accolade_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each player's cumulative score by season and flag the earliest peak season.

    Returns one row per player and season with an award or all-star game. ``career_score`` is the
    running total and excludes Hall of Fame induction.
    """
    seasons = aggregate_season_honours(Staging(spark, source_dir)).select(
        "player_id",
        "season_year",
        F.col("total_awards").alias("awards"),
        "all_star_appearances",
        weighted_score(ON_COURT_WEIGHTS).alias("season_score"),
    )
    # Window partitions stay small: one row per year, regardless of a player's accolade count.
    player_window = Window.partitionBy("player_id")
    peak_window = player_window.orderBy(F.desc("season_score"), "season_year")
    return seasons.withColumns(
        {
            "career_score": F.sum("season_score").over(
                player_window.orderBy("season_year")
            ),
            "is_peak": F.row_number().over(peak_window) == 1,
        }
    )


def _shooting_pct(shot_type: str) -> Column:
    """Return shots made divided by shots attempted, over games where both are non-null."""
    made = F.col(f"{shot_type}_made")
    attempted = F.col(f"{shot_type}_attempted")
    is_recorded = made.isNotNull() & attempted.isNotNull()
    return rounded_ratio(
        F.sum(F.when(is_recorded, made)), F.sum(F.when(is_recorded, attempted))
    )
