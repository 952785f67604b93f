"""Coaching career analyses: leaderboards by decade, tenures and results by playing career."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtbook.functions.codes import OPENING_STINT
from courtbook.functions.dates import decade_label
from courtbook.functions.numbers import zero_if_null
from courtbook.functions.scoring import COACH_WEIGHTS, Weights, weighted_score
from courtbook.marts.coaches import (
    APPEARANCE_COLUMNS,
    appearance_count_aggs,
    win_pct_bonus,
)
from courtbook.marts.subjects import Subjects
from courtbook.operators.joins import lookup
from courtbook.operators.ranking import add_row_number, top_k, add_rank
from courtbook.operators.runs import add_streak_start
from courtbook.runtime.scratch import materialize, materialize_with_metrics
from courtbook.staging.layer import Staging

_SCORE_COMPONENTS = {
    "award_points": "coach_of_year_awards",
    "playoff_points": "playoff_appearances",
    "finals_points": "finals_appearances",
    "hall_points": "inducted_to_hof",
}


def coach_leaderboard(
    spark: SparkSession,
    source_dir: str,
    places: int = 10,
    warehouse_dir: str | None = None,
    weights: Weights = COACH_WEIGHTS,
) -> DataFrame:
    """Rank the top coaches within each starting decade, with a breakdown of their scores.

    The five components sum to ``coach_score``. ``overall_rank`` is computed across all decades.
    ``weights`` applies only when reading raw tables; a stored mart uses the weights it was built with.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    weights = marts.coach_weights(weights)
    components = [
        weighted_score({achievement: weights.get(achievement, 0)}).alias(component)
        for component, achievement in _SCORE_COMPONENTS.items()
    ]
    coaches = materialize(
        marts.coaches(weights).select(
            _start_decade(),
            "coach_id",
            "coach_name",
            "coach_score",
            "career_win_pct",
            *components,
            win_pct_bonus().alias("bonus_points"),
        )
    )
    top_coaches = top_k(
        coaches, ["start_decade"], [F.desc("coach_score"), "coach_id"], places
    )
    ranked = add_rank(top_coaches, "coach_score", "overall_rank", among=coaches)
    return ranked.select("start_decade", "place", *coaches.columns[1:], "overall_rank")


def coach_full_season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each coach's stats over seasons with no mid-season change, and count split seasons.

    Stats from a split season cannot be attributed to a single coach, so they are excluded.
    """
    staging = Staging(spark, source_dir)
    season_key = ["team_id", "season_year"]
    stat_columns = ("wins", "losses", "team_points", "opponent_points")
    sum_aggs = [F.sum(name).alias(name) for name in stat_columns]
    coach_seasons = staging.coach_info.groupBy("coach_id", *season_key).agg(
        F.bool_or(F.col("stint").eqNullSafe(OPENING_STINT)).alias("opened")
    )
    midseason_stints = staging.coach_info.filter(F.col("stint") > OPENING_STINT)
    split_seasons = midseason_stints.select(
        *season_key, F.lit(True).alias("is_split")
    ).distinct()
    coach_seasons = lookup(coach_seasons, split_seasons, season_key).withColumn(
        "is_full", F.col("opened") & F.isnull("is_split")
    )
    season_stats = staging.regular_season.groupBy(*season_key).agg(
        F.lit(True).alias("is_full"), *sum_aggs, *appearance_count_aggs()
    )
    coach_stats = lookup(coach_seasons, season_stats, [*season_key, "is_full"])
    return coach_stats.groupBy("coach_id").agg(
        F.count_if("is_full").alias("full_seasons"),
        F.count("is_split").alias("split_seasons"),
        *sum_aggs,
        *[zero_if_null(F.sum(name)).alias(name) for name in APPEARANCE_COLUMNS],
    )


def coach_tenure_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split coaching careers into numbered, continuous tenures with one team, with win-loss records.

    A year without a stint at that team ends the tenure.
    """
    tenures = _get_tenures(Staging(spark, source_dir).coach_info)
    return add_row_number(
        tenures, ["coach_id"], ["first_season", "team_id"], "spell_number"
    )


def coach_survival_curve(
    spark: SparkSession, source_dir: str, as_of_season: int | None = None
) -> DataFrame:
    """Estimate survival curves for coaching tenures, grouped by starting decade.

    ``survival`` is the Kaplan-Meier estimate of the share of tenures longer than ``seasons``. A
    tenure that reaches ``as_of_season`` (by default the latest on record) is right-censored: it
    counts as at risk for its duration, but not as ended. Later stints are ignored.
    """
    stints = Staging(spark, source_dir).coach_info
    if as_of_season is not None:
        stints = stints.filter(F.col("season_year") <= as_of_season)
    tenures = _get_tenures(stints)
    tenure_counts, metrics = materialize_with_metrics(
        tenures.groupBy("first_season", "last_season", "seasons").count(),
        latest=F.max("last_season"),
    )
    has_ended = F.col("last_season") < F.coalesce(
        F.lit(as_of_season), F.lit(metrics["latest"])
    )
    duration_counts = tenure_counts.groupBy(_start_decade(), "seasons").agg(
        F.sum("count").alias("spells"),
        F.sum(F.when(has_ended, F.col("count")).otherwise(0)).alias("spells_ended"),
    )
    decade_window = Window.partitionBy("start_decade")
    at_risk = (
        F.sum("spells")
        .over(decade_window.orderBy(F.desc("seasons")))
        .alias("spells_at_risk")
    )
    risk_table = duration_counts.select(
        "start_decade", "seasons", at_risk, "spells_ended"
    )
    retention_rate = 1 - F.col("spells_ended") / F.col("spells_at_risk")
    return risk_table.withColumn(
        "survival", F.product(retention_rate).over(decade_window.orderBy("seasons"))
    )


def coach_results_by_playing_career(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate coaching results by the level each coach reached as a player.

    The groups are 'hall_of_fame', 'all_star', 'other_player' for the rest of the player mart, and
    'no_record'.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    career_category = (
        F.when(F.col("inducted_to_hof"), "hall_of_fame")
        .when(F.col("all_star_appearances") > 0, "all_star")
        .otherwise("other_player")
    )
    players = marts.players().select(
        F.col("player_id").alias("coach_id"), career_category.alias("playing_career")
    )
    return (
        marts.coaches()
        .join(players, "coach_id", "left")
        .fillna({"playing_career": "no_record"})
        .groupBy("playing_career")
        .agg(
            F.count("*").alias("coach_count"),
            F.count_if("inducted_to_hof").alias("inducted_coaches"),
            F.avg("coach_score").alias("avg_coach_score"),
            F.avg("seasons_coached").alias("avg_seasons"),
            F.avg("career_win_pct").alias("avg_win_pct"),
        )
    )


def _start_decade() -> Column:
    return decade_label(F.col("first_season")).alias("start_decade")


def _get_tenures(stints: DataFrame) -> DataFrame:
    """Return one row per tenure: a maximal run of consecutive years for one coach and team."""
    coach_team_key = ["coach_id", "team_id"]
    season_totals = stints.groupBy(*coach_team_key, "season_year").agg(
        F.sum("season_wins").alias("wins"),
        F.sum("season_losses").alias("losses"),
        F.sum("playoff_wins").alias("playoff_wins"),
    )
    tenure_seasons = add_streak_start(
        season_totals, coach_team_key, "season_year", "first_season"
    )
    return tenure_seasons.groupBy(*coach_team_key, "first_season").agg(
        F.max("season_year").alias("last_season"),
        F.count("*").alias("seasons"),
        *[F.sum(name).alias(name) for name in ("wins", "losses", "playoff_wins")],
    )
