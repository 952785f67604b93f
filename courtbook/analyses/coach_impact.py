"""Coaching impact estimates: two before-and-after comparisons and a crossed-effects model."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtbook.functions.codes import OPENING_STINT
from courtbook.functions.numbers import has_valid_record, rounded_ratio
from courtbook.operators.effects import fit_crossed_effects
from courtbook.staging.layer import Staging

_TEAM_SEASON_KEY = ["team_id", "season_year"]


def coach_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare teams that changed coach between seasons with similar teams that did not.

    To control for regression to the mean, teams are binned by prior win share in steps of 0.1. Only
    seasons with one team row, a valid record and a single coach are used.
    """
    staging = Staging(spark, source_dir)
    team_records = staging.regular_season.groupBy(*_TEAM_SEASON_KEY).agg(
        F.count("*").alias("team_rows"),
        *[F.max(name).alias(name) for name in ("wins", "losses")],
    )
    team_coaches = staging.coach_info.groupBy(*_TEAM_SEASON_KEY).agg(
        F.min("coach_id").alias("coach_id"),
        (F.min("coach_id") == F.max("coach_id")).alias("alone"),
    )
    eligible_seasons = (
        team_records.filter(
            (F.col("team_rows") == 1) & has_valid_record(F.col("wins"), F.col("losses"))
        )
        .join(team_coaches.filter("alone"), _TEAM_SEASON_KEY)
        .withColumn("share", F.expr("wins / (wins + losses)"))
    )
    # Each team has one row per year here, so partition size is bounded by the number of seasons.
    team_window = Window.partitionBy("team_id").orderBy("season_year")
    next_season = F.lead(F.struct("season_year", "coach_id", "share")).over(team_window)
    season_pairs = eligible_seasons.withColumn("after", next_season).filter(
        "after.season_year = season_year + 1"
    )
    return season_pairs.groupBy(
        F.expr("10 * wins div (wins + losses)").alias("prior_band"),
        (F.col("after.coach_id") != F.col("coach_id")).alias("coach_changed"),
    ).agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("after.share") > F.col("share")).alias("improved"),
        F.avg("share").alias("avg_share_before"),
        F.avg("after.share").alias("avg_share_after"),
    )


def coach_midseason_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each team's record before and after a mid-season change of coach.

    The 'before' period is the opening stint, and the 'after' period combines all later stints.
    Playoff games are excluded.
    """
    stints = Staging(spark, source_dir).coach_info.dropna(
        subset=["season_wins", "season_losses"]
    )
    period_filters = {
        "before": F.col("stint") == OPENING_STINT,
        "after": F.col("stint") > OPENING_STINT,
    }
    sum_aggs = [
        F.sum(F.when(in_period, stat)).alias(f"{name}_{period}")
        for period, in_period in period_filters.items()
        for name, stat in (("wins", F.col("season_wins")), ("games", _stint_games()))
    ]
    split_seasons = (
        stints.filter(F.col("stint") >= OPENING_STINT)
        .groupBy(*_TEAM_SEASON_KEY)
        .agg(F.count_distinct("coach_id").alias("coach_count"), *sum_aggs)
        .dropna(subset=["games_before", "games_after"])
    )
    pct_before = rounded_ratio(F.col("wins_before"), F.col("games_before"))
    pct_after = rounded_ratio(F.col("wins_after"), F.col("games_after"))
    return split_seasons.withColumns(
        {
            "win_pct_before": pct_before,
            "win_pct_after": pct_after,
            "improved": pct_after > pct_before,
        }
    )


def coach_effect_model(
    spark: SparkSession,
    source_dir: str,
    penalty: float = 250.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Estimate each coach's effect on win share, controlling for team strength.

    A stint's win share minus 0.5 is modelled as a coach effect plus a team effect, weighted by
    games. ``penalty`` regularises each effect as if it had that many extra games at a .500 record.
    Every ``coach_effect`` is within ``tolerance`` of the exact solution.
    """
    wins, games = F.col("season_wins"), _stint_games()
    coach_info = Staging(spark, source_dir).coach_info
    stints = coach_info.filter(has_valid_record(wins, F.col("season_losses")))
    observations = stints.select(
        F.col("coach_id").alias("subject"),
        F.col("team_id").alias("context"),
        (wins / games - 0.5).alias("outcome"),
        games.alias("weight"),
    )
    effects = fit_crossed_effects(observations, penalty, tolerance).toDF(
        "coach_id", "coach_effect"
    )
    careers = stints.groupBy("coach_id").agg(
        F.sum(games).alias("games"),
        F.count_distinct("team_id").alias("teams_coached"),
        (F.sum(wins) / F.sum(games)).alias("win_share"),
    )
    return careers.join(effects, "coach_id")


def _stint_games() -> Column:
    return F.col("season_wins") + F.col("season_losses")
