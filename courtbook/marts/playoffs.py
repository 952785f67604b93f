"""Playoff trends: each team's playoff run per year, normalized for comparison across formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.codes import (
    FINAL_ROUND,
    OPENING_STINT,
    normalized_conference,
    normalized_depth,
    round_order,
)
from courtbook.functions.dates import decade_label
from courtbook.functions.numbers import rounded_ratio
from courtbook.operators.combinations import skew_join_all
from courtbook.operators.reshape import unpivot_participants
from courtbook.staging.layer import Staging

RUN_KEY = ("playoff_year", "team_id")
RUN_OUTCOME_COLUMNS = (
    *RUN_KEY,
    "deepest_round_normalized",
    "series_won",
    "reached_finals",
    "won_championship",
)

_SEASON_METRIC_COLUMNS = (
    "team_points",
    "team_assists",
    "team_steals",
    "team_blocks",
    "team_total_rebounds",
    "opponent_points",
    "attendance",
)


def playoff_trends(staged: Staging) -> DataFrame:
    """Build the playoff mart: one row per combination of run, season row and opening coach."""
    detail_dfs = [
        get_playoff_seasons(staged.regular_season),
        get_opening_coaches(staged.coach_info),
    ]
    enriched_runs = skew_join_all(
        aggregate_playoff_runs(staged.playoffs), detail_dfs, RUN_KEY
    )
    league_sizes = staged.regular_season.groupBy(playoff_year_of_season()).agg(
        F.count_distinct("team_id").alias("total_teams_that_year")
    )
    yearly_stats = get_deepest_rounds(staged.playoffs).join(
        league_sizes, "playoff_year", "left"
    )
    return with_normalized_depth(enriched_runs, yearly_stats).select(
        "playoff_year",
        "total_teams_that_year",
        "team_id",
        "deepest_round_order",
        "max_round_order_that_year",
        "deepest_round_normalized",
        "team_name",
        "conference_id",
        "division_id",
        "coach_id",
        "regular_season_wins",
        "regular_season_losses",
        "games_played",
        "regular_season_win_pct",
        *_SEASON_METRIC_COLUMNS,
        "series_won",
        "total_series_wins",
        "total_series_losses",
        "reached_finals",
        "won_championship",
        playoff_decade(),
        conference_of_run(),
        "season_point_differential",
    )


def conference_runs(staged: Staging) -> DataFrame:
    """Return one row per playoff run and conference, avoiding the full mart's join fan-out."""
    seasons = get_playoff_seasons(staged.regular_season)
    # Several codes can map to the same conference, so any one of them can represent it in the join.
    codes = F.min(F.struct("conference_id", "division_id")).alias("codes")
    by_conference = seasons.groupBy(*RUN_KEY, conference_of_run()).agg(codes)
    memberships = by_conference.select(*RUN_KEY, "codes.*")
    runs = aggregate_playoff_runs(staged.playoffs).drop(
        "total_series_wins", "total_series_losses"
    )
    runs_with_conference = skew_join_all(runs, [memberships], RUN_KEY).select(
        *runs.columns, conference_of_run()
    )
    return with_normalized_depth(
        runs_with_conference, get_deepest_rounds(staged.playoffs)
    )


def rated_runs(staged: Staging) -> DataFrame:
    """Return one row per playoff run with the metrics from ``season_strength_aggs``."""
    strength_stats = (
        get_playoff_seasons(staged.regular_season)
        .groupBy(*RUN_KEY)
        .agg(*season_strength_aggs())
    )
    runs = aggregate_playoff_runs(staged.playoffs).join(
        strength_stats, [*RUN_KEY], "left"
    )
    return with_normalized_depth(runs, get_deepest_rounds(staged.playoffs))


def season_strength_aggs() -> list[Column]:
    """Return aggregate expressions for mean regular-season win percentage and point differential."""
    return [
        F.avg("regular_season_win_pct").alias("win_pct"),
        F.avg("season_point_differential").alias("point_differential"),
    ]


def aggregate_playoff_runs(playoffs: DataFrame) -> DataFrame:
    """Aggregate series won and lost per team and year. Also supports streaming DataFrames."""
    wins = F.col("series_wins")
    losses = F.col("series_losses")
    participant_columns = {
        "team_id": (F.col("winner_team_id"), F.col("loser_team_id")),
        "won": (F.lit(True), F.lit(False)),
        "games_won": (wins, losses),
        "games_lost": (losses, wins),
    }
    is_final = F.col("playoff_round").eqNullSafe(FINAL_ROUND)
    return (
        unpivot_participants(playoffs, participant_columns)
        .groupBy(*RUN_KEY)
        .agg(
            F.count_if("won").alias("series_won"),
            F.sum("games_won").alias("total_series_wins"),
            F.sum("games_lost").alias("total_series_losses"),
            F.max(round_order(F.col("playoff_round"))).alias("deepest_round_order"),
            F.bool_or(is_final).alias("reached_finals"),
            F.bool_or(is_final & F.col("won")).alias("won_championship"),
        )
    )


def get_final_series(playoffs: DataFrame) -> DataFrame:
    return playoffs.filter(F.col("playoff_round") == FINAL_ROUND)


def get_championship_runs(playoffs: DataFrame) -> DataFrame:
    """Return the distinct keys of the playoff runs that won a final."""
    return (
        get_final_series(playoffs)
        .select("playoff_year", "winner_team_id")
        .distinct()
        .toDF(*RUN_KEY)
    )


def get_deepest_rounds(playoffs: DataFrame) -> DataFrame:
    """Return the deepest round played in each year."""
    max_round_order = F.max(round_order(F.col("playoff_round")))
    return playoffs.groupBy("playoff_year").agg(
        max_round_order.alias("max_round_order_that_year")
    )


def with_normalized_depth(runs: DataFrame, yearly_stats: DataFrame) -> DataFrame:
    """Join yearly statistics to runs and normalize each run's depth to the year's deepest round.

    ``yearly_stats`` has one row per year regardless of data volume, so it is broadcast.
    """
    depth = normalized_depth(
        F.col("deepest_round_order"), F.col("max_round_order_that_year")
    )
    joined = runs.join(F.broadcast(yearly_stats), "playoff_year", "left")
    return joined.withColumn("deepest_round_normalized", depth)


def get_playoff_seasons(regular_season: DataFrame) -> DataFrame:
    """Return the regular-season rows flagged ``made_playoffs``, keyed by ``RUN_KEY``."""
    return regular_season.filter("made_playoffs").select(
        playoff_year_of_season(),
        "team_id",
        "team_name",
        "conference_id",
        "division_id",
        F.col("wins").alias("regular_season_wins"),
        F.col("losses").alias("regular_season_losses"),
        "games_played",
        rounded_ratio(F.col("wins"), F.col("games_played")).alias(
            "regular_season_win_pct"
        ),
        *_SEASON_METRIC_COLUMNS,
        (F.col("team_points") - F.col("opponent_points")).alias(
            "season_point_differential"
        ),
    )


def get_opening_coaches(coach_info: DataFrame) -> DataFrame:
    """Return the coaches who started each season, keyed by ``RUN_KEY``."""
    opening_stints = coach_info.filter(F.col("stint") == OPENING_STINT)
    return opening_stints.select(playoff_year_of_season(), "team_id", "coach_id")


def playoff_year_of_season() -> Column:
    """Return the playoff year, which is the year after the season starts (``season_year``)."""
    return (F.col("season_year") + 1).alias("playoff_year")


def playoff_decade() -> Column:
    return decade_label(F.col("playoff_year")).alias("playoff_decade")


def conference_of_run() -> Column:
    return normalized_conference(
        F.col("conference_id"),
        F.col("division_id"),
        F.col("team_id"),
        F.col("playoff_year"),
    ).alias("conference_normalized")
