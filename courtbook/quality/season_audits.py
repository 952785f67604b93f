"""Audits that reconcile team, coach and playoff records for each season.

Each side is aggregated to one row per team and season before joining, to avoid fan-out and skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.codes import round_order
from courtbook.functions.numbers import zero_if_null
from courtbook.marts.playoffs import (
    RUN_KEY,
    get_opening_coaches,
    aggregate_playoff_runs,
    playoff_year_of_season,
)
from courtbook.staging.admission import filter_admitted_rows
from courtbook.staging.layer import Staging


def audit_playoff_season_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs whose season or coach join produces nulls or duplicates in the playoff mart.

    A valid run has exactly one season row flagged for the playoffs and one opening coach.
    ``season_status`` is 'missing', 'not_flagged', 'repeated', or 'ok' if only the coach count is
    wrong.
    """
    staging = Staging(spark, source_dir)
    seasons_df = staging.regular_season.groupBy(
        playoff_year_of_season(), "team_id"
    ).agg(
        F.count("*").alias("season_rows"),
        F.count_if("made_playoffs").alias("flagged_rows"),
    )
    coaches_by_run = get_opening_coaches(staging.coach_info).groupBy(*RUN_KEY)
    status = (
        F.when(F.col("season_rows") == 0, "missing")
        .when(F.col("flagged_rows") == 0, "not_flagged")
        .when(F.col("flagged_rows") == 1, "ok")
        .otherwise("repeated")
    )
    return (
        aggregate_playoff_runs(staging.playoffs)
        .select(*RUN_KEY)
        .join(seasons_df, [*RUN_KEY], "left")
        .join(
            coaches_by_run.agg(F.count("*").alias("opening_coach_rows")),
            [*RUN_KEY],
            "left",
        )
        .fillna(0)
        .withColumn("season_status", status)
        .filter((F.col("flagged_rows") != 1) | (F.col("opening_coach_rows") != 1))
    )


def audit_coach_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find team seasons whose coach records are missing, unmatched or differ from team totals.

    ``finding`` is the first match among 'no_team_row', 'no_coach_row', 'repeated_team_row' and
    'record_differs'.
    """
    staging = Staging(spark, source_dir)
    join_keys = ["team_id", "season_year"]

    def aggregate_records(
        df: DataFrame, prefix: str, wins_col: str, losses_col: str
    ) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum(wins_col).alias(f"{prefix}_wins"),
            F.sum(losses_col).alias(f"{prefix}_losses"),
        )

    coaches_df = aggregate_records(
        staging.coach_info, "coach", "season_wins", "season_losses"
    )
    teams_df = aggregate_records(staging.regular_season, "team", "wins", "losses")
    records_match = F.expr("coach_wins <=> team_wins AND coach_losses <=> team_losses")
    finding = (
        F.when(F.col("team_rows") == 0, "no_team_row")
        .when(F.col("coach_rows") == 0, "no_coach_row")
        .when(F.col("team_rows") > 1, "repeated_team_row")
        .when(~records_match, "record_differs")
    )
    joined_df = coaches_df.join(teams_df, join_keys, "full").fillna(
        {"coach_rows": 0, "team_rows": 0}
    )
    return joined_df.filter(finding.isNotNull()).select(
        *join_keys,
        "coach_rows",
        "team_rows",
        "coach_wins",
        "coach_losses",
        "team_wins",
        "team_losses",
        finding.alias("finding"),
    )


def audit_playoff_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find playoff runs with inconsistent series, team and coach records.

    The coach mart takes playoff results from the records and the playoff mart from the series, so
    these are the runs on which the marts differ. ``finding`` is the first that applies:

    - 'no_series': team or coach records show playoff games, but the team appears in no series
    - 'no_team_row': the team played a series, but has no record for that season
    - 'not_flagged': the team played a series, but its record has no playoff code
    - 'round_differs': the team's last round does not match the round of its deepest series
    - 'no_coach_row': the team has no coach record for that season
    - 'games_differ': the coaches' playoff wins or losses do not match the series totals
    """
    staging = Staging(spark, source_dir)
    group_keys = [playoff_year_of_season(), "team_id"]
    last_round = F.max(
        F.when(F.col("made_playoffs"), round_order(F.col("playoff_round")))
    )
    teams_df = staging.regular_season.groupBy(*group_keys).agg(
        last_round.alias("team_round_order"), F.count("*").alias("team_rows")
    )
    coaches_df = staging.coach_info.groupBy(*group_keys).agg(
        F.sum("playoff_wins").alias("coach_wins"),
        F.sum("playoff_losses").alias("coach_losses"),
    )
    has_playoff_record = F.expr(
        "team_round_order IS NOT NULL OR coach_wins <> 0 OR coach_losses <> 0"
    )
    games_match = F.expr(
        "coach_wins <=> total_series_wins AND coach_losses <=> total_series_losses"
    )
    finding = (
        F.when(F.isnull("deepest_round_order"), F.when(has_playoff_record, "no_series"))
        .when(F.isnull("team_rows"), "no_team_row")
        .when(F.isnull("team_round_order"), "not_flagged")
        .when(
            F.col("team_round_order") != F.col("deepest_round_order"), "round_differs"
        )
        .when(F.isnull("coach_wins"), "no_coach_row")
        .when(~games_match, "games_differ")
    )
    runs_df = aggregate_playoff_runs(staging.playoffs)
    joined_df = runs_df.join(teams_df, [*RUN_KEY], "full").join(
        coaches_df, [*RUN_KEY], "full"
    )
    return joined_df.filter(finding.isNotNull()).select(
        *RUN_KEY,
        "deepest_round_order",
        "team_round_order",
        "total_series_wins",
        "total_series_losses",
        "coach_wins",
        "coach_losses",
        finding.alias("finding"),
    )


def audit_games_played(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check per season that the stored game count and the venue splits equal wins plus losses.

    Venue splits are checked with and without neutral-site games. Rows with a null in the win-loss
    record or the home/away split count as incomplete rather than as mismatches.
    """
    seasons_df = filter_admitted_rows(
        Staging(spark, source_dir).raw("team_results"), "team_results"
    )
    games_played = F.col("won") + F.col("lost")
    home_away_games = F.expr("homewon + homelost + awaywon + awaylost")
    neutral_games = zero_if_null("neutwon") + zero_if_null("neutloss")
    is_complete = games_played.isNotNull() & home_away_games.isNotNull()
    return seasons_df.groupBy(F.col("year").alias("season_year")).agg(
        F.count("*").alias("team_rows"),
        F.count_if(F.col("games") == 0).alias("zero_games_rows"),
        F.count_if(~is_complete).alias("incomplete_rows"),
        F.count_if(is_complete & ~F.col("games").eqNullSafe(games_played)).alias(
            "games_mismatch_rows"
        ),
        F.count_if(home_away_games != games_played).alias("split_mismatch_rows"),
        F.count_if(home_away_games + neutral_games != games_played).alias(
            "neutral_mismatch_rows"
        ),
    )
