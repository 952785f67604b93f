"""Coach performance mart: career record, team statistics, honours and career score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.codes import COACH, FINAL_ROUND, OPENING_STINT
from courtbook.functions.numbers import rounded_ratio, zero_if_null
from courtbook.functions.scoring import (
    COACH_WEIGHTS,
    WIN_PCT_BONUSES,
    Weights,
    with_weights_metadata,
    tiered_bonus,
    weighted_score,
)
from courtbook.functions.text import full_name
from courtbook.operators.combinations import skew_join_all
from courtbook.operators.joins import lookup
from courtbook.operators.ranking import top_k
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging

# Map each career total to the stint or team season column that it sums.
_COACH_TOTALS = {
    "career_wins": "season_wins",
    "career_losses": "season_losses",
    "career_games_coached": "games_coached",
    "career_playoff_wins": "playoff_wins",
    "career_playoff_losses": "playoff_losses",
}
_BOX_SCORE_TOTALS = {
    "total_team_points": "team_points",
    "total_team_assists": "team_assists",
    "total_team_steals": "team_steals",
    "total_team_blocks": "team_blocks",
    "total_team_off_rebounds": "team_offensive_rebounds",
    "total_team_def_rebounds": "team_defensive_rebounds",
    "total_team_rebounds": "team_total_rebounds",
    "total_opponent_points": "opponent_points",
    "total_opponent_assists": "opponent_assists",
    "total_opponent_steals": "opponent_steals",
    "total_opponent_blocks": "opponent_blocks",
    "total_opponent_rebounds": "opponent_total_rebounds",
}
_TEAM_TOTALS = {**_BOX_SCORE_TOTALS, "total_attendance": "attendance"}
APPEARANCE_COLUMNS = ("playoff_appearances", "finals_appearances")


def coach_performance(staged: Staging, weights: Weights = COACH_WEIGHTS) -> DataFrame:
    """Build the mart with one row per coach, name and Hall of Fame induction as a coach.

    Each team season is attributed to the coach who started it. Duplicate team seasons and
    biographies count once per occurrence. They are pre-aggregated and applied as multipliers,
    which gives the same totals as a many-to-many join without the fan-out.
    """
    joined_df = skew_join_all(
        _aggregate_careers(staged),
        [_get_name_counts(staged), _get_inductions(staged)],
        ["coach_id"],
    )
    return with_weights_metadata(
        _score_coaches(joined_df, weights), "coach_score", weights
    )


def get_distinct_coaches(
    staged: Staging, weights: Weights = COACH_WEIGHTS
) -> DataFrame:
    """Return one mart row per coach, avoiding the fan-out from multiple inductions."""
    grouped_inductions = _get_inductions(staged).groupBy("coach_id", "inducted_to_hof")
    first_inductions = grouped_inductions.agg(
        F.min("induction_year").alias("induction_year")
    )
    careers = _aggregate_careers(staged).join(first_inductions, "coach_id", "left")
    return deduplicate_coaches(
        _score_coaches(
            skew_join_all(careers, [_get_name_counts(staged)], ["coach_id"]), weights
        )
    )


def deduplicate_coaches(mart: DataFrame) -> DataFrame:
    """Keep each coach's highest-scoring row, breaking ties by name, then earliest induction."""
    order_by = [F.desc("coach_score"), "coach_name", F.asc_nulls_last("induction_year")]
    return top_k(mart, ["coach_id"], order_by, 1).drop("place")


def appearance_count_aggs() -> list[Column]:
    """Return aggregate expressions that count playoff and finals appearances over team seasons."""
    return [
        F.count_if("made_playoffs").alias("playoff_appearances"),
        F.count_if(F.col("playoff_round") == FINAL_ROUND).alias("finals_appearances"),
    ]


def career_span_aggs() -> list[Column]:
    """Return aggregates over stints: distinct season and team counts, and first and last season."""
    return [
        F.count_distinct("season_year").alias("seasons_coached"),
        F.count_distinct("team_id").alias("teams_coached"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
    ]


def career_win_pct() -> Column:
    """Return regular-season wins divided by all games coached, including playoff games."""
    return rounded_ratio(F.col("career_wins"), F.col("career_games_coached"))


def win_pct_bonus() -> Column:
    return tiered_bonus(F.col("career_win_pct"), WIN_PCT_BONUSES)


def _get_name_counts(staged: Staging) -> DataFrame:
    """Count biography rows per coach and name, as ``copies``."""
    bio_names = staged.bios.select(
        F.col("bio_id").alias("coach_id"),
        F.coalesce(full_name(), "bio_id").alias("coach_name"),
    )
    coach_names = lookup(
        bio_names, staged.coach_info.select("coach_id").distinct(), ["coach_id"], "semi"
    )
    return materialize(
        coach_names.groupBy("coach_id", "coach_name").agg(F.count("*").alias("copies"))
    )


def _get_inductions(staged: Staging) -> DataFrame:
    return staged.hall_of_fame.filter(F.col("category") == COACH).select(
        F.col("hof_id").alias("coach_id"),
        F.lit(True).alias("inducted_to_hof"),
        "induction_year",
    )


def _aggregate_careers(staged: Staging) -> DataFrame:
    """Aggregate career statistics to one row per coach, ignoring duplicate biographies."""
    team_seasons = staged.regular_season.groupBy("team_id", "season_year").agg(
        F.lit(OPENING_STINT).alias("stint"),
        F.count("*").alias("team_rows"),
        *appearance_count_aggs(),
        *[
            F.sum(source_col).alias(total_col)
            for total_col, source_col in _TEAM_TOTALS.items()
        ],
    )
    stints = lookup(
        staged.coach_info, team_seasons, ["team_id", "season_year", "stint"]
    )
    multiplier = F.coalesce("team_rows", F.lit(1))
    totals = stints.groupBy("coach_id").agg(
        *[
            F.sum(multiplier * F.col(source_col)).alias(total_col)
            for total_col, source_col in _COACH_TOTALS.items()
        ],
        *[F.sum(total_col).alias(total_col) for total_col in _TEAM_TOTALS],
        *[
            zero_if_null(F.sum(count_col)).alias(count_col)
            for count_col in APPEARANCE_COLUMNS
        ],
    )
    # Each distinct count expands the input rows, so keep them out of the wide aggregation.
    career_spans = staged.coach_info.groupBy("coach_id").agg(*career_span_aggs())
    awards = staged.coach_awards.groupBy("coach_id").agg(
        F.count("*").alias("coach_of_year_awards"),
        F.min("award_year").alias("first_award_year"),
        F.max("award_year").alias("last_award_year"),
    )
    return totals.join(career_spans, "coach_id").join(awards, "coach_id", "left")


def _score_coaches(careers: DataFrame, weights: Weights) -> DataFrame:
    additive_cols = (*_COACH_TOTALS, *_TEAM_TOTALS, *APPEARANCE_COLUMNS)
    scaled_df = (
        careers.fillna(
            {"copies": 1, "coach_of_year_awards": 0, "inducted_to_hof": False}
        )
        .withColumns(
            {total_col: F.expr(f"{total_col} * copies") for total_col in additive_cols}
        )
        .withColumn("career_win_pct", career_win_pct())
    )
    playoff_rate = rounded_ratio(F.col("playoff_appearances"), F.col("seasons_coached"))
    return scaled_df.select(
        "coach_id",
        F.coalesce("coach_name", "coach_id").alias("coach_name"),
        "seasons_coached",
        "teams_coached",
        *_COACH_TOTALS,
        "career_win_pct",
        "first_season",
        "last_season",
        (F.col("last_season") - F.col("first_season") + 1).alias("tenure_years"),
        *_BOX_SCORE_TOTALS,
        "playoff_appearances",
        playoff_rate.alias("playoff_appearance_rate"),
        "finals_appearances",
        "total_attendance",
        "coach_of_year_awards",
        "first_award_year",
        "last_award_year",
        "inducted_to_hof",
        "induction_year",
        (weighted_score(weights) + win_pct_bonus()).alias("coach_score"),
    )
