"""Team strength analyses: Pythagorean expected wins and the Four Factors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.dates import decade_label
from courtbook.functions.numbers import has_valid_record, zero_if_null
from courtbook.marts.playoffs import (
    RUN_KEY,
    playoff_decade,
    playoff_year_of_season,
    get_championship_runs,
)
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging

# The share of free throw attempts that end a possession (Kubatko et al., 2007).
_POSSESSIONS_PER_FREE_THROW = 0.44


def team_expected_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute Pythagorean expected wins and wins above expected for each team season.

    The odds of winning are modelled as the ratio of points scored to points allowed, raised to an
    ``exponent``. Because scoring has changed over time, the exponent is fitted per decade by
    log-log least squares. Winless and undefeated teams have undefined log odds and are excluded
    from the fit.

    Team seasons with multiple ``source_rows`` are deduplicated by keeping the row with the most
    games, with ties broken by most wins, points scored and points allowed.
    """
    has_points = (F.col("team_points") > 0) & (F.col("opponent_points") > 0)
    valid_seasons = Staging(spark, source_dir).regular_season.filter(
        has_points & has_valid_record(F.col("wins"), F.col("losses"))
    )
    top_row = F.max(
        F.struct("games_played", "wins", "team_points", "opponent_points", "losses")
    )
    seasons = materialize(
        valid_seasons.groupBy("season_year", "team_id").agg(
            decade_label(F.col("season_year")).alias("decade"),
            F.count("*").alias("source_rows"),
            top_row["games_played"].alias("games"),
            top_row["wins"].alias("wins"),
            F.log(top_row["team_points"] / top_row["opponent_points"]).alias("margin"),
            F.log(F.try_divide(top_row["wins"], top_row["losses"])).alias("log_odds"),
        )
    )
    margin = F.col("margin")
    log_odds = F.col("log_odds")
    slope = F.try_divide(F.sum(margin * log_odds), F.sum(margin * margin))
    exponents = (
        seasons.filter(log_odds.isNotNull())
        .groupBy("decade")
        .agg(slope.alias("exponent"))
    )
    expected_wins = F.col("games") / (1 + F.exp(-F.col("exponent") * margin))
    # Safe to broadcast: there are at most seven decade labels for any range of years.
    return seasons.join(F.broadcast(exponents), "decade", "left").select(
        "season_year",
        "team_id",
        "games",
        "wins",
        "exponent",
        expected_wins.alias("expected_wins"),
        (F.col("wins") - expected_wins).alias("wins_above_expected"),
        "source_rows",
    )


def champion_playing_style(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare champions and playoff teams to the league average on the Four Factors, by decade.

    The factors are shooting, turnovers, offensive rebounds and free throws, for the team and for
    its opponents. Each ``*_edge`` column is the group's mean z-score, standardized per season.
    Seasons in which a factor is missing or has zero variance are excluded for that factor.
    """
    staged = Staging(spark, source_dir)
    factors = _four_factors("team", "opponent") | _four_factors("opponent", "team")
    seasons = staged.regular_season.groupBy(playoff_year_of_season(), "team_id").agg(
        F.bool_or("made_playoffs").alias("is_playoff_team"),
        *[expr.alias(factor) for factor, expr in factors.items()],
    )
    champions = get_championship_runs(staged.playoffs).withColumn(
        "is_champion", F.lit(True)
    )
    factor_values = seasons.join(champions, [*RUN_KEY], "left").unpivot(
        ["playoff_year", "is_champion", "is_playoff_team"],
        list(factors),
        "factor",
        "value",
    )

    value = F.col("value")
    groups = ("champion", "playoff_team")

    def build_season_aggs(group: str) -> list[Column]:
        group_value = F.when(F.col(f"is_{group}"), value)
        z_sum = F.try_divide(
            F.sum(group_value) - F.count(group_value) * F.avg(value),
            F.stddev_pop(value),
        )
        return [
            F.count(group_value).alias(f"{group}s"),
            z_sum.alias(f"{group}_distances"),
        ]

    def build_decade_aggs(group: str) -> list[Column]:
        n_teams = F.sum(f"{group}s")
        z_sum = F.sum(f"{group}_distances")
        return [
            n_teams.alias(f"{group}s"),
            F.try_divide(z_sum, n_teams).alias(f"{group}_edge"),
        ]

    return (
        factor_values.filter(value.isNotNull())
        .groupBy("playoff_year", "factor")
        .agg(
            (F.max(value) > F.min(value)).alias("varies"),
            *[expr for group in groups for expr in build_season_aggs(group)],
        )
        .filter("varies")
        .groupBy(playoff_decade(), "factor")
        .agg(*[expr for group in groups for expr in build_decade_aggs(group)])
    )


def _four_factors(side: str, opposing_side: str) -> dict[str, Column]:
    """Build the Four Factors aggregate expressions for one side of a team season.

    Early seasons store unrecorded stats as null or 0, so each rate skips those rows.
    """

    def stat_col(name: str) -> Column:
        return F.col(f"{side}_{name}")

    def rate(numerator: Column, denominator: Column) -> Column:
        is_recorded = (numerator > 0) & (denominator > numerator)
        return F.sum(F.when(is_recorded, numerator)) / F.sum(
            F.when(is_recorded, denominator)
        )

    shots = stat_col("field_goals_attempted")
    turnovers = stat_col("turnovers")
    weighted_made = (
        stat_col("field_goals_made") + zero_if_null(stat_col("three_pointers_made")) / 2
    )
    plays = (
        shots
        + turnovers
        + _POSSESSIONS_PER_FREE_THROW * stat_col("free_throws_attempted")
    )
    rebounds = stat_col("offensive_rebounds")
    return {
        f"{side}_shooting": rate(weighted_made, shots),
        f"{side}_turnovers": rate(turnovers, plays),
        f"{side}_rebounding": rate(
            rebounds, rebounds + F.col(f"{opposing_side}_defensive_rebounds")
        ),
        f"{side}_free_throws": rate(stat_col("free_throws_made"), shots),
    }
