"""League size and parity by season."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtbook.functions.dates import decade_label
from courtbook.functions.numbers import has_valid_record
from courtbook.operators.joins import lookup
from courtbook.operators.quantiles import exact_percentiles, histogram
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging

# Sketches of 2 ** 14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_TRAILING_SEASONS = 10


def league_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track parity by season: league size, share of playoff teams and spread of win shares.

    The spread is reported as the standard deviation and the exact 10th and 90th percentiles, over
    the teams that have a valid record.
    """
    teams = get_team_seasons(Staging(spark, source_dir))
    season_stats = teams.groupBy("season_year").agg(
        F.count("*").alias("total_teams"),
        F.count_if("made_playoffs").alias("playoff_teams"),
        (F.count_if("made_playoffs") / F.count("*")).alias("playoff_share"),
        F.count("win_share").alias("rated_teams"),
        F.stddev_pop("win_share").alias("share_stddev"),
    )
    percentiles = exact_percentiles(
        teams, ["season_year"], "win_share", share_p10=0.1, share_p90=0.9
    )
    return season_stats.join(percentiles, "season_year", "left")


def standings_mobility(
    spark: SparkSession, source_dir: str, tiers: int = 4
) -> DataFrame:
    """Compute season-to-season transition rates between standings tiers, by decade.

    Tiers are win share quantiles within a season. Tier 1 is the best, and tied teams get the better
    tier. In a league with parity, a team's tier is a weak predictor of its next one.
    """
    rated_teams = get_team_seasons(Staging(spark, source_dir)).filter(
        F.isnotnull("win_share")
    )
    teams = materialize(rated_teams.drop("made_playoffs"))
    # Window partitions are bounded by the distinct win shares per season and the seasons per team.
    season_window = Window.partitionBy("season_year")
    team_window = Window.partitionBy("team_id")
    teams_ahead = F.sum("frequency").over(
        season_window.orderBy(F.desc("win_share"))
    ) - F.col("frequency")
    tier = 1 + F.floor(tiers * teams_ahead / F.sum("frequency").over(season_window))
    tier_lookup = histogram(teams, ["season_year"], "win_share").withColumn(
        "tier", tier
    )
    next_season = F.lead(F.struct("season_year", "tier")).over(
        team_window.orderBy("season_year")
    )
    transitions = (
        lookup(teams, tier_lookup, ["season_year", "win_share"])
        .withColumn("after", next_season)
        .filter(F.col("after.season_year") == F.col("season_year") + 1)
        .groupBy(
            decade_label(F.col("season_year")).alias("season_decade"),
            F.col("tier").alias("from_tier"),
            F.col("after.tier").alias("to_tier"),
        )
        .agg(F.count("*").alias("teams"))
    )
    from_tier_total = F.sum("teams").over(
        Window.partitionBy("season_decade", "from_tier")
    )
    return transitions.withColumn("share_of_tier", F.col("teams") / from_tier_total)


def approx_league_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct team and coach counts per season and over the trailing ten seasons.

    Each table is read once into a HyperLogLog sketch per season, and only sketches are shuffled.
    """
    staging = Staging(spark, source_dir)
    teams = _approx_count_distinct_by_season(
        staging.regular_season, "team_id", "teams", "teams_last_ten"
    )
    coaches = _approx_count_distinct_by_season(
        staging.coach_info, "coach_id", "coach_count", "coaches_last_ten"
    )
    return (
        teams.dropna(subset="teams")
        .join(coaches, "season_year", "left")
        .fillna(0)
        .select(
            "season_year", "teams", "coach_count", "teams_last_ten", "coaches_last_ten"
        )
    )


def get_team_seasons(staging: Staging) -> DataFrame:
    """Return one row per team and season, with ``win_share`` computed from valid records only."""
    is_valid = has_valid_record(F.col("wins"), F.col("losses"))

    def sum_if_valid(column: str) -> Column:
        return F.sum(F.when(is_valid, F.col(column)))

    return staging.regular_season.groupBy("season_year", "team_id").agg(
        F.bool_or("made_playoffs").alias("made_playoffs"),
        (sum_if_valid("wins") / sum_if_valid("games_played")).alias("win_share"),
    )


def _approx_count_distinct_by_season(
    df: DataFrame, id_column: str, season_alias: str, trailing_alias: str
) -> DataFrame:
    # Hash the ids first because sketches ignore empty strings, which are valid ids.
    sketches = df.groupBy(F.col("season_year").alias("year")).agg(
        F.hll_sketch_agg(F.xxhash64(id_column), _HLL_LG_CONFIG_K).alias("sketch")
    )
    window_end_years = F.sequence("year", F.col("year") + (_TRAILING_SEASONS - 1))
    season_estimate = F.when(
        F.col("year") == F.col("season_year"), F.hll_sketch_estimate("sketch")
    )
    by_season = sketches.withColumn("season_year", F.explode(window_end_years)).groupBy(
        "season_year"
    )
    return by_season.agg(
        F.max(season_estimate).alias(season_alias),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(trailing_alias),
    )
