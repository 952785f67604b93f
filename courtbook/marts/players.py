"""Player accolades: awards, all-star totals, draft entry and Hall of Fame status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.codes import PLAYER
from courtbook.functions.numbers import zero_if_null
from courtbook.functions.scoring import AWARD_PATTERNS
from courtbook.functions.text import full_name
from courtbook.operators.joins import lookup
from courtbook.operators.reshape import union_all
from courtbook.staging.layer import Staging

BIOGRAPHY_COLUMNS = ("first_name", "last_name", "position", "birth_country", "college")
AWARD_COUNTERS = ("total_awards", *AWARD_PATTERNS)
ALL_STAR_COUNTERS = ("all_star_appearances", "total_all_star_points")
COUNTERS = (*AWARD_COUNTERS, *ALL_STAR_COUNTERS)
HONOUR_DEFAULTS = {**dict.fromkeys(COUNTERS, 0), "inducted_to_hof": False}


def player_accolades(staged: Staging) -> DataFrame:
    """Build the player mart: one row per biography of an award winner, all-star or drafted player."""
    # Both lookups use the same partitioning, so biographies and picks are each shuffled once.
    bios_with_picks = lookup(
        get_biographies(staged), _get_draft_entries(staged), ["player_id"]
    )
    return _filter_eligible_players(
        lookup(bios_with_picks, aggregate_honours(staged), ["player_id"])
    ).select(
        "player_id",
        *BIOGRAPHY_COLUMNS,
        "draft_year",
        "draft_overall_pick",
        F.col("team_id").alias("drafting_team_id"),
        "drafted_from",
        *AWARD_COUNTERS,
        "first_award_year",
        "last_award_year",
        *ALL_STAR_COUNTERS,
        "first_all_star_year",
        "last_all_star_year",
        "inducted_to_hof",
        "induction_year",
        F.when(F.col("inducted_to_hof"), PLAYER).alias("hof_category"),
    )


def get_distinct_players(staged: Staging) -> DataFrame:
    """Return one row per player in the mart, using the name that sorts first."""
    names = (
        get_biographies(staged)
        .groupBy("player_id")
        .agg(F.min(full_name()).alias("player_name"))
    )
    return _build_careers(staged).join(names, "player_id")


def decorated_players(staged: Staging) -> DataFrame:
    """Return one row per mart player with an award or all-star game, without reading draft data."""
    return (
        aggregate_honours(staged)
        .filter(has_accolades())
        .join(staged.known_ids, "player_id", "semi")
    )


def get_biographies(staged: Staging) -> DataFrame:
    return staged.bios.select(F.col("bio_id").alias("player_id"), *BIOGRAPHY_COLUMNS)


def aggregate_honours(staged: Staging) -> DataFrame:
    """Aggregate awards, all-star games and inductions per player in a single shuffle."""
    inductions = staged.hall_of_fame.filter(F.col("category") == PLAYER).select(
        F.col("hof_id").alias("player_id"), "induction_year", "category"
    )
    return (
        union_all([_union_accolades(staged), inductions])
        .groupBy("player_id")
        .agg(
            *award_aggs(),
            *_all_star_aggs(),
            (F.count("category") > 0).alias("inducted_to_hof"),
            F.min("induction_year").alias("induction_year"),
        )
    )


def aggregate_season_honours(staged: Staging) -> DataFrame:
    """Aggregate awards and all-star games per player and ``season_year``."""
    season = F.coalesce("award_year", "all_star_year").alias("season_year")
    return (
        _union_accolades(staged)
        .groupBy("player_id", season)
        .agg(*award_aggs(), *_all_star_aggs())
    )


def award_aggs() -> list[Column]:
    """Return aggregate expressions for total and per-type award counts and the first and last year."""
    counts_by_type = [
        F.count_if(F.col("award").like(pattern)).alias(counter)
        for counter, pattern in AWARD_PATTERNS.items()
    ]
    return [
        F.count("award_year").alias("total_awards"),
        *counts_by_type,
        F.min("award_year").alias("first_award_year"),
        F.max("award_year").alias("last_award_year"),
    ]


def last_accolade_year() -> Column:
    return F.greatest("last_award_year", "last_all_star_year")


def _all_star_aggs() -> list[Column]:
    return [
        F.count("all_star_year").alias("all_star_appearances"),
        zero_if_null(F.sum("points")).alias("total_all_star_points"),
        F.min("all_star_year").alias("first_all_star_year"),
        F.max("all_star_year").alias("last_all_star_year"),
    ]


def _union_accolades(staged: Staging) -> DataFrame:
    """Union awards and all-star games. Each row populates only its own source's year column."""
    awards = staged.player_awards.select("player_id", "award", "award_year")
    games = staged.allstars.select("player_id", "points", "season_year")
    return union_all([awards, games.withColumnRenamed("season_year", "all_star_year")])


def has_accolades() -> Column:
    return F.col("total_awards") + F.col("all_star_appearances") > 0


def _build_careers(staged: Staging) -> DataFrame:
    """Join honours and draft entries for each player eligible for the mart."""
    return _filter_eligible_players(
        aggregate_honours(staged).join(_get_draft_entries(staged), "player_id", "full")
    )


def _get_draft_entries(staged: Staging) -> DataFrame:
    picks = staged.picks("draft_overall_pick", "team_id", "drafted_from")
    return picks.withColumn("drafted", F.lit(True))


def _filter_eligible_players(careers: DataFrame) -> DataFrame:
    """Keep award winners, all-stars and drafted players. An induction alone does not qualify."""
    return (
        careers.filter(has_accolades() | F.col("drafted"))
        .drop("drafted")
        .fillna(HONOUR_DEFAULTS)
    )
