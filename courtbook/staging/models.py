"""The nine staging models, each a function of its raw table. All of them also run on streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.codes import COVERED_LEAGUE, DISPERSAL_ROUND
from courtbook.functions.dates import parse_slash_date, parse_slash_date_sql
from courtbook.operators.joins import lookup
from courtbook.operators.ranking import first_row
from courtbook.sources.schemas import TEAM_STAT_NAMES
from courtbook.staging.admission import filter_admitted_rows

# Maps raw column names to staging column names. Columns that are not listed keep their names.
STAGING_COLUMN_RENAMES = {
    "all_star_data": {
        "season_id": "season_year",
        "o_rebounds": "offensive_rebounds",
        "d_rebounds": "defensive_rebounds",
        "rebounds": "total_rebounds",
        "fg_made": "field_goals_made",
        "fg_attempted": "field_goals_attempted",
        "ft_made": "free_throws_made",
        "ft_attempted": "free_throws_attempted",
        "three_made": "three_pointers_made",
        "three_attempted": "three_pointers_attempted",
    },
    "bios": {
        "bioid": "bio_id",
        "usefirst": "preferred_name",
        "firstname": "first_name",
        "lastname": "last_name",
        "pos": "position",
        "birthcity": "birth_city",
        "birthstate": "birth_state",
        "birthcountry": "birth_country",
        "deathdate": "death_date",
    },
    "coach_awards": {"year": "award_year", "coachid": "coach_id", "lgid": "league_id"},
    "coaches": {
        "coachid": "coach_id",
        "year": "season_year",
        "tmid": "team_id",
        "lgid": "league_id",
        "won": "season_wins",
        "lost": "season_losses",
    },
    "drafts": {
        "draftyear": "draft_year",
        "draftround": "draft_round",
        "draftselection": "draft_pick",
        "draftoverall": "draft_overall_pick",
        "tmid": "team_id",
        "firstname": "first_name",
        "playerid": "player_id",
        "draftfrom": "drafted_from",
        "lgid": "league_id",
    },
    "hall_of_fame": {"year": "induction_year", "hofid": "hof_id", "name": "full_name"},
    "player_awards": {
        "playerid": "player_id",
        "year": "award_year",
        "lgid": "league_id",
        "pos": "position",
    },
    "playoff_results": {
        "round": "playoff_round",
        "tmidwinner": "winner_team_id",
        "lgidwinner": "winner_league_id",
        "tmidloser": "loser_team_id",
        "lgidloser": "loser_league_id",
        "w": "series_wins",
        "l": "series_losses",
    },
    "team_results": {
        "year": "season_year",
        "tmid": "team_id",
        "franchid": "franchise_id",
        "lgid": "league_id",
        "name": "team_name",
        "confid": "conference_id",
        "divid": "division_id",
        "rank": "league_rank",
        "confrank": "conference_rank",
        "won": "wins",
        "lost": "losses",
        "homewon": "home_wins",
        "homelost": "home_losses",
        "awaywon": "away_wins",
        "awaylost": "away_losses",
        "neutwon": "neutral_wins",
        "neutloss": "neutral_losses",
        "confwon": "conference_wins",
        "confloss": "conference_losses",
        "divwon": "division_wins",
        "divloss": "division_losses",
        **{
            f"o_{raw_name}": f"team_{stat_name}"
            for raw_name, stat_name in TEAM_STAT_NAMES.items()
        },
        **{
            f"d_{raw_name}": f"opponent_{stat_name}"
            for raw_name, stat_name in TEAM_STAT_NAMES.items()
        },
        "min": "total_minutes",
    },
}

# SQL expressions for derived columns, keyed by the (table, raw column) that they replace.
_DERIVED_COLUMNS = {
    ("bios", "birthdate"): [f"{parse_slash_date_sql('birthdate')} AS birth_date"],
    ("coaches", "post_wins"): [
        "won + lost + post_wins + post_losses AS games_coached",
        "coalesce(post_wins, 0) AS playoff_wins",
    ],
    ("coaches", "post_losses"): ["coalesce(post_losses, 0) AS playoff_losses"],
    ("playoff_results", "year"): ["`year` + 1 AS playoff_year"],
    ("team_results", "playoff"): [
        "playoff IS NOT NULL AND playoff != '' AS made_playoffs",
        "playoff AS playoff_round",
    ],
    ("team_results", "games"): ["won + lost AS games_played"],
}

_IS_DISPERSAL = f"draft_round <=> {DISPERSAL_ROUND}"

# Deduplication order for a player's entries: regular before dispersal drafts, then latest year.
DRAFT_PREFERENCE = (_IS_DISPERSAL, "-draft_year")

# Tie-breakers for a player's draft entries in the same year, sorted ascending.
DRAFT_TIE_BREAKERS = (
    "team_id",
    "draft_overall_pick",
    "draft_round",
    "draft_pick",
    "first_name",
    "drafted_from",
)


def build_staging_select_exprs(table: str, raw_columns: Sequence[str]) -> list[str]:
    """Build the select expressions that stage a raw table, for both DataFrames and catalog views."""
    select_exprs = []
    for name in raw_columns:
        rename_expr = f"`{name}` AS `{STAGING_COLUMN_RENAMES[table].get(name, name)}`"
        select_exprs += _DERIVED_COLUMNS.get((table, name), [rename_expr])
    return select_exprs


def bios(raw_df: DataFrame) -> DataFrame:
    """Stage biographies that have an id and a last name. Invalid birth dates become null."""
    return _stage_table(raw_df, "bios")


def find_invalid_birth_dates(raw_df: DataFrame) -> DataFrame:
    """Return the admitted raw biographies whose birth date is non-null but cannot be parsed."""
    is_invalid = F.isnotnull("birthdate") & parse_slash_date("birthdate").isNull()
    return filter_admitted_rows(raw_df, "bios").filter(is_invalid)


def coach_info(raw_df: DataFrame) -> DataFrame:
    """Stage coaching stints. Null playoff results become 0, but leave ``games_coached`` null."""
    return _stage_table(raw_df, "coaches")


def coach_awards(raw_df: DataFrame) -> DataFrame:
    return _stage_table(raw_df, "coach_awards")


def player_awards(raw_df: DataFrame) -> DataFrame:
    return _stage_table(raw_df, "player_awards")


def hall_of_fame(raw_df: DataFrame) -> DataFrame:
    return _stage_table(raw_df, "hall_of_fame")


def allstars_as_filed(raw_df: DataFrame) -> DataFrame:
    """Stage all-star selections without correcting their ids."""
    return _stage_table(raw_df, "all_star_data")


def draft_entries(raw_df: DataFrame) -> DataFrame:
    """Stage all admitted draft entries without deduplicating them."""
    return _stage_table(raw_df, "drafts")


def drafts(raw_df: DataFrame) -> DataFrame:
    """Stage one draft entry per player, plus a single entry for all picks with a null player id."""
    deduplicated_df = deduplicate_draft_entries(
        draft_entries(raw_df), DRAFT_TIE_BREAKERS
    )
    with_league_df = deduplicated_df.withColumn("league_id", F.lit(COVERED_LEAGUE))
    return with_league_df.select(*STAGING_COLUMN_RENAMES["drafts"].values())


def deduplicate_null_id_entries(entries_df: DataFrame) -> DataFrame:
    """Return the top-ranked entry among picks with a null player id, avoiding a full sort."""
    sort_keys = [*_draft_preference(), *DRAFT_TIE_BREAKERS]
    return entries_df.filter(F.isnull("player_id")).orderBy(*sort_keys).limit(1)


def deduplicate_draft_entries(
    entries_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the year and ``columns`` of each player's top-ranked entry, plus ``entries_seen``.

    All entries with a null player id form one group, which is pre-aggregated before the shuffle.
    """
    # A tie-breaker cannot affect the columns before it, so prune those after the last requested one.
    num_tie_breakers = max(
        (DRAFT_TIE_BREAKERS.index(name) + 1 for name in columns), default=0
    )
    players_df = entries_df.groupBy("player_id").agg(
        first_row(
            _draft_preference(), [*DRAFT_TIE_BREAKERS[:num_tie_breakers], "draft_year"]
        ).alias("best"),
        F.count("*").alias("entries_seen"),
    )
    entry_columns = [f"best.{name}" for name in ("draft_year", *columns)]
    return players_df.select("player_id", *entry_columns, "entries_seen")


def find_superseded_entries(raw_df: DataFrame) -> DataFrame:
    """Return the admitted raw draft rows that deduplication drops.

    ``raw_df`` must be read from Parquet, as rows are identified by file and row index. This
    distinguishes a retained entry from its exact duplicates, and avoids a skewed join key when one
    player id has many entries.
    """
    row_id_columns = {
        "file": F.xxhash64("_metadata.file_path"),
        "row": F.col("_metadata.row_index"),
    }
    entries_df = draft_entries(raw_df.withColumns(row_id_columns))
    top_entry = first_row(_draft_preference(), [*DRAFT_TIE_BREAKERS, *row_id_columns])
    retained_df = entries_df.groupBy("player_id").agg(
        *[top_entry[name].alias(name) for name in row_id_columns]
    )
    superseded_df = lookup(
        entries_df, retained_df, ["player_id", *row_id_columns], "anti"
    )
    return superseded_df.drop(*row_id_columns).toDF(*raw_df.columns)


def is_dispersal() -> Column:
    return F.expr(_IS_DISPERSAL)


def playoffs(raw_df: DataFrame) -> DataFrame:
    """Stage playoff series with the calendar year they were played in (season start year + 1)."""
    return _stage_table(raw_df, "playoff_results")


def regular_season(raw_df: DataFrame) -> DataFrame:
    """Stage team seasons. Games played is wins + losses, as the source has 0 for recent years."""
    return _stage_table(raw_df, "team_results")


def _draft_preference() -> list[Column]:
    return [F.expr(key) for key in DRAFT_PREFERENCE]


def _stage_table(raw_df: DataFrame, table: str) -> DataFrame:
    return filter_admitted_rows(raw_df, table).selectExpr(
        *build_staging_select_exprs(table, raw_df.columns)
    )
