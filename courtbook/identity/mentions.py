"""Extraction of mentions: distinct references to people in tables other than the biographies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.text import match_key, null_if_empty
from courtbook.operators.graphs import resolve_chains
from courtbook.operators.reshape import union_all
from courtbook.staging.corrections import correct_ids
from courtbook.staging.layer import Staging

MIN_AGE = 16
MAX_PLAYING_AGE = 50

MENTION_SOURCE_TABLES = ("all_star_data", "drafts", "hall_of_fame")
SOURCE_RECORD_COLUMNS = ("source_table", "source_id", "first_name", "last_name")


def gather_mentions(
    staged: Staging, tables: Sequence[str], youngest_age: int, oldest_playing_age: int
) -> DataFrame:
    """Return each mention with its corrected ``player_id``, match keys and birth year range.

    Rows without an id are also grouped by year, which is stored in ``year_without_id``.
    """
    source_records = _get_source_records(staged).filter(
        F.col("source_table").isin(*tables)
    )
    cleaned_records = source_records.withColumn(
        "player_id", null_if_empty(F.col("player_id"))
    )
    year_without_id = F.when(F.isnull("player_id"), F.col("year")).alias(
        "year_without_id"
    )
    mentions = cleaned_records.groupBy(
        *SOURCE_RECORD_COLUMNS, "player_id", year_without_id
    ).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").alias("row_count"),
    )
    is_active_player = F.col("source_table") != "hall_of_fame"
    derived_cols = {
        "first_key": match_key("first_name"),
        "last_key": match_key("last_name"),
        "born_from": F.when(is_active_player, F.col("last_year") - oldest_playing_age),
        "born_until": F.col("first_year") - youngest_age,
    }
    return mentions.withColumns(derived_cols)


def is_plausible_birth_year(year: Column) -> Column:
    """Check that a birth year is within the mention's range. A null year counts as plausible."""
    is_implausible = (year < F.col("born_from")) | (year > F.col("born_until"))
    return ~is_implausible.eqNullSafe(True)


def _get_source_records(staged: Staging) -> DataFrame:
    """Union the source rows that reference a person, correcting all-star ids transitively."""
    chains = resolve_chains(
        staged.raw("allstar_id_corrections").toDF("source", "target")
    )
    id_mapping = chains.select(
        F.col("source").alias("old_id"), F.col("target").alias("new_id")
    )
    composite_corrections = staged.raw("player_id_composite_corrections")
    allstars = correct_ids(
        staged.raw("all_star_data"), id_mapping, composite_corrections
    ).select(
        F.lit("all_star_data"),
        "filed_id",
        "first_name",
        "last_name",
        "season_id",
        "player_id",
    )
    drafts = staged.raw("drafts").select(
        F.lit("drafts"), "playerid", "firstname", F.lit(None), "draftyear", "playerid"
    )
    name_parts = F.split(F.trim("name"), " +", 2)
    inductees = staged.raw("hall_of_fame").filter(~F.col("category").eqNullSafe("Team"))
    inductions = inductees.select(
        F.lit("hall_of_fame"),
        "hofid",
        name_parts[0],
        F.get(name_parts, 1),
        "year",
        "hofid",
    )
    columns = (*SOURCE_RECORD_COLUMNS, "year", "player_id")
    return union_all(df.toDF(*columns) for df in (allstars, drafts, inductions))
