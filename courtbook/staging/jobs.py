"""Jobs that each publish one staging view, named after the job."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import Staging
from courtbook.staging.models import find_invalid_birth_dates


class InvalidBirthDateError(ValueError):
    """Raised in strict mode when a birth date is not a valid year/month/day."""


def stage_bios(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish biographies that have an id and a last name, with birth dates parsed.

    Rows with an invalid birth date are kept, and also copied to ``quarantine_birth_dates``. With
    ``strict`` the job fails on such a row instead of publishing the view.
    """
    staging = Staging(spark, source_dir)
    quarantine_table = Warehouse(spark, warehouse_dir).table("quarantine_birth_dates")
    invalid_df = quarantine_table.replace(find_invalid_birth_dates(staging.raw("bios")))
    if strict and (invalid_row := invalid_df.first()):
        raise InvalidBirthDateError(
            f"{invalid_row.bioid!r} was born {invalid_row.birthdate!r}; all such rows: {quarantine_table.path}"
        )
    return staging.publish("stage_bios")


def stage_coach_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish coaching stints, adding games coached and filling null playoff results with 0.

    A stint is one coach's part of a team's season: 1 is the first coach, 2 and 3 are successors.
    ``games_coached`` includes playoff games, and is null if any of its four raw inputs is null.
    """
    return Staging(spark, source_dir).publish("stage_coach_info")


def stage_coach_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish coach awards that have a coach id."""
    return Staging(spark, source_dir).publish("stage_coach_awards")


def stage_drafts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one draft entry per player, preferring regular to dispersal drafts, then the latest.

    Duplicates occur when a player is redrafted, dispersed or listed twice. Remaining ties go to the
    lowest team code and pick. All picks with a null player id are deduplicated to one row.
    """
    return Staging(spark, source_dir).publish("stage_drafts")


def stage_hall_of_fame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the Hall of Fame inductions of players and coaches that have an id."""
    return Staging(spark, source_dir).publish("stage_hall_of_fame")


def stage_player_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish player awards that have a player id."""
    return Staging(spark, source_dir).publish("stage_player_awards")


def stage_allstars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all-star selections, with ids corrected using the two correction tables.

    A match on id and first name takes precedence over one on id alone. Corrections are not chained.
    """
    return Staging(spark, source_dir).publish("stage_allstars")


def stage_playoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish playoff series with the calendar year in which they were played."""
    return Staging(spark, source_dir).publish("stage_playoffs")


def stage_regular_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish team seasons, with a playoff flag and games played derived from wins and losses."""
    return Staging(spark, source_dir).publish("stage_regular_season")
