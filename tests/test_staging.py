"""Test staging edge cases on synthetic rows against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from courtbook.quality.source_audits import audit_dropped_rows
from courtbook.sources.schemas import SOURCE_SCHEMAS
from courtbook.sources.warehouse import Warehouse
from courtbook.staging import jobs
from tests.support.comparison import values
from tests.support.tables import make_rows


def test_stage_drafts_deduplicates_by_player_id(spark, sources):
    drafts = make_rows(
        "playerid draftyear draftround tmid draftoverall",
        ("dispersed", 1970, None, "AAA", 9),
        ("dispersed", 1976, 99, "BBB", 0),
        ("redrafted", 1970, 1, "AAA", 3),
        ("redrafted", 1971, 2, "BBB", 30),
        ("tied", 1970, 1, "BBB", 1),
        ("tied", 1970, 1, "AAA", 2),
        ("tied", 1970, 1, "AAA", None),
        ("", 1970, 1, "AAA", 4),
        (None, 1970, 1, "AAA", 5),
        (None, 1980, 1, "AAA", 6),
        ("teamless", 1970, 1, None, 7),
    )
    staged_df = jobs.stage_drafts(spark, sources(drafts=drafts))
    assert values(staged_df, "player_id draft_year team_id draft_overall_pick") == [
        (None, 1980, "AAA", 6),
        ("", 1970, "AAA", 4),
        ("dispersed", 1970, "AAA", 9),
        ("redrafted", 1971, "BBB", 30),
        ("tied", 1970, "AAA", None),
    ]


def test_id_corrections_apply_once_and_prefer_composite_key(spark, sources):
    source_dir = sources(
        all_star_data=make_rows(
            "points player_id first_name",
            (1, "a", "Bo"),
            (2, "b", "Al"),
            (3, "a", "bo"),
            (4, "a", None),
            (5, "b", "Bo"),
        ),
        allstar_id_corrections=make_rows("old_id new_id", ("a", "c"), ("c", "d")),
        player_id_composite_corrections=make_rows(
            "source_id source_first_name canonical_id",
            ("a", "Bo", "b"),
            ("b", "Al", "a"),
        ),
    )
    staged_df = jobs.stage_allstars(spark, source_dir)
    assert values(staged_df, "points player_id") == [
        (1, "b"),
        (2, "a"),
        (3, "c"),
        (4, "c"),
        (5, "b"),
    ]


def test_null_playoff_wins_default_to_zero_but_games_coached_is_null(spark, sources):
    coaches = make_rows(
        "coachid won lost post_wins post_losses",
        ("a", 50, 32, 4, 3),
        ("b", 50, 32, None, 3),
    )
    staged_df = jobs.stage_coach_info(spark, sources(coaches=coaches))
    assert values(staged_df, "coach_id playoff_wins games_coached") == [
        ("a", 4, 89),
        ("b", 0, None),
    ]


def test_stage_regular_season_derives_playoff_flag_and_games_played(spark, sources):
    seasons = make_rows(
        "tmid lgid playoff won lost games",
        ("A", "NBA", "F", 50, 32, 0),
        ("B", "NBA", " ", 1, None, 82),
        ("C", "NBA", "", 0, 0, 82),
        ("D", "NBA", None, 1, 2, None),
        ("E", "NBA ", "F", 1, 2, 3),
        (None, "NBA", "F", 1, 2, 3),
    )
    jobs.stage_regular_season(spark, sources(team_results=seasons))
    assert values(
        spark.table("stage_regular_season"), "team_id made_playoffs games_played"
    ) == [
        ("A", True, 82),
        ("B", True, None),
        ("C", False, 0),
        ("D", False, 3),
    ]


def test_renamed_team_stat_columns_preserve_values_and_order(spark, sources):
    stat_columns = [field.name for field in SOURCE_SCHEMAS["team_results"]][13:53]
    season = {name: value for value, name in enumerate(stat_columns)}
    staged_row = jobs.stage_regular_season(
        spark, sources(team_results=[season])
    ).first()
    assert staged_row[14:54] == tuple(season.values())
    assert staged_row.neutral_losses == season["neutloss"]
    assert staged_row.team_three_pointers_made == season["o_3pm"]
    assert staged_row.opponent_offensive_rebounds == season["d_oreb"]


def test_rows_with_invalid_birth_dates_are_retained_and_quarantined(
    spark, sources, tmp_path
):
    bios = make_rows(
        "bioid birthdate",
        ("a", "1963/2/7"),
        ("b", "1963/02/30"),
        ("c", None),
        ("d", ""),
    )
    staged_df = jobs.stage_bios(spark, sources(bios=bios), str(tmp_path))
    assert values(staged_df, "birth_date") == [None, None, None, date(1963, 2, 7)]
    quarantine_df = (
        Warehouse(spark, str(tmp_path)).table("quarantine_birth_dates").read()
    )
    assert values(quarantine_df, "bioid birthdate") == [("b", "1963/02/30"), ("d", "")]


def test_strict_mode_raises_on_invalid_birth_date_but_allows_null(spark, sources):
    valid_rows = make_rows("bioid birthdate", ("a", "1963/2/7"), ("c", None))
    assert jobs.stage_bios(spark, sources(bios=valid_rows), strict=True).count() == 2
    with pytest.raises(jobs.InvalidBirthDateError, match="0000/00/00"):
        invalid_rows = make_rows("bioid birthdate", ("b", "0000/00/00"))
        jobs.stage_bios(spark, sources(bios=valid_rows + invalid_rows), strict=True)


def test_dropped_rows_are_recoverable_from_quarantine(spark, sources, tmp_path):
    drafts = make_rows(
        "playerid draftyear lgid",
        *[("a", 1971, "NBA")] * 3,
        ("a", 1970, "NBA"),
        ("b", None, "NBA"),
        ("c", None, None),
    )
    audit_dropped_rows(spark, sources(drafts=drafts), str(tmp_path))
    quarantine_df = (
        Warehouse(spark, str(tmp_path)).table("quarantine_dropped_rows").read()
    )
    parsed_df = quarantine_df.withColumn(
        "row", F.from_json("record", SOURCE_SCHEMAS["drafts"])
    )
    assert values(parsed_df, "row.playerid row.draftyear outcome") == [
        ("a", 1970, "superseded"),
        ("a", 1971, "superseded"),
        ("a", 1971, "superseded"),
        ("b", None, "missing_key"),
        ("c", None, "other_league"),
    ]
