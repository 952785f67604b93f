"""Test audits and reports on small synthetic inputs against hand-calculated results."""

import pytest

from courtbook.analyses.class_comparisons import draft_class_projection
from courtbook.analyses.coach_careers import coach_survival_curve, coach_tenure_spells
from courtbook.analyses.draft_classes import (
    draft_class_strength,
    draft_score_sensitivity,
)
from courtbook.analyses.draft_picks import pick_expected_value
from courtbook.analyses.league import standings_mobility
from courtbook.analyses.team_strength import champion_playing_style, team_expected_wins
from courtbook.quality.fan_out import audit_mart_fan_out
from courtbook.quality.season_audits import audit_playoff_records
from courtbook.quality.source_audits import audit_box_scores
from tests.support.comparison import values
from tests.support.tables import make_rows


def test_playoff_audit_detects_every_discrepancy_type(spark, sources):
    finals = [
        ("FINE", "BLANK"),
        ("ABSENT", "EARLY"),
        ("ALONE", "OFF"),
        ("NULL", "TWICE"),
    ]
    codes = {
        "FINE": "F",
        "BLANK": "",
        "EARLY": "CF",
        "ALONE": "F",
        "OFF": "F",
        "NULL": None,
    }
    source_dir = sources(
        playoff_results=make_rows(
            "tmidwinner tmidloser round w l", *[(*teams, "F", 4, 2) for teams in finals]
        ),
        team_results=make_rows(
            "tmid playoff",
            *codes.items(),
            *[("TWICE", None), ("TWICE", "F"), ("LIAR", "F"), ("OUT", "")],
        ),
        coaches=make_rows(
            "coachid tmid post_wins post_losses",
            *[("a", "FINE", 4, 2), ("b", "OFF", 2, None), ("c", "OUT", None, None)],
            *[("d", "TWICE", 1, 1), ("e", "TWICE", 1, 3)],
        ),
    )
    assert dict(
        values(audit_playoff_records(spark, source_dir), "team_id finding")
    ) == {
        "ABSENT": "no_team_row",
        "ALONE": "no_coach_row",
        "BLANK": "not_flagged",
        "EARLY": "round_differs",
        "LIAR": "no_series",
        "NULL": "not_flagged",
        "OFF": "games_differ",
    }


def test_expected_wins_deduplicates_team_seasons(spark, sources):
    seasons = [
        *[("A", 64, 16, 200, 100)] * 2,
        ("A", 70, 0, 900, 100),
        ("B", 45, 35, 100, 100),
    ]
    seasons.append(("UNRECORDED", 1, 1, 0, 5))
    source_dir = sources(team_results=make_rows("tmid won lost o_pts d_pts", *seasons))
    # A 2:1 points ratio gives a 4:1 win-loss ratio, so the exponent is 2.
    columns = "games wins exponent expected_wins wins_above_expected source_rows"
    assert values(team_expected_wins(spark, source_dir), columns) == [
        pytest.approx((80, 45, 2, 40, 5, 1)),
        pytest.approx((80, 64, 2, 64, 0, 3)),
    ]


def test_box_score_rules_skip_rows_missing_required_stats(spark, sources):
    games = [
        ("a", 12, 5, 9, 2, None),
        *[("b", 12, 5, 4, 2, 1)] * 2,
        ("c", None, 5, None, 2, 0),
    ]
    columns = "player_id points fg_made fg_attempted ft_made three_made"
    audit_df = audit_box_scores(
        spark, sources(all_star_data=make_rows(columns, *games))
    )
    assert values(audit_df, "rule checked_rows failing_rows") == [
        ("field_goals_within_attempts", 3, 2),
        ("points_add_up", 3, 2),
    ]


def test_fan_out_is_product_of_duplicate_counts(spark, sources):
    people = [*[("p", "Al")] * 3, ("c", "Bo"), ("c", "Cy"), *[("x", "Di")] * 2]
    source_dir = sources(
        bios=make_rows("bioid firstname", *people),
        drafts=make_rows("playerid", "p", "p", None),
        coaches=make_rows("coachid", "c", "d"),
        hall_of_fame=make_rows(
            "hofid category", *[("c", "Coach")] * 2, ("c", "Player")
        ),
        team_results=make_rows("playoff", "F", "F", "F", None),
        playoff_results=make_rows("round", "F"),
    )
    assert values(
        audit_mart_fan_out(spark, source_dir), "mart key_id mart_rows causes"
    ) == [
        ("mart_coach_performance", "c", 4, "2 names, 2 inductions"),
        ("mart_draft_performance", "p", 9, "3 biographies"),
        ("mart_player_accolades", "p", 3, "3 biographies"),
        ("mart_playoff_trends", "AAA", 6, "3 season rows, 2 opening coaches"),
    ]


def test_champion_style_uses_per_season_z_scores(spark, sources):
    seasons = [
        *[("AAA", "F", 60, 100)] * 2,
        ("ZZZ", "F", 40, 100),
        ("B", None, 60, 100),
    ]
    seasons += [("C", None, 40, 100), ("UNRECORDED", "F", 0, None)]
    source_dir = sources(
        team_results=make_rows("tmid playoff o_fgm o_fga", *seasons),
        playoff_results=make_rows("round", "F"),
    )
    (style,) = values(champion_playing_style(spark, source_dir))
    assert style[:2] == ("1990s", "team_shooting") and style[2:] == pytest.approx(
        (1, 1, 2, 0)
    )


def test_mobility_assigns_ties_to_better_tier_and_skips_season_gaps(spark, sources):
    wins = {
        1990: {"A": 9, "B": 7, "C": 3, "D": 1},
        1991: {"A": 1, "B": 5, "C": 5, "D": 5},
    }
    seasons = [
        (year, team, won, 10 - won) for year in wins for team, won in wins[year].items()
    ]
    source_dir = sources(
        team_results=make_rows("year tmid won lost", *seasons, (1993, "A", 5, 5))
    )
    transitions_df = standings_mobility(spark, source_dir, tiers=2)
    assert values(transitions_df, "from_tier to_tier teams share_of_tier") == [
        (1, 1, 1, 0.5),
        (1, 2, 1, 0.5),
        (2, 1, 2, 1.0),
    ]


def test_ongoing_tenures_are_right_censored_despite_outlier_year(spark, sources):
    years = {"a": [1990, 1990], "b": [1990, 1991], "c": [1991, 1992], "d": [1992, 2102]}
    stints = make_rows(
        "coachid year", *[(coach, year) for coach in years for year in years[coach]]
    )
    source_dir = sources(coaches=stints)
    curve_df = coach_survival_curve(spark, source_dir, as_of_season=1992)
    assert values(curve_df) == [("1990s", 1, 4, 1, 0.75), ("1990s", 2, 2, 1, 0.375)]
    tenures = values(
        coach_tenure_spells(spark, source_dir), "coach_id spell_number seasons"
    )
    assert tenures == [("a", 1, 1), ("b", 1, 2), ("c", 1, 2), ("d", 1, 1), ("d", 2, 1)]


def test_projection_ignores_outlier_year_after_as_of_season(spark, sources):
    source_dir = sources(
        drafts=make_rows("playerid draftyear", ("a", 1990), ("b", 1990), ("c", 1991)),
        player_awards=make_rows("playerid year", ("a", 1991), ("c", 1991), ("b", 2102)),
    )
    projection_df = draft_class_projection(spark, source_dir, as_of_season=1991)
    assert values(projection_df) == [(1990, 2, 2, 3, 0, 1.5), (1991, 1, 1, 3, 1.5, 4.5)]


@pytest.fixture(scope="module")
def class_dir(sources):
    """A class with a most valuable player on 23 points and an all-star on 10, and a barren one."""
    picks = [("mvp", 1990, 1), ("star", 1990, 2), (None, 1990, 2), ("nobody", 1991, 1)]
    return sources(
        bios=make_rows("bioid", "mvp", "mvp", "star"),
        drafts=make_rows("playerid draftyear draftoverall", *picks),
        player_awards=make_rows("playerid award", ("mvp", "Most Valuable Player")),
        all_star_data=make_rows("player_id", "star", "star"),
    )


def test_score_sensitivity_changes_class_leader_only_for_decisive_weight(
    spark, class_dir
):
    contributing_df = draft_score_sensitivity(spark, class_dir).filter("points > 0")
    assert values(contributing_df) == [
        ("all_star_appearances", 1, 10, 10 / 33, 0),
        ("mvp_awards", 1, 20, 20 / 33, 1),
        ("total_awards", 1, 3, 3 / 33, 0),
    ]


def test_picks_who_never_played_count_in_pick_value_but_not_class_strength(
    spark, class_dir
):
    picks_df = pick_expected_value(spark, class_dir)
    assert values(picks_df) == [(1, 2, 0, 1.0, 23, 11.5), (2, 2, 1, 0.5, 10, 5.0)]
    classes = values(
        draft_class_strength(spark, class_dir), "players total_score top_three_share"
    )
    assert classes == [(1, 0, None), (2, 33, 1.0)]
