"""Test the standard reports on a small synthetic league against hand-calculated results."""

from decimal import Decimal

import pytest

from courtbook.plans.catalog import JOBS
from tests.support.comparison import values
from tests.support.tables import make_rows


@pytest.fixture(scope="module")
def people(spark, sources):
    """Return a report runner for four players with scores ace=78, bud=10, cal=10 and dud=0."""
    source_dir = sources(
        bios=make_rows(
            "bioid firstname",
            *[
                ("ace", "Ace"),
                ("bud", "Bud"),
                ("bud", "Buddy"),
                ("cal", "Cal"),
                ("dud", None),
            ],
        ),
        drafts=make_rows(
            "playerid draftyear draftoverall tmid draftfrom",
            ("ace", 1990, 1, "AAA", " Élan "),
            ("dud", 1991, 1, "AAA", "ÉLAN"),
            ("bud", 1992, 1, "BBB", ""),
            ("cal", 1992, 0, "BBB", None),
            *[(None, 1993, 2, "CCC", None)] * 2,
        ),
        player_awards=make_rows(
            "playerid award year", ("ace", "Most Valuable Player", 1995)
        ),
        all_star_data=make_rows(
            "player_id season_id",
            *[
                ("ace", 1997),
                ("bud", 1993),
                ("bud", 1994),
                ("cal", 1996),
                ("cal", 1996),
            ],
        ),
        hall_of_fame=make_rows(
            "hofid category year",
            *[("ace", "Player", 2005), ("ace", "Player", 2009), ("ace", "Coach", None)],
            *[("sage", "Coach", 1998), ("ghost", "Player", 2000)],
        ),
        coaches=make_rows(
            "coachid year", ("ace", 2000), ("bud", 2001), ("dud", 2002), ("sage", 2003)
        ),
    )
    return lambda job, columns="*": values(JOBS[job](spark, source_dir), columns)


@pytest.fixture(scope="module")
def league(spark, sources):
    """Return a report runner for six finals (one duplicated) and the 1988 and 1989 seasons."""
    source_dir = sources(
        playoff_results=make_rows(
            "year round tmidwinner tmidloser w l",
            *[(1988, "CF", "AAA", "CCC", 4, 1), (1988, "F", "AAA", "BBB", 4, 0)],
            *[(1989, "F", "AAA", "BBB", 4, 1), (1990, "F", "BBB", "AAA", None, None)],
            *[(1992, "F", "AAA", "BBB", 4, 3)] * 2,
            *[(1996, "F", "AAA", "BBB", 4, 2), (1999, "F", "BBB", "AAA", 4, 0)],
        ),
        team_results=make_rows(
            "year tmid franchid name confid divid won lost playoff",
            (1988, "AAA", "A", "Ants", "EC", None, 40, 40, "F"),
            (1988, "BBB", "B", "Bees", None, "WD", 60, 20, "F"),
            (1988, "BBB", "B", "Bees", None, "WD", 60, 20, "F"),
            (1988, "DDD", None, "Dogs", "EC", None, None, 80, ""),
            (1989, "AAA", "A", None, "EC", None, 50, 30, "F"),
        ),
        coaches=make_rows(
            "coachid year tmid stint won lost",
            *[("first", 1988, "AAA", 1, 10, 20), ("second", 1988, "AAA", 2, 30, 20)],
            *[("second", 1989, "AAA", 1, 50, 30)] * 2,
        ),
    )
    return lambda job, columns="*": values(JOBS[job](spark, source_dir), columns)


def test_pick_value_counts_distinct_players_but_lists_names_per_mart_row(people):
    names = "Ace Doe, Bud Doe, Bud Doe"
    assert people("pick_value_curve") == [(1, 3, 88, 88 / 3, 10.0, 2, 1, names)]


def test_value_and_bust_surplus_uses_rounded_pick_mean(people):
    assert people("draft_value_and_bust_boards", "board place player_name surplus") == [
        ("bust", 1, None, Decimal("-29.333")),
        ("bust", 2, "Bud Doe", Decimal("-19.333")),
        ("value", 1, "Ace Doe", Decimal("48.667")),
    ]


def test_origins_normalize_case_and_whitespace_and_break_ties_by_lowest_id(people):
    assert people("draft_value_by_origin") == [
        ("unknown", 2, 0, 20, 10.0, 20 / 98, "bud"),
        ("élan", 2, 1, 78, 39.0, 78 / 98, "ace"),
    ]


def test_draft_record_includes_team_whose_picks_never_played(people):
    assert people("team_draft_record") == [
        ("AAA", 2, 0, 2, 78, 39.0, ["ace", "dud"]),
        ("BBB", 2, 0, 1, 20, 10.0, ["bud", "cal"]),
        ("CCC", 2, 2, 1, 0, 0.0, []),
    ]


def test_induction_rates_group_mvps_separately(people):
    assert people("hall_rate_by_allstar_count") == [
        (False, 0, 1, 0, 0.0, 0.0),
        (False, 2, 2, 0, 0.0, 0.0),
        (True, 1, 1, 1, 1.0, 1.0),
    ]


def test_snubs_require_positive_score_and_break_ties_by_id(people):
    assert people("hall_of_fame_snubs") == [
        (1, "bud", "Bud Doe", 10, 0, 1994),
        (2, "cal", "Cal Doe", 10, 0, 1996),
    ]


def test_induction_wait_uses_first_induction_and_can_be_negative_or_null(people):
    assert people("hall_induction_wait") == [
        ("ace", "Coach", None, 2000, None, -5.0),
        ("ace", "Player", 2005, 1997, 8, 8.0),
        ("ghost", "Player", 2000, None, None, 8.0),
        ("sage", "Coach", 1998, 2003, -5, -5.0),
    ]


def test_coaches_are_grouped_by_highest_playing_career_tier(people):
    assert people("coach_results_by_playing_career") == [
        ("all_star", 1, 0, 0.0, 1.0, None),
        ("hall_of_fame", 1, 1, 50.0, 1.0, None),
        ("no_record", 1, 1, 50.0, 1.0, None),
        ("other_player", 1, 0, 0.0, 1.0, None),
    ]


def test_playoff_run_rank_is_shared_on_ties_and_null_without_results(league):
    assert league("greatest_playoff_runs") == [
        (1989, "AAA", 2, 8, 1, 2, 1),
        (1990, "AAA", 1, 4, 1, 2, 1),
        (1991, "BBB", 1, None, None, None, None),
        (1993, "AAA", 2, 8, 6, 5, 1),
        (1997, "AAA", 1, 4, 2, 4, 1),
        (2000, "BBB", 1, 4, 0, 1, 1),
    ]


def test_dynasty_allows_gap_of_at_most_three_years(league):
    assert league("playoff_dynasties") == [("AAA", 1989, 1993, 3, 2, 4)]


def test_repeat_titles_count_across_decade_boundaries(league):
    assert league("title_concentration") == [
        ("1980s", 1, 1, 0, "AAA", 1, 1.0),
        ("1990s", 4, 2, 1, "AAA", 3, 0.625),
        ("2000s", 1, 1, 0, "BBB", 1, 1.0),
    ]


def test_upsets_require_win_loss_records_for_both_teams(league):
    assert league("playoff_upsets") == [
        ("1980s", 6, 1, 0, 0, 0, None),
        ("1980s", 7, 1, 1, 1, 1, 1.0),
        ("1990s", 7, 5, 0, 0, 0, None),
        ("2000s", 7, 1, 1, 0, 0, None),
    ]


def test_conference_falls_back_to_division_and_seasons_are_deduplicated(league):
    assert league("conference_balance")[:3] == [
        (1989, "EC", 1, 2, 1, 1, 7.0, 1.0),
        (1989, "Unknown", 1, 0, 0, 0, 6.0, 0.0),
        (1989, "WC", 1, 0, 1, 0, 7.0, 0.0),
    ]
    assert league("playoff_depth_profile")[:2] == [
        ("1980s", 6, 1, 0, 1, None, None),
        ("1980s", 7, 2, 1, 0, 0.625, None),
    ]


def test_team_without_win_loss_record_counts_only_toward_league_size(league):
    assert league("league_parity") == [
        pytest.approx((1988, 3, 2, 2 / 3, 2, 0.125, 0.525, 0.725)),
        (1989, 1, 1, 1.0, 1, 0.0, 0.625, 0.625),
    ]


def test_franchise_history_uses_latest_non_null_name(league):
    assert league("franchise_history") == [
        ("A", "Ants", 1, 2, 1988, 1989, 90, 70, 2, 2),
        ("B", "Bees", 1, 1, 1988, 1988, 120, 40, 1, 0),
    ]


def test_midseason_coach_change_is_compared_but_excluded_from_full_season_totals(
    league,
):
    assert league("coach_midseason_change_effect") == [
        ("AAA", 1988, 2, 10, 30, 30, 50, 0.333, 0.6, True)
    ]
    assert league("coach_full_season_totals") == [
        ("first", 0, 1, None, None, None, None, 0, 0),
        ("second", 1, 1, 50, 30, None, None, 1, 1),
    ]
