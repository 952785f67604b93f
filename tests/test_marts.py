"""Tests for the four marts, using synthetic rows and hand-calculated expected results."""

import logging

import pytest

from courtbook.marts import jobs
from courtbook.plans.definitions import get_definition_sql
from tests.support.comparison import assert_matches_sql, values
from tests.support.tables import make_rows


@pytest.fixture(scope="module")
def coaches(spark, sources):
    source_dir = sources(
        coaches=make_rows(
            "coachid tmid stint won lost post_wins post_losses",
            ("opener", "AAA", 1, 30, 10, 6, 4),
            ("successor", "AAA", 2, 601, 399, 0, 0),
            ("twin", "BBB", 1, 10, 10, None, 0),
        ),
        team_results=make_rows(
            "tmid playoff o_pts", ("AAA", "F", 9000), *[("BBB", "", 100)] * 2
        ),
        bios=make_rows(
            "bioid firstname", ("opener", "Al"), *[("twin", "Bo")] * 2, ("twin", None)
        ),
        coach_awards=make_rows("coachid year", ("opener", 1990), ("opener", 1995)),
        hall_of_fame=make_rows(
            "hofid category year",
            ("opener", "Player", 2000),
            ("successor", "Coach", 2001),
            ("successor", "Coach", 2002),
        ),
    )
    return jobs.mart_coach_performance(spark, source_dir)


def test_first_coach_gets_team_stats_and_playoff_games_lower_win_pct(coaches):
    first_coach_df = coaches.filter("coach_id = 'opener'")
    assert values(
        first_coach_df, "coach_name total_team_points career_win_pct inducted_to_hof"
    ) == [("Al Doe", 9000, 0.6, False)]
    assert values(first_coach_df, "coach_score") == [2 * 20 + 5 + 10 + 5]


def test_successor_keeps_own_win_loss_record_and_has_one_row_per_induction(coaches):
    successor_df = coaches.filter("coach_id = 'successor'")
    assert values(
        successor_df, "coach_name induction_year total_team_points coach_score"
    ) == [
        ("successor", 2001, None, 50 + 15),
        ("successor", 2002, None, 50 + 15),
    ]


def test_duplicate_seasons_and_bios_cause_join_fan_out(coaches):
    duplicated_coach_df = coaches.filter("coach_id = 'twin'")
    assert values(
        duplicated_coach_df, "coach_name seasons_coached career_wins total_team_points"
    ) == [
        ("Bo Doe", 1, 40, 400),
        ("twin", 1, 20, 200),
    ]


@pytest.fixture(scope="module")
def player_sources(sources):
    awards = [
        "Most Valuable Player",
        "All-NBA Team",
        "Defensive Player of the Year",
        "all-nba",
    ]
    return sources(
        bios=make_rows(
            "bioid firstname",
            ("star", "Al"),
            ("nameless", None),
            ("twin", "Cy"),
            ("twin", "Bo"),
            ("unpicked", "Di"),
            ("inducted", "Ed"),
        ),
        player_awards=make_rows(
            "playerid award", *[("star", name) for name in awards], ("lost", None)
        ),
        all_star_data=make_rows("player_id points", ("nameless", None)),
        hall_of_fame=make_rows("hofid", "inducted", "nameless", "nameless"),
        drafts=make_rows(
            "playerid draftoverall",
            ("star", 1),
            ("nameless", 1),
            ("twin", 2),
            ("unpicked", None),
            ("lost", None),
            (None, 1),
        ),
    )


def test_accolades_exclude_players_without_bio_or_with_only_hof_induction(
    spark, player_sources
):
    accolades_df = jobs.mart_player_accolades(spark, player_sources)
    columns = (
        "player_id total_awards all_nba_selections total_all_star_points hof_category"
    )
    assert values(accolades_df, columns) == [
        ("nameless", 0, 0, 0, "Player"),
        ("star", 4, 1, 0, None),
        ("twin", 0, 0, 0, None),
        ("twin", 0, 0, 0, None),
        ("unpicked", 0, 0, 0, None),
    ]


def test_draft_scores_and_cohorts(spark, player_sources, caplog):
    with caplog.at_level(logging.WARNING):
        picks_df = jobs.mart_draft_performance(spark, player_sources)
    assert values(
        picks_df, "player_id draft_pick_score players_at_pick notable_players_at_pick"
    ) == [
        ("lost", 0, 2, None),
        ("nameless", 50 + 5, 2, "Al Doe"),
        ("star", 20 + 10 + 4 * 3, 2, "Al Doe"),
        *[("twin", 0, 4, "Bo Doe, Bo Doe, Cy Doe")] * 4,
        ("unpicked", 0, 2, None),
    ]
    assert set(
        values(picks_df, "class_size avg_class_score notable_players_in_class")
    ) == {(8, 97 / 8, "Al Doe, Bo Doe, Bo Doe")}
    assert "unique of mart_draft_performance.player_id failed 1 times" in caplog.text


def test_draft_scores_accept_custom_weights(spark, player_sources):
    picks_df = jobs.mart_draft_performance(
        spark, player_sources, weights={"defensive_awards": 7}
    )
    positive_scores_df = picks_df.filter("draft_pick_score > 0")
    assert values(positive_scores_df, "player_id draft_pick_score") == [("star", 7)]


def test_playoff_round_depth_is_normalized_per_year(spark, sources):
    source_dir = sources(
        playoff_results=make_rows(
            "year round tmidwinner tmidloser w l",
            (1951, "DF", "AAA", "BBB", 2, 1),
            (1951, "DT", "AAA", "CCC", 1, 0),
            (1982, "F", "AAA", "LAL", 4, 3),
        ),
        team_results=make_rows(
            "year tmid playoff divid",
            (1982, "AAA", "F", "ED"),
            (1982, "BBB", None, "WD"),
        ),
        coaches=make_rows(
            "year coachid stint", (1982, "opener", 1), (1982, "successor", 2)
        ),
    )
    trends_df = jobs.mart_playoff_trends(spark, source_dir)
    outcome_columns = "deepest_round_normalized total_series_wins won_championship"
    context_columns = "conference_normalized coach_id total_teams_that_year"
    assert values(
        trends_df, f"playoff_year team_id {outcome_columns} {context_columns}"
    ) == [
        (1952, "AAA", 7, 3, False, "Unknown", None, None),
        (1952, "BBB", 7, 1, False, "Unknown", None, None),
        (1952, "CCC", 4, 0, False, "Unknown", None, None),
        (1983, "AAA", 7, 4, True, "EC", "opener", 2),
        (1983, "LAL", 7, 3, False, "WC", None, 2),
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.mart_coach_performance,
        jobs.mart_draft_performance,
        jobs.mart_playoff_trends,
    ],
)
def test_skewed_join_keys_produce_all_row_combinations(spark, sources, job):
    source_dir = sources(
        bios=[{"bioid": "a", "firstname": f"Name {i % 110}"} for i in range(120)],
        hall_of_fame=make_rows("hofid category", *[("a", "Coach")] * 101),
        coaches=make_rows("coachid won", *[("a", 1)] * 150, ("b", 2)),
        team_results=[{"playoff": "F", "won": i % 7, "lost": 1} for i in range(130)],
        playoff_results=make_rows("round", "F"),
        drafts=make_rows("playerid", "a", "b"),
    )
    assert_matches_sql(
        job(spark, source_dir).toArrow(), get_definition_sql(job.__name__), source_dir
    )
