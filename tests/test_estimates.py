"""Tests that validate models and approximations against exact solutions or held-out data."""

import numpy as np
import pytest

from courtbook.analyses.class_comparisons import (
    draft_class_projection,
    draft_class_shrunk_strength,
)
from courtbook.analyses.coach_impact import coach_effect_model
from courtbook.analyses.draft_picks import approx_score_percentiles
from courtbook.analyses.hall_model import hall_of_fame_model
from courtbook.analyses.league import approx_league_size
from courtbook.sources.warehouse import Warehouse
from tests.support.comparison import run_query, values
from tests.support.ridge import solve_exact_effects
from tests.support.tables import read_rows, make_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return np.sign(scores[labels][:, None] - scores[~labels]).mean() / 2 + 0.5


def test_coach_effects_are_close_to_exact_solution(spark, source_dir):
    observations = run_query(
        source_dir,
        """SELECT coach_id, team_id, season_wins / games - 0.5, games
           FROM (SELECT *, season_wins + season_losses AS games FROM stage_coach_info)
           WHERE season_wins >= 0 AND season_losses >= 0 AND games > 0""",
    )
    coach_rows = coach_effect_model(spark, source_dir).collect()
    effects = {coach.coach_id: coach.coach_effect for coach in coach_rows}
    assert effects == pytest.approx(solve_exact_effects(observations, 250), abs=0.001)
    for coach in coach_rows:
        _, teams, outcomes, games = zip(
            *(row for row in observations if row[0] == coach.coach_id)
        )
        assert (coach.games, coach.teams_coached) == (sum(games), len(set(teams)))
        assert coach.win_share == pytest.approx(
            0.5 + np.average(outcomes, weights=games)
        )


def test_league_sizes_are_close_to_exact_distinct_counts(spark, source_dir):
    teams = run_query(source_dir, "SELECT year, tmid FROM admitted_seasons")
    coaches = run_query(
        source_dir, "SELECT season_year, coach_id FROM stage_coach_info"
    )
    estimates = values(approx_league_size(spark, source_dir))
    assert [season for season, *_ in estimates] == sorted({year for year, _ in teams})
    for season, *approx_counts in estimates:
        exact_counts = [
            len({key for year, key in pairs if season - window_years < year <= season})
            for window_years in (1, 10)
            for pairs in (teams, coaches)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_hof_model_is_calibrated_and_outperforms_all_star_baseline(
    spark, sample_dir, tmp_path
):
    predictions = values(hall_of_fame_model(spark, sample_dir, str(tmp_path)))
    ground_truth = run_query(
        sample_dir,
        """SELECT player_id, inducted_to_hof, all_star_appearances FROM distinct_players
           WHERE total_awards + all_star_appearances > 0""",
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in sorted(ground_truth)]
    _, labels, folds, probabilities = zip(*predictions, strict=True)
    assert set(folds) == set(range(5))
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.01)
    auc = area_under_roc(probabilities, labels)
    assert auc > area_under_roc([row[2] for row in sorted(ground_truth)], labels)
    report_df = Warehouse(spark, str(tmp_path)).table("hall_model_report").read()
    assert dict(values(report_df, "measure value"))["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_label_does_not_leak_into_predictions_for_its_fold(spark, sources):
    players = [f"p{i}" for i in range(30)]
    appearances = [
        player for i, player in enumerate(players) for _ in range(1 + i // 3)
    ]
    tables = {
        "bios": make_rows("bioid", *players),
        "all_star_data": make_rows("player_id", *appearances),
    }
    before, after = (
        values(
            hall_of_fame_model(
                spark, sources(**tables, hall_of_fame=make_rows("hofid", *inductees))
            )
        )
        for inductees in (players[15::2], ["p0", *players[15::2]])
    )
    relabelled_fold = before[0][2]
    for (_, _, fold, prob_before), (*_, prob_after) in zip(before, after, strict=True):
        assert (prob_after == pytest.approx(prob_before, abs=1e-9)) == (
            fold == relabelled_fold
        )


def test_hof_model_predicts_low_base_rate_without_inductees(spark, sources):
    players = [f"p{i}" for i in range(30)]
    source_dir = sources(
        bios=make_rows("bioid", *players),
        all_star_data=make_rows("player_id", *players),
    )
    probabilities = values(hall_of_fame_model(spark, source_dir), "hof_probability")
    assert (
        len(probabilities) == 30 and 0 < min(probabilities) <= max(probabilities) < 0.1
    )


def test_class_projections_predict_held_out_seasons(spark, sample_dir, sources):
    year_columns = {
        "drafts": "draftyear",
        "player_awards": "year",
        "all_star_data": "season_id",
    }
    full_tables = {table: read_rows(sample_dir, table) for table in year_columns}
    train_tables = {
        table: [row for row in full_tables[table] if (row[year_column] or 0) <= 1990]
        for table, year_column in year_columns.items()
    }
    eval_tables = full_tables | {"drafts": train_tables["drafts"]}
    active_class_filter = "draft_year > 1980"
    forecast_df = draft_class_projection(spark, sources(**train_tables)).filter(
        active_class_filter
    )
    observed_df = draft_class_projection(spark, sources(**eval_tables)).filter(
        active_class_filter
    )
    cutoff_score, projected_gain = np.sum(
        values(forecast_df, "score_so_far score_to_come"), axis=0
    )
    assert projected_gain == pytest.approx(
        sum(values(observed_df, "score_so_far")) - cutoff_score, rel=0.25
    )


@pytest.mark.parametrize(
    "job",
    [
        approx_league_size,
        approx_score_percentiles,
        coach_effect_model,
        draft_class_shrunk_strength,
        hall_of_fame_model,
    ],
)
def test_empty_tables_produce_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
