"""Tests for reports that read from materialized warehouse marts."""

import inspect
from functools import partial

import pyarrow.compute as pc
import pytest

from courtbook.analyses.draft_picks import approx_score_percentiles, pick_value_curve
from courtbook.analyses.hall_of_fame import hall_of_fame_profile
from courtbook.marts.jobs import (
    mart_coach_performance,
    mart_draft_performance,
    mart_playoff_trends,
)
from courtbook.marts.subjects import Subjects, sharing_roll_ups
from courtbook.plans.catalog import JOBS
from courtbook.plans.reports import (
    MART_REPORTS,
    refresh_reports,
    serve_reports_from_marts,
)
from courtbook.runtime.session import run_concurrently
from courtbook.sources.warehouse import Warehouse
from tests.support.comparison import values
from tests.support.tables import read_rows, make_rows

REPORTS = [
    name
    for name, job in JOBS.items()
    if ".analyses." in job.__module__
    and "warehouse_dir" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def warehouse_dir(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    jobs = (mart_draft_performance, mart_coach_performance, mart_playoff_trends)
    run_concurrently(spark, [partial(job, spark, odd_dir, output_dir) for job in jobs])
    return output_dir


@pytest.mark.parametrize("report", [approx_score_percentiles, hall_of_fame_profile])
def test_report_scans_only_marts(spark, odd_dir, warehouse_dir, report):
    report_df = report(spark, odd_dir, warehouse_dir=warehouse_dir)
    assert all(f"{warehouse_dir}/mart_" in path for path in report_df.inputFiles())
    assert values(report_df) == values(report(spark, odd_dir))


def test_shared_rollups_split_out_single_row_groups(
    spark, odd_dir, warehouse_dir, capsys
):
    def build_rollups():
        reader = Subjects(spark, odd_dir, warehouse_dir)
        return reader.players(), reader.drafted_players("team_id")

    with sharing_roll_ups(Warehouse(spark, warehouse_dir)):
        shared_rollups = build_rollups()
    for split_df, grouped_df in zip(shared_rollups, build_rollups(), strict=True):
        assert split_df.dtypes == grouped_df.dtypes and values(split_df) == values(
            grouped_df
        )
        split_df.explain()
        assert "LeftAnti" in capsys.readouterr().out


def test_report_uses_scores_stored_in_mart(spark, sources, tmp_path):
    player_rows = make_rows("playerid", "a")
    source_dir = sources(
        bios=make_rows("bioid", "a"), drafts=player_rows, player_awards=player_rows
    )
    mart_draft_performance(
        spark, source_dir, str(tmp_path), weights={"total_awards": 11}
    )
    curve_df = pick_value_curve(spark, source_dir, warehouse_dir=str(tmp_path))
    assert values(curve_df, "total_score") == [11]


def test_refresh_stores_all_reports_with_control_totals(
    spark, odd_dir, sources, warehouse_dir
):
    drafts_only_dir = sources(drafts=read_rows(odd_dir, "drafts"))
    totals = refresh_reports(spark, drafts_only_dir, warehouse_dir).collect()
    warehouse = Warehouse(spark, warehouse_dir)
    reports = {
        job.__name__: warehouse.table(job.__name__).read().toArrow()
        for job in MART_REPORTS
    }
    columns = [
        (name, column)
        for name, table in reports.items()
        for column in table.column_names
    ]
    assert sorted(row[:2] for row in totals) == sorted(columns)
    for report, name, row_count, null_count, total in totals:
        column = reports[report][name]
        assert (row_count, null_count) == (len(column), column.null_count)
        is_numeric = str(column.type).startswith(("int", "double", "decimal"))
        is_estimate = name in ("fold", "hof_probability", "p50", "p90", "p99")
        expected = pc.sum(column).as_py() if is_numeric and not is_estimate else None
        assert total == (
            None if expected is None else pytest.approx(float(expected))
        ), name
    assert warehouse.table("mart_draft_performance").version() == 1


def test_served_reports_use_mart_weights_consistently(spark, sources, tmp_path):
    source_dir = sources(
        bios=make_rows("bioid", "a"),
        drafts=make_rows("playerid", "a", None),
        coaches=make_rows("coachid", "a"),
        hall_of_fame=make_rows("hofid category", ("a", "Player"), ("a", "Coach")),
    )
    totals_df = serve_reports_from_marts(spark, source_dir, str(tmp_path))
    totals = {row[:2]: row[2:] for row in totals_df.collect()}
    assert totals["pick_value_curve", "total_score"] == (1, 0, 100)
    assert totals["pick_expected_value", "expected_score"] == (1, 0, 50)
    assert totals["draft_score_reweighted", "new_score"] == (1, 0, 50)
    assert totals["coach_leaderboard", "coach_score"] == (1, 0, 100)
    assert totals["coach_leaderboard", "hall_points"] == (1, 0, 100)
    assert totals["coach_leaderboard", "career_win_pct"] == (1, 1, None)
    assert totals["conference_balance", "champions"] == (0, 0, None)
    assert len(list(tmp_path.glob("mart_*/version=*"))) == 4


def test_refresh_raises_when_marts_are_missing(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="mart_playoff_trends"):
        refresh_reports(spark, odd_dir, str(tmp_path))
