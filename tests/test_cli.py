"""Tests for the command-line interface."""

import pytest

from courtbook.cli import main
from courtbook.plans.catalog import JOBS
from tests.support.comparison import values
from tests.support.tables import make_rows


def get_help_text(capsys, *args):
    with pytest.raises(SystemExit, match="0"):
        main([*args, "--help"])
    return capsys.readouterr().out


def test_help_lists_and_describes_every_job(capsys):
    main_help = get_help_text(capsys)
    for name, job in JOBS.items():
        assert name in main_help
        assert job.__doc__.splitlines()[0] in get_help_text(capsys, name)


def test_job_accepts_parameters_as_options_and_writes_result(spark, sources, tmp_path):
    source_dir = sources(
        drafts=make_rows("playerid", "a"),
        bios=make_rows("bioid", "a"),
        all_star_data=make_rows("player_id", "a"),
    )
    options = [
        "--weights",
        '{"all_star_appearances": 1.5}',
        "--output-dir",
        f"{tmp_path}/result",
    ]
    main(["draft_score_reweighted", "--source-dir", source_dir, *options])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert values(result_df, "player_id draft_pick_score new_score") == [("a", 5, 1.5)]


@pytest.mark.usefixtures("spark")
def test_prints_result_when_output_dir_is_omitted(sources, capsys):
    main(
        [
            "stage_coach_awards",
            "--source-dir",
            sources(coach_awards=make_rows("coachid", "winner")),
        ]
    )
    assert "winner" in capsys.readouterr().out
