"""Tests for selecting only the models that need a rebuild after their inputs change."""

from unittest.mock import patch

import pytest
from courtbook.marts.coaches import coach_performance
from courtbook.marts.drafts import draft_performance
from courtbook.marts.players import player_accolades
from courtbook.marts.playoffs import playoff_trends
from courtbook.plans.build import build_warehouse
from courtbook.plans.dependencies import INPUTS, MART_INPUTS, get_affected_models
from courtbook.staging.layer import STAGING_VIEWS, Staging
from tests.support.comparison import values

MARTS = {
    "mart_player_accolades": player_accolades,
    "mart_draft_performance": lambda staging: draft_performance(
        staging, player_accolades(staging)
    ),
    "mart_coach_performance": coach_performance,
    "mart_playoff_trends": playoff_trends,
}


@pytest.mark.parametrize("model", [*STAGING_VIEWS, *MART_INPUTS])
def test_model_dependencies_match_inputs_read(spark, empty_dir, model):
    staging = Staging(spark, empty_dir)
    build_model = MARTS.get(model, lambda staging: staging.model(model))
    with patch.object(staging, "raw", wraps=staging.raw) as raw_spy:
        build_model(staging)
    inputs_read = {call.args[0] for call in raw_spy.call_args_list}
    assert {
        name for name in INPUTS if model in get_affected_models([name])
    } == inputs_read
