"""Model dependency graph, used to find the models that are stale after an input changes."""

from collections.abc import Iterable

from courtbook.sources.schemas import CORRECTION_SCHEMAS, SOURCE_SCHEMAS
from courtbook.staging.layer import STAGING_VIEWS

INPUTS = (*SOURCE_SCHEMAS, *CORRECTION_SCHEMAS)

MART_INPUTS = {
    "mart_player_accolades": (
        "stage_bios",
        "stage_player_awards",
        "stage_allstars",
        "stage_drafts",
        "stage_hall_of_fame",
    ),
    "mart_draft_performance": ("stage_drafts", "mart_player_accolades"),
    "mart_coach_performance": (
        "stage_coach_info",
        "stage_regular_season",
        "stage_coach_awards",
        "stage_bios",
        "stage_hall_of_fame",
    ),
    "mart_playoff_trends": (
        "stage_playoffs",
        "stage_regular_season",
        "stage_coach_info",
    ),
}

# Models are in topological order. Each lookup table shares the name of its correction list.
_MODEL_INPUTS = {
    **{view: (table,) for view, table in STAGING_VIEWS.items()},
    "stage_allstars": ("all_star_data", *CORRECTION_SCHEMAS),
    **MART_INPUTS,
}


def get_affected_models(changed_inputs: Iterable[str]) -> set[str]:
    """Return ``changed_inputs`` and all models downstream of them."""
    affected = set(changed_inputs)
    if unknown := sorted(affected.difference(INPUTS)):
        raise ValueError(
            f"Not an input: {', '.join(unknown)}. Choose from {', '.join(INPUTS)}"
        )
    for model, inputs in _MODEL_INPUTS.items():
        if affected.intersection(inputs):
            affected.add(model)
    return affected
