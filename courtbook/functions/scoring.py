"""Award classification patterns and career score weights."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.numbers import zero_if_null

Weights = Mapping[str, float]

# Case-sensitive LIKE pattern for each award count column. An award label may match several.
AWARD_PATTERNS = {
    "mvp_awards": "Most Valuable Player",
    "finals_mvp_awards": "Finals MVP",
    "all_nba_selections": "%All-NBA%",
    "defensive_awards": "%Defensive%",
    "rookie_of_year": "Rookie of the Year",
    "all_rookie_selections": "%All-Rookie%",
    "sixth_man_awards": "Sixth Man of the Year",
}

# Points per accolade in a player's career score. Every award also counts in total_awards.
PLAYER_WEIGHTS = {
    "inducted_to_hof": 50,
    "mvp_awards": 20,
    "finals_mvp_awards": 15,
    "all_nba_selections": 10,
    "all_star_appearances": 5,
    "all_rookie_selections": 3,
    "sixth_man_awards": 3,
    "total_awards": 3,
}

# Points per achievement in a coach's career score, and bonuses by win percentage threshold.
COACH_WEIGHTS = {
    "inducted_to_hof": 50,
    "coach_of_year_awards": 20,
    "finals_appearances": 10,
    "playoff_appearances": 5,
}
WIN_PCT_BONUSES = {0.6: 15, 0.5: 5}

ON_COURT_WEIGHTS = {
    accolade: points
    for accolade, points in PLAYER_WEIGHTS.items()
    if accolade != "inducted_to_hof"
}


def weighted_score(weights: Weights) -> Column:
    """Return the weighted sum of the named columns. Booleans count as 0 or 1, and nulls as 0."""
    terms = [
        zero_if_null(F.col(name).cast("long")) * weight
        for name, weight in weights.items()
    ]
    return sum(terms, F.lit(0))


def with_weights_metadata(
    mart: DataFrame, score_col: str, weights: Weights
) -> DataFrame:
    """Store the weights in the metadata of ``score_col`` so they are persisted with the data."""
    return mart.withMetadata(score_col, {"weights": json.dumps(dict(weights))})


def get_weights_from_metadata(
    mart: DataFrame, score_col: str, default: Weights
) -> Weights:
    weights_json = mart.schema[score_col].metadata.get("weights")
    return json.loads(weights_json) if weights_json else default


def tiered_bonus(value: Column, bonuses: Mapping[float, int]) -> Column:
    """Return the bonus for the highest threshold that ``value`` strictly exceeds, or 0 if none."""
    tiers = [
        F.when(value > cutoff, bonuses[cutoff])
        for cutoff in sorted(bonuses, reverse=True)
    ]
    return F.coalesce(*tiers, F.lit(0)).cast("long")
