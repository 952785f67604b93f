"""Deduplicated players, coaches and playoff runs for use in reports."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.scoring import (
    COACH_WEIGHTS,
    Weights,
    get_weights_from_metadata,
)
from courtbook.functions.text import full_name
from courtbook.marts import coaches, drafts, players, playoffs
from courtbook.operators.joins import bloom_semi_join, bloom_anti_join
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import materialize
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import Staging

logger = logging.getLogger(__name__)

# Player ids with multiple mart rows, keyed by warehouse folder. Scoped to ``sharing_roll_ups``.
_DUPLICATE_PLAYERS_CACHE: dict[str, DataFrame] = {}


@contextmanager
def sharing_roll_ups(warehouse: Warehouse) -> Iterator[None]:
    """Cache the ids of players with multiple mart rows, so reports deduplicate only those rows.

    The marts must not be rebuilt inside the block.
    """
    marts = map(warehouse.table, ("mart_player_accolades", "mart_draft_performance"))
    row_counts = union_all(mart.read().groupBy("player_id").count() for mart in marts)
    _DUPLICATE_PLAYERS_CACHE[warehouse.folder] = materialize(
        row_counts.filter(F.col("count") > 1)
    )
    try:
        yield
    finally:
        _DUPLICATE_PLAYERS_CACHE.pop(warehouse.folder, None)


class Subjects:
    """Read from the marts in ``warehouse_dir``, keeping their stored scores.

    Falls back to aggregating the raw tables if no warehouse is given or a mart is missing.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
    ):
        self.staged = Staging(spark, source_dir)
        self._warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
        self._repeated = _DUPLICATE_PLAYERS_CACHE.get(warehouse_dir)

    def drafted_players(self, *entry_columns: str) -> DataFrame:
        if marts := self._stored("mart_draft_performance", "mart_player_accolades"):
            return drafts.get_drafted_players_from_mart(
                *marts, *entry_columns, repeated=self._repeated
            )
        return drafts.drafted_players(self.staged, *entry_columns)

    def players(self) -> DataFrame:
        if marts := self._stored("mart_player_accolades"):
            return _deduplicate_players(*marts, self._repeated)
        return players.get_distinct_players(self.staged)

    def decorated_players(self) -> DataFrame:
        if marts := self._stored("mart_player_accolades"):
            return _deduplicate_players(*marts, self._repeated).filter(
                players.has_accolades()
            )
        return players.decorated_players(self.staged)

    def coaches(self, weights: Weights = COACH_WEIGHTS) -> DataFrame:
        if marts := self._stored("mart_coach_performance"):
            return coaches.deduplicate_coaches(*marts)
        return coaches.get_distinct_coaches(self.staged, weights)

    def coach_weights(self, default: Weights = COACH_WEIGHTS) -> Weights:
        """Return the weights used to compute the scores in ``coaches(default)``."""
        if marts := self._stored("mart_coach_performance"):
            return get_weights_from_metadata(*marts, "coach_score", default)
        return default

    def conference_runs(self) -> DataFrame:
        """Return one row per playoff run and distinct conference in its season rows."""
        if marts := self._stored("mart_playoff_trends"):
            return (
                marts[0]
                .select(*playoffs.RUN_OUTCOME_COLUMNS, "conference_normalized")
                .distinct()
            )
        return playoffs.conference_runs(self.staged)

    def rated_runs(self) -> DataFrame:
        """Return one row per playoff run with strength metrics averaged over its season rows."""
        if marts := self._stored("mart_playoff_trends"):
            return (
                marts[0]
                .groupBy(*playoffs.RUN_OUTCOME_COLUMNS)
                .agg(*playoffs.season_strength_aggs())
            )
        return playoffs.rated_runs(self.staged)

    def _stored(self, *mart_names: str) -> list[DataFrame]:
        """Read the named marts, or return an empty list if any of them is unavailable."""
        if self._warehouse is None:
            return []
        tables = [self._warehouse.table(name) for name in mart_names]
        if not all(table.exists() for table in tables):
            logger.warning(
                "%s is not built yet, so the raw tables are read",
                " or ".join(mart_names),
            )
            return []
        return [table.read() for table in tables]


def _deduplicate_players(
    accolades: DataFrame, duplicate_ids: DataFrame | None
) -> DataFrame:
    """Return one row per player. A player's input rows differ only in their biography columns."""
    career_columns = accolades.drop(*players.BIOGRAPHY_COLUMNS).columns
    to_deduplicate = (
        accolades
        if duplicate_ids is None
        else bloom_semi_join(accolades, duplicate_ids, "player_id")
    )
    deduplicated = to_deduplicate.groupBy(*career_columns).agg(
        F.min(full_name()).alias("player_name")
    )
    if duplicate_ids is None:
        return deduplicated
    return deduplicated.union(
        bloom_anti_join(accolades, duplicate_ids, "player_id").select(
            *career_columns, full_name()
        )
    )
