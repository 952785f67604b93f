"""Score once, and serve every report from the stored marts, so that all of them agree."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from courtbook.analyses import (
    coach_careers,
    draft_classes,
    draft_picks,
    hall_model,
    hall_of_fame,
    playoff_balance,
)
from courtbook.functions.scoring import COACH_WEIGHTS, PLAYER_WEIGHTS, Weights
from courtbook.marts.subjects import sharing_roll_ups
from courtbook.operators.profiles import profile_columns
from courtbook.operators.reshape import union_all
from courtbook.plans.build import build_marts
from courtbook.plans.dependencies import MART_INPUTS
from courtbook.runtime.session import run_concurrently
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import Staging

# The model takes longest, so it starts first.
MART_REPORTS = (
    hall_model.hall_of_fame_model,
    draft_picks.pick_value_curve,
    draft_picks.pick_expected_value,
    draft_picks.pick_value_fit,
    draft_picks.draft_value_and_bust_boards,
    draft_picks.team_draft_record,
    draft_picks.approx_score_percentiles,
    draft_classes.draft_class_strength,
    draft_classes.draft_value_by_origin,
    draft_classes.draft_score_reweighted,
    hall_of_fame.hall_of_fame_profile,
    hall_of_fame.hall_rate_by_allstar_count,
    hall_of_fame.hall_of_fame_snubs,
    coach_careers.coach_leaderboard,
    coach_careers.coach_results_by_playing_career,
    playoff_balance.conference_balance,
    playoff_balance.playoff_depth_profile,
)

# The usual weights, but with induction counting double.
HALL_HEAVY_PLAYER_WEIGHTS = {**PLAYER_WEIGHTS, "inducted_to_hof": 100}
HALL_HEAVY_COACH_WEIGHTS = {**COACH_WEIGHTS, "inducted_to_hof": 100}

# Estimates and arbitrary numberings, whose sums would reconcile with nothing.
_NON_ADDITIVE_COLUMNS = ("fold", "hof_probability", "p50", "p90", "p99")


def serve_reports_from_marts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    player_weights: Weights = HALL_HEAVY_PLAYER_WEIGHTS,
    coach_weights: Weights = HALL_HEAVY_COACH_WEIGHTS,
) -> DataFrame:
    """Build the four marts once under other weights, and store every report on them.

    By default induction counts double. Returns the control totals of ``refresh_reports``.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def store(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return warehouse.table(name).replace(build())

    build_marts(Staging(spark, source_dir), store, player_weights, coach_weights)
    return refresh_reports(spark, source_dir, warehouse.folder)


def refresh_reports(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Replace the table of every mart report from the stored marts, without rebuilding those.

    Of the raw tables only ``drafts`` is read, for the picks who never played. Returns the control
    totals of the stored reports: rows, nulls and, for numbers, the sum of each column.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.require(MART_INPUTS)

    def serve(report: Callable[..., DataFrame]) -> DataFrame:
        rows = report(spark, source_dir, warehouse_dir=warehouse_dir)
        return _control_totals(
            report.__name__, warehouse.table(report.__name__).replace(rows)
        )

    with sharing_roll_ups(warehouse):
        return union_all(
            run_concurrently(spark, [partial(serve, report) for report in MART_REPORTS])
        )


def _control_totals(report: str, rows: DataFrame) -> DataFrame:
    kinds = {
        f"`{field.name}`": field.dataType
        for field in rows.drop(*_NON_ADDITIVE_COLUMNS).schema
    }

    def total(column: str, is_text: bool) -> str:
        if isinstance(kinds.get(column), IntegralType):
            return f"double(sum(cast({column} AS decimal(20, 0))))"
        is_number = isinstance(kinds.get(column), FractionalType)
        return f"double(sum({column}))" if is_number else "double(NULL)"

    return profile_columns(rows, total=total).select(F.lit(report).alias("report"), "*")
