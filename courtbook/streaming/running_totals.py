"""Streaming aggregations for award counts, draft entries and playoff runs.

These reuse the batch models' aggregations, so results match a full rebuild regardless of the order
in which records arrive. State is one small row per key, and only changed keys are written.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.marts.players import award_aggs
from courtbook.marts.playoffs import (
    RUN_KEY,
    aggregate_playoff_runs,
    with_normalized_depth,
)
from courtbook.sources.tables import stream_table
from courtbook.sources.warehouse import Warehouse
from courtbook.staging import models
from courtbook.streaming.runner import FILES_PER_BATCH, run_stream

_ENTRY_COLUMNS = (
    "draft_round",
    "draft_pick",
    "draft_overall_pick",
    "team_id",
    "first_name",
    "drafted_from",
)
_MAX_ROUND_COLUMN = "max_round_order_that_year"


def stream_award_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Upsert each player's award counts into ``award_counts`` as awards arrive."""
    awards_df = models.player_awards(
        stream_table(spark, source_dir, "player_awards", files_per_batch)
    )
    counts_df = awards_df.groupBy("player_id").agg(*award_aggs())
    warehouse = Warehouse(spark, warehouse_dir)
    upsert = warehouse.table("award_counts").merge
    return run_stream(counts_df, warehouse, "award_counts", upsert, poll_every)


def stream_draft_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Upsert each player's top-ranked draft entry into ``draft_entries`` as entries arrive."""
    entries_df = models.draft_entries(
        stream_table(spark, source_dir, "drafts", files_per_batch)
    )
    deduplicated_df = models.deduplicate_draft_entries(
        entries_df.filter(F.isnotnull("player_id")), _ENTRY_COLUMNS
    )
    warehouse = Warehouse(spark, warehouse_dir)
    upsert = warehouse.table("draft_entries").merge
    return run_stream(deduplicated_df, warehouse, "draft_entries", upsert, poll_every)


def stream_playoff_runs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Upsert runs into ``playoff_runs``, renormalising a year when its maximum round increases."""
    series_df = models.playoffs(
        stream_table(spark, source_dir, "playoff_results", files_per_batch)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    upsert = partial(_upsert_runs, warehouse)
    return run_stream(
        aggregate_playoff_runs(series_df), warehouse, "playoff_runs", upsert, poll_every
    ).select(
        *RUN_KEY,
        "series_won",
        "total_series_wins",
        "total_series_losses",
        "deepest_round_order",
        "deepest_round_normalized",
        "reached_finals",
        "won_championship",
    )


def _upsert_runs(warehouse: Warehouse, changed: DataFrame, label: str) -> None:
    """Upsert the changed runs, and renormalise all runs in years whose maximum round increased.

    Each year's maximum round is kept in the small table ``playoff_depths``, so stored runs are read
    only when it increases. That table is written last, so a replayed batch detects the same years.
    """
    runs_table = warehouse.table("playoff_runs")
    depths_table = warehouse.table("playoff_depths")
    batch_depths_df = changed.select(
        "playoff_year", F.col("deepest_round_order").alias(_MAX_ROUND_COLUMN)
    )
    stored_depths_df = (
        depths_table.read() if depths_table.exists() else batch_depths_df.limit(0)
    )
    depths_df = (
        batch_depths_df.union(stored_depths_df)
        .groupBy("playoff_year")
        .agg(F.max(_MAX_ROUND_COLUMN).alias(_MAX_ROUND_COLUMN))
    )
    stale_years_df = stored_depths_df.subtract(depths_df)
    if not stale_years_df.isEmpty():
        stale_runs_df = runs_table.read().join(
            F.broadcast(stale_years_df), "playoff_year", "semi"
        )
        unmatched_runs_df = stale_runs_df.join(changed, [*RUN_KEY], "anti")
        changed = unmatched_runs_df.select(*changed.columns).union(changed)
    runs_table.merge(with_normalized_depth(changed, depths_df), label)
    depths_table.replace(depths_df, label)
