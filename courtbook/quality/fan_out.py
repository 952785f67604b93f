"""Pre-build audit that finds keys causing join fan-out in the marts, and reports the causes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.codes import COACH
from courtbook.functions.text import full_name
from courtbook.marts.playoffs import (
    RUN_KEY,
    get_opening_coaches,
    aggregate_playoff_runs,
    get_playoff_seasons,
)
from courtbook.operators.joins import filter_duplicate_keys
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging


def audit_mart_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """List players, coaches and playoff runs that fan out in a mart due to duplicate source keys.

    ``mart_rows`` is computed from per-key counts without building a mart, so keys that would cause
    a row explosion are found cheaply. ``causes`` describes the duplicates.
    """
    staging = Staging(spark, source_dir)
    duplicates_by_id = filter_duplicate_keys(staging.bios, ["bio_id"]).groupBy(
        F.col("bio_id").alias("key_id")
    )
    bio_counts_df = materialize(
        duplicates_by_id.agg(
            F.count("*").alias("biographies"),
            F.count_distinct(F.coalesce(full_name(), "bio_id")).alias("names"),
        )
    )
    findings_df = union_all(
        [
            _player_fan_out(staging, bio_counts_df),
            _coach_fan_out(staging, bio_counts_df),
            _playoff_run_fan_out(staging),
        ]
    )
    return findings_df.filter(F.col("mart_rows") > 1).select(
        "mart", "key_id", "playoff_year", "mart_rows", "causes"
    )


def _player_fan_out(staging: Staging, bio_counts_df: DataFrame) -> DataFrame:
    drafted_df = staging.draft_entries.select("player_id", F.lit(True).alias("drafted"))
    accolade_dfs = [
        df.select("player_id") for df in (staging.player_awards, staging.allstars)
    ]
    by_player = union_all([drafted_df, *accolade_dfs]).groupBy(
        F.col("player_id").alias("key_id")
    )
    players_df = by_player.agg(F.bool_or("drafted").alias("drafted")).join(
        bio_counts_df, "key_id"
    )
    bio_count = F.col("biographies")
    rows_per_mart = F.create_map(
        F.lit("mart_player_accolades"),
        bio_count,
        F.lit("mart_draft_performance"),
        F.when(F.col("drafted"), bio_count * bio_count),
    )
    return players_df.select(
        "key_id",
        F.explode(rows_per_mart).alias("mart", "mart_rows"),
        _fan_out_causes("biographies"),
    )


def _coach_fan_out(staging: Staging, bio_counts_df: DataFrame) -> DataFrame:
    inductions_df = staging.hall_of_fame.filter(F.col("category") == COACH)
    induction_counts_df = (
        inductions_df.groupBy("hof_id").count().toDF("key_id", "inductions")
    )
    coaches_df = staging.coach_info.select(F.col("coach_id").alias("key_id")).distinct()
    counts_df = coaches_df.join(bio_counts_df, "key_id", "left").join(
        induction_counts_df, "key_id", "left"
    )
    return counts_df.select(
        "key_id", *_fan_out_columns("mart_coach_performance", "names", "inductions")
    )


def _playoff_run_fan_out(staging: Staging) -> DataFrame:
    join_inputs = {
        "season_rows": get_playoff_seasons(staging.regular_season),
        "opening_coaches": get_opening_coaches(staging.coach_info),
    }
    runs_df = aggregate_playoff_runs(staging.playoffs)
    for name, df in join_inputs.items():
        runs_df = runs_df.join(
            df.groupBy(*RUN_KEY).agg(F.count("*").alias(name)), [*RUN_KEY], "left"
        )
    fan_out_cols = _fan_out_columns("mart_playoff_trends", *join_inputs)
    return runs_df.select(
        F.col("team_id").alias("key_id"), "playoff_year", *fan_out_cols
    )


def _fan_out_columns(
    mart: str, first_count_col: str, second_count_col: str
) -> list[Column]:
    row_count = F.coalesce(first_count_col, F.lit(1)) * F.coalesce(
        second_count_col, F.lit(1)
    )
    return [
        F.lit(mart).alias("mart"),
        row_count.alias("mart_rows"),
        _fan_out_causes(first_count_col, second_count_col),
    ]


def _fan_out_causes(*count_cols: str) -> Column:
    causes = [
        F.when(F.col(name) > 1, F.format_string(f"%d {name.replace('_', ' ')}", name))
        for name in count_cols
    ]
    return F.concat_ws(", ", *causes).alias("causes")
