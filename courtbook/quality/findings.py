"""Diagnostic reports listing the keys and codes that cause data test failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.codes import COACH, OPENING_STINT
from courtbook.operators.joins import filter_duplicate_keys
from courtbook.operators.profiles import profile_columns
from courtbook.operators.reshape import union_all
from courtbook.quality.checks import AcceptedValues, NotNull, Relationship
from courtbook.quality.suite import DECLARED_CHECKS
from courtbook.staging.admission import filter_admitted_rows
from courtbook.staging.layer import STAGING_VIEWS, Staging

# SQL expression for a row's season, for each model whose findings include a season range.
_SEASON_COLUMNS = {
    "stage_allstars": "season_year",
    "stage_coach_info": "season_year",
    "stage_player_awards": "award_year",
    "stage_playoffs": "playoff_year - 1",
    "stage_regular_season": "season_year",
}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in every column of every staging model, in one scan per model.

    ``is_tested`` marks the columns with a declared not-null test. The other columns without nulls
    are candidates for one.
    """
    staging = Staging(spark, source_dir)

    def count_nulls(model: str) -> DataFrame:
        df = staging.model(model)
        tested_cols = [
            name for name in df.columns if NotNull(model, name) in DECLARED_CHECKS
        ]
        return profile_columns(df).select(
            F.lit(model).alias("model"),
            "*",
            F.col("column_name").isin(tested_cols).alias("is_tested"),
        )

    return union_all(map(count_nulls, STAGING_VIEWS))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the duplicate source keys that cause join fan-out in the marts.

    ``distinct_rows`` is 1 for exact duplicates, and higher when the rows conflict.
    """
    staging = Staging(spark, source_dir)

    def find_duplicates(
        table: str, key_cols: list[str], condition: Column
    ) -> DataFrame:
        duplicates_df = filter_duplicate_keys(
            filter_admitted_rows(staging.raw(table), table).filter(condition), key_cols
        )
        row_counts_df = duplicates_df.groupBy(*duplicates_df.columns).count()
        key_counts_df = row_counts_df.groupBy(
            F.lit(table).alias("source_table"), *key_cols
        ).agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        return key_counts_df.withColumnsRenamed(
            {key_cols[0]: "key_id", "year": "season_year"}
        )

    findings = [
        find_duplicates("team_results", ["tmid", "year"], F.lit(True)),
        find_duplicates("coaches", ["tmid", "year"], F.col("stint") == OPENING_STINT),
        find_duplicates("bios", ["bioid"], F.lit(True)),
        find_duplicates("hall_of_fame", ["hofid"], F.col("category") == COACH),
    ]
    return union_all(findings)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List invalid conference and round codes, with their row counts and season ranges.

    Matching is exact, so padded, lower-case and empty codes are reported. Nulls are ignored.
    """
    staging = Staging(spark, source_dir)
    violation_dfs = [
        staging.model(check.model)
        .filter(check.is_violated())
        .groupBy(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("bad_value"),
        )
        .agg(*_occurrence_aggregates(check.model))
        for check in DECLARED_CHECKS
        if isinstance(check, AcceptedValues) and check.model in _SEASON_COLUMNS
    ]
    return union_all(violation_dfs)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphaned team codes and player IDs, with their row counts and season ranges.

    A coach's team must have a season row. Award winners and all-stars (after ID correction) must
    have a biography.
    """
    staging = Staging(spark, source_dir)

    def find_orphans(check: Relationship) -> DataFrame:
        children_by_key = staging.model(check.model).groupBy(
            F.col(check.column).alias("orphan_key")
        )
        parent_keys_df = (
            staging.model(check.parent_model).select(check.parent_column).distinct()
        )
        orphans_df = children_by_key.agg(*_occurrence_aggregates(check.model)).join(
            parent_keys_df.toDF("orphan_key"), "orphan_key", "anti"
        )
        return orphans_df.select(F.lit(check.model).alias("model"), "*")

    return union_all(
        find_orphans(check)
        for check in DECLARED_CHECKS
        if isinstance(check, Relationship)
    )


def _occurrence_aggregates(model: str) -> list[Column]:
    season = F.expr(_SEASON_COLUMNS[model])
    return [
        F.count("*").alias("row_count"),
        F.min(season).alias("first_season"),
        F.max(season).alias("last_season"),
    ]
