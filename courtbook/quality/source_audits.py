"""Data quality audits of the raw tables and the rows dropped during staging."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.codes import COACH, COVERED_LEAGUE, PLAYER
from courtbook.functions.numbers import zero_if_null
from courtbook.operators.joins import filter_duplicate_keys
from courtbook.operators.profiles import profile_columns
from courtbook.operators.reshape import union_all
from courtbook.sources.schemas import SOURCE_SCHEMAS
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.admission import filter_admitted_rows, rejection_reason
from courtbook.staging.layer import Staging
from courtbook.staging.models import is_dispersal, find_superseded_entries


def audit_dropped_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each source table's rows by outcome: 'kept' or the reason they were dropped.

    Dropped rows are written to ``quarantine_dropped_rows`` with their outcome. Each is serialized
    as JSON and can be parsed with ``from_json`` using the table's declared schema.
    """
    staging = Staging(spark, source_dir)
    raw_dfs = {table: staging.raw(table) for table in SOURCE_SCHEMAS}
    rejected_dfs = [
        _get_excluded_records(df, table, rejection_reason(table))
        for table, df in raw_dfs.items()
    ]
    superseded_df = _get_excluded_records(
        find_superseded_entries(raw_dfs["drafts"]), "drafts", F.lit("superseded")
    )
    quarantine = Warehouse(spark, warehouse_dir).table("quarantine_dropped_rows")
    dropped_df = quarantine.replace(union_all([*rejected_dfs, superseded_df]))

    staged_dfs = {
        table: filter_admitted_rows(df, table) for table, df in raw_dfs.items()
    }
    retained_dfs = [
        df.select(F.lit(table).alias("source_table"), F.lit("kept").alias("outcome"))
        for table, df in {**staged_dfs, "drafts": staging.drafts}.items()
    ]
    by_outcome = union_all([dropped_df, *retained_dfs]).groupBy(
        "source_table", "outcome"
    )
    return by_outcome.agg(F.count("*").alias("row_count"))


def audit_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls and blanks by year in each team and draft column, to find coverage gaps.

    A blank is a zero or an empty string. A column is ``unusable`` in a year where all of its values
    are null or blank.
    """
    staging = Staging(spark, source_dir)
    return union_all(
        _profile_coverage(staging.raw(table), table, year_col)
        for table, year_col in (("team_results", "year"), ("drafts", "draftyear"))
    )


def audit_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the all-star, team and opponent box scores that fail consistency rules, per season.

    A rule is skipped for rows that are missing the stats it requires.
    """
    staging = Staging(spark, source_dir)
    box_scores = {
        "all_star": (staging.allstars_as_filed, ""),
        "team": (staging.regular_season, "team_"),
        "opponent": (staging.regular_season, "opponent_"),
    }
    results_df = union_all(
        df.select(
            F.lit(kind).alias("box_score"), "season_year", *_box_score_rules(prefix)
        )
        for kind, (df, prefix) in box_scores.items()
    )
    passed = F.col("holds")
    return (
        results_df.unpivot(["box_score", "season_year"], None, "rule", "holds")
        .filter(passed.isNotNull())
        .groupBy("box_score", "season_year", "rule")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(~passed).alias("failing_rows"),
        )
    )


def audit_repeated_draft_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """List players with multiple draft entries: re-drafted, dispersed or listed twice in a year.

    ``kind`` is 'redraft' if their regular entries span multiple years, else 'dispersal' if any is
    from a dispersal draft, else 'same_year'.
    """
    entries_df = Staging(spark, source_dir).draft_entries.filter(
        F.col("player_id").isNotNull()
    )
    regular_year = F.when(~is_dispersal(), F.col("draft_year"))
    kind = (
        F.when(F.max(regular_year) > F.min(regular_year), "redraft")
        .when(F.bool_or(is_dispersal()), "dispersal")
        .otherwise("same_year")
    )
    duplicates_by_player = filter_duplicate_keys(entries_df, ["player_id"]).groupBy(
        "player_id"
    )
    return duplicates_by_player.agg(
        F.count("*").alias("entries"),
        F.count_distinct("draft_year").alias("distinct_years"),
        F.count_distinct("team_id").alias("distinct_teams"),
        F.count_if(is_dispersal()).alias("dispersal_entries"),
        F.min("draft_year").alias("first_year"),
        F.max("draft_year").alias("last_year"),
        kind.alias("kind"),
    )


def audit_hall_double_inductions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List Hall of Fame members inducted more than once, as player and coach or in one role."""
    player_count = F.count_if(F.col("category") == PLAYER)
    coach_count = F.count_if(F.col("category") == COACH)
    inductions_df = Staging(spark, source_dir).hall_of_fame
    inductees_df = inductions_df.groupBy("hof_id").agg(
        player_count.alias("player_rows"),
        coach_count.alias("coach_rows"),
        ((player_count > 0) & (coach_count > 0)).alias("both_roles"),
        F.min("induction_year").alias("first_year"),
        F.max("induction_year").alias("last_year"),
    )
    return inductees_df.filter(F.col("player_rows") + F.col("coach_rows") > 1)


def _get_excluded_records(df: DataFrame, table: str, outcome: Column) -> DataFrame:
    return df.filter(outcome.isNotNull()).select(
        F.lit(table).alias("source_table"),
        outcome.alias("outcome"),
        F.to_json(F.struct("*")).alias("record"),
    )


def _profile_coverage(raw_df: DataFrame, table: str, year_col: str) -> DataFrame:
    def count_blanks(column: str, is_string: bool) -> str:
        return f"count_if({column} = '')" if is_string else f"count_if({column} = 0)"

    league_df = raw_df.filter(
        (F.col("lgid") == COVERED_LEAGUE) & F.col(year_col).isNotNull()
    )
    renamed_df = league_df.drop("lgid").withColumnRenamed(year_col, "data_year")
    is_unusable = F.col("null_count") + F.col("blank_count") == F.col("row_count")
    return profile_columns(renamed_df, ["data_year"], blank_count=count_blanks).select(
        F.lit(table).alias("source_table"), "*", is_unusable.alias("unusable")
    )


def _box_score_rules(prefix: str) -> list[Column]:
    """Return a boolean column per rule. Early seasons have no three-pointers or rebound splits."""

    def stat_col(name: str) -> Column:
        return F.col(prefix + name)

    threes = zero_if_null(stat_col("three_pointers_made"))
    points = 2 * stat_col("field_goals_made") + threes + stat_col("free_throws_made")
    rebounds = stat_col("offensive_rebounds") + stat_col("defensive_rebounds")
    within_attempts = [
        (stat_col(f"{shot}_made") <= stat_col(f"{shot}_attempted")).alias(
            f"{shot}_within_attempts"
        )
        for shot in ("field_goals", "free_throws", "three_pointers")
    ]
    return [
        (stat_col("points") == points).alias("points_add_up"),
        F.when(rebounds != 0, stat_col("total_rebounds") == rebounds).alias(
            "rebounds_add_up"
        ),
        *within_attempts,
    ]
