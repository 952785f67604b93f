"""Draft pick value by pick number, round and drafting team."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.numbers import decimal_ratio
from courtbook.marts.drafts import (
    player_sort_order,
    get_notable_names,
    score_summary_aggs,
)
from courtbook.marts.subjects import Subjects
from courtbook.operators.isotonic import fit_non_increasing
from courtbook.operators.joins import lookup
from courtbook.operators.quantiles import exact_percentiles
from courtbook.operators.ranking import collect_in_rank_order, top_k
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import materialize

LAST_CHARTED_PICK = 60

_PICK_COLUMN = "draft_overall_pick"
_SCORE_COLUMN = "draft_pick_score"


def pick_value_curve(
    spark: SparkSession,
    source_dir: str,
    last_pick: int = LAST_CHARTED_PICK,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Aggregate career value by overall pick number across all years.

    Returns one row per pick number up to ``last_pick``. Each player counts once. Picks who never
    played are excluded; use ``pick_expected_value`` to include them.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    players = materialize(
        marts.drafted_players(_PICK_COLUMN)
        .filter(_is_charted(last_pick))
        .select(
            "player_id",
            "leading_names",
            _PICK_COLUMN,
            _SCORE_COLUMN,
            "all_star_appearances",
            "inducted_to_hof",
        )
    )
    pick_stats = players.groupBy(_PICK_COLUMN).agg(
        *score_summary_aggs(),
        F.count_if(F.col("all_star_appearances") > 0).alias("all_stars"),
        F.count_if("inducted_to_hof").alias("hall_of_famers"),
    )
    return (
        pick_stats.join(
            exact_percentiles(players, [_PICK_COLUMN], _SCORE_COLUMN, median_score=0.5),
            _PICK_COLUMN,
        )
        .join(
            get_notable_names(players, [_PICK_COLUMN], "notable_players_at_pick"),
            _PICK_COLUMN,
            "left",
        )
        .select(
            _PICK_COLUMN,
            "players",
            "total_score",
            "avg_score",
            "median_score",
            "all_stars",
            "hall_of_famers",
            "notable_players_at_pick",
        )
    )


def pick_expected_value(
    spark: SparkSession,
    source_dir: str,
    last_pick: int = LAST_CHARTED_PICK,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute each overall pick's expected career value, scoring picks who never played as zero."""
    marts = Subjects(spark, source_dir, warehouse_dir)
    picks = _get_all_picks(marts, _PICK_COLUMN).filter(_is_charted(last_pick))
    return picks.groupBy(_PICK_COLUMN).agg(
        *_pick_count_aggs(),
        (F.count("player_id") / F.count("*")).alias("played_share"),
        F.sum(_SCORE_COLUMN).alias("total_score"),
        (F.sum(_SCORE_COLUMN) / F.count("*")).alias("expected_score"),
    )


def pick_value_fit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a non-increasing pick value curve per decade using isotonic regression.

    ``fitted_score`` is the constrained least-squares fit to the players' scores. All known pick
    numbers are included, with no upper limit.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    players = marts.drafted_players(_PICK_COLUMN).filter(F.col(_PICK_COLUMN) >= 1)
    pick_stats = players.groupBy("draft_decade", _PICK_COLUMN).agg(
        *score_summary_aggs()
    )
    fitted = fit_non_increasing(
        pick_stats,
        "draft_decade",
        _PICK_COLUMN,
        "total_score",
        "players",
        "fitted_score",
    )
    return fitted.drop("total_score")


def draft_value_and_bust_boards(
    spark: SparkSession,
    source_dir: str,
    places: int = 10,
    last_pick: int = LAST_CHARTED_PICK,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List each decade's best value picks and biggest busts relative to their expected score.

    ``expected_score`` is the mean score for the pick number across all years, and ``surplus`` is
    actual minus expected score. The 'value' board holds the highest surpluses and 'bust' the lowest.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    output_columns = [
        "player_id",
        "player_name",
        "draft_year",
        _PICK_COLUMN,
        _SCORE_COLUMN,
    ]
    eligible_players = marts.drafted_players(_PICK_COLUMN).filter(
        _is_charted(last_pick)
    )
    players = materialize(eligible_players.select("draft_decade", *output_columns))
    avg_score = decimal_ratio(F.sum(_SCORE_COLUMN), F.count("*")).cast("decimal(18,3)")
    expected_scores = players.groupBy(_PICK_COLUMN).agg(
        avg_score.alias("expected_score")
    )
    surplus = (F.col(_SCORE_COLUMN) - F.col("expected_score")).cast("decimal(18,3)")
    board = F.when(surplus > 0, "value").when(surplus < 0, "bust")
    classified = lookup(players, expected_scores, [_PICK_COLUMN]).withColumns(
        {"surplus": surplus, "board": board}
    )
    sort_order = [F.abs("surplus").desc(), "player_id"]
    boards = top_k(
        classified.dropna(subset="board"), ["draft_decade", "board"], sort_order, places
    )
    return boards.select(
        "draft_decade", "board", "place", *output_columns, "expected_score", "surplus"
    )


def approx_score_percentiles(
    spark: SparkSession,
    source_dir: str,
    accuracy: int = 10_000,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute approximate score percentiles per draft round for players with a positive score.

    Each estimate is an observed score, with a relative rank error of at most ``1 / accuracy``.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    players = marts.drafted_players("draft_round")
    decorated_players = players.filter(
        (F.col(_SCORE_COLUMN) > 0) & F.col("draft_round").isNotNull()
    )
    percentiles = F.percentile_approx(_SCORE_COLUMN, [0.5, 0.9, 0.99], accuracy)
    return decorated_players.groupBy("draft_round").agg(
        F.count("*").alias("players"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ],
    )


def team_draft_record(
    spark: SparkSession,
    source_dir: str,
    best: int = 3,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Summarise each team's drafts: picks made, picks who never played, career value and top picks.

    A pick who never played counts with a score of 0. Each player is attributed to the team on their
    effective draft entry.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    picks = materialize(_get_all_picks(marts, "team_id"))
    team_stats = picks.groupBy("team_id").agg(
        *_pick_count_aggs(),
        F.count_distinct("draft_year").alias("draft_years"),
        F.sum(_SCORE_COLUMN).alias("total_score"),
        (F.sum(_SCORE_COLUMN) / F.count("*")).alias("score_per_pick"),
    )
    top_picks = top_k(
        picks.filter(F.isnotnull("player_id")), ["team_id"], player_sort_order(), best
    )
    top_ids_by_team = top_picks.groupBy("team_id").agg(
        collect_in_rank_order(F.col("player_id")).alias("ids")
    )
    best_player_ids = F.coalesce("ids", F.array().cast("array<string>")).alias(
        "best_player_ids"
    )
    return team_stats.join(top_ids_by_team, "team_id", "left").select(
        *team_stats.columns, best_player_ids
    )


def _is_charted(last_pick: int) -> Column:
    """Check that the pick number is between 1 and ``last_pick``. Pick 0 means unknown."""
    return F.col(_PICK_COLUMN).between(1, last_pick)


def _get_all_picks(marts: Subjects, entry_column: str) -> DataFrame:
    """Return one row per drafted player, plus a zero-score row per entry of a pick who never played."""
    entries = marts.staged.draft_entries
    never_played = entries.filter(F.isnull("player_id")).withColumn(
        _SCORE_COLUMN, F.lit(0)
    )
    picks = union_all([marts.drafted_players(entry_column), never_played])
    return picks.select("player_id", "draft_year", entry_column, _SCORE_COLUMN)


def _pick_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("picks"),
        F.count_if(F.isnull("player_id")).alias("never_played"),
    ]
