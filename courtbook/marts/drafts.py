"""Draft performance: each pick's career score, compared with their draft class and pick number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.dates import decade_label
from courtbook.functions.scoring import (
    PLAYER_WEIGHTS,
    Weights,
    with_weights_metadata,
    weighted_score,
)
from courtbook.functions.text import full_name
from courtbook.marts.players import (
    BIOGRAPHY_COLUMNS,
    COUNTERS,
    HONOUR_DEFAULTS,
    get_biographies,
    aggregate_honours,
)
from courtbook.operators.combinations import skew_join_all
from courtbook.operators.joins import lookup, bloom_semi_join, bloom_anti_join
from courtbook.operators.ranking import collect_in_rank_order, top_k
from courtbook.operators.reshape import repeat_rows, union_all
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging

_MAX_NOTABLE_ROWS = 3
_ENTRY_COLUMNS = ("draft_overall_pick", "draft_round", "team_id", "drafted_from")
_ACCOLADE_COLUMNS = (
    "total_awards",
    "mvp_awards",
    "finals_mvp_awards",
    "all_nba_selections",
    "all_star_appearances",
    "all_rookie_selections",
    "sixth_man_awards",
    "inducted_to_hof",
)
_PLAYER_COLUMNS = (
    "player_id",
    *BIOGRAPHY_COLUMNS,
    "draft_year",
    "draft_decade",
    *_ENTRY_COLUMNS,
    *_ACCOLADE_COLUMNS,
    "draft_pick_score",
)


def draft_performance(
    staged: Staging, accolades: DataFrame, weights: Weights = PLAYER_WEIGHTS
) -> DataFrame:
    """Build the draft mart from each player's effective draft entry and the player accolades mart.

    A pick has one row per combination of a biography and an accolades row. The accolades mart holds
    exactly one row per biography of a drafted player, so each of a player's n rows is replicated
    n times (``copies``) instead of rereading biographies. Class and pick statistics are aggregated
    and joined back, because a window would put a whole class in one task.
    """
    drafted = accolades.filter(F.isnotnull("draft_year"))
    profiles = drafted.select(
        "player_id", *BIOGRAPHY_COLUMNS, *COUNTERS, "inducted_to_hof"
    )
    has_duplicates = F.col("copies") > 1
    duplicate_counts = (
        profiles.groupBy("player_id")
        .agg(F.count("*").alias("copies"))
        .filter(has_duplicates)
    )
    picks = (
        staged.picks(*_ENTRY_COLUMNS)
        .join(duplicate_counts, "player_id", "left")
        .fillna({"copies": 1})
    )
    scored = _score_players(skew_join_all(picks, [profiles], ["player_id"]), weights)
    players = materialize(scored.select(*_PLAYER_COLUMNS, "copies"))

    replicated = repeat_rows(players.filter(has_duplicates), "copies")
    expanded = union_all([players.filter(~has_duplicates), replicated])
    class_stats, pick_stats = _compute_cohort_stats(players)
    mart = lookup(
        lookup(expanded, class_stats, ["draft_year"]),
        pick_stats,
        ["draft_overall_pick"],
    ).select(
        *_PLAYER_COLUMNS,
        (F.col("total_class_score") / F.col("class_size")).alias("avg_class_score"),
        "total_class_score",
        "class_size",
        "players_at_pick",
        "notable_players_at_pick",
        "notable_players_in_class",
    )
    return with_weights_metadata(mart, "draft_pick_score", weights)


def drafted_players(staged: Staging, *entry_columns: str) -> DataFrame:
    """Return one scored row per drafted player, with the draft year and ``entry_columns``.

    As in the mart, accolades count only for players with a biography. All three inputs are
    aggregated by player first, so the joins need no further shuffle.
    """
    names = get_biographies(staged).groupBy("player_id").agg(*_name_summary_aggs())
    profiles = names.join(aggregate_honours(staged), "player_id", "left")
    return _score_players(
        staged.picks(*entry_columns).join(profiles, "player_id", "left"), PLAYER_WEIGHTS
    )


def get_drafted_players_from_mart(
    mart: DataFrame,
    accolades: DataFrame,
    *entry_columns: str,
    repeated: DataFrame | None = None
) -> DataFrame:
    """Return the equivalent of ``drafted_players`` from the stored marts, keeping their scores.

    If given, ``repeated`` must contain every ``player_id`` with multiple mart rows. The remaining
    rows then skip the deduplication shuffle.
    """
    player_columns = (
        "draft_year",
        "draft_decade",
        *entry_columns,
        *_ACCOLADE_COLUMNS,
        "draft_pick_score",
    )
    to_deduplicate = (
        mart if repeated is None else bloom_semi_join(mart, repeated, "player_id")
    )
    # A player with n biographies has n * n rows, so the square root gives the rows per biography.
    players = to_deduplicate.groupBy("player_id", *player_columns).agg(
        *_name_summary_aggs(F.sqrt(F.count("*")))
    )
    if repeated is not None:
        name_columns = full_name(), F.array_compact(F.array(full_name()))
        single_row_players = bloom_anti_join(mart, repeated, "player_id")
        players = players.union(
            single_row_players.select("player_id", *player_columns, *name_columns)
        )
    missing_counters = [name for name in COUNTERS if name not in _ACCOLADE_COLUMNS]
    nonzero_accolades = accolades.filter(
        F.greatest(*[F.col(name) != 0 for name in missing_counters])
    )
    counters = nonzero_accolades.groupBy("player_id").agg(
        *[F.max(name).alias(name) for name in missing_counters]
    )
    return players.join(counters, "player_id", "left").fillna(HONOUR_DEFAULTS)


def score_summary_aggs() -> list[Column]:
    """Return aggregate expressions for the drafted player count, total score and average score."""
    player_count = F.count("*")
    total_score = F.sum("draft_pick_score")
    return [
        player_count.alias("players"),
        total_score.alias("total_score"),
        (total_score / player_count).alias("avg_score"),
    ]


def player_sort_order() -> list[Column]:
    """Return the sort order for all player lists: score descending, then id ascending."""
    return [F.desc("draft_pick_score"), F.asc("player_id")]


def get_notable_names(
    players: DataFrame, cohort_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Concatenate the names on each cohort's top three mart rows, skipping null cohort keys."""
    named_players = players.dropna(subset=list(cohort_keys)).filter(
        F.size("leading_names") > 0
    )
    top_players = top_k(
        named_players,
        cohort_keys,
        [*player_sort_order(), "leading_names"],
        _MAX_NOTABLE_ROWS,
    )
    names = F.slice(
        F.flatten(collect_in_rank_order(F.col("leading_names"))), 1, _MAX_NOTABLE_ROWS
    )
    return top_players.groupBy(*cohort_keys).agg(
        F.array_join(names, ", ").alias(output_col)
    )


def _name_summary_aggs(rows_per_biography: Column | int = 1) -> list[Column]:
    """Return aggregate expressions that summarise the names in a player's biographies.

    ``leading_names`` starts with the names on the player's first three mart rows. With n
    biographies the minimum name occupies the first n rows, so a second name can only appear when
    n = 2, in which case it is the maximum.
    """
    name = full_name()
    bio_count = F.count("*") / rows_per_biography
    name_count = F.count(name) / rows_per_biography
    repeated_min_name = F.array_repeat(
        F.min(name), F.least(bio_count, F.lit(_MAX_NOTABLE_ROWS)).cast("int")
    )
    leading_names = (
        F.when(name_count > 1, F.array_append(repeated_min_name, F.max(name)))
        .when(name_count == 1, repeated_min_name)
        .otherwise(F.array())
    )
    return [F.min(name).alias("player_name"), leading_names.alias("leading_names")]


def _score_players(players: DataFrame, weights: Weights) -> DataFrame:
    return players.fillna(HONOUR_DEFAULTS).withColumns(
        {
            "draft_decade": decade_label(F.col("draft_year")),
            "draft_pick_score": weighted_score(weights),
        }
    )


def _compute_cohort_stats(players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute statistics per draft class and per pick number, weighting each row by ``copies``.

    The result is materialized so that Spark knows how small it is and can join it without
    shuffling the mart.
    """
    cohort_keys = ["kind", "cohort"]
    name, copies = full_name(), F.col("copies")
    names = F.array_repeat(name, F.least(copies, F.lit(_MAX_NOTABLE_ROWS)).cast("int"))
    members = players.withColumn(
        "leading_names", F.when(name.isNotNull(), names)
    ).unpivot(
        ["player_id", "draft_pick_score", "copies", "leading_names"],
        ["draft_year", "draft_overall_pick"],
        *cohort_keys,
    )
    totals = members.groupBy(*cohort_keys).agg(
        F.sum(copies).alias("size"),
        F.sum(copies * F.col("draft_pick_score")).alias("total"),
    )
    cohort_stats = materialize(
        totals.join(
            get_notable_names(members, cohort_keys, "notable"), cohort_keys, "left"
        )
    )
    class_stats = cohort_stats.filter(F.col("kind") == "draft_year").select(
        F.col("cohort").alias("draft_year"),
        F.col("total").alias("total_class_score"),
        F.col("size").alias("class_size"),
        F.col("notable").alias("notable_players_in_class"),
    )
    pick_stats = cohort_stats.filter(F.col("kind") == "draft_overall_pick").select(
        F.col("cohort").alias("draft_overall_pick"),
        F.col("size").alias("players_at_pick"),
        F.col("notable").alias("notable_players_at_pick"),
    )
    return class_stats, pick_stats
