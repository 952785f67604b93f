"""Career value by draft class, college and country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtbook.functions.scoring import (
    AWARD_PATTERNS,
    PLAYER_WEIGHTS,
    Weights,
    weighted_score,
)
from courtbook.functions.text import folded, null_if_empty
from courtbook.marts.drafts import (
    player_sort_order,
    get_notable_names,
    score_summary_aggs,
)
from courtbook.marts.subjects import Subjects
from courtbook.operators.ranking import first_row, top_k, add_rank
from courtbook.runtime.scratch import materialize, materialize_with_metrics

# Default weights without double counting: the generic 3 points apply only to awards with no own weight.
SINGLE_COUNT_WEIGHTS = {
    **PLAYER_WEIGHTS,
    "total_awards": 0,
    "other_awards": PLAYER_WEIGHTS["total_awards"],
}

_SCORE_COLUMN = "draft_pick_score"


def draft_class_strength(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank draft classes by total and average score, with the score share of their top three players.

    Every player in a class counts once, even if their pick number is unknown. Ties share a rank.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    drafted = marts.drafted_players()
    players = materialize(
        drafted.select(
            "player_id", "leading_names", "draft_year", "draft_decade", _SCORE_COLUMN
        )
    )
    top_three = top_k(players, ["draft_year"], player_sort_order(), 3).groupBy(
        "draft_year"
    )
    classes = (
        players.groupBy("draft_year", "draft_decade")
        .agg(*score_summary_aggs())
        .join(
            top_three.agg(F.sum(_SCORE_COLUMN).alias("top_three_score")), "draft_year"
        )
    )
    # These windows are unpartitioned, but there is only one row per year to rank.
    ranked = classes.withColumns(
        {
            "top_three_share": F.try_divide("top_three_score", "total_score"),
            "rank_by_total": F.rank()
            .over(Window.orderBy(F.desc("total_score")))
            .cast("long"),
            "rank_by_average": F.rank()
            .over(Window.orderBy(F.desc("avg_score")))
            .cast("long"),
        }
    )
    notable_names = get_notable_names(
        players, ["draft_year"], "notable_players_in_class"
    )
    return ranked.drop("top_three_score").join(notable_names, "draft_year", "left")


def draft_score_reweighted(
    spark: SparkSession,
    source_dir: str,
    weights: Weights = SINGLE_COUNT_WEIGHTS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rescore drafted players with alternative ``weights``, and return their old and new class ranks.

    Valid weight keys are any accolade counter, ``inducted_to_hof``, and ``other_awards`` (awards
    that have no dedicated weight in the default score).
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    weighted_awards = [
        F.col(counter) for counter in AWARD_PATTERNS if counter in PLAYER_WEIGHTS
    ]
    other_awards = F.greatest(F.col("total_awards") - sum(weighted_awards), F.lit(0))
    players = materialize(
        marts.drafted_players()
        .withColumn("other_awards", other_awards)
        .withColumn("new_score", weighted_score(weights))
        .select("player_id", "draft_year", _SCORE_COLUMN, "other_awards", "new_score")
    )
    ranked = add_rank(players, _SCORE_COLUMN, "class_rank", within=["draft_year"])
    return add_rank(
        ranked, "new_score", "new_class_rank", within=["draft_year"], among=players
    )


def draft_score_sensitivity(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    weights: Weights = PLAYER_WEIGHTS,
) -> DataFrame:
    """Measure the sensitivity of the career score to each of its subjectively chosen weights.

    ``class_leaders_changed`` counts the classes whose top player would change if the accolade's
    weight were zero.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    components = {
        name: weighted_score({name: weight}) for name, weight in weights.items()
    }
    players = marts.drafted_players().withColumns(
        {**components, _SCORE_COLUMN: weighted_score(weights)}
    )
    # Most players in a class have identical points, so group them and keep the smallest id.
    score_groups = players.groupBy("draft_year", _SCORE_COLUMN, *components).agg(
        F.count("*").alias("players"), F.min("player_id").alias("player_id")
    )
    unpivoted = score_groups.unpivot(
        score_groups.drop(*components).columns, [*components], "accolade", "points"
    )
    size = F.col("players")
    score = F.col(_SCORE_COLUMN)
    points = F.col("points")
    leader, new_leader = (
        first_row([-total], ["player_id"]) for total in (score, score - points)
    )
    classes = unpivoted.groupBy("accolade", "draft_year").agg(
        F.sum(F.when(points > 0, size).otherwise(0)).alias("players_scoring"),
        F.sum(size * points).alias("points"),
        F.sum(size * score).alias("all_points"),
        (leader["player_id"] != new_leader["player_id"]).alias("leader_changes"),
    )
    return classes.groupBy("accolade").agg(
        F.sum("players_scoring").alias("players_scoring"),
        F.sum("points").alias("points"),
        F.try_divide(F.sum("points"), F.sum("all_points")).alias("share_of_points"),
        F.count_if("leader_changes").alias("class_leaders_changed"),
    )


def draft_value_by_origin(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate draft value by college or country, ignoring case and surrounding whitespace.

    ``score_share`` is an origin's fraction of all career points. Missing origins become 'unknown'.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    origin = F.coalesce(null_if_empty(folded("drafted_from")), F.lit("unknown")).alias(
        "origin"
    )
    player_count, total_score, avg_score = score_summary_aggs()
    by_origin = marts.drafted_players("drafted_from").groupBy(origin)
    origins, metrics = materialize_with_metrics(
        by_origin.agg(
            player_count,
            F.count_if("inducted_to_hof").alias("hall_of_famers"),
            total_score,
            avg_score,
            first_row([-F.col(_SCORE_COLUMN)], ["player_id"]).alias("best"),
        ),
        all_scores=F.sum("total_score"),
    )
    derived_columns = {
        "score_share": F.try_divide("total_score", F.lit(metrics["all_scores"] or 0)),
        "best_player_id": F.col("best.player_id"),
    }
    return origins.withColumns(derived_columns).drop("best")
