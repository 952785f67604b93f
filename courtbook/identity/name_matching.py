"""Match records with a wrong or missing id to biographies by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.codes import COACH, PLAYER
from courtbook.functions.numbers import zero_if_null
from courtbook.functions.text import folded, full_name, null_if_empty
from courtbook.operators.joins import lookup
from courtbook.operators.ranking import top_k
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging

_NAME_KEY_COLUMNS = ["first", "last"]


def suggest_id_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a match by name for each all-star id that has no biography even after correction.

    ``suggested_id`` is set when exactly one person matches any name recorded for the id. Ids with
    the same set of names share a single lookup.
    """
    staged = Staging(spark, source_dir)
    last_key = _name_key("last_name").alias("last")
    allstar_names = staged.allstars.groupBy(
        "player_id", _name_key("first_name").alias("first"), last_key
    )
    orphans = materialize(
        lookup(allstar_names.count(), staged.known_ids, ["player_id"], "anti")
    )
    orphan_ids = orphans.groupBy("player_id").agg(
        F.sum("count").alias("appearances"), _name_set_digest().alias("names_sought")
    )
    searches = (
        lookup(orphans, orphan_ids, ["player_id"])
        .select(*_NAME_KEY_COLUMNS, "names_sought")
        .distinct()
    )

    first_names = F.array(_name_key("first_name"), _name_key("preferred_name"))
    bio_names = staged.bios.select(
        "bio_id", F.explode(first_names).alias("first"), last_key
    )
    matched_bios = lookup(
        bio_names,
        orphans.select(*_NAME_KEY_COLUMNS).dropna().distinct(),
        _NAME_KEY_COLUMNS,
        "semi",
    ).distinct()
    candidates = _count_candidates(
        materialize(searches), materialize(_group_by_name_set(matched_bios))
    )
    return lookup(orphan_ids, candidates, ["names_sought"]).select(
        "player_id", "appearances", *_match_result_columns("suggested_id")
    )


def recover_hall_ids_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match Hall of Fame players and coaches left uncredited by a missing id to biographies.

    Name matching ignores case and surrounding spaces. ``bio_id`` is set when exactly one person
    matches.
    """
    staged = Staging(spark, source_dir)
    is_missing_id = F.col("hofid").isNull() & F.col("name").isNotNull()
    inductees = (
        staged.raw("hall_of_fame")
        .filter(is_missing_id & F.col("category").isin(PLAYER, COACH))
        .groupBy(F.col("name").alias("full_name"), "category")
        .agg(F.count("*").alias("inductions"))
        .withColumn("name", folded("full_name"))
    )
    name_key = full_name(folded("first_name"), folded("last_name")).alias("name")
    inductee_names = inductees.select("name").distinct()
    matched_bios = lookup(
        staged.bios.select("bio_id", name_key), inductee_names, ["name"], "semi"
    ).distinct()
    candidates = matched_bios.groupBy("name").agg(
        F.count("*").alias("candidates"), F.min("bio_id").alias("bio_id")
    )
    return lookup(inductees, candidates, ["name"]).select(
        "full_name", "category", "inductions", *_match_result_columns("bio_id")
    )


def _name_key(column_name: str) -> Column:
    return null_if_empty(folded(column_name))


def _name_set_digest() -> Column:
    """Aggregate distinct names into an order-independent 128-bit digest of the set."""
    name_json = F.to_json(F.array(*_NAME_KEY_COLUMNS))
    return F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), name_json)) for seed in range(2)]
    )


def _group_by_name_set(matched_bios: DataFrame) -> DataFrame:
    """Count people per name, grouped by their full set of matched names.

    One person can match on two names, so grouping by name alone would double-count them.
    """
    name_sets = matched_bios.groupBy("bio_id").agg(
        _name_set_digest().alias("names_borne")
    )
    return (
        lookup(matched_bios, name_sets, ["bio_id"], "inner")
        .groupBy(*_NAME_KEY_COLUMNS, "names_borne")
        .agg(F.count("*").alias("people"), F.min("bio_id").alias("bio_id"))
    )


def _count_candidates(searches: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the number of people matching any name in each search, and their minimum id.

    Sums the per-name counts, then subtracts the overcount from people who match several names.
    """
    aggs = [F.sum("people").alias("people"), F.min("bio_id").alias("bio_id")]
    counts_by_name = lookup(
        searches,
        groups.groupBy(*_NAME_KEY_COLUMNS).agg(*aggs),
        _NAME_KEY_COLUMNS,
        "inner",
    )
    flagged_searches = searches.withColumn("is_sought", F.lit(True))
    matches = lookup(
        find_candidate_groups(searches, groups),
        flagged_searches,
        ["names_sought", *_NAME_KEY_COLUMNS],
    )
    times_counted = F.col("other_names") + F.isnotnull("is_sought").cast("long")
    adjustments = matches.select(
        "names_sought", (F.col("people") * (1 - times_counted)).alias("people")
    )
    totals = union_all([counts_by_name, adjustments]).groupBy("names_sought").agg(*aggs)
    return totals.withColumnRenamed("people", "candidates")


def find_candidate_groups(searches: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair searches with the groups they may match on more than one name.

    Any such match includes a name other than the group's most searched one. That name is therefore
    excluded from the join, which also drops single-name groups. Each pair is returned with the
    excluded name and the number of ``other_names`` matched.
    """
    search_counts = lookup(
        groups, searches.groupBy(*_NAME_KEY_COLUMNS).count(), _NAME_KEY_COLUMNS, "inner"
    )
    top_names = top_k(
        search_counts, ["names_borne"], [F.desc("count"), *_NAME_KEY_COLUMNS], 1
    )
    top_names = top_names.select("names_borne", *_NAME_KEY_COLUMNS)
    matches = lookup(
        searches,
        lookup(groups, top_names, top_names.columns, "anti"),
        _NAME_KEY_COLUMNS,
        "inner",
    )
    pairs = matches.groupBy("names_sought", "names_borne", "people")
    return lookup(
        pairs.agg(F.count("*").alias("other_names")),
        top_names,
        ["names_borne"],
        "inner",
    )


def _match_result_columns(id_column: str) -> list[Column]:
    unique_match_id = F.when(F.col("candidates") == 1, F.col("bio_id"))
    return [
        zero_if_null("candidates").alias("candidates"),
        unique_match_id.alias(id_column),
    ]
