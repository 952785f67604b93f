"""Entity resolution for people across biographies, all-star games, drafts and inductions.

Biographies form the person register. All other mentions are matched against it by a cascade of
rules, from strictest to loosest. Most are resolved by the first rule and skip the rest.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.identity.loose_matching import fuzzy_match_mentions
from courtbook.identity.mentions import (
    SOURCE_RECORD_COLUMNS,
    MENTION_SOURCE_TABLES,
    MAX_PLAYING_AGE,
    MIN_AGE,
    gather_mentions,
)
from courtbook.identity.register import build_register, generate_surrogate_id
from courtbook.operators.joins import lookup, bloom_semi_join
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import materialize
from courtbook.runtime.session import run_concurrently
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import Staging

_NAME_KEY_COLUMNS = ["first_key", "last_key"]
_REGISTER_TABLE = "person_register"


def resolve_person_identities(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    youngest_age: int = MIN_AGE,
    oldest_playing_age: int = MAX_PLAYING_AGE,
) -> DataFrame:
    """Assign each person a canonical id, resolving misspelt ids, nicknames and shared ids.

    Returns one row per source table, source id and source name, across all leagues. Rows without an
    id are also grouped by year. ``matched_by`` records how ``person_id`` was resolved:

    - 'biography': a biography record, assigned the person's smallest id
    - 'id': the id (after curated corrections) and first name match a biography
    - 'loose_id': the id matches ignoring case and punctuation, and the first name does not conflict
    - 'similar_id': the name matches, and the id differs by a single typo
    - 'nickname': the id matches, and other biographies show the first name is a known variant
    - 'name': the id is missing or belongs to someone else, and exactly one person has that name
    - 'own_id': no biography matches, and no one else uses the id
    - 'other_record': no biography matches, but exactly one person with that name has their own id
    - 'ambiguous': several biographies match, so a surrogate id is generated rather than guessing
    - 'new_id': no one matches and the id is unusable, so a surrogate id is generated
    - 'unidentified': nothing to match on (e.g. draft picks who never played); ``person_id`` is null

    When a rule matches several people, it prefers those who were at least ``youngest_age`` and, if
    playing, at most ``oldest_playing_age``. The biographies are written to ``person_register``.
    """
    staged = Staging(spark, source_dir)
    steps = [
        partial(_load_or_build_register, staged, warehouse_dir, rebuild=True),
        partial(
            gather_mentions,
            staged,
            MENTION_SOURCE_TABLES,
            youngest_age,
            oldest_playing_age,
        ),
    ]
    register, source_mentions = run_concurrently(spark, steps)
    mentions = _resolve_mentions(source_mentions, register)
    biographies = register.groupBy(
        "source_id", "first_name", "last_name", "person_id"
    ).agg(
        F.lit("bios").alias("source_table"),
        F.count("*").alias("row_count"),
        F.lit("biography").alias("matched_by"),
    )
    return union_all([biographies, mentions]).select(
        *SOURCE_RECORD_COLUMNS,
        "first_year",
        "last_year",
        "row_count",
        "person_id",
        "matched_by"
    )


def propose_composite_corrections(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    youngest_age: int = MIN_AGE,
    oldest_playing_age: int = MAX_PLAYING_AGE,
) -> DataFrame:
    """Propose composite correction entries that map each all-star to their canonical id.

    The first three columns follow the correction list's schema. An (id, first name) pair is
    proposed if all its rows resolve to one known person but staging currently assigns an id that is
    not theirs. This covers misspelt ids, other people's ids and partly applied correction chains.

    Uses the register last written by ``resolve_person_identities``, building it if it is missing.
    """
    staged = Staging(spark, source_dir)
    steps = [
        partial(_load_or_build_register, staged, warehouse_dir, rebuild=False),
        partial(
            gather_mentions, staged, ["all_star_data"], youngest_age, oldest_playing_age
        ),
    ]
    register, source_mentions = run_concurrently(spark, steps)
    mentions = _resolve_mentions(source_mentions, register)
    is_known = ~F.col("matched_by").isin("ambiguous", "new_id", "unidentified")
    is_unambiguous = F.bool_and(is_known) & (F.min("person_id") == F.max("person_id"))
    id_mappings = mentions.groupBy(
        F.col("source_id").alias("player_id"), "first_name"
    ).agg(
        F.when(is_unambiguous, F.min("person_id")).alias("person_id"),
        F.sum("row_count").alias("appearances"),
    )
    staged_mappings = staged.with_corrected_ids(id_mappings.dropna())
    mismatches = staged_mappings.filter(F.col("player_id") != F.col("person_id"))
    alias_ids = register.filter(F.col("player_id") != F.col("person_id"))
    join_keys = ["player_id", "person_id"]
    return lookup(
        mismatches, alias_ids.select(*join_keys).distinct(), join_keys, "anti"
    ).select(
        F.col("filed_id").alias("source_id"),
        F.col("first_name").alias("source_first_name"),
        F.col("person_id").alias("canonical_id"),
        F.col("player_id").alias("staged_id"),
        "appearances",
    )


def _load_or_build_register(
    staged: Staging, warehouse_dir: str | None, rebuild: bool
) -> DataFrame:
    table = Warehouse(staged.spark, warehouse_dir).table(_REGISTER_TABLE)
    if rebuild or not table.exists():
        return table.replace(build_register(staged.raw("bios")))
    return table.read()


def _resolve_mentions(mentions: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``person_id`` and ``matched_by`` to each mention."""
    has_id = F.isnotnull("player_id")
    id_matches = _match_by_id(mentions.filter(has_id), register)
    first_pass = materialize(union_all([id_matches, mentions.filter(~has_id)]))
    has_match_key = F.isnotnull("player_id") | (
        F.isnotnull("first_key") & F.isnotnull("last_key")
    )
    is_pending = F.isnull("person_id") & has_match_key
    matched_by = F.when(F.isnull("person_id"), "unidentified").otherwise("id")
    completed = first_pass.filter(~is_pending).withColumn("matched_by", matched_by)
    second_pass = materialize(
        _match_unresolved(first_pass.filter(is_pending).drop("person_id"), register)
    )
    return union_all([completed, _link_unregistered(second_pass)])


def _match_by_id(mentions: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``person_id`` where exactly one person has the mention's id and first name."""
    join_keys = ["player_id", "first_key"]
    register_by_key = register.withColumn("first_key", F.explode("first_keys")).groupBy(
        *join_keys
    )
    unique_person_id = F.when(
        F.min("person_id") == F.max("person_id"), F.min("person_id")
    )
    # Mentions are distinct, so rows per join key are bounded by the number of name variants.
    return mentions.join(
        register_by_key.agg(unique_person_id.alias("person_id")), join_keys, "left"
    )


def _match_unresolved(mentions: DataFrame, register: DataFrame) -> DataFrame:
    """Apply the fuzzy matching rules. Unmatched mentions keep their id or get a surrogate id."""
    referenced_bios = bloom_semi_join(register, mentions, "player_id")
    taken_ids = referenced_bios.select(
        "player_id", F.lit(True).alias("is_taken")
    ).distinct()
    is_id_available = F.isnotnull("player_id") & F.isnull("is_taken")
    new_columns = {
        "has_own_id": is_id_available,
        "mention": F.monotonically_increasing_id(),
    }
    unresolved = materialize(
        lookup(mentions, taken_ids, ["player_id"]).withColumns(new_columns)
    )
    own_id = F.when(F.col("has_own_id"), F.col("player_id"))
    person_id = F.coalesce(
        "person_id",
        own_id,
        generate_surrogate_id("player_id", *_NAME_KEY_COLUMNS, "year_without_id"),
    )
    matched_by = (
        F.when(F.isnotnull("person_id"), F.col("matched_by"))
        .when(F.col("has_own_id"), "own_id")
        .when(F.isnotnull("matched_by"), "ambiguous")
        .otherwise("new_id")
    )
    match_results = unresolved.join(
        fuzzy_match_mentions(unresolved, register), "mention", "left"
    )
    return match_results.withColumns({"person_id": person_id, "matched_by": matched_by})


def _link_unregistered(mentions: DataFrame) -> DataFrame:
    """Link 'new_id' mentions to an unregistered person of the same name, if exactly one exists."""
    unregistered = mentions.filter(F.col("matched_by") == "own_id").dropna(
        subset=_NAME_KEY_COLUMNS
    )
    unique_person_id = F.when(
        F.min("person_id") == F.max("person_id"), F.min("person_id")
    )
    ids_by_name = unregistered.groupBy(*_NAME_KEY_COLUMNS).agg(
        unique_person_id.alias("namesake_id")
    )
    is_linked = (F.col("matched_by") == "new_id") & F.isnotnull("namesake_id")
    return lookup(mentions, ids_by_name, _NAME_KEY_COLUMNS).withColumns(
        {
            "person_id": F.when(is_linked, F.col("namesake_id")).otherwise(
                F.col("person_id")
            ),
            "matched_by": F.when(is_linked, "other_record").otherwise(
                F.col("matched_by")
            ),
        }
    )
