"""Build the person register: biographies with a one-to-one mapping between people and ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.dates import parse_slash_date
from courtbook.functions.text import composite_key, match_key, null_if_empty
from courtbook.operators.graphs import connected_components
from courtbook.operators.joins import sparse_lookup, filter_duplicate_keys
from courtbook.runtime.scratch import materialize


def build_register(bios: DataFrame) -> DataFrame:
    """Return every raw biography with its match keys and ``person_id``."""
    bio_id = null_if_empty(F.col("bioid"))
    base_columns = {
        "source_id": F.col("bioid"),
        "first_name": F.col("firstname"),
        "last_name": F.col("lastname"),
        "player_id": F.coalesce(
            bio_id, generate_surrogate_id("firstname", "lastname", "birthdate")
        ),
        "first_keys": _first_name_keys(),
        "last_key": match_key("lastname"),
    }
    keyed = bios.withColumns({**base_columns, "born": parse_slash_date("birthdate")})
    profiles = keyed.select(
        *base_columns, "born", "college", "birthcity", "height", "weight"
    )
    disambiguated = _disambiguate_shared_ids(materialize(profiles))
    return sparse_lookup(
        disambiguated, _find_alias_ids(disambiguated), ["bearer_id"]
    ).select(
        *base_columns,
        match_key("player_id").alias("id_key"),
        F.year("born").alias("birth_year"),
        F.coalesce("person_id", "bearer_id").alias("person_id"),
    )


def generate_surrogate_id(*parts: Column | str) -> Column:
    """Build a deterministic surrogate id. The tilde prefix avoids collisions with source ids."""
    return F.concat_ws("~", F.lit(""), *parts)


def _disambiguate_shared_ids(bios: DataFrame) -> DataFrame:
    """Add a ``bearer_id`` that distinguishes people who share a ``player_id``.

    The oldest person keeps the id. A biography that differs in both birth date and name is treated
    as a different person and gets a surrogate id based on that date. A difference in only one of
    the two is treated as a typo.
    """
    with_birth_date = bios.filter(F.isnotnull("born"))
    profile = F.struct("born", "last_key", "first_keys")
    duplicates_by_id = filter_duplicate_keys(with_birth_date, ["player_id"]).groupBy(
        "player_id"
    )
    owners = duplicates_by_id.agg(
        F.min(profile).alias("owner"), F.max("born").alias("last_born")
    )
    shared_ids = materialize(
        owners.filter(F.col("owner.born") < F.col("last_born")).drop("last_born")
    )
    first_name_differs = ~F.arrays_overlap("first_keys", "owner.first_keys")
    name_differs = first_name_differs | (F.col("last_key") != F.col("owner.last_key"))
    is_different_person = (F.col("born") != F.col("owner.born")) & name_differs
    bearer_id = F.when(
        is_different_person, generate_surrogate_id("player_id", "born")
    ).otherwise(F.col("player_id"))
    with_owner = sparse_lookup(bios, shared_ids, ["player_id"])
    return with_owner.withColumn("bearer_id", bearer_id).drop("owner")


def _find_alias_ids(bios: DataFrame) -> DataFrame:
    """Map each non-canonical ``bearer_id`` to that person's smallest id, as ``person_id``.

    Two ids belong to the same person if they share a name and birth date, plus a college,
    birthplace, or height and weight. If neither has a parseable birth date, height and weight are
    used in its place.
    """
    height_weight = F.when(
        (F.col("height") > 0) & (F.col("weight") > 0), composite_key("height", "weight")
    )
    base_key = F.coalesce(F.col("born").cast("string"), height_weight)
    attribute_keys = F.array(
        composite_key(base_key, F.lit("college"), match_key("college")),
        composite_key(base_key, F.lit("birthplace"), match_key("birthcity")),
        composite_key("born", F.lit("build"), height_weight),
    )
    # Include the first name in the blocking key: the fraction of people who share a last name and
    # birth date grows with the size of the dataset.
    matchable = bios.filter(base_key.isNotNull() & F.isnotnull("last_key"))
    name_variants = matchable.withColumn("first_key", F.explode("first_keys"))
    with_blocking_key = name_variants.withColumn(
        "profile", F.xxhash64("first_key", "last_key", base_key)
    )
    edges = (
        filter_duplicate_keys(with_blocking_key, ["profile"])
        .withColumn("detail", F.explode(attribute_keys))
        .select(
            "bearer_id", composite_key("first_key", "last_key", "detail").alias("clue")
        )
    )
    return connected_components(materialize(edges), "bearer_id", "clue", "person_id")


def _first_name_keys() -> Column:
    """Return the distinct match keys for a biography's given and preferred first names."""
    keys = F.array(match_key("firstname"), match_key("usefirst"))
    return F.array_except(keys, F.array(F.lit(None)))
