"""Fuzzy matching rules for mentions with no exact biography match on id and first name.

Each rule is an equi-join against the person registry, pre-aggregated to one row per join key and
birth year, so the number of birth years bounds the fan-out of even the most common name. First
names are joined on hashed variants (the ``form`` column). Compatible names share a variant.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.text import match_key, deletion_neighbourhood_keys
from courtbook.identity.mentions import is_plausible_birth_year
from courtbook.operators.joins import lookup, bloom_semi_join
from courtbook.operators.ranking import first_row
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import materialize

# A preferred name counts as a nickname for a given name if at least this share of the people
# using it have that given name.
_MIN_NICKNAME_SHARE = 0.1

# Sentinel variants that let a missing first name on either side of the join act as a wildcard.
_NAMELESS_MENTION = 0
_NAMELESS_BIOGRAPHY = 1


def fuzzy_match_mentions(mentions: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve each mention to a ``person_id`` using the first rule that yields a unique match.

    Age disambiguates multiple candidates but never rejects a sole candidate. Ambiguous mentions get
    a null ``person_id``, and mentions with no candidates are omitted. Mentions flagged
    ``has_own_id`` are excluded from name-only matching.
    """
    keyed_mentions = mentions.withColumn("id_key", match_key("player_id"))
    variants = keyed_mentions.withColumn("form", F.explode(_mention_name_variants()))

    def get_candidates(join_key: str) -> DataFrame:
        filtered = bloom_semi_join(
            registry.dropna(subset=join_key), keyed_mentions, join_key
        )
        variant = F.explode(_biography_name_variants()).alias("form")
        return filtered.select("person_id", "id_key", "last_key", "birth_year", variant)

    name_keys = ["last_key", "form"]
    named_mentions = variants.filter(
        ~F.col("form").isin(_NAMELESS_MENTION, _NAMELESS_BIOGRAPHY)
    )
    distinct_names = named_mentions.select(*name_keys).distinct()
    prefiltered = bloom_semi_join(
        get_candidates("last_key"), named_mentions, *name_keys
    ).distinct()
    name_candidates = materialize(
        lookup(prefiltered, distinct_names, name_keys, "semi")
    )
    with_similar_ids = lookup(
        named_mentions,
        _find_similar_ids(keyed_mentions, name_candidates),
        ["last_key", "id_key"],
        "inner",
    )
    rekeyed = materialize(with_similar_ids.withColumn("id_key", F.col("similar_key")))
    similar_id_candidates = bloom_semi_join(name_candidates, rekeyed, "id_key")
    with_given_names = lookup(
        keyed_mentions, _build_nickname_lookup(registry), ["first_key"], "inner"
    )
    id_candidates = get_candidates("id_key")
    matches_by_rule = {
        "loose_id": _find_unique_match(variants, id_candidates, ["id_key", "form"]),
        "similar_id": _find_unique_match(
            rekeyed, similar_id_candidates, [*name_keys, "id_key"]
        ),
        "nickname": _find_unique_match(
            with_given_names, id_candidates, ["id_key", "form"]
        ),
        "name": _find_unique_match(
            named_mentions.filter(~F.col("has_own_id")), name_candidates, name_keys
        ),
    }
    all_matches = union_all(
        matches.withColumns({"priority": F.lit(priority), "matched_by": F.lit(rule)})
        for priority, (rule, matches) in enumerate(matches_by_rule.items())
    )
    result_cols = ("person_id", "matched_by")
    best_match = first_row([F.isnull("person_id"), F.col("priority")], result_cols)
    return all_matches.groupBy("mention").agg(
        *[best_match[col].alias(col) for col in result_cols]
    )


def _find_similar_ids(mentions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find candidate ids with the same last name that are within one edit of a mention's id.

    The alphabet size bounds the number of similar ids.
    """

    def explode_deletions(df: DataFrame, name: str) -> DataFrame:
        ids = df.select("last_key", F.col("id_key").alias(name)).dropna()
        return ids.withColumn(
            "slip", F.explode(deletion_neighbourhood_keys(F.col(name)))
        )

    join_keys = ["last_key", "slip"]
    mention_ids = explode_deletions(mentions, "id_key")
    bio_ids = bloom_semi_join(
        explode_deletions(candidates, "similar_key"), mention_ids, *join_keys
    )
    return (
        mention_ids.distinct()
        .join(bio_ids.distinct(), join_keys)
        .drop("slip")
        .distinct()
    )


def _find_unique_match(
    mentions: DataFrame, registry: DataFrame, keys: Sequence[str]
) -> DataFrame:
    birth_cohorts = registry.groupBy(*keys, "birth_year").agg(
        F.min("person_id").alias("lowest"), F.max("person_id").alias("highest")
    )
    candidates = lookup(
        mentions.dropna(subset=list(keys)), birth_cohorts, keys, "inner"
    )
    is_plausible = is_plausible_birth_year(F.col("birth_year"))

    def agg_with_fallback(agg_fn: Callable[[Column], Column], id_col: str) -> Column:
        return F.coalesce(
            agg_fn(F.when(is_plausible, F.col(id_col))), agg_fn(F.col(id_col))
        )

    min_id = agg_with_fallback(F.min, "lowest")
    max_id = agg_with_fallback(F.max, "highest")
    return candidates.groupBy("mention").agg(
        F.when(min_id == max_id, min_id).alias("person_id")
    )


def _build_nickname_lookup(registry: DataFrame) -> DataFrame:
    """Map each preferred name (``first_key``) to the hashes of its given names (``form``)."""
    names = F.col("first_keys")
    pairs = registry.filter(F.size(names) == 2).select(
        F.get(names, 1).alias("first_key"),
        _hash_name_variant("whole", F.get(names, 0)).alias("form"),
    )
    totals = pairs.groupBy("first_key").agg(F.count("*").alias("users"))
    pair_counts = lookup(
        pairs.groupBy("first_key", "form").count(), totals, ["first_key"], "inner"
    )
    return pair_counts.filter(
        F.col("count") >= _MIN_NICKNAME_SHARE * F.col("users")
    ).select(*pairs.columns)


def _biography_name_variants() -> Column:
    """Return the first-name variants used as join keys for a biography."""
    names = F.col("first_keys")
    sentinels = F.array(
        F.lit(_NAMELESS_MENTION), F.when(F.size(names) == 0, _NAMELESS_BIOGRAPHY)
    )
    return F.concat(
        _hash_name_variants("whole", names),
        _hash_name_variants("short", F.flatten(F.transform(names, _name_prefixes))),
        F.array_compact(sentinels),
    )


def _mention_name_variants() -> Column:
    """Return a mention's first-name variants. Names match if either is a prefix of the other."""
    name = F.col("first_key")
    variants = F.concat(
        _hash_name_variants("whole", _name_prefixes(name)),
        _hash_name_variants("short", F.array(name)),
        F.array(F.lit(_NAMELESS_BIOGRAPHY)),
    )
    return F.when(name.isNull(), F.array(F.lit(_NAMELESS_MENTION))).otherwise(variants)


def _name_prefixes(name: Column) -> Column:
    """Return all prefixes of a name, from its first character to the full name."""
    return F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda length: F.left(name, length)
    )


def _hash_name_variants(tag: str, names: Column) -> Column:
    return F.array_distinct(
        F.transform(names, lambda name: _hash_name_variant(tag, name))
    )


def _hash_name_variant(tag: str, name: Column) -> Column:
    return F.xxhash64(F.lit(tag), name)
