"""Joins that stay parallel when the join key is skewed.

Adaptive query execution splits a skewed join partition only if both inputs come directly from a
shuffle. An input just aggregated by the join key is already partitioned and is not shuffled again,
so a regular join against it sends the entire hot key to one task. Null-safe equality partitions by
different expressions than the aggregate, so both sides are shuffled and the hot key is split.

Only bounded-size bitmaps get a broadcast hint. Otherwise Spark's broadcast threshold applies.
When both sides have one row per key there is no skew, and a regular join is cheaper.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.runtime.scratch import materialize

_BITMAP_WORDS = 1 << 20


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    ``how`` is 'left', 'inner', 'semi' or 'anti'. Skew in ``df`` is always safe, but skew in
    ``lookup_df`` is safe only for an inner join. The column order of ``df`` is preserved.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup`` that shuffles only candidate matches but scans both sides twice."""
    matched_df = lookup(bloom_semi_join(df, lookup_df, *keys), lookup_df, keys)
    return matched_df.unionByName(
        bloom_anti_join(df, lookup_df, *keys), allowMissingColumns=True
    )


def filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with duplicate ``keys``, detected by aggregating only the key columns.

    When duplicates are rare, this excludes most rows from more expensive downstream steps.
    """
    duplicate_keys = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > 1).drop("count")
    )
    return lookup(
        bloom_semi_join(df, duplicate_keys, *keys), duplicate_keys, keys, "semi"
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose ``keys`` are in ``keys_df``, plus false positives, without shuffling ``df``.

    The keys in ``keys_df`` are hashed into a Bloom filter bitmap, capped at 2 ** 20 words so it can
    always be broadcast. A denser bitmap gives more false positives but never false negatives. Key
    types must match on both sides.
    """
    return _probe_bitmap(df, keys_df, keys, "semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` drops."""
    return _probe_bitmap(df, keys_df, keys, "anti")


def _probe_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word_index = F.pmod(F.shiftright(F.xxhash64(*keys), 6), F.lit(_BITMAP_WORDS))
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_mask")
    )
    is_set = (word_index == F.col("_word")) & (F.getbit("_mask", bit_index) == 1)
    return df.join(F.broadcast(bitmap), is_set, how)
