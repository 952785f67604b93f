"""Skew-tolerant outer joins to tables with any number of rows per join key.

Adaptive query execution does not help here. It cannot split the nullable side of an outer join, and
it detects skew from input sizes, whereas n and m rows of one key produce n * m rows. Rows are
therefore counted per key first, and skewed keys are salted: each table's rows are hashed into salt
buckets, and every combination of buckets is joined separately. All other rows use regular joins and
are never materialized.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.operators.joins import lookup
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import materialize
from courtbook.runtime.session import run_concurrently, get_shuffle_partitions

_CHUNKS_PER_TASK = 4


def skew_join_all(
    left_df: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    rows_per_bucket: int = 100,
) -> DataFrame:
    """Left join ``left_df`` to each of ``right_dfs``, returning every combination of matches.

    ``left_df`` must have one row per non-null key. A key is skewed if it has more than
    ``rows_per_bucket`` rows in any of ``right_dfs``.
    """
    keys = list(keys)

    def left_join(acc: DataFrame, right_df: DataFrame) -> DataFrame:
        return acc.join(right_df, keys, "left")

    skewed_keys = materialize(_find_skewed_keys(right_dfs, keys, rows_per_bucket))
    if skewed_keys.isEmpty():
        return reduce(left_join, right_dfs, left_df)
    joined = reduce(
        left_join,
        (lookup(df, skewed_keys, keys, "anti") for df in (left_df, *right_dfs)),
    )
    return joined.unionByName(_salted_join(left_df, right_dfs, keys, skewed_keys))


def _find_skewed_keys(
    right_dfs: Sequence[DataFrame], keys: list[str], rows_per_bucket: int
) -> DataFrame:
    """Return the skewed keys with ``_pieces``, the number of salt buckets for each table."""
    tagged = union_all(
        right_df.select(*keys, F.lit(table_index).alias("_axis"))
        for table_index, right_df in enumerate(right_dfs)
    )
    max_buckets = F.lit(_CHUNKS_PER_TASK * get_shuffle_partitions(tagged.sparkSession))
    bucket_counts = [
        F.least(
            F.ceil(F.count_if(F.col("_axis") == table_index) / rows_per_bucket),
            max_buckets,
        )
        for table_index in range(len(right_dfs))
    ]
    buckets_per_key = tagged.groupBy(*keys).agg(
        F.array(*bucket_counts).alias("_pieces")
    )
    return buckets_per_key.filter(F.array_max("_pieces") > 1)


def _salted_join(
    left_df: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: list[str],
    skewed_keys: DataFrame,
) -> DataFrame:
    salt_cols = [f"_salt_{table_index}" for table_index in range(len(right_dfs))]

    def get_skewed_rows(df: DataFrame) -> DataFrame:
        # Spark pushes the semi join down towards the scans, so only skewed keys are computed.
        return lookup(lookup(df, skewed_keys, keys, "semi"), skewed_keys, keys, "inner")

    def add_salt(table_index: int) -> DataFrame:
        # Duplicate rows differ only by position. Materializing keeps the salt stable on task retry.
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), _salt_count(table_index)
        )
        return get_skewed_rows(right_dfs[table_index]).withColumns(
            {salt_cols[table_index]: salt, "_found": F.lit(True)}
        )

    def replicate_across_salts(df: DataFrame) -> DataFrame:
        for table_index, salt_col in enumerate(salt_cols):
            if salt_col not in df.columns:
                df = df.withColumn(
                    salt_col,
                    F.explode(F.sequence(F.lit(0), _salt_count(table_index) - 1)),
                )
        # An explicit partition count stops Spark from coalescing partitions with small inputs.
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, *salt_cols
        )

    join_inputs = [get_skewed_rows(left_df), *map(add_salt, range(len(right_dfs)))]
    skewed_left_df, *salted_dfs = run_concurrently(
        left_df.sparkSession, [partial(materialize, df) for df in join_inputs]
    )
    joined = replicate_across_salts(skewed_left_df)
    for table_index, right_df in enumerate(salted_dfs):
        matched = lookup(right_df, skewed_left_df.select(*keys), keys, "semi")
        # Force a sort-merge join: Spark's size estimate ignores replication and could pick a broadcast.
        replicated = replicate_across_salts(matched).drop("_pieces").hint("merge")
        joined = joined.join(replicated, keys + salt_cols, "left")
        # An empty salt bucket does not mean the key is unmatched, so drop its null-padded rows.
        joined = joined.filter(F.col("_found") | (_salt_count(table_index) == 1)).drop(
            "_found"
        )
    return joined.drop("_pieces", *salt_cols)


def _salt_count(table_index: int) -> Column:
    return F.greatest(F.col("_pieces")[table_index], F.lit(1))
