"""Uniformly shuffle rows into exactly sized shards, with one exchange and no global sort.

Implements Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003).
Each partition permutes its rows. A communication matrix, sampled from the hypergeometric
distribution induced by a uniform permutation, sets how many rows each partition sends to each
shard. Every shard is permuted again after the exchange. Assignment is independent of row contents,
so hot keys and duplicates cannot cause skew. Only DataFrame functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbook.llm.expressions import bind, count_at_most
from courtbook.llm.hypergeometric import multivariate_hypergeometric, total
from courtbook.llm.rows import pack_columns, checkpoint_and_free_shuffle, unpack_columns
from courtbook.runtime.session import get_shuffle_partitions

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above.
_POSITION_BITS = 33
_CHUNKS_PER_TASK = 4
_HALVINGS_PER_TASK = 8
_BROADCAST_BYTES = 256 << 20
_BYTES_PER_ROW = 64


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive ``slot`` within it, both zero-based.

    If the rows do not divide evenly, the first shards get one extra row. All permutations are
    equally likely. Every row gets its own slot, including duplicate and all-null rows.
    The result is deterministic for a given seed and input partitioning. The permuted partitions
    are checkpointed, so a retried task assigns the same rows to the same slots.
    Empty input gives empty output, and new columns overwrite input columns of the same name.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_id = F.monotonically_increasing_id()
    permuted_df = pack_columns(df).sortWithinPartitions(
        F.xxhash64(F.lit(seed), F.lit("send"), row_id)
    )
    indexed_df = checkpoint_and_free_shuffle(permuted_df.withColumn("ticket", row_id))
    indexed_df = indexed_df.withColumn("sender", F.shiftright("ticket", _POSITION_BITS))
    partition_sizes = checkpoint_and_free_shuffle(
        indexed_df.groupBy("sender").agg(F.count("*").alias("rows"))
    )
    num_partitions = partition_sizes.count()
    bounds = checkpoint_and_free_shuffle(
        _compute_shard_bounds(
            build_communication_matrix(
                partition_sizes, num_partitions, num_shards, seed
            )
        )
    )

    # A shard may be too large for one task. Assigning its rows to random chunks and permuting each
    # chunk still gives a uniform permutation of the whole shard.
    num_tasks = max(num_partitions, get_shuffle_partitions(df.sparkSession))
    chunks_per_shard = math.ceil(_CHUNKS_PER_TASK * num_tasks / num_shards)
    assigned_df = indexed_df.join(
        _broadcast_if_small(bounds, num_partitions, 8 * num_shards), "sender"
    ).select(
        "row",
        count_at_most(F.col("bounds"), F.col("ticket") % (1 << _POSITION_BITS)).alias(
            "shard"
        ),
        F.pmod(
            F.xxhash64(F.lit(seed), F.lit("deal"), "ticket"), F.lit(chunks_per_shard)
        ).alias("piece"),
        "ticket",
    )
    chunk_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - F.col("count")
    chunk_sizes = assigned_df.groupBy("shard", "piece").count()
    offsets = checkpoint_and_free_shuffle(
        chunk_sizes.select("shard", "piece", chunk_offset.alias("offset"))
    )
    with_offsets_df = assigned_df.join(
        _broadcast_if_small(offsets, num_shards * chunks_per_shard), ["shard", "piece"]
    )
    random_order = F.xxhash64(F.lit(seed), F.lit("receive"), "ticket"), "ticket"
    row_number = F.row_number().over(
        Window.partitionBy("shard", "piece").orderBy(*random_order)
    )
    return unpack_columns(
        with_offsets_df, shard=F.col("shard"), slot=F.col("offset") + row_number - 1
    )


def build_communication_matrix(
    partition_sizes: DataFrame, num_partitions: int, num_shards: int, seed: int
) -> DataFrame:
    """Split the ``rows`` count of each source partition (``sender``) into a per-shard ``quota``.

    The quotas for a shard sum to its exact size. Partitions are bisected recursively, and the first
    half's quota is sampled from a multivariate hypergeometric distribution at each split.
    """
    total_rows = total(F.col("group.rows"))
    shard_sizes = bind(
        total_rows,
        lambda count: F.transform(
            F.sequence(F.lit(1), F.lit(num_shards)),
            lambda shard: F.call_function(
                "div", count + num_shards - shard, F.lit(num_shards)
            ),
        ),
    )
    root_group = partition_sizes.agg(
        F.sort_array(F.collect_list(F.struct("sender", "rows"))).alias("group")
    )
    groups = root_group.filter(F.size("group") > 0).withColumn("quota", shard_sizes)
    halves = F.inline(_bisect_group(F.col("group"), F.col("quota"), seed))
    for level in range(max(num_partitions - 1, 0).bit_length()):
        if level and level % _HALVINGS_PER_TASK == 0:
            groups = groups.repartition(
                get_shuffle_partitions(partition_sizes.sparkSession), "group"
            )
        groups = groups.select(halves)
    return groups.select(F.col("group")[0]["sender"].alias("sender"), "quota")


def _bisect_group(group: Column, quota: Column, seed: int) -> Column:
    midpoint = F.shiftright(F.size(group), 1)
    left = F.slice(group, 1, midpoint)
    right = F.slice(group, midpoint + 1, F.size(group))
    group_seed = F.xxhash64(F.lit(seed), group[0]["sender"], F.size(group))

    def split_quota(left_quota: Column) -> Column:
        right_quota = F.zip_with(
            quota, left_quota, lambda group_count, left_count: group_count - left_count
        )
        return F.array(
            F.struct(left.alias("group"), left_quota.alias("quota")),
            F.struct(right.alias("group"), right_quota.alias("quota")),
        )

    halves = bind(
        multivariate_hypergeometric(quota, total(left["rows"]), group_seed), split_quota
    )
    return F.filter(halves, lambda half: F.size(half["group"]) > 0)


def _compute_shard_bounds(matrix: DataFrame) -> DataFrame:
    """Return the ``bounds`` of each source partition: its cumulative row counts by shard."""
    shard_quotas = matrix.select(
        "sender", F.posexplode_outer("quota").alias("shard", "rows")
    )
    running_total = F.sum("rows").over(Window.partitionBy("sender").orderBy("shard"))
    by_partition = shard_quotas.withColumn("bound", running_total).groupBy("sender")
    return by_partition.agg(F.sort_array(F.collect_list("bound")).alias("bounds"))


def _broadcast_if_small(
    df: DataFrame, num_rows: int, array_bytes: int = 0
) -> DataFrame:
    estimated_bytes = num_rows * (_BYTES_PER_ROW + array_bytes)
    return F.broadcast(df) if estimated_bytes <= _BROADCAST_BYTES else df
