"""Ranking within groups of any size, without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbook.operators.joins import lookup
from courtbook.runtime.scratch import materialize


def first_row(order_by: Sequence[Column], columns: Sequence[str]) -> Column:
    """Aggregate a group to a struct of its first row, sorted by ``order_by`` and then ``columns``.

    The sort is ascending with nulls first. Unlike a ``row_number`` window, this supports partial
    aggregation before the shuffle and works on streaming DataFrames.
    """
    sort_keys = [
        key.alias(f"_order_{position}") for position, key in enumerate(order_by)
    ]
    return F.min(F.struct(*sort_keys, *columns))


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep each group's first ``k`` rows, numbered from 1 in the ``place`` column.

    Filtering directly on the row number lets Spark limit every group to ``k`` rows in each task
    before the shuffle. By default this optimization applies for ``k`` up to 1000.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn("place", row_number).filter(F.col("place") <= k)
    return top_df.withColumn("place", F.col("place").cast("long"))


def collect_in_rank_order(value: Column) -> Column:
    """Collect ``value`` from each group's ``top_k`` rows into an array ordered by rank."""
    return F.sort_array(
        F.collect_list(F.struct("place", value.alias("value")))
    ).getField("value")


def add_rank(
    df: DataFrame,
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
    descending: bool = True,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a strictly better value. Nulls get a null rank.

    The window runs over counts per distinct value rather than individual rows. This suits counts
    and scores, which have low cardinality: n distinct integer scores require at least
    n * (n - 1) / 2 points in total. Pass ``among`` to rank against a superset of ``df``.
    """
    keys = [*within, value_col]
    population_df = df if among is None else among
    counts = population_df.filter(F.col(value_col).isNotNull()).groupBy(*keys).count()
    window = Window.partitionBy(*within).orderBy(
        F.desc(value_col) if descending else F.asc(value_col)
    )
    rank = F.sum("count").over(window) - F.col("count") + 1
    return lookup(df, counts.select(*keys, rank.alias(output_col)), keys)


def add_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by ascending ``order_by``, which must be unique per group.

    Range partitioning splits the sorted rows evenly, so a large group spans many partitions. Rows
    are numbered within each partition, then offset by their group's row count in earlier ones.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - F.col("count")
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, offset.alias("_offset"))
    )
    # Only a partition's first group can start in an earlier one, so at most one row each remains.
    nonzero_offsets = F.broadcast(offsets.filter(F.col("_offset") > 0))
    local_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    numbered_df = lookup(
        partitioned_df.withColumn(output_col, local_number),
        nonzero_offsets,
        partition_keys,
    )
    row_number = F.col(output_col) + F.coalesce("_offset", F.lit(0))
    return numbered_df.withColumn(output_col, row_number).drop("_slice", "_offset")
