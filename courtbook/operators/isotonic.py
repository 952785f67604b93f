"""Exact non-increasing least-squares fit (isotonic regression) per group."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.operators.joins import lookup
from courtbook.runtime.scratch import materialize, materialize_with_metrics


def fit_non_increasing(
    df: DataFrame,
    group_col: str,
    position_col: str,
    total_col: str,
    weight_col: str,
    output_col: str,
    range_bits: int = 12,
) -> DataFrame:
    """Add the fitted value to ``df``, which must have one row per group and position.

    Positions are non-negative integers. Each row represents ``weight_col`` observations that sum
    to ``total_col``, both integers. Adjacent violators can be pooled in any order, so each task
    pools one range of ``2 ** range_bits`` positions, and the resulting blocks are pooled
    recursively over wider ranges.
    """
    df, metrics = materialize_with_metrics(df, last=F.max(position_col))
    blocks = df.select(
        F.col(group_col).alias("group"),
        F.col(position_col).alias("start"),
        F.col(total_col).alias("total"),
        F.col(weight_col).alias("weight"),
    )
    fitted = _fit_blocks(blocks, metrics["last"] or 0, range_bits, range_bits)
    return df.join(
        fitted.toDF(group_col, position_col, output_col), [group_col, position_col]
    )


def _fit_blocks(
    blocks: DataFrame, max_position: int, bits: int, step: int
) -> DataFrame:
    """Return each block's fitted value, first pooling within ranges of ``2 ** bits`` positions."""
    if max_position >> bits == 0:
        pooled = _pool_adjacent_violators(blocks.withColumn("range", F.lit(0)))
        return pooled.select(
            "group", "start", F.col("pool_total") / F.col("pool_weight")
        )
    pooled = materialize(
        _pool_adjacent_violators(
            blocks.withColumn("range", F.shiftright("start", bits))
        )
    )
    pools = pooled.where(F.col("start") == F.col("pool"))
    merged = pools.select("group", "start", "pool_total", "pool_weight").toDF(
        *blocks.columns
    )
    fitted = _fit_blocks(merged, max_position, bits + step, step).toDF(
        "group", "pool", "fitted"
    )
    return lookup(pooled, fitted, ["group", "pool"]).select("group", "start", "fitted")


def _pool_adjacent_violators(blocks: DataFrame) -> DataFrame:
    """Pool adjacent violators per range and label each block with its pool's start and sums."""

    def pool_range(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("start", ignore_index=True)
        pools = []
        for start, total, weight in (
            pdf[["start", "total", "weight"]].to_numpy().tolist()
        ):
            size = 1
            # Compare means by exact cross-multiplication so rounding cannot affect a merge.
            while pools and pools[-1][1] * weight <= total * pools[-1][2]:
                start, prev_total, prev_weight, prev_size = pools.pop()
                total += prev_total
                weight += prev_weight
                size += prev_size
            pools.append((start, total, weight, size))
        pool_pdf = pd.DataFrame(
            pools, columns=["pool", "pool_total", "pool_weight", "size"]
        )
        per_block = pool_pdf.loc[
            pool_pdf.index.repeat(pool_pdf.pop("size"))
        ].reset_index(drop=True)
        return pdf[["group", "start"]].join(per_block)

    group_type = blocks.schema["group"].dataType.simpleString()
    schema = (
        f"group {group_type}, start long, pool long, pool_total long, pool_weight long"
    )
    return blocks.groupBy("group", "range").applyInPandas(pool_range, schema)
