"""Scratch space in the cluster's shared checkpoint directory.

Unlike cached blocks, intermediate results written here survive executor loss.
"""

import tempfile
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from courtbook.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_FOLDERS: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return files.TemporaryFolder(spark, shared_folder(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating its lineage.

    A written table is preferred to ``checkpoint()`` because it supports column pruning and gives
    Spark accurate size statistics. A checkpoint inherits the size estimate of its plan, which
    grows without bound in iterative self-joins.
    """
    spark = rows.sparkSession
    temp_dir = files.TemporaryFolder(spark, shared_folder(spark))
    rows.write.parquet(f"{temp_dir.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")
    _FOLDERS[materialized_df] = temp_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Call after their last read.

    Other DataFrames are ignored, so a loop can safely release its initial, unmaterialized state.
    """
    for df in dfs:
        if temp_dir := _FOLDERS.pop(df, None):
            temp_dir.remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute table-level aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get
