"""Run streaming queries that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from courtbook.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000

BatchWriter = Callable[[DataFrame, str], None]


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: BatchWriter,
    poll_every: str | None = None,
) -> DataFrame:
    """Pass each micro-batch of new or changed rows to ``write_batch``, then read back ``table``.

    On restart Spark replays the last batch with the same id. ``write_batch`` receives that id as a
    write label, which stored tables use to skip duplicate writes, giving exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation so that streaming state is committed even if every write is skipped.
            batch_df.count()
            write_batch(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(table))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.table(table).exists():
        write_batch(
            warehouse.spark.createDataFrame([], stream_df.schema), "no-arrivals"
        )
    return warehouse.table(table).read()
