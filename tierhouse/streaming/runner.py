"""Runner for streaming queries that write to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tierhouse.sources.warehouse import Warehouse


def run_stream(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> None:
    """Process each micro-batch of a stream, resuming from the table's checkpoint.

    By default, returns once all available input is processed. With a ``trigger_interval`` such as
    ``"1 minute"``, polls for new files at that interval until stopped.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", f"{warehouse.location}/_streams/{table}"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
