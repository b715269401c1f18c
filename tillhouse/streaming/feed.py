"""Consume a stream in micro-batches, resuming from a checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass new rows to ``handler`` every ``interval``, or until caught up if it is not set.

    Offsets are committed only after ``handler`` returns. An interrupted batch is replayed
    with the same ID and rows, which lets the handler write it exactly once.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handler)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint_path)


def consume_available(
    stream_df: DataFrame, checkpoint_path: str, handler: BatchHandler
) -> None:
    """Pass all rows that arrived since the last checkpoint to ``handler``, blocking until done."""
    start_stream(stream_df, checkpoint_path, handler).awaitTermination()
