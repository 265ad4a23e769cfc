"""Helpers for processing a stream in micro-batches with ``foreachBatch``."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barhouse.sources.folders import Folder


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as "1 minute", the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def for_each_batch(
    stream: DataFrame,
    options: Progress,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream, calling ``process_batch(batch_df, arrival_id)`` for every micro-batch.

    After a failure Spark replays the last micro-batch with the same rows and ID, so ``process_batch`` must be
    idempotent. Unlike Spark's batch ID, ``arrival_id`` is unique across streams that share a table.
    """
    checkpoint = Folder(stream.sparkSession, options.checkpoint)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = f"{checkpoint.read_note('metadata')}/{batch_id}"
        process_batch(
            batch_df,
            int.from_bytes(hashlib.sha256(batch_key.encode()).digest()[:8]) >> 1,
        )

    return (
        options.writer(stream)
        .outputMode(output_mode)
        .foreachBatch(handle_batch)
        .start()
    )
