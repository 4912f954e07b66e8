"""Shared ``foreachBatch`` sink for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch of new or updated rows to ``process_batch``, checkpointing in ``folder``.

    With an ``interval`` such as "1 minute" the query runs indefinitely; without one it processes the available data
    and stops. A batch may be replayed with the same ID after a restart, so ``process_batch`` must be idempotent per
    batch ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
