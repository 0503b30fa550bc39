"""Helpers for starting streaming queries. Each query checkpoints to ``progress`` under its output directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirwatch.runtime import staging_scope


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``. If unset, process all available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. A restart may replay the last batch with the same ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            handler(batch_df, batch_id)

    return start(
        stream_df.writeStream.foreachBatch(process_batch), output_dir, trigger_interval
    )
