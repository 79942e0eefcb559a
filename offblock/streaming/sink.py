"""Streaming sinks that write each micro-batch to an output folder exactly once."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offblock.operators.keyed import last_by
from offblock.sources.outputs import OutputFolder


def build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Build a writer triggered at interval ``every`` (e.g. '1 minute'), or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def start_foreach_batch_query(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[OutputFolder, DataFrame], object],
    every: str | None = None,
    reread: bool = False,
) -> StreamingQuery:
    """Start a query that writes each micro-batch with ``write_batch`` and then commits it.

    The batch ID is committed together with the tables, which makes replays idempotent: a batch
    replayed after a restart either had no visible effect, or is detected and skipped. Set
    ``reread`` to cache each batch when ``write_batch`` scans it more than once.
    """
    output = OutputFolder(stream_df.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output.has_taken_in("stream", batch_id):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            write_batch(output, batch_df.persist() if reread else batch_df)
        finally:
            batch_df.unpersist()
        output.publish("stream", batch_id)

    writer = build_stream_writer(stream_df, f"{output_dir}/_checkpoint", every)
    return writer.outputMode("update").foreachBatch(process_batch).start()


def start_aggregate_upsert(
    aggregated_df: DataFrame,
    output_dir: str,
    table: str,
    keys: Sequence[str],
    part: Column,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, versioning each row in ``revised_in``."""
    keep_latest = partial(last_by, keys=keys, order=["revised_in"])

    def upsert(output: OutputFolder, updates_df: DataFrame) -> None:
        versioned_df = updates_df.withColumn("revised_in", lit(output.version + 1))
        output.merge(table, versioned_df, part, keep_latest)

    return start_foreach_batch_query(aggregated_df, output_dir, upsert, every)
